"""Train the wallet risk model, record its training metadata, and retrain it when stale."""

import json
import logging
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewake.functions.clock import resolve_utc_time
from whalewake.model.fitting import FitResult, fit_model
from whalewake.model.scoring import score_wallets, threshold_column
from whalewake.operators.features import wallet_features
from whalewake.operators.stats import exceeds_retrain_gap
from whalewake.runtime import CountedFrame
from whalewake.settings import DEFAULT_MODEL, FEATURES, RETRAIN_GAP, ModelSettings
from whalewake.sources.journal import Journal
from whalewake.sources.models import ModelFolder

logger = logging.getLogger(__name__)

KNOWN_LIMITATIONS = (
    "A store keeps one transfer per transaction by default, so batched payments are undercounted.",
    "A transaction that was loaded under two spellings of its hash counts twice until a repair.",
    "Counts and volumes are lifetime totals, so alerts grow with a model's age.",
    "Each tree sees a few hundred wallets, so all beyond their extremes get much the same score.",
)


def build_training_record(
    wallet_count: int,
    settings: ModelSettings = DEFAULT_MODEL,
    now: datetime | None = None,
) -> dict[str, Any]:
    """Build a training run's governance record: timestamp, input summary and hyperparameters."""
    trained_at = resolve_utc_time(now)
    return {
        "model_version": f"v{trained_at:%Y%m%d_%H%M}",
        "trained_at": trained_at.isoformat(),
        "row_count": wallet_count,
        "features": list(FEATURES),
        "hyperparams": {
            "algorithm": "IsolationForest",
            "scaler": "RobustScaler",
            "contamination": settings.contamination,
            "n_estimators": settings.trees,
            "random_state": settings.seed,
        },
        "known_limitations": list(KNOWN_LIMITATIONS),
    }


def publish_training_record(
    transfers: DataFrame,
    journal: Journal,
    settings: ModelSettings = DEFAULT_MODEL,
    now: datetime | None = None,
) -> None:
    """Replace the journal's training record if ``transfers`` has enough wallets to train on."""
    wallet_count = wallet_features(transfers).count()
    if wallet_count >= settings.min_wallets:
        journal.record(build_training_record(wallet_count, settings, now))


def train_risk_model(
    transfers: DataFrame,
    models: ModelFolder,
    settings: ModelSettings = DEFAULT_MODEL,
    now: datetime | None = None,
) -> FitResult:
    """Fit a model on the eligible senders and publish it, with its metadata, as the active model.

    If there are too few wallets, the job succeeds without training and the old model stays active.
    """
    return _train(CountedFrame.of(wallet_features(transfers)), models, settings, now)


def retrain_if_stale(
    transfers: DataFrame,
    models: ModelFolder,
    allowed_gap: float = RETRAIN_GAP,
    settings: ModelSettings = DEFAULT_MODEL,
    now: datetime | None = None,
) -> DataFrame:
    """Retrain if the model is missing or stale by wallet count, then score with the active model.

    Returns one row per eligible wallet. Scores are null if there is still no model.
    """
    wallets = CountedFrame.of(wallet_features(transfers))
    is_stale = exceeds_retrain_gap(
        wallets.size, models.info().model_wallets_trained_on, allowed_gap
    )
    model = None if is_stale else models.load()
    retrained = False
    if model is None:
        retrained = _train(wallets, models, settings, now).model is not None
        model = models.tables().current()

    null_cols = {
        "risk_score": F.expr("double(null)"),
        "threat_alert": F.expr("boolean(null)"),
    }
    scored = (
        score_wallets(wallets.frame, model)
        if model
        else wallets.frame.withColumns(null_cols)
    )
    return scored.select(
        "wallet_address",
        *FEATURES,
        F.lit("retrained" if retrained else "kept").alias("action"),
        F.lit(models.info().model_version).alias("model_version"),
        "risk_score",
        threshold_column(model),
        "threat_alert",
    )


def _train(
    wallets: CountedFrame,
    models: ModelFolder,
    settings: ModelSettings,
    now: datetime | None,
) -> FitResult:
    fit_result = fit_model(wallets, settings)
    if fit_result.model is None:
        logger.warning(
            "not training on %d wallets: %d needed", wallets.size, settings.min_wallets
        )
        return fit_result
    for feature_stats in fit_result.summary:
        logger.info("%s", feature_stats.asDict())
    now = resolve_utc_time(now)
    record = build_training_record(wallets.size, settings, now)
    models.save(fit_result.model, json.dumps(record, indent=2), now)
    logger.info(
        "model %s of %d wallets is in force", record["model_version"], wallets.size
    )
    return fit_result
