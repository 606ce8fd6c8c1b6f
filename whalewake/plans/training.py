"""Plans for training, saving and retraining the wallet risk model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewake.jobs import training
from whalewake.jobs.ingest import ingest_logs
from whalewake.model import fitting, scaler
from whalewake.model.answers import wallet_risk
from whalewake.model.scoring import threshold_column
from whalewake.operators import metadata, stats
from whalewake.plans.wallets import wallet_features
from whalewake.plans.workspace import (
    AS_OF,
    load_current_model,
    try_load_current_model,
    load_model_info,
    create_scratch_folder,
    create_model_folder,
    create_empty_store,
)
from whalewake.runtime import CountedFrame
from whalewake.schemas import TRAINING_RECORD
from whalewake.settings import FEATURES
from whalewake.sources.journal import Journal
from whalewake.sources.tables import read_table

BACKTEST_CUTOFF_BLOCK = 49_000_000


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether there are at least 50 eligible wallets, the minimum for training."""
    return stats.training_readiness(read_table(spark, data_dir, "transfers"))


def retrain_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the eligible wallet count exceeds the training set size by more than 20%."""
    transfers = read_table(spark, data_dir, "transfers")
    return stats.retrain_signal(transfers, load_model_info(spark, data_dir))


def robust_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and interquartile range of each feature."""
    wallets = CountedFrame.of(wallet_features(spark, data_dir))
    return scaler.scaler_statistics(wallets).select("feature", "center", "scale")


def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles in a single pass."""
    return scaler.approx_scaler_statistics(wallet_features(spark, data_dir))


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every sender's features using statistics fitted on the training wallets."""
    return scaler.robust_scale(read_table(spark, data_dir, "transfers"))


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the scaled features and return one row per node."""
    return fitting.isolation_forest_nodes(
        CountedFrame.of(wallet_features(spark, data_dir))
    )


def train_risk_model(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Train and save a model, then return its scores for the training wallets."""
    model_registry = create_model_folder(spark)
    fit_result = training.train_risk_model(
        read_table(spark, data_dir, "transfers"), model_registry, now=now
    )
    return fit_result.scored.select(
        "wallet_address",
        *FEATURES,
        "risk_score",
        threshold_column(fit_result.model),
        "threat_alert",
    )


def retrain_if_stale(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load the current model and metadata, retrain if stale, and score with the resulting model."""
    metadata_row = metadata.current_metadata(
        read_table(spark, data_dir, "metadata_files")
    ).first()
    model_registry = create_model_folder(spark)
    model_registry.save(
        load_current_model(spark, data_dir), metadata_row.body if metadata_row else None
    )
    return training.retrain_if_stale(
        read_table(spark, data_dir, "transfers"), model_registry, now=now
    )


def logs_to_wallet_risk(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the pipeline end to end: ingest logs, train and save a model, and score the requests."""
    store = create_empty_store(spark)
    model_registry = create_model_folder(spark)
    ingest_logs(read_table(spark, data_dir, "raw_logs"), store, now=now)
    training.train_risk_model(store.scan(), model_registry, now=now)
    model = model_registry.tables().current()
    responses = wallet_risk(
        read_table(spark, data_dir, "risk_requests"), store.scan(), model, now
    )
    threshold = F.when(F.col("status") == "ok", threshold_column(model))
    return responses.drop("evaluated_at").withColumn("threshold", threshold)


def risk_model_backtest(
    spark: SparkSession, data_dir: str, cutoff_block: int = BACKTEST_CUTOFF_BLOCK
) -> DataFrame:
    """Train on pre-cutoff history and score all history to measure alert growth as a model ages."""
    return fitting.backtest(read_table(spark, data_dir, "transfers"), cutoff_block)


def two_sided_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score on both incoming and outgoing activity."""
    return fitting.two_sided_scores(read_table(spark, data_dir, "transfers"))


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the current model through a model store and return its tree nodes."""
    model_registry = create_model_folder(spark)
    model_registry.save(try_load_current_model(spark, data_dir))
    return model_registry.tables().current_nodes()


def model_metadata(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write the governance record of a training run as JSON, and read it back."""
    journal = Journal(create_scratch_folder(spark, "metadata"))
    training.publish_training_record(
        read_table(spark, data_dir, "transfers"), journal, now=now
    )
    return journal.latest_frame(TRAINING_RECORD)


def read_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model version, training time and wallet count from each metadata document.

    Missing or malformed values fall back to defaults.
    """
    return metadata.read_model_metadata(read_table(spark, data_dir, "metadata_files"))
