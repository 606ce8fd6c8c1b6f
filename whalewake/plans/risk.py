"""Plans that apply saved models: scoring, risk responses, calibration and investigation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from whalewake.model import answers, investigation, monitoring, scoring
from whalewake.operators.features import sender_features
from whalewake.plans.workspace import AS_OF, load_current_model, try_load_current_model
from whalewake.sources.models import ModelTables
from whalewake.sources.tables import read_table, read_tables


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify every sender with the current model."""
    senders = sender_features(read_table(spark, data_dir, "transfers"))
    return scoring.classify_wallets(
        scoring.score_wallets(senders, load_current_model(spark, data_dir))
    )


def wallet_risk(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Evaluate every risk request against the current model and transfers."""
    requests, transfers = read_tables(spark, data_dir, "risk_requests", "transfers")
    return answers.wallet_risk(
        requests, transfers, try_load_current_model(spark, data_dir), now
    )


def point_in_time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every risk request against the model and transfers as of its request time."""
    requests, transfers = read_tables(spark, data_dir, "risk_requests", "transfers")
    models = ModelTables.read(spark, data_dir).newest()
    return answers.point_in_time_risk(requests, transfers, models)


def anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute thresholds and alert totals for current wallets at 1, 2, 5 and 10% contamination."""
    transfers = read_table(spark, data_dir, "transfers")
    return monitoring.anomaly_thresholds(transfers, load_current_model(spark, data_dir))


def approx_anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5% contamination threshold and count the wallets it flags."""
    transfers = read_table(spark, data_dir, "transfers")
    return monitoring.approx_anomaly_threshold(
        transfers, load_current_model(spark, data_dir)
    )


def classify_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify eligible wallets using a 5% threshold recalibrated on their scores."""
    transfers = read_table(spark, data_dir, "transfers")
    return monitoring.recalibrated_classes(
        transfers, load_current_model(spark, data_dir)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wallet's score and alert status between the previous and current models."""
    models = ModelTables.read(spark, data_dir).newest(2)
    return monitoring.model_comparison(
        read_table(spark, data_dir, "transfers"), *models
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift per block era against the current model's scaler statistics."""
    scaler = ModelTables.read(spark, data_dir).current_scaler()
    return monitoring.feature_drift(read_table(spark, data_dir, "transfers"), scaler)


def explain_threat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's effect on the score of every flagged wallet."""
    transfers = read_table(spark, data_dir, "transfers")
    return investigation.explain_threat_alerts(
        transfers, load_current_model(spark, data_dir)
    )


def whale_sender_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every whale transfer with sender and receiver risk scores."""
    transfers = read_table(spark, data_dir, "transfers")
    return investigation.whale_sender_risk(
        transfers, load_current_model(spark, data_dir)
    )


def flagged_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each wallet's incoming volume comes directly from flagged wallets."""
    transfers = read_table(spark, data_dir, "transfers")
    return investigation.flagged_exposure(
        transfers, load_current_model(spark, data_dir)
    )
