"""Monitoring queries that track each model's metrics across batches."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import monitoring
from ebbline.operators.evaluation import filter_labelled_predictions
from ebbline.sources.quality_log import parse_entries
from ebbline.sources.tables import read_table, with_copy_id

MODEL_KEY = ["model_name"]


def _read_monitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_entries(read_table(spark, data_dir, "monitor_log"))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per batch of 100 consecutive labelled predictions."""
    predictions = filter_labelled_predictions(
        with_copy_id(read_table(spark, data_dir, "prediction_log"))
    )
    return monitoring.compute_batch_metrics(
        predictions, MODEL_KEY, ["prediction_id", "copy_id"]
    )


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log entry with rolling averages of its metrics over the model's last ten entries."""
    return monitoring.rolling_metrics(
        _read_monitor_log(spark, data_dir).drop("logged_at", "n_rows"),
        MODEL_KEY,
        "entry_id",
    )


def average_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's logged metrics over all its batches."""
    return monitoring.average_metrics(_read_monitor_log(spark, data_dir), MODEL_KEY)


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log entries and metrics where a model's rolling mean is below the minimum threshold."""
    breaches = monitoring.find_threshold_breaches(
        _read_monitor_log(spark, data_dir), MODEL_KEY, "entry_id"
    )
    return breaches.select("entry_id", "metric", *MODEL_KEY, "rolling_mean")


def metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric drift between each model's first ten and last ten log entries."""
    return monitoring.compute_metric_drift(
        _read_monitor_log(spark, data_dir), MODEL_KEY, "entry_id"
    )


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's batch count, last update time, and current and average metrics."""
    return monitoring.summarise_monitoring_log(
        _read_monitor_log(spark, data_dir), MODEL_KEY, "entry_id"
    )


def drift_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric drift between each model's first ten and last ten batches of labelled predictions."""
    predictions = filter_labelled_predictions(
        read_table(spark, data_dir, "prediction_log")
    )
    drift = monitoring.compute_prediction_drift(predictions, MODEL_KEY, "prediction_id")
    return drift.select(*MODEL_KEY, "metric", "n_batches", *monitoring.DRIFT_COLUMNS)
