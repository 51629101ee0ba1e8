"""Evaluation queries for deployed models' logged predictions, and correlations between subscriber columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline import recipes
from ebbline.operators import correlation, evaluation, history, registry
from ebbline.operators.joins import lookup
from ebbline.operators.ordering import KeyRanges
from ebbline.schema import EVALUATION_METRICS, FEATURES, KEY, LABEL
from ebbline.sources.tables import read_table

MODEL_KEY = ["model_name"]
UNKNOWN_SEGMENT = "(unknown)"


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_labelled_predictions(
        read_table(spark, data_dir, "prediction_log")
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall, F1 and exact ROC AUC over all its labelled predictions."""
    return evaluation.evaluate(
        _read_labelled_predictions(spark, data_dir), MODEL_KEY
    ).select(*MODEL_KEY, "n_rows", *EVALUATION_METRICS)


def hard_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily metrics from its predicted classes alone."""
    predictions = _read_labelled_predictions(spark, data_dir).withColumn(
        "scored_on", col("scored_at").cast("date")
    )
    return evaluation.compute_hard_label_metrics(predictions, [*MODEL_KEY, "scored_on"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return evaluation.confusion_matrix(
        _read_labelled_predictions(spark, data_dir), MODEL_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve."""
    return evaluation.roc_curve(_read_labelled_predictions(spark, data_dir), MODEL_KEY)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.002, without sorting the prediction log."""
    return evaluation.roc_auc_approx(
        _read_labelled_predictions(spark, data_dir), MODEL_KEY
    )


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve with 101 points, few enough to plot regardless of log size."""
    return evaluation.roc_curve_approx(
        _read_labelled_predictions(spark, data_dir), MODEL_KEY
    )


def evaluate_by_contract(
    spark: SparkSession, data_dir: str, segment: str = "contract"
) -> DataFrame:
    """Evaluate each model by contract type, or another categorical column, to find underperforming segments."""
    predictions = _read_labelled_predictions(spark, data_dir).select(
        *MODEL_KEY, KEY, "label", "probability"
    )
    segments = read_table(spark, data_dir, "subscribers").select(KEY, segment)
    joined_df = lookup(predictions, segments, [KEY], "left").fillna(
        {segment: UNKNOWN_SEGMENT}
    )
    ranges = KeyRanges.of(predictions, [*MODEL_KEY, "probability"])
    return evaluation.evaluate(joined_df, [*MODEL_KEY, segment], ranges).select(
        *MODEL_KEY, segment, "n_rows", *EVALUATION_METRICS
    )


def live_versus_logged_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered version's live ROC AUC with its run's logged value and the quality gate."""
    predictions = _read_labelled_predictions(spark, data_dir).where(
        "model_version IS NOT NULL"
    )
    live_metrics = evaluation.evaluate(
        predictions, registry.VERSION_KEY
    ).withColumnRenamed("roc_auc", "live_auc")
    logged_metrics = history.get_latest_metric_value(
        read_table(spark, data_dir, "run_metrics"), "roc_auc", "logged_auc"
    )
    versions = read_table(spark, data_dir, "model_versions").drop(
        "source_uri", "status"
    )
    return (
        live_metrics.join(
            lookup(versions, logged_metrics, ["run_uuid"], "left"), registry.VERSION_KEY
        )
        .select(
            *registry.VERSION_KEY, "current_stage", "n_rows", "live_auc", "logged_auc"
        )
        .withColumn("passes_live", registry.passes_gate("live_auc"))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the subscriber features and label, with categories label-encoded."""
    encoded_df = recipes.label_encode_subscribers(
        read_table(spark, data_dir, "subscribers")
    )
    return correlation.correlation_matrix(encoded_df, [*FEATURES, LABEL])
