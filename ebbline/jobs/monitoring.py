"""Jobs that write model metrics to the ``quality_log`` directory and build reports from that log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbline import recipes, serving
from ebbline.functions.times import epoch_millis
from ebbline.operators import evaluation, history, monitoring
from ebbline.operators.joins import lookup_with_auto_broadcast
from ebbline.operators.registry import get_production_versions
from ebbline.operators.scoring import ModelPanel
from ebbline.schema import KEY, MONITORED_METRICS
from ebbline.session import new_shared_path
from ebbline.sources import snapshots
from ebbline.sources.quality_log import (
    append_metrics_log,
    log_batches,
    log_path,
    scan_metrics_log,
    parse_entries,
)
from ebbline.sources.tables import (
    append_table,
    materialize,
    read_table,
    releases_scratch,
    replace_tables,
)
from ebbline.sources.tracking import now_millis

MODEL_KEY = ["model_name"]
TRIAL_KEY = ["experiment_name", "run_uuid"]
METRIC_PREFIX = "monitoring_"


def _scored_batches(
    spark: SparkSession, input_dir: str, panel: ModelPanel
) -> DataFrame:
    """Batch the complete subscriber records in id order and score the same batches with every model."""
    subscribers, encoding = recipes.prep_scoring(
        read_table(spark, input_dir, "subscribers")
    )
    return panel.score(monitoring.assign_batches(subscribers, [], [KEY]), KEY, encoding)


def monitor_production_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every Production model on batches of 100 labelled subscribers, and append the metrics to the log."""
    output_dir = output_dir or new_shared_path(spark, "monitoring")
    versions = read_table(spark, input_dir, "model_versions")
    panel = serving.build_production_panel(
        versions, serving.stored_models(spark, input_dir), output_dir
    )
    scored_df = _scored_batches(spark, input_dir, panel)
    batch_metrics = materialize(
        evaluation.evaluate_batches(
            scored_df, [*MODEL_KEY, "batch_no", "model_version"]
        )
    )
    log_batches(batch_metrics, log_path(output_dir))
    return batch_metrics


def log_trial_batches(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Compute hard-label metrics per trial and ``batch_no``, and append them to the log and to ``run_metrics``."""
    batch_metrics = materialize(
        evaluation.compute_hard_label_metrics(scored_df, [*TRIAL_KEY, "batch_no"])
    )
    log_batches(
        batch_metrics.withColumnRenamed("experiment_name", "model_name"),
        log_path(output_dir),
    )
    points = history.unpivot_results(
        batch_metrics, MONITORED_METRICS, lit(now_millis()), METRIC_PREFIX, ["batch_no"]
    )
    append_table(
        points.withColumn("step", col("batch_no")).drop("batch_no"),
        output_dir,
        "run_metrics",
    )
    return batch_metrics


def monitor_best_trials(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-batch hard-label metrics for each experiment's best trial, and return their averages.

    The batch metrics are appended to the log under the experiment name, and to the trial's ``run_metrics``.
    """
    output_dir = output_dir or new_shared_path(spark, "monitoring")
    best_trials = history.get_best_trials(
        history.History.read(spark, input_dir)
    ).select(*TRIAL_KEY)
    panel = serving.build_usable_panel(
        best_trials.join(serving.stored_models(spark, input_dir), "run_uuid")
    )
    return monitoring.average_metrics(
        log_trial_batches(_scored_batches(spark, input_dir, panel), output_dir),
        TRIAL_KEY,
    )


def append_and_read_monitor_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the ``monitor_log`` table to the log in two writes, lower entry ids first, and read back the full log."""
    path = log_path(output_dir or new_shared_path(spark, "monitoring"))
    entries = read_table(spark, input_dir, "monitor_log")
    midpoint_id = entries.selectExpr(
        "zeroifnull(min(entry_id) div 2 + max(entry_id) div 2)"
    ).first()[0]
    append_metrics_log(entries.where(col("entry_id") <= midpoint_id), path)
    append_metrics_log(entries.where(col("entry_id") > midpoint_id), path)
    return scan_metrics_log(spark, path)


@releases_scratch
def report_on_log(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's latest metrics and drift from a JSON Lines log to ``monitoring_report``.

    ``rolling_series`` contains the time series for charting. A missing log produces an empty report.
    """
    log_df = materialize(scan_metrics_log(spark, path))
    summary = monitoring.summarise_monitoring_log(log_df, MODEL_KEY, "entry_id").drop(
        "mean_value"
    )
    series = monitoring.rolling_series(log_df, MODEL_KEY, "entry_id")
    report, _ = replace_tables(
        output_dir or new_shared_path(spark, "dashboard"),
        monitoring_report=summary.join(
            monitoring.compute_metric_drift(log_df, MODEL_KEY, "entry_id"),
            [*MODEL_KEY, "metric"],
        ),
        rolling_series=series.withColumn("minimum", lit(monitoring.MINIMUM_QUALITY)),
    )
    return report


def monitoring_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ``monitor_log`` table as JSON Lines and build the dashboard report from the export."""
    output_dir = output_dir or new_shared_path(spark, "dashboard")
    with snapshots.replacing(
        spark, export_path := f"{output_dir}/exported_log"
    ) as staging_dir:
        append_metrics_log(read_table(spark, input_dir, "monitor_log"), staging_dir)
    return report_on_log(spark, export_path, output_dir)


def log_monitoring_to_runs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the logged monitoring metrics to ``run_metrics`` under each Production model's source run."""
    runs = get_production_versions(
        read_table(spark, input_dir, "model_versions")
    ).where("run_uuid IS NOT NULL")
    entries = parse_entries(read_table(spark, input_dir, "monitor_log")).where(
        "logged_at IS NOT NULL"
    )
    joined_df = lookup_with_auto_broadcast(
        entries, runs.select(*MODEL_KEY, "run_uuid"), MODEL_KEY
    )
    points = history.unpivot_results(
        joined_df,
        MONITORED_METRICS,
        epoch_millis("logged_at"),
        METRIC_PREFIX,
        ["entry_id"],
    )
    append_table(
        points.drop("entry_id"),
        output_dir or new_shared_path(spark, "monitoring"),
        "run_metrics",
    )
    return points
