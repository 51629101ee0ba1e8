"""Backfills that run the streaming jobs over entire tables. Each returns the final state of its stream.

Rerunning a job with the same output directory incrementally processes the rows added since the previous run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ebbline import recipes, serving
from ebbline.operators.evaluation import filter_labelled_predictions
from ebbline.schema import MONITORED_METRICS
from ebbline.session import new_shared_path
from ebbline.sources.quality_log import log_path, scan_metrics_log, parse_entries
from ebbline.sources.tables import read_table, read_tables, with_copy_id
from ebbline.streaming import monitoring, scoring, tracking
from ebbline.streaming.replay import follow, replay

MODEL_KEY = ["model_name"]


def stream_score_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, encode and score incoming requests with the models that are in Production at startup."""
    stream_dir = output_dir or new_shared_path(spark, "stream")
    versions, subscribers = read_tables(
        spark, input_dir, "model_versions", "subscribers"
    )
    panel = serving.build_production_panel(
        versions, serving.stored_models(spark, input_dir), stream_dir
    )
    job = partial(
        scoring.stream_score,
        folder=stream_dir,
        panel=panel,
        encoding=recipes.prep_scoring(subscribers).encoding,
    )
    follow(spark, input_dir, "score_requests", "request_id", stream_dir, job)
    return scoring.responses_folder(stream_dir).read(spark)


def stream_batch_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each model's quality metrics for every complete batch of 100 labelled predictions."""
    stream_dir = output_dir or new_shared_path(spark, "stream")

    def build_writer(log_df: DataFrame) -> DataStreamWriter:
        predictions = filter_labelled_predictions(with_copy_id(log_df))
        return monitoring.stream_batch_metrics(
            predictions, stream_dir, MODEL_KEY, ["prediction_id", "copy_id"]
        )

    replay(
        read_table(spark, input_dir, "prediction_log"),
        "prediction_id",
        stream_dir,
        build_writer,
    )
    entries = scan_metrics_log(spark, log_path(stream_dir))
    return entries.selectExpr(
        *MODEL_KEY, "entry_id AS batch_no", "n_rows", *MONITORED_METRICS
    )


def _replay_log(
    spark: SparkSession, input_dir: str, output_dir: str | None, job
) -> str:
    """Replay ``monitor_log`` through a streaming job keyed by model, and return the output directory."""
    stream_dir = output_dir or new_shared_path(spark, "stream")
    entries = read_table(spark, input_dir, "monitor_log")
    replay(
        entries,
        "entry_id",
        stream_dir,
        lambda df: job(parse_entries(df), stream_dir, MODEL_KEY, "entry_id"),
    )
    return stream_dir


def stream_rolling_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit rolling means for each incoming log entry, and list the metrics below the quality threshold."""
    stream_dir = _replay_log(
        spark, input_dir, output_dir, monitoring.stream_rolling_metrics
    )
    return monitoring.rolling_folder(stream_dir).read(spark)


def stream_drift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's metric drift as log entries arrive, without rescanning the log."""
    return read_table(
        spark,
        _replay_log(spark, input_dir, output_dir, monitoring.stream_drift),
        "drift",
    )


def stream_monitoring_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live summary per model: batch count, last update time, and latest and mean metric values."""
    stream_dir = output_dir or new_shared_path(spark, "stream")

    def build_writer(log_df: DataFrame) -> DataStreamWriter:
        return monitoring.stream_summary(
            parse_entries(log_df), stream_dir, MODEL_KEY, "entry_id"
        )

    follow(spark, input_dir, "monitor_log", "entry_id", stream_dir, build_writer)
    return read_table(spark, stream_dir, "summary")


def stream_stage_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply incoming stage transitions to the registry, handling late and duplicate events."""
    stream_dir = output_dir or new_shared_path(spark, "stream")
    job = partial(
        tracking.stream_stage_changes,
        folder=stream_dir,
        versions=read_table(spark, input_dir, "model_versions"),
    )
    follow(spark, input_dir, "registry_requests", "change_id", stream_dir, job)
    registry = tracking.live_registry_table(stream_dir).read(spark)
    return registry.select(
        "model_name",
        "model_version",
        "run_uuid",
        "current_stage",
        "change_id",
        "changed_at",
    )


def stream_latest_run_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest value per run and metric as new points are logged."""
    stream_dir = output_dir or new_shared_path(spark, "stream")
    job = partial(tracking.stream_latest_metrics, folder=stream_dir)
    follow(spark, input_dir, "run_metrics", "logged_time", stream_dir, job)
    return tracking.latest_metrics_table(stream_dir).read(spark)
