"""Read and write the quality log, an append-only directory of JSON Lines files with one entry per scored batch."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ebbline.functions.numbers import finite_or_null
from ebbline.functions.times import parse_timestamp
from ebbline.operators.ordering import add_row_numbers
from ebbline.schema import MONITORED_METRICS, TABLES
from ebbline.sources import files
from ebbline.sources.tables import create_small_table

LOG_SCHEMA = TABLES["monitor_log"]

# Subdirectory ignored by readers. Each append adds a marker named after the highest entry ID (the high-water mark).
_ID_MARKERS_DIR = "_last_ids"


def log_path(folder: str) -> str:
    return f"{folder}/quality_log"


def _nullify_missing_metrics(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {metric: finite_or_null(metric) for metric in MONITORED_METRICS}
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse ``logged_at`` in raw entries. Invalid timestamps and non-finite metrics become null."""
    return _nullify_missing_metrics(entries).withColumn(
        "logged_at", parse_timestamp("logged_at")
    )


def scan_metrics_log(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the full log. Return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return parse_entries(create_small_table(spark, [], LOG_SCHEMA))
    return parse_entries(
        spark.read.schema(LOG_SCHEMA).json(path, recursiveFileLookup=True)
    )


def _get_last_id(spark: SparkSession, path: str) -> int:
    """Return the highest allocated ID. Only logs without markers, written by another tool, require a scan."""
    if markers := files.names(spark, f"{path}/{_ID_MARKERS_DIR}"):
        return max(map(int, markers))
    if not files.exists(spark, path):
        return 0
    return scan_metrics_log(spark, path).agg(F.max("entry_id")).first()[0] or 0


def _write_entries(entries: DataFrame, path: str, last_id: int) -> None:
    """Reserve the IDs before appending the entries, so a failed write leaves a gap rather than causing duplicate IDs."""
    files.make_folder(entries.sparkSession, f"{path}/{_ID_MARKERS_DIR}/{last_id}")
    _nullify_missing_metrics(entries).write.mode("append").json(path)


def append_metrics_log(entries: DataFrame, path: str) -> None:
    """Append raw entries, creating the log if needed. JSON does not support NaN, so missing metrics are omitted."""
    _write_entries(
        entries,
        path,
        max(
            _get_last_id(entries.sparkSession, path),
            entries.agg(F.max("entry_id")).first()[0] or 0,
        ),
    )


def to_log_entries(
    batches: DataFrame, entry_id: Column, logged_at: datetime | None = None
) -> DataFrame:
    """Convert batch metrics to raw log entries. ``logged_at`` defaults to the current UTC time."""
    timestamp = (logged_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%S.%f")
    return batches.withColumns({"entry_id": entry_id, "logged_at": lit(timestamp)})


def log_batches(
    batches: DataFrame, path: str, logged_at: datetime | None = None
) -> None:
    """Append materialized batch metrics, assigning unique IDs in ``batch_no`` order after the log's highest ID."""
    last_id = _get_last_id(batches.sparkSession, path)
    numbered_df = add_row_numbers(batches, [], ["batch_no", "model_name"], "entry_id")
    _write_entries(
        to_log_entries(numbered_df, col("entry_id") + last_id, logged_at),
        path,
        last_id + batches.count(),
    )
