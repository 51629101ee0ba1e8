"""Incrementally update batch metrics, rolling means, drift and summaries from streaming predictions and log entries.

Structured Streaming has no count-based windows, and keyed state would route all rows for a high-volume model through
one task. Instead, each micro-batch applies the batch operators, which split skewed groups, to its own rows and the
few state rows per group that the previous micro-batch saved in the ``carried`` directory. Rows are processed in
arrival order: first by micro-batch, then by the given sort columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull
from pyspark.sql.streaming import DataStreamWriter

from ebbline.operators import monitoring
from ebbline.operators.evaluation import evaluate_batches
from ebbline.operators.ordering import get_top_n_per_group, running_sums
from ebbline.schema import MONITORED_METRICS
from ebbline.session import cached
from ebbline.sources.quality_log import to_log_entries, log_path
from ebbline.sources.tables import replace_table
from ebbline.streaming.sinks import BatchFolder, append_all, for_each_batch


def _state_folder(folder: str) -> BatchFolder:
    return BatchFolder(f"{folder}/carried")


def rolling_folder(folder: str) -> BatchFolder:
    return BatchFolder(f"{folder}/rolling_metrics")


def stream_batch_metrics(
    predictions: DataFrame,
    folder: str,
    by: Sequence[str],
    order_by: Sequence[str],
    batch_size: int = monitoring.BATCH_SIZE,
) -> DataStreamWriter:
    """Append a quality log entry for every ``batch_size`` labelled predictions in a group.

    The entry ID is the batch number within the group. State holds the incomplete batch and the last row before
    it, whose ``stands_for`` value is the number of rows logged so far.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        input_df = batch_df.selectExpr(
            "*", "bigint(NULL) AS old_place", "1L AS stands_for", "false AS is_logged"
        )
        if batch_id:
            input_df = input_df.unionByName(
                _state_folder(folder).read(spark, batch_id - 1)
            )
        sort_keys = [isnull("old_place"), "old_place", *order_by]
        numbered_df = running_sums(
            input_df, by, sort_keys, {"place": col("stands_for")}, totals=True
        )
        boundary_expr = f"(place_total - place_total % {batch_size})"
        complete_df = numbered_df.where(f"place <= {boundary_expr} AND NOT is_logged")
        batched_df = complete_df.withColumn(
            "batch_no", monitoring.batch_number("place", batch_size)
        )
        entries = to_log_entries(
            evaluate_batches(batched_df, [*by, "batch_no"]), col("batch_no")
        )
        next_state_df = numbered_df.where(f"place >= {boundary_expr}").selectExpr(
            *batch_df.columns,
            "place AS old_place",
            f"if(place = {boundary_expr}, place, 1) AS stands_for",
            f"place = {boundary_expr} AS is_logged",
        )
        with cached(numbered_df):
            append_all(
                {
                    BatchFolder(log_path(folder), "json"): entries,
                    _state_folder(folder): next_state_df,
                },
                batch_id,
            )

    return for_each_batch(
        predictions.select(*by, *order_by, "label", "probability"),
        folder,
        process_batch,
    )


def _with_arrival_order(entries: DataFrame, order: str, batch_id: int) -> DataFrame:
    return entries.withColumn(
        "arrival", expr(f"struct({batch_id}L AS batch_id, {order})")
    )


def stream_rolling_metrics(
    log: DataFrame,
    folder: str,
    by: Sequence[str],
    order: str,
    window: int = monitoring.WINDOW_SIZE,
) -> DataStreamWriter:
    """Append each entry with its rolling means and a ``breached`` column listing those that breach a threshold."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        entries = _with_arrival_order(batch_df, order, batch_id)
        if batch_id:
            entries = entries.unionByName(
                _state_folder(folder).read(spark, batch_id - 1)
            )
        rolling_df = monitoring.rolling_metrics(entries, by, "arrival", window).where(
            f"arrival.batch_id = {batch_id}"
        )
        flagged_df = rolling_df.drop("arrival").withColumn(
            "breached", monitoring.breached_metrics()
        )
        next_state_df = get_top_n_per_group(
            entries, by, [desc("arrival")], window, "place"
        ).drop("place")
        append_all(
            {rolling_folder(folder): flagged_df, _state_folder(folder): next_state_df},
            batch_id,
        )

    return for_each_batch(
        log.select(order, *by, *MONITORED_METRICS), folder, process_batch
    )


def stream_drift(
    log: DataFrame,
    folder: str,
    by: Sequence[str],
    order: str,
    window: int = monitoring.WINDOW_SIZE,
) -> DataStreamWriter:
    """Maintain the ``drift`` table. State holds each group's baseline window, recent window and total entry count."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        entries = _with_arrival_order(batch_df, order, batch_id)
        counts_df = batch_df.selectExpr(*by, "1L AS n_batches")
        if batch_id:
            previous_state_df = _state_folder(folder).read(spark, batch_id - 1)
            deduplicated_df = previous_state_df.where(
                f"NOT is_recent OR n_batches - place >= {window}"
            )
            entries = entries.union(deduplicated_df.select(entries.columns))
            counts_df = counts_df.union(
                previous_state_df.where("is_recent AND place = 1").select(
                    counts_df.columns
                )
            )
        totals_df = counts_df.groupBy(*by).agg(F.sum("n_batches").alias("n_batches"))
        _state_folder(folder).append(
            monitoring.get_first_and_last_rows(entries, by, "arrival", window).join(
                totals_df, list(by)
            ),
            batch_id,
        )
        drift_df = monitoring.compare_baseline_to_recent(
            _state_folder(folder).read(spark, batch_id), [*by, "n_batches"]
        )
        replace_table(
            drift_df.select(*by, "metric", "n_batches", *monitoring.DRIFT_COLUMNS),
            folder,
            "drift",
        )

    return for_each_batch(
        log.select(order, *by, *MONITORED_METRICS), folder, process_batch
    )


def stream_summary(
    log: DataFrame, folder: str, by: Sequence[str], order: str
) -> DataStreamWriter:
    """Maintain the ``summary`` table from entries that may arrive out of order.

    This is a standard streaming aggregation with one state row per group. It has no watermark because late
    entries must always be included.
    """

    def process_batch(summary_df: DataFrame, _: int) -> None:
        replace_table(summary_df, folder, "summary")

    return for_each_batch(
        monitoring.summarise_monitoring_log(log, by, order), folder, process_batch
    ).outputMode("complete")
