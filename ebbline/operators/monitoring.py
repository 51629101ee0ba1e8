"""Model quality monitoring: per-batch prediction metrics and their rolling means, drift and summaries.

A *monitoring log* has one row per batch with the monitored metrics, null where missing. Its ``order_col`` is
unique within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    when,
)

from ebbline.operators.evaluation import evaluate_batches
from ebbline.operators.ordering import (
    Keys,
    get_top_n_per_group,
    add_rolling_aggregates,
    add_row_numbers,
)
from ebbline.schema import MONITORED_METRICS

BATCH_SIZE = 100
WINDOW_SIZE = 10
MINIMUM_QUALITY = 0.80

DRIFT_COLUMNS = ("baseline_mean", "recent_mean", "drift", "drift_percentage")

# Floating-point rounding can push the mean of values exactly at the threshold just below it.
_FLOAT_TOLERANCE = 1e-9


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], templates: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per monitored ``metric``. ``templates`` maps output names to SQL with ``{}`` as the metric."""
    row_exprs = (
        ", ".join([f"'{m}'", *(sql.format(m) for sql in templates.values())])
        for m in MONITORED_METRICS
    )
    stack_sql = f"stack({len(MONITORED_METRICS)}, {', '.join(row_exprs)}) AS (metric, {', '.join(templates)})"
    return df.selectExpr(*id_cols, stack_sql)


def batch_number(row_number_sql: str, batch_size: int) -> Column:
    """Return the 1-based batch number for a 1-based row number."""
    return expr(f"(({row_number_sql}) - 1) div {batch_size} + 1")


def assign_batches(
    df: DataFrame, by: Sequence[str], order_by: Keys, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``batch_no`` by splitting each group into consecutive batches. The last batch may be partial."""
    numbered_df = add_row_numbers(df, by, order_by, "_place")
    return numbered_df.withColumn("batch_no", batch_number("_place", batch_size)).drop(
        "_place"
    )


def compute_batch_metrics(
    df: DataFrame, by: Sequence[str], order_by: Keys, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build a monitoring log from labelled predictions: ``batch_no``, ``n_rows`` and the monitored metrics."""
    return evaluate_batches(
        assign_batches(df, by, order_by, batch_size), [*by, "batch_no"]
    )


def rolling_metrics(
    log_df: DataFrame, by: Sequence[str], order_col: str, window: int = WINDOW_SIZE
) -> DataFrame:
    """Replace each metric with its mean over the last ``window`` rows; null without ``window`` non-null values."""
    aggregates = {f"_mean_{m}": avg(m) for m in MONITORED_METRICS}
    aggregates |= {f"_count_{m}": count(m) for m in MONITORED_METRICS}
    means = {
        m: expr(f"if(_count_{m} = {window}, _mean_{m}, NULL)")
        for m in MONITORED_METRICS
    }
    return (
        add_rolling_aggregates(log_df, by, [order_col], window, aggregates)
        .withColumns(means)
        .drop(*aggregates)
    )


def _is_breach(metric_col: str, threshold: float) -> Column:
    return col(metric_col) < threshold - _FLOAT_TOLERANCE


def breached_metrics(threshold: float = MINIMUM_QUALITY) -> Column:
    """Return an array naming the row's metrics that are below ``threshold``."""
    return array_compact(
        array(*(when(_is_breach(m, threshold), m) for m in MONITORED_METRICS))
    )


def rolling_series(
    log_df: DataFrame, by: Sequence[str], order_col: str, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return one row per log entry and ``metric`` with its ``rolling_mean``."""
    return unpivot_metrics(
        rolling_metrics(log_df, by, order_col, window),
        [order_col, *by],
        {"rolling_mean": "{}"},
    )


def find_threshold_breaches(
    log_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    threshold: float = MINIMUM_QUALITY,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Return the rows of ``rolling_series`` whose rolling mean is below ``threshold``."""
    return rolling_series(log_df, by, order_col, window).where(
        _is_breach("rolling_mean", threshold)
    )


def average_metrics(log_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_batches`` and the mean of each metric, not weighted by batch size."""
    return log_df.groupBy(*by).agg(
        count("*").alias("n_batches"), *(avg(m).alias(m) for m in MONITORED_METRICS)
    )


def summarise_monitoring_log(
    log_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Return ``n_batches``, ``last_update``, ``current_value`` (latest entry) and ``mean_value`` per ``metric``.

    Uses a single aggregation with fixed-size state per group, so the log may be a streaming DataFrame.
    """
    aggregated_df = log_df.groupBy(*by).agg(
        expr("count(*) AS n_batches"),
        expr("max(logged_at) AS last_update"),
        *(expr(f"max_by({m}, {order_col}) AS current_{m}") for m in MONITORED_METRICS),
        *(expr(f"avg({m}) AS mean_{m}") for m in MONITORED_METRICS),
    )
    templates = {"current_value": "current_{}", "mean_value": "mean_{}"}
    summary_df = unpivot_metrics(
        aggregated_df, [*by, "n_batches", "last_update"], templates
    )
    return summary_df.select(*by, "metric", "n_batches", "last_update", *templates)


def get_first_and_last_rows(
    df: DataFrame, by: Sequence[str], order_col: str, n: int
) -> DataFrame:
    """Return each group's first and last ``n`` rows, with ``is_recent`` and their rank from that end as ``place``.

    A row that falls in both sets is returned twice.
    """
    first_df = get_top_n_per_group(df, by, [asc(order_col)], n, "place").withColumn(
        "is_recent", lit(False)
    )
    last_df = get_top_n_per_group(df, by, [desc(order_col)], n, "place").withColumn(
        "is_recent", lit(True)
    )
    return first_df.unionByName(last_df)


def compare_baseline_to_recent(windows_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each metric's baseline and recent means, and the drift as a difference and a percentage of baseline."""
    means_df = (
        unpivot_metrics(windows_df, [*by, "is_recent"], {"value": "{}"})
        .groupBy(*by, "metric")
        .agg(
            expr("avg(value) FILTER (WHERE NOT is_recent) AS baseline_mean"),
            expr("avg(value) FILTER (WHERE is_recent) AS recent_mean"),
        )
    )
    return means_df.withColumn("drift", expr("recent_mean - baseline_mean")).withColumn(
        "drift_percentage",
        expr("if(baseline_mean = 0, 0, 100 * drift / baseline_mean)"),
    )


def compute_metric_drift(
    log_df: DataFrame, by: Sequence[str], order_col: str, window: int = WINDOW_SIZE
) -> DataFrame:
    """Compute the drift in each metric's mean between the first and last ``window`` log entries."""
    return compare_baseline_to_recent(
        get_first_and_last_rows(log_df, by, order_col, window), by
    )


def compute_prediction_drift(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    batch_size: int = BATCH_SIZE,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Return ``compute_metric_drift`` over ``compute_batch_metrics``, plus ``n_batches``, without a full sort.

    Only the first and last predictions of each group are needed, and its row count determines their batch numbers.
    """
    group_sizes_df = df.groupBy(*by).agg(count("*").alias("size"))
    batched_df = (
        get_first_and_last_rows(df, by, order_col, window * batch_size)
        .join(group_sizes_df, list(by))
        .withColumn(
            "batch_no",
            batch_number("if(is_recent, size + 1 - place, place)", batch_size),
        )
        .withColumn("n_batches", batch_number("size", batch_size))
        .where(f"NOT is_recent OR batch_no > n_batches - {window}")
    )
    group_cols = [*by, "n_batches"]
    return compare_baseline_to_recent(
        evaluate_batches(batched_df, [*group_cols, "is_recent", "batch_no"]), group_cols
    )
