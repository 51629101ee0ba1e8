"""Pearson correlation for every pair of columns, using pairwise-complete observations.

MLlib's ``Correlation`` cannot exclude nulls pairwise, and one SQL aggregate per pair makes the plan too wide to
compile. Instead, each partition computes partial moments with matrix products, and Spark merges them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from ebbline.functions.sql_text import quote
from ebbline.operators.cleaning import coerce_numeric
from ebbline.session import ship_package

_MOMENTS_SCHEMA = """column_a string, column_b string, n double, comoment double,
              mean_a double, squares_a double, low_a double, high_a double,
              mean_b double, squares_b double, low_b double, high_b double"""


def _pairwise_min(values: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
    """Return each column's minimum over the rows where each other column is non-null. Scans complete rows only once."""
    is_complete = is_valid.all(axis=0)
    complete_min = values.compress(is_complete, axis=1).min(axis=1, initial=np.inf)
    incomplete = values[:, ~is_complete]
    return np.minimum(
        complete_min,
        [
            np.fmin.reduce(incomplete, 1, where=mask, initial=np.inf)
            for mask in is_valid[:, ~is_complete]
        ],
    ).T


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's pairwise moments. Matrix cell [a, b] describes column a over the rows where b is non-null."""
    names = []
    totals = 0.0
    mins = np.inf
    maxs = -np.inf
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        if not names:
            # Center on the first batch's median to avoid losing precision when values have a large offset.
            names = batch.schema.names
            center = np.ma.median(np.ma.masked_invalid(values), axis=1).filled(0)
        mask = is_valid.astype(float)
        centered = np.where(is_valid, values - center[:, None], 0)
        totals += np.array(
            [
                mask @ mask.T,
                centered @ mask.T,
                centered**2 @ mask.T,
                centered @ centered.T,
            ]
        )
        mins = np.minimum(mins, _pairwise_min(values, is_valid))
        maxs = np.maximum(maxs, -_pairwise_min(-values, is_valid))
    if not names:
        return
    n, sums, sum_squares, sum_products = totals
    mean_offset = sums / np.maximum(n, 1)
    stats = {
        "mean": center[:, None] + mean_offset,
        "squares": sum_squares - sums * mean_offset,
        "low": mins,
        "high": maxs,
    }
    yield pa.record_batch(
        {
            "column_a": np.repeat(names, len(names)),
            "column_b": np.tile(names, len(names)),
            "n": n.ravel(),
            "comoment": (sum_products - sums.T * mean_offset).ravel(),
            **{f"{name}_a": matrix.ravel() for name, matrix in stats.items()},
            **{f"{name}_b": matrix.T.ravel() for name, matrix in stats.items()},
        }
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``correlation`` (null if either column is constant) per ``column_a`` and ``column_b``."""
    ship_package(df.sparkSession)
    moments = coerce_numeric(df.select(*map(quote, columns)), columns).mapInArrow(
        _compute_partition_moments, _MOMENTS_SCHEMA
    )
    pair_window = Window.partitionBy("column_a", "column_b")

    def subtract_global_mean(mean_col: str) -> Column:
        return col(mean_col) - try_divide(
            F.sum(col("n") * col(mean_col)).over(pair_window),
            F.sum("n").over(pair_window),
        )

    denominator = "sqrt(sum(squares_a + n * gap_a * gap_a)) * sqrt(sum(squares_b + n * gap_b * gap_b))"
    has_variance = (
        f"min(low_a) < max(high_a) AND min(low_b) < max(high_b) AND {denominator} > 0"
    )
    correlation = f"least(1, greatest(-1, try_divide(sum(comoment + n * gap_a * gap_b), {denominator})))"
    return (
        moments.withColumns(
            {
                "gap_a": subtract_global_mean("mean_a"),
                "gap_b": subtract_global_mean("mean_b"),
            }
        )
        .groupBy("column_a", "column_b")
        .agg(
            expr("bigint(sum(n)) AS n_rows"),
            expr(f"if({has_variance}, {correlation}, NULL) AS correlation"),
        )
    )
