"""Splits, folds, resampling and noise. Results depend on row keys and the seed, never on partitioning.

``key`` names a column that is unique and never null.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    stddev_samp,
    transform,
    when,
)

from ebbline.functions.randomness import random_bits, standard_normal, uniform
from ebbline.functions.sql_text import quote
from ebbline.operators.cleaning import coerce_numeric
from ebbline.operators.ordering import GroupOrder, add_row_numbers
from ebbline.schema import SEED
from ebbline.session import cached

TEST_SIZE = 0.2
NUM_FOLDS = 5

# The search for a split's cutoff resolves this many bits of the random draw per scan, and stops when
# the remaining candidate rows are few enough to sort.
BITS_PER_SCAN = 10
MAX_ROWS_IN_QUESTION = 10_000

MAX_BROADCAST_DRAWS = 1_000


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def _validate_test_size(test_size: float) -> None:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}.")


def _find_quantile_cutoff(draws: DataFrame, quantile: float) -> Row | None:
    """Return the row at rank ``ceil(quantile * n)`` by ascending ``draw``, or None if there are no rows.

    Histograms over increasingly long bit prefixes narrow the search, so only a few rows are ever sorted.
    """
    rank = None
    for shift in range(64 - BITS_PER_SCAN, 0, -BITS_PER_SCAN):
        prefix = shiftright("draw", shift)
        histogram = sorted(draws.groupBy(prefix).count().collect())
        if not histogram:
            return None
        if rank is None:
            rank = math.ceil(
                Fraction(str(quantile)) * sum(num_rows for _, num_rows in histogram)
            )
        for bucket, num_rows in histogram:
            if rank <= num_rows:
                draws = draws.where(prefix == bucket)
                break
            rank -= num_rows
        if num_rows <= MAX_ROWS_IN_QUESTION:
            break
    return draws.orderBy("draw", "key").take(rank)[-1]


def train_test_split(
    df: DataFrame, key: str, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(test_size * n)`` random rows, else 'train'.

    The test rows are those with the lowest random draws. The table is neither sorted nor shuffled.
    """
    _validate_test_size(test_size)
    draw = random_bits(key, seed, "split")
    cutoff = _find_quantile_cutoff(
        df.select(draw.alias("draw"), col(key).alias("key")), test_size
    )
    if cutoff is None:
        return _with_split(df, lit(False))
    return _with_split(
        df, (draw < cutoff.draw) | ((draw == cutoff.draw) & (col(key) <= cutoff.key))
    )


def stable_split(
    df: DataFrame, key: str, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add ``split`` from the key alone: sizes are approximate, but assignments are stable as the table grows."""
    _validate_test_size(test_size)
    return _with_split(df, uniform(key, seed, "split") < test_size)


def assign_stratified_folds(
    df: DataFrame, label: str, key: str, k: int = NUM_FOLDS
) -> DataFrame:
    """Add ``fold``, 1 to ``k``, by splitting each class in key order into near-equal folds, larger ones first.

    Only the first key of each fold is collected, so the table itself is not shuffled. The label must be 0 or 1.
    """
    labels_df = df.select(col(label).alias("label"), col(key).alias("key")).where(
        "label IN (0, 1)"
    )

    def get_fold_starts(class_size: Column) -> Column:
        remainder = class_size % k
        return array(
            *(
                fold * floor(class_size / k) + least(lit(fold), remainder) + 1
                for fold in range(k)
            )
        )

    with cached(labels_df):
        fold_boundaries = (
            GroupOrder(["label"], ["key"]).rows_at(labels_df, get_fold_starts).collect()
        )
    boundary_flags = [
        ((col(label) == row.label) & (col(key) >= row.key)).cast("int")
        for row in fold_boundaries
    ]
    return df.withColumn("fold", sum(boundary_flags, lit(0)))


def bootstrap_sample(
    df: DataFrame, key: str, n: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows with replacement, numbered by ``draw``. An empty table yields no rows.

    Each draw selects a position in key order. Small samples look up just those positions; large samples
    assign a row number to every key.
    """
    num_rows = max(df.count(), 1)

    def draw_position(draw: Column) -> Column:
        return pmod(random_bits(draw, seed, "bootstrap"), lit(num_rows)) + 1

    draws = (
        df.sparkSession.range(1, n + 1)
        .selectExpr("int(id) AS draw")
        .withColumn("row_no", draw_position(col("draw")))
    )
    if n <= MAX_BROADCAST_DRAWS:
        positions = transform(sequence(lit(1), lit(n)), draw_position)
        sampled_keys = broadcast(
            GroupOrder([], [key])
            .rows_at(df.select(key), lambda _: positions)
            .join(draws, "row_no")
        )
    else:
        sampled_keys = add_row_numbers(df.select(key), [], [key]).join(draws, "row_no")
    return df.join(sampled_keys.drop("row_no"), key).select(
        "draw", *map(quote, df.columns)
    )


def add_gaussian_noise(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    scale: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Add ``noisy_<column>``: the value plus Gaussian noise of ``scale`` times the column's sample stddev."""
    numeric_df = coerce_numeric(df, columns)
    stddevs = numeric_df.agg(*(stddev_samp(quote(name)) for name in columns)).first()
    return numeric_df.withColumns(
        {
            f"noisy_{name}": col(quote(name))
            + scale * (stddev or 0) * standard_normal(key, seed, name)
            for name, stddev in zip(columns, stddevs)
        }
    )
