"""Skew-tolerant row numbers, running sums and rolling windows within groups of any size.

``Window.partitionBy(group)`` sends a whole group to one task, and one model or experiment can hold a third
of a table. Here rows are first range-partitioned on (group, order) into ranges of similar size, and windows
run within a range. Only a group that spans a boundary needs state from other ranges, so that state fits in a
broadcast of at most two rows per range, however large the table is.

Sort order is ascending with nulls first. Rows with equal keys share a range, so add a tiebreaker to the
sort keys when there can be many duplicates. The input is scanned several times: materialize it first if it
is expensive to compute.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    min_by,
    named_struct,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from ebbline.session import shuffle_partitions

RANGE_COLUMN = "_range"

MAX_RANGES = 32_768
RANGES_PER_PARTITION = 4
SAMPLE_PER_RANGE = 32

Keys = Sequence[Column | str]


@dataclass(frozen=True)
class KeyRanges:
    """Boundaries that partition a sort key into at most ``MAX_RANGES`` ranges.

    They are constants in the query plan, so a row's range is the same in every scan and on every retry. They
    only affect load balancing, never the result.
    """

    key: Column
    boundaries: Column
    count: int

    @classmethod
    def of(cls, df: DataFrame, keys: Keys) -> "KeyRanges":
        """Sample ``df`` to compute boundaries that give each range a similar number of rows."""
        key = named_struct(
            *(part for i, k in enumerate(keys) for part in (lit(f"k{i}"), k))
        )
        num_rows = max(df.count(), 1)
        num_ranges = max(
            2,
            min(
                RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession),
                MAX_RANGES,
                math.isqrt(num_rows),
            ),
        )
        sample = df.select(key.alias("key")).sample(
            min(1.0, SAMPLE_PER_RANGE * num_ranges / num_rows), seed=0
        )
        quantiles_sql = f"transform(sequence(1L, {num_ranges - 1}), i -> get(keys, int(i * size(keys) / {num_ranges})))"
        sorted_keys = sample.selectExpr("sort_array(collect_list(key)) AS keys")
        boundaries_table = sorted_keys.selectExpr(
            f"to_json({quantiles_sql}) AS boundaries"
        ).toArrow()
        # Use a scalar subquery: a literal would be repeated many times in every plan description.
        boundaries = from_json("boundaries", ArrayType(sample.schema["key"].dataType))
        return cls(
            key,
            df.sparkSession.createDataFrame(boundaries_table)
            .select(boundaries)
            .scalar(),
            num_ranges,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's range ID, using a binary search that is unrolled to allow code generation."""
        search_df = df.withColumns({"_key": self.key, RANGE_COLUMN: lit(0)})
        range_id = col(RANGE_COLUMN)
        for power in reversed(range((self.count - 1).bit_length())):
            in_upper_half = get(self.boundaries, range_id + (2**power - 1)) <= col(
                "_key"
            )
            search_df = search_df.withColumn(
                RANGE_COLUMN, range_id + when(in_upper_half, 2**power).otherwise(0)
            )
        return search_df.drop("_key")


@dataclass(frozen=True)
class GroupOrder:
    """A sort order within groups, with window operations over rows that have been assigned a range ID."""

    by: Sequence[str]
    order_by: Keys

    def ranged(self, df: DataFrame) -> DataFrame:
        return KeyRanges.of(df, [*self.by, *self.order_by]).assign(df)

    def running_sums(
        self, ranged_df: DataFrame, values: Mapping[str, Column], totals: bool = False
    ) -> DataFrame:
        """Add each value's running sum, including the current row; with ``totals``, also ``<name>_total``."""
        preceding_ranges = self._across().rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._within().rowsBetween(Window.unboundedPreceding, 0)
        carry_columns, sums = {}, {}
        for name, value in values.items():
            carry_columns[f"_{name}_before"] = F.sum(name).over(preceding_ranges)
            sums[name] = zeroifnull(f"_{name}_before") + F.sum(value).over(
                running_window
            )
            if totals:
                range_total = F.sum(value).over(_with_unbounded_frame(self._within()))
                carry_columns[f"_{name}_total"] = F.sum(name).over(
                    _with_unbounded_frame(self._across())
                )
                sums[f"{name}_total"] = coalesce(f"_{name}_total", range_total)
        range_aggs = [F.sum(value).alias(name) for name, value in values.items()]
        return (
            self._with_carried(ranged_df, range_aggs, carry_columns)
            .withColumns(sums)
            .drop(*carry_columns)
        )

    def lead(self, ranged_df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the next row's ``value``, or null on a group's last row. ``value`` itself must not be null."""
        range_aggs = [min_by(value, struct(*self.order_by)).alias("_first")]
        carry_columns = {"_next_first": F.lead("_first").over(self._across())}
        next_value = coalesce(F.lead(value).over(self._within()), "_next_first")
        return (
            self._with_carried(ranged_df, range_aggs, carry_columns)
            .withColumn(name, next_value)
            .drop(*carry_columns)
        )

    def rows_at(
        self, df: DataFrame, positions_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Return the rows at the given 1-based positions in each group, with the position as ``row_no``.

        ``positions_fn`` maps a group's size to an array of positions. Only the ranges that contain one are
        shuffled and sorted. Intended for a small number of groups and positions.
        """
        ranged_df = self.ranged(df)
        partition_key = struct(RANGE_COLUMN, *self.by)
        running_count, group_size = (
            F.sum("count").over(window)
            for window in (self._across(), _with_unbounded_frame(self._across()))
        )
        positions_in_range = F.filter(
            positions_fn(col("_size")),
            lambda pos: pos.between(col("_first"), col("_last")),
        )
        matching_ranges = (
            ranged_df.groupBy(RANGE_COLUMN, *self.by)
            .count()
            .withColumns(
                {
                    "_first": running_count - col("count") + 1,
                    "_last": running_count,
                    "_size": group_size,
                }
            )
            .select(
                partition_key.alias("_piece"),
                "_first",
                positions_in_range.alias("_places"),
            )
            .where("size(_places) > 0")
        )
        return (
            ranged_df.withColumn("_piece", partition_key)
            .join(broadcast(matching_ranges), "_piece")
            .withColumn(
                "row_no", col("_first") + F.row_number().over(self._within()) - 1
            )
            .where("array_contains(_places, row_no)")
            .drop(RANGE_COLUMN, *matching_ranges.columns)
        )

    def _within(self) -> WindowSpec:
        return Window.partitionBy(RANGE_COLUMN, *self.by).orderBy(*self.order_by)

    def _across(self) -> WindowSpec:
        """Return a window over a group's per-range aggregates: at most ``MAX_RANGES`` rows in one task.

        An ungrouped table is a single group. A dummy partition key avoids Spark's unpartitioned-window warning.
        """
        return Window.partitionBy(*self.by or [col(RANGE_COLUMN) >= 0]).orderBy(
            RANGE_COLUMN
        )

    def _with_carried(
        self,
        ranged_df: DataFrame,
        range_aggs: list[Column],
        carry_columns: dict[str, Column],
    ) -> DataFrame:
        """Join ``carry_columns``, computed from per-range aggregates, onto groups that span multiple ranges."""
        partition_key = struct(RANGE_COLUMN, *self.by)
        carry_df = (
            ranged_df.groupBy(RANGE_COLUMN, *self.by)
            .agg(*range_aggs)
            .withColumns(
                {
                    **carry_columns,
                    "_piece": partition_key,
                    "_pieces": F.count("*").over(_with_unbounded_frame(self._across())),
                }
            )
            .where("_pieces > 1")
            .select("_piece", *carry_columns)
        )
        return (
            ranged_df.withColumn("_piece", partition_key)
            .join(broadcast(carry_df), "_piece", "left")
            .drop("_piece")
        )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Keys,
    values: Mapping[str, Column],
    totals: bool = False,
) -> DataFrame:
    """Add running sums of ``values`` within each group; with ``totals``, also ``<name>_total``."""
    order = GroupOrder(by, order_by)
    return order.running_sums(order.ranged(df), values, totals).drop(RANGE_COLUMN)


def add_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order_by: Keys,
    name: str = "row_no",
    totals: bool = False,
) -> DataFrame:
    """Add a 1-based bigint row number per group; with ``totals``, also the group's size as ``<name>_total``."""
    return running_sums(df, by, order_by, {name: lit(1)}, totals)


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Keys, n: int, name: str
) -> DataFrame:
    """Return each group's first ``n`` rows, numbered from 1. Descending sort keys are supported here.

    Spark applies a limit on ``row_number`` before the shuffle, so each task emits at most ``n`` rows
    per group. Merging those in two stages keeps the final stage small when there are very many tasks.
    """

    def limit_per_group(input_df: DataFrame, *group_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_columns).orderBy(*order_by)
        )
        return input_df.withColumn(name, row_number).where(col(name) <= n)

    salted_df = df.withColumn("_lane", expr("spark_partition_id() % 512"))
    return limit_per_group(limit_per_group(salted_df, "_lane", *by).drop("_lane"), *by)


def add_rolling_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Keys,
    window_size: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over each row and the preceding ``window_size - 1`` rows in its group.

    Each group is split into overlapping blocks: a block also receives the trailing rows of the previous one.
    """
    block_size = 50 * window_size
    block_id_sql = f"_place div {block_size}"
    window = (
        Window.partitionBy("_block", *by)
        .orderBy("_place")
        .rowsBetween(1 - window_size, 0)
    )
    return (
        add_row_numbers(df, by, order_by, "_place")
        .withColumn(
            "_block",
            expr(
                f"explode(sequence({block_id_sql}, (_place + {window_size - 1}) div {block_size}))"
            ),
        )
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .where(f"_block = {block_id_sql}")
        .drop("_block", "_place")
    )
