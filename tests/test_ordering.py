import random
from math import inf, nan

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lead, lit, row_number

from ebbline.operators import ordering
from ebbline.sources.tables import materialize, with_copy_id
from tests.helpers import assert_rows, get_physical_plan, collect_sorted_rows

ORDER = ["score", "text", "id"]


def plain_window():
    return Window.partitionBy("group").orderBy(*ORDER)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", None, f"small{n % 90}"]),
            rng.choice([None, nan, inf, -inf, 0.0, rng.random(), rng.random()]),
            rng.choice([None, "", "a", "Z", "😀", "\uffee", '"\\']),
            rng.randrange(10),
        )
        for n in range(3000)
    ]
    return materialize(
        spark.createDataFrame(
            rows, "id int, group string, score double, text string, amount int"
        )
    )


def test_running_counts_and_sums_match_native_window(skewed):
    sums_df = ordering.running_sums(
        skewed, ["group"], ORDER, {"place": lit(1), "sum": col("amount")}, totals=True
    )
    group_window = Window.partitionBy("group")
    window_cols = [
        agg.over(w)
        for agg in (count("*"), F.sum("amount"))
        for w in (plain_window(), group_window)
    ]
    assert_rows(sums_df, collect_sorted_rows(skewed.select("*", *window_cols)))


def test_global_row_numbering_avoids_single_partition(skewed, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df = ordering.add_row_numbers(skewed, [], ["id"])
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert max(numbered_df.rdd.glom().map(len).collect()) < 1000
    assert collect_sorted_rows(numbered_df.select("id", "row_no")) == [
        (n, n + 1) for n in range(3000)
    ]


def test_rows_at_positions_match_native_window(skewed):
    actual_df = ordering.GroupOrder(["group"], ORDER).rows_at(
        skewed, lambda size: array(lit(1), lit(700), size)
    )
    numbered_df = skewed.withColumn("row_no", row_number().over(plain_window()))
    expected_df = numbered_df.withColumn(
        "size", count("*").over(Window.partitionBy("group"))
    )
    assert_rows(
        actual_df,
        collect_sorted_rows(expected_df.where("row_no IN (1, 700, size)").drop("size")),
    )


def test_lead_crosses_range_boundaries(skewed):
    order = ordering.GroupOrder(["group"], ORDER)
    lead_df = order.lead(order.ranged(skewed), col("id"), "next").select("id", "next")
    assert_rows(
        lead_df,
        collect_sorted_rows(skewed.select("id", lead("id").over(plain_window()))),
    )


@pytest.mark.parametrize("width", [1, 3])
def test_rolling_aggregates_cross_block_boundaries(skewed, width):
    rolling_df = ordering.add_rolling_aggregates(
        skewed, ["group"], ORDER, width, {"sum": F.sum("amount")}
    )
    assert_rows(
        rolling_df,
        collect_sorted_rows(
            skewed.select(
                "*", F.sum("amount").over(plain_window().rowsBetween(1 - width, 0))
            )
        ),
    )


def test_top_n_applies_limit_before_shuffle(skewed):
    top_df = ordering.get_top_n_per_group(skewed, ["group"], ORDER, 5, "place")
    assert get_physical_plan(top_df).count("5, Partial") == 2
    assert_rows(
        top_df,
        collect_sorted_rows(
            skewed.withColumn("place", row_number().over(plain_window())).where(
                "place <= 5"
            )
        ),
    )


def max_range_size(df, keys) -> int:
    ranged_df = ordering.KeyRanges.of(df, keys).assign(df)
    return max(
        row["count"]
        for row in ranged_df.groupBy(ordering.RANGE_COLUMN).count().collect()
    )


def test_skewed_group_is_split_across_ranges(skewed):
    assert max_range_size(skewed, ["group", *ORDER]) < 200


def test_duplicate_keys_are_split_across_ranges_by_copy_id(spark):
    duplicates_df = with_copy_id(materialize(spark.range(3000).selectExpr("7 AS id")))
    assert max_range_size(duplicates_df, ["id", "copy_id"]) < 200
