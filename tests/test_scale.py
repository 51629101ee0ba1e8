"""Cluster scalability tests: skewed joins, predicate pushdown, column pruning and shared checkpoint storage."""

from types import SimpleNamespace

import pytest
from ebbline.operators.encoding import Encoding
from ebbline.operators.joins import lookup, lookup_with_auto_broadcast
from ebbline.plans import evaluation, monitoring
from ebbline.session import get_shared_dir
from ebbline.sources.tables import materialize
from tests.helpers import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "query, pushed, unread",
    [
        (evaluation.evaluate_models, "In(actual, [0,1])", "customer_id"),
        (monitoring.batch_metrics, "GreaterThanOrEqual(probability,0.0)", "scored_at"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny, configured, query, pushed, unread
):
    configured({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(query(spark, tiny))
    assert pushed in plan and unread not in plan


@pytest.fixture
def hot_join(spark, configured):
    """Return a skewed DataFrame (1/3 key 0, 1/6 null keys) and a lookup table missing some of the other keys."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id END AS key", "id"
    )
    return skewed_df, spark.range(4000).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_distributes_hot_keys_and_matches_native_join(hot_join, how):
    skewed_df, lookup_df = hot_join
    joined_df = lookup(skewed_df, lookup_df, ["key"], how)
    partition_sizes = joined_df.rdd.glom().map(len).collect()
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_lookup_table_is_broadcast_only_within_row_limit(hot_join):
    broadcast_df, shuffled_df = (
        lookup_with_auto_broadcast(*hot_join, ["key"], max_rows=n) for n in (4000, 3999)
    )
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert collect_sorted_rows(broadcast_df) == collect_sorted_rows(shuffled_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_shared_dir_raises():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster)
