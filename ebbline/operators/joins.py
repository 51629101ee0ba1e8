"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ebbline.functions.sql_text import quote
from ebbline.session import shuffle_partitions
from ebbline.sources.tables import materialize

# A key is hot if it holds at least this fraction of the rows, so there are at most 100 hot keys.
HOT_KEY_FRACTION = 0.01
SALT_BUCKETS_PER_PARTITION = 4
MAX_SALT_BUCKETS = 4096

MAX_BROADCAST_ROWS = 200_000


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner, left or semi join of ``rows`` to a ``table`` with few rows per key and matching key types.

    A frequent-items sketch detects hot keys. Their rows are spread across salt buckets, and the matching ``table``
    rows are replicated to each bucket. Unlike AQE skew join handling, which still covers milder skew, this does
    not depend on the shape of the query plan around the join. Pass only the required columns.
    """
    n_buckets = min(
        SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession),
        MAX_SALT_BUCKETS,
    )
    key_hash_sql = f"xxhash64({', '.join(map(quote, on))})"
    hot_keys = (
        rows.selectExpr(f"{key_hash_sql} AS key")
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot_sql = f"{key_hash_sql} IN ({', '.join(map(str, hot_keys)) or 'NULL'})"
    # Hashing the partition ID spreads exact duplicates. Like the column values, it is stable across task retries.
    salt_sql = f"pmod(hash(spark_partition_id(), {', '.join(map(quote, rows.columns))}), {n_buckets})"
    salted_df = rows.withColumn("_lane", expr(f"if({is_hot_sql}, {salt_sql}, 0)"))
    replicated_df = table.withColumn(
        "_lane", expr(f"explode(sequence(0, if({is_hot_sql}, {n_buckets - 1}, 0)))")
    )
    return salted_df.join(replicated_df, [*on, "_lane"], how).drop("_lane")


def lookup_with_auto_broadcast(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Count a ``table`` expected to be small and broadcast-join it up to ``max_rows``; otherwise use ``lookup``."""
    lookup_df = materialize(table)
    if lookup_df.count() <= max_rows:
        return rows.join(broadcast(lookup_df), list(on), how)
    return lookup(rows, lookup_df, on, how)
