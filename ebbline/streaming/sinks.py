"""Idempotent ``foreachBatch`` sinks, needed because micro-batches are retried after a failure."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct
from pyspark.sql.streaming import DataStreamWriter

from ebbline.session import cached, run_concurrently, shuffle_partitions
from ebbline.sources import files, snapshots
from ebbline.sources.tables import read_table, releasing_scratch, table_path

_BUCKET_COUNT = "_buckets"


def for_each_batch(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that checkpoints under ``folder``. The caller sets the trigger and starts it."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_scratch(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


@contextmanager
def appearing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory hidden from readers, and rename it to the new directory ``path`` on success."""
    staging_dir = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    yield staging_dir
    files.rename(spark, staging_dir, path)


@dataclass(frozen=True)
class BatchFolder:
    """An append-only directory with one subdirectory per micro-batch."""

    path: str
    file_format: str = "parquet"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless a previous attempt already committed it."""
        if not files.exists(df.sparkSession, path := f"{self.path}/batch-{batch_id}"):
            with appearing(df.sparkSession, path) as staging_dir:
                df.write.save(staging_dir, self.file_format)

    def read(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Read one micro-batch, or all of them if ``batch_id`` is None."""
        path = self.path if batch_id is None else f"{self.path}/batch-{batch_id}"
        return spark.read.load(path, self.file_format, recursiveFileLookup=True)


def append_all(outputs: Mapping[BatchFolder, DataFrame], batch_id: int) -> None:
    """Append a micro-batch's outputs to their sinks concurrently."""
    spark = next(iter(outputs.values())).sparkSession
    run_concurrently(
        spark, [partial(sink.append, df, batch_id) for sink, df in outputs.items()]
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table that stores the latest row per key, defined as the row with the highest ``order`` values.

    The table is partitioned by ``bucket``, a hash of the key, and an upsert rewrites only the affected buckets.
    Any Parquet reader sees one row per key, and duplicate or late-arriving rows never overwrite newer data.
    """

    folder: str
    name: str
    keys: Sequence[str]
    order: Sequence[str]

    def upsert(self, updates_df: DataFrame) -> None:
        """Merge ``updates_df`` into the table. It should contain only a few rows per key."""
        spark = updates_df.sparkSession
        path = table_path(self.folder, self.name)
        if not files.exists(spark, path):
            self._create(updates_df)
        bucket = pmod(
            F.hash(*self.keys),
            lit(int(files.read_bytes(spark, f"{path}/{_BUCKET_COUNT}"))),
        )
        latest_row = max_by(struct(*updates_df.columns), struct(*self.order)).alias(
            "row"
        )
        with snapshots.replacing_partitions(spark, path) as staging_dir, cached(
            updates_df.withColumn("bucket", bucket)
        ) as bucketed_df:
            affected_buckets = [
                row.bucket for row in bucketed_df.select("bucket").distinct().collect()
            ]
            combined_df = bucketed_df.unionByName(
                spark.read.schema(bucketed_df.schema)
                .parquet(path)
                .where(col("bucket").isin(affected_buckets))
            )
            merged_df = (
                combined_df.repartition("bucket")
                .groupBy("bucket", *self.keys)
                .agg(latest_row)
                .select("bucket", "row.*")
            )
            merged_df.write.partitionBy("bucket").parquet(staging_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.folder, self.name).drop("bucket")

    def _create(self, template_df: DataFrame) -> None:
        """Create an empty table, fixing its bucket count at the session's current number of shuffle partitions."""
        spark = template_df.sparkSession
        with appearing(spark, table_path(self.folder, self.name)) as staging_dir:
            template_df.limit(0).write.parquet(f"{staging_dir}/bucket=0")
            files.write_bytes(
                spark,
                f"{staging_dir}/{_BUCKET_COUNT}",
                str(shuffle_partitions(spark)).encode(),
            )
