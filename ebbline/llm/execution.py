"""Helpers for running corpus-scale steps with bounded memory and disk usage."""

import itertools
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.session import ship_package, shuffle_partitions
from ebbline.sources.tables import Materializer, scratch_tables

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20
OUTPUT_ROWS = 10_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Provide scratch tables for a multi-step job. A step's shuffle files are cleaned up once its table is written.

    The tables are written to shared storage, so losing an executor only requires recomputing the current step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_tables(spark) as materializer:
            yield materializer
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_partitions(
    df: DataFrame, function: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns, as Arrow arrays, NumPy arrays or lists.

    Text processing needs many times the input size in memory, so Arrow batches are capped at ``BATCH_BYTES``
    unless the session already sets a limit.
    """
    spark = df.sparkSession
    spark_schema = StructType.fromDDL(schema)
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``function`` to each Arrow batch using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(function, batches), schema)


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    function: Callable[[list], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``function`` on the rows of each group, as named tuples. Groups must be of bounded size.

    Unlike ``applyInArrow``, this sends many groups per batch, which matters when most groups have only two rows.
    """
    column_names = df.columns

    def process_partition(batches: Batches) -> Iterator[list]:
        row_type = namedtuple("Row", column_names)
        rows = (
            row_type(*values)
            for batch in batches
            for values in zip(*batch.to_pydict().values())
        )
        results = (
            row
            for _, group in itertools.groupby(rows, attrgetter(*by))
            for row in function(list(group))
        )
        while chunk := list(itertools.islice(results, OUTPUT_ROWS)):
            yield [list(column) for column in zip(*chunk)]

    partitioned_df = df.repartition(
        shuffle_partitions(df.sparkSession), *by
    ).sortWithinPartitions(*by)
    return map_partitions(partitioned_df, process_partition, schema)
