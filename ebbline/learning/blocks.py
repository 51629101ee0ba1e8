"""Training data as cached NumPy blocks partitioned across the cluster, and aggregation passes over them.

Every trainer repeats one step: each task aggregates its blocks into partial sums whose size depends only on the
models, Spark reduces those sums, and the models are updated. Boosting takes hundreds of such passes, and an RDD pass
has half the fixed overhead of a DataFrame pass, which is why training is the only part of the package that leaves the
DataFrame API. A row stores one value per field of its encoding, regardless of the number of one-hot indicators.
"""

import gc
import math
import pickle
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache
from types import SimpleNamespace
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, xxhash64

from ebbline.operators.encoding import Encoding
from ebbline.operators.weights import compute_class_weights
from ebbline.session import cached, get_shared_dir, ship_package

# Below the minimum, task overhead dominates; above the maximum, cached partitions become too large.
# The byte limit counts unpacked rows once per fold. A pass over binned rows reads about a tenth of that.
MIN_ROWS_PER_TASK = 10_000
MAX_BYTES_PER_TASK = 512 << 20

# Rows per core at which training a single model saturates the cluster.
BUSY_ROWS_PER_CORE = 250_000

CACHED_BLOCK_ROWS = 8_000

# Maximum number of partial sums that one task reduces without an intermediate stage.
FAN_IN = 64

# Partial sums up to this total size are collected and reduced on the driver to avoid a shuffle.
MAX_FETCHED_BYTES = 4 << 20

# Aggregators up to this serialized size are sent in the task closure; larger ones are broadcast.
MAX_INLINED_BYTES = 512 << 10

# Approximate rows per block for tree training, chosen to amortize the overhead per block and node.
LARGE_BLOCK_ROWS = 50_000

# Sentinel for the held-out fold when training on all rows.
NO_FOLD = -1


class InputMap(NamedTuple):
    """Maps each model input to its source ``field`` and the category ``code`` that activates it (0 if numeric)."""

    field: np.ndarray
    code: np.ndarray

    @classmethod
    def of(cls, encoding: Encoding) -> "InputMap":
        codes = [
            np.arange(len(field.inputs)) + bool(field.values)
            for field in encoding.fields
        ]
        return cls(
            np.arange(len(codes)).repeat([len(field_codes) for field_codes in codes]),
            np.concatenate(codes),
        )

    @property
    def indicators(self) -> np.ndarray:
        """The number of one-hot indicators per field, which is 0 for numeric fields."""
        return np.bincount(self.field, self.code > 0).astype(int)


class Block(NamedTuple):
    """A batch of rows with one ``inputs`` column per field. ``draws`` are row key hashes, used as random bits."""

    inputs: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    draws: np.ndarray

    def where(self, mask: np.ndarray) -> "Block":
        return Block(*(column[mask] for column in self))

    def at(self, rows: np.ndarray) -> "Block":
        return Block(*(column.take(rows, axis=0, mode="wrap") for column in self))

    @classmethod
    def joined(cls, blocks: Iterable["Block"]) -> "Block":
        return cls(*map(np.concatenate, zip(*blocks)))


def long_blocks(
    blocks: Iterable[Block], size: int = LARGE_BLOCK_ROWS
) -> Iterator[Block]:
    """Concatenate consecutive blocks until each has at least ``size`` rows. The last block may be smaller."""
    buffer, n_rows = [], 0
    for block in blocks:
        buffer.append(block)
        n_rows += len(block.labels)
        if n_rows >= size:
            yield Block.joined(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield Block.joined(buffer)


class _PackedBlock(NamedTuple):
    """The cached form of a block. Indicators and codes take one byte each, which makes it several times smaller."""

    is_byte: np.ndarray
    byte_inputs: np.ndarray
    rest: Block

    @classmethod
    def of(cls, block: Block) -> "_PackedBlock":
        as_bytes = block.inputs.clip(0, 255).astype("u1")
        is_byte = (as_bytes == block.inputs).all(axis=0)
        return cls(
            is_byte,
            as_bytes[:, is_byte],
            block._replace(inputs=block.inputs[:, ~is_byte]),
        )

    def unpack(self) -> Block:
        inputs = np.empty((len(self.byte_inputs), len(self.is_byte)), order="F")
        inputs[:, self.is_byte], inputs[:, ~self.is_byte] = (
            self.byte_inputs,
            self.rest.inputs,
        )
        return self.rest._replace(inputs=inputs)


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True)
class TrainingRows:
    """Encoded, labelled training data. ``counts`` maps each (fold, label) pair to its row count."""

    blocks: RDD
    encoding: Encoding
    counts: dict[tuple[int, int], int]

    def class_sizes(self) -> tuple[int, int]:
        sizes = Counter()
        for (_, label), n_rows in self.counts.items():
            sizes[label] += n_rows
        if set(sizes) != {0, 1}:
            raise ValueError(
                f"Training needs both classes, labelled 0 and 1; the rows have {dict(sizes)}."
            )
        return sizes[0], sizes[1]

    def class_weights(self, scheme: str | None) -> np.ndarray:
        return np.array(compute_class_weights(scheme, *self.class_sizes()))

    def size(self) -> int:
        return sum(self.counts.values())

    def fills_the_cluster(self) -> bool:
        return (
            self.size() >= BUSY_ROWS_PER_CORE * self.blocks.context.defaultParallelism
        )

    def without_fold(self, fold: int) -> "TrainingRows":
        blocks = self.blocks.map(lambda block: block.where(block.folds != fold))
        counts = {
            group: n_rows for group, n_rows in self.counts.items() if group[0] != fold
        }
        return replace(self, blocks=blocks, counts=counts)


def _task_count(rows: int, n_fields: int, n_folds: int, n_cores: int) -> int:
    """Choose the number of tasks per pass, rounding up to a multiple of the core count once it is exceeded.

    Folds are trained concurrently, so each needs fewer tasks to saturate the cores.
    """
    parallelism = min(n_cores, rows / (MIN_ROWS_PER_TASK * n_folds))
    n_tasks = math.ceil(
        max(parallelism, 8 * n_fields * rows * n_folds / MAX_BYTES_PER_TASK, 1)
    )
    return n_tasks if n_tasks <= n_cores else math.ceil(n_tasks / n_cores) * n_cores


@contextmanager
def training_rows(
    df: DataFrame, key: str, encoding: Encoding
) -> Iterator[TrainingRows]:
    """Cache ``df``, which has a ``label`` column and an optional ``fold`` column, until the context exits.

    Rows are encoded map-side, then hash-partitioned by ``key`` and shuffled as packed blocks.
    """
    spark = df.sparkSession
    n_fields = len(encoding.fields)
    get_shared_dir(spark)
    ship_package(spark)
    with_fold_df = df if "fold" in df.columns else df.withColumn("fold", lit(0))
    counts = {
        (fold, label): n_rows
        for fold, label, n_rows in with_fold_df.groupBy("fold", "label")
        .count()
        .collect()
    }
    total_rows = sum(counts.values())
    folds = {fold for fold, _ in counts}
    n_partitions = _task_count(
        total_rows, n_fields, max(len(folds), 1), spark.sparkContext.defaultParallelism
    )

    def to_block(batch: pa.RecordBatch) -> Block:
        inputs = as_matrix(batch["inputs"], n_fields)
        if not np.isfinite(inputs).all():
            raise ValueError(
                "A training row has a missing input; fill or drop such rows first."
            )
        labels, folds, key_hashes = (
            batch[name].to_numpy() for name in ("label", "fold", "draw")
        )
        return Block(
            inputs, labels.astype("u1"), folds.astype("u2"), key_hashes.view("u8")
        )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in long_blocks(map(to_block, batches)):
            partition_ids = (block.draws % n_partitions).astype(
                np.min_scalar_type(n_partitions)
            )
            order = partition_ids.argsort(stable=True)
            target_partitions, starts = np.unique(
                partition_ids[order], return_index=True
            )
            shards = [
                pickle.dumps(_PackedBlock.of(block.at(indices)))
                for indices in np.split(order, starts[1:])
            ]
            yield pa.record_batch(
                {"task": target_partitions.astype("i4"), "block": shards}
            )

    def merge_shards(shards: Iterator[Row]) -> Iterator[_PackedBlock]:
        unpacked = (pickle.loads(shard.block).unpack() for shard in shards)
        return map(_PackedBlock.of, long_blocks(unpacked, CACHED_BLOCK_ROWS))

    columns = [
        encoding.compact().alias("inputs"),
        "label",
        "fold",
        xxhash64(key).alias("draw"),
    ]
    shards_df = (
        with_fold_df.select(*columns)
        .mapInArrow(partition_batches, "task int, block binary")
        .repartitionById(n_partitions, "task")
    )
    with cached(shards_df.rdd.mapPartitions(merge_shards)) as blocks:
        yield TrainingRows(blocks.map(_PackedBlock.unpack), encoding, counts)


class Aggregator(Protocol):
    """An additive aggregation: ``summarize`` computes a block's partial sums and ``conclude`` finalizes the total."""

    def summary_bytes(self) -> int: ...

    def summarize(self, block: Any) -> np.ndarray: ...

    def conclude(self, total: np.ndarray) -> Any: ...


@cache
def _freeze_worker_gc() -> None:
    """Exclude the objects loaded so far from garbage collection, once per Python process.

    A collection runs after every task, and traversing NumPy, pandas and Arrow often takes longer than the pass itself.
    """
    gc.collect()
    gc.freeze()


def run_pass(blocks: RDD, aggregators: Sequence[Aggregator]) -> list:
    """Evaluate all aggregators in a single pass over the blocks.

    Large summaries are shuffled by aggregator and finalized on the executors, so only the results reach the driver.
    """
    n_partitions = blocks.getNumPartitions()
    use_broadcast = len(pickle.dumps(aggregators)) > MAX_INLINED_BYTES
    shared_aggregators = (
        blocks.context.broadcast(aggregators)
        if use_broadcast
        else SimpleNamespace(value=aggregators)
    )

    def aggregate_partition(partition: Iterator) -> Iterator[tuple[int, np.ndarray]]:
        _freeze_worker_gc()
        totals = {}
        for block in partition:
            for index, aggregator in enumerate(shared_aggregators.value):
                totals[index] = totals.get(index, 0) + aggregator.summarize(block)
        return iter(totals.items())

    def finalize(indexed_total: tuple[int, np.ndarray]) -> tuple[int, Any]:
        index, total = indexed_total
        return index, shared_aggregators.value[index].conclude(total)

    summaries = blocks.mapPartitions(aggregate_partition)
    try:
        if n_partitions == 1:
            results = summaries.map(finalize).collectAsMap()
        elif (
            n_partitions * sum(aggregator.summary_bytes() for aggregator in aggregators)
            <= MAX_FETCHED_BYTES
        ):
            results = dict(map(finalize, summaries.reduceByKeyLocally(np.add).items()))
        else:
            results_rdd = _reduce_summaries(
                summaries, n_partitions, len(aggregators)
            ).map(finalize)
            results = results_rdd.collectAsMap()
            results_rdd.cleanShuffleDependencies()
    finally:
        if use_broadcast:
            shared_aggregators.destroy()
    return [results[index] for index in range(len(aggregators))]


def _reduce_summaries(summaries: RDD, n_partitions: int, n_aggregators: int) -> RDD:
    n_reducers = min(n_aggregators, n_partitions)
    if n_partitions > FAN_IN:
        n_salts = math.isqrt(n_partitions)
        salted = summaries.mapPartitionsWithIndex(
            lambda i, partition: (((k, i % n_salts), v) for k, v in partition)
        )
        summaries = salted.reduceByKey(
            np.add, min(n_salts * n_aggregators, n_partitions)
        ).map(lambda kv: (kv[0][0], kv[1]))
    return summaries.reduceByKey(np.add, n_reducers)
