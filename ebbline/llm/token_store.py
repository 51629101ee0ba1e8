"""On-disk storage for a tokenized corpus: ``plane_files`` shards sorted by ``doc_id``, plus a manifest.

Texts are sorted before tokenization because they are smaller than their token ids. Each task attempt writes a
uniquely named file, which only becomes part of the store once Spark commits the manifest, so failed or retried
tasks are safe. Shard I/O goes through Arrow, so the folder must be on a filesystem that Arrow supports.
"""

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from ebbline.llm.arrays import ID_TYPE, binary_array
from ebbline.llm.documents import text_or_empty
from ebbline.llm.execution import BATCH_BYTES, Batches, map_partitions, workspace
from ebbline.llm.plane_files import PLANE_COUNTS, PlaneReader, PlaneWriter
from ebbline.llm.tokenizing import broadcast_vocabulary, text_encoder
from ebbline.operators.ordering import running_sums
from ebbline.session import shuffle_partitions
from ebbline.sources import files
from ebbline.sources.tables import read_table, replace_table

BLOCK_IDS = 1 << 16

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "shard int, file string, n_docs bigint, n_ids bigint, n_bytes bigint, min_doc_id bigint, max_doc_id bigint"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    planes: str = "byte",
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Write each text's token ids, followed by ``end_id``, as ``byte`` or ``bit`` planes and return the manifest.

    Writes at most one shard per shuffle partition. Null texts are treated as empty, and long texts span blocks. Rows
    are sorted by ``doc_id`` (nulls first), then by text hash, and duplicates are kept. Other columns are
    ignored, and empty input produces an empty store. Writing again overwrites the manifest.
    """
    spark = docs.sparkSession
    plane_count = PLANE_COUNTS[planes]
    tokenizer_broadcast = broadcast_vocabulary(spark, tokenizer_path)
    output_uri = files.qualify_path(spark, folder)
    files.make_folder(spark, folder)

    def write_shard(batches: Batches) -> Iterator[list]:
        if (first_batch := next(batches, None)) is None:
            return
        (file_system, path), shard_id = (
            _resolve_filesystem(output_uri),
            TaskContext.get().partitionId(),
        )
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.planes"
        with file_system.open_output_stream(f"{path}/{file_name}") as stream:
            writer = PlaneWriter(stream, block_ids, plane_count)
            for batch in itertools.chain([first_batch], batches):
                writer.add(
                    batch["doc_id"],
                    *text_encoder(tokenizer_broadcast.value).ids(batch["text"], end_id),
                )
            index, n_bytes = writer.finish(), stream.tell()
        doc_ids = index["doc_id"][index["has_id"]]
        doc_id_range = doc_ids[[0, -1]].tolist() if len(doc_ids) else [None, None]
        yield [
            [value]
            for value in (
                shard_id,
                file_name,
                len(index),
                index["n_ids"].sum(),
                n_bytes,
                *doc_id_range,
            )
        ]

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # Salt the sort key with the source partition id so that heavily duplicated rows can spread across shards.
    texts = texts.withColumn("origin", spark_partition_id())
    sort_keys = ("doc_id", xxhash64("text"), "origin")
    sorted_texts = texts.repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with workspace(spark) as materialize:
        shards = materialize(
            map_partitions(sorted_texts, write_shard, _MANIFEST_SCHEMA)
        )
        manifest = running_sums(shards, [], ["shard"], {"end": col("n_ids")})
        return replace_table(
            manifest.withColumn("start", col("end") - col("n_ids")).drop("end"),
            folder,
            _MANIFEST,
        )


def _documents(
    reader: PlaneReader, shard_offset: int, between: tuple[int, int] | None
) -> Iterator[list]:
    """Yield a shard's documents in size-bounded batches, optionally filtered to a ``doc_id`` range."""
    index, offsets = reader.documents, reader.offsets
    rows = np.arange(len(index))
    if between:
        rows = rows[
            index["has_id"]
            & (index["doc_id"] >= between[0])
            & (index["doc_id"] <= between[1])
        ]
    _, batch_starts = np.unique(
        offsets[rows] * ID_TYPE.itemsize // BATCH_BYTES, return_index=True
    )
    for batch_rows in np.split(rows, batch_starts)[1:]:
        bounds = offsets[batch_rows[0] : batch_rows[-1] + 2]
        ids = binary_array(reader.ids(bounds[0], bounds[-1]), bounds - bounds[0])
        yield [
            pa.array(index["doc_id"][batch_rows], mask=~index["has_id"][batch_rows]),
            shard_offset + bounds[:-1],
            ids,
        ]


def read_tokens(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset) and binary ``ids``.

    If ``between`` gives an inclusive ``doc_id`` range, only the shards and chunks covering that range are read.
    """
    input_uri = files.qualify_path(spark, folder)
    shards = read_table(spark, folder, _MANIFEST)
    if between:
        shards = shards.where(
            (col("max_doc_id") >= between[0]) & (col("min_doc_id") <= between[1])
        )

    def read_shards(batches: Batches) -> Iterator[list]:
        file_system, path = _resolve_filesystem(input_uri)
        for shard in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with file_system.open_input_file(f"{path}/{shard['file']}") as file:
                yield from _documents(PlaneReader(file), shard["start"], between)

    partitioned_shards = shards.select("file", "start").repartitionByRange(
        shuffle_partitions(spark), "start"
    )
    return map_partitions(
        partitioned_shards, read_shards, "doc_id bigint, start bigint, ids binary"
    )
