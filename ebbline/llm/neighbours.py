"""Approximate nearest neighbour search with randomly rotated binary quantization (RaBitQ: Gao and Long, 2024).

Each vector is mean-centred, randomly rotated and quantized to its sign bits. Together with two scalars, the
vector's norm and its cosine similarity to its signs, the code gives an unbiased estimate of any inner product and
an error bound. Every query block is compared with every index block, and only the candidates that pass those
bounds are reranked by exact distance. Reranking runs in the same task, so each task emits ``k`` rows per query
regardless of how many vectors are nearly tied.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.llm.arrays import binary_array, get_bytes_and_offsets
from ebbline.llm.execution import map_batches
from ebbline.operators.ordering import get_top_n_per_group
from ebbline.session import shuffle_partitions
from ebbline.sources.tables import materialize

# Using more bits than the vectors have dimensions tightens the error bounds.
MIN_BITS = 256

# The width of the error bounds, in standard errors of the estimate.
CONFIDENCE = 2.5

# Total code bits per index block. A query block has a quarter as many rows.
BITS_PER_BLOCK = 1 << 22

_QUERY_BATCH_SIZE = 32
_INITIAL_RERANK_FACTOR = 3
_TILE_KEY = "query_block", "index_block"
_NEIGHBOURS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class BitIndex:
    """A materialized table of valid vectors with their ``row`` id, ``code``, ``length`` and ``alignment``."""

    rows: DataFrame
    centre: np.ndarray
    rotation: np.ndarray


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    valid = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid.select(col("vec_id").cast("bigint"), "embedding")


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each rotated vector's packed sign bits, norm and cosine similarity to its sign vector."""
    norms = np.linalg.norm(rotated, axis=1)
    projections = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    alignments = np.divide(projections, norms, out=np.ones(len(norms)), where=norms > 0)
    return np.packbits(rotated > 0, axis=1), norms, np.minimum(alignments, 1)


def unpack_signs(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes, axis=1) * 2.0 - 1


def distance_bounds(
    queries: np.ndarray,
    signs: np.ndarray,
    norms: np.ndarray,
    alignments: np.ndarray,
    confidence: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper confidence bounds on squared distances between rotated queries and encoded vectors."""
    num_bits = queries.shape[1]
    query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
    inner_products = queries @ signs.T * (norms / alignments / math.sqrt(num_bits))
    errors = query_norms * (
        confidence * norms * np.sqrt((1 - alignments**2) / (num_bits - 1)) / alignments
    )
    estimates = query_norms**2 + norms**2 - 2 * inner_products
    # The last term allows for floating-point error when the quantization error is zero.
    margins = 2 * errors + 1e-9 * (query_norms**2 + norms**2)
    return estimates - margins, estimates + margins


def build_index(
    vectors: DataFrame, min_bits: int = MIN_BITS, seed: int = 0
) -> BitIndex:
    """Build a quantized index of all rows with a ``vec_id`` and an ``embedding``. Other columns are ignored.

    Vectors are skipped if they are null, empty or all zeros, contain a null or non-finite value, or do not have
    the most common dimension. Duplicate rows are all indexed.
    """
    valid = _filter_valid_vectors(vectors.select("vec_id", "embedding"))
    most_common = (
        valid.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dimension = most_common["size"] if most_common else 0
    valid = valid.where(F.size("embedding") == dimension)
    means = (
        valid.select(posexplode("embedding")).groupBy("pos").agg(avg("col")).collect()
    )
    centre = np.array([mean for _, mean in sorted(means)])
    num_bits = -(-max(min_bits, dimension) // 64) * 64
    # Vectors are implicitly zero-padded to num_bits dimensions, so only these rows of the random rotation are needed.
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimension))
    )[0].T

    def encode_batch(batch: pa.RecordBatch) -> list:
        codes, *scalars = encode((_to_matrix(batch["embedding"]) - centre) @ rotation)
        packed = binary_array(codes.ravel(), np.arange(len(batch) + 1) * codes.shape[1])
        return [*batch.columns, packed, *scalars]

    schema = f"{valid.schema.toDDL()}, code binary, length double, alignment double"
    encoded = map_batches(valid, encode_batch, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    return BitIndex(materialize(encoded), centre, rotation)


def rerank(
    query: np.ndarray, vectors: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of vectors whose bounds allow them to be among the ``k`` nearest.

    The vectors with the lowest upper bounds are scored first, and their k-th smallest distance is used for pruning.
    """

    def compute_distances(indices: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(vectors[indices] - query).sum(axis=1))

    num_initial = min(_INITIAL_RERANK_FACTOR * k, len(upper))
    initial_candidates = np.argpartition(upper, num_initial - 1)[:num_initial]
    is_candidate = ~(
        lower > np.sort(compute_distances(initial_candidates))[:k][-1] ** 2
    )
    is_candidate[initial_candidates] = True
    candidates = np.flatnonzero(is_candidate)
    return candidates, compute_distances(candidates)


def _search_block(
    queries: pa.Table, rotated: np.ndarray, block: pa.Table, k: int, confidence: float
) -> Iterator[tuple]:
    """Yield each query's ``k`` nearest neighbours in one index block, excluding the query's own row."""
    signs = unpack_signs(
        get_bytes_and_offsets(block["code"].combine_chunks())[0].reshape(len(block), -1)
    )
    row_ids, vec_ids, *scalars = (
        block[name].to_numpy() for name in ("row", "vec_id", "length", "alignment")
    )
    query_vectors, index_vectors = (
        _to_matrix(table["embedding"].combine_chunks()) for table in (queries, block)
    )
    batches = (
        rotated[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, len(rotated), _QUERY_BATCH_SIZE)
    )
    bounds = (
        pair
        for batch in batches
        for pair in zip(*distance_bounds(batch, signs, *scalars, confidence))
    )
    for row_id, query_id, query, pair in zip(
        queries["row"].to_pylist(), queries["vec_id"].to_pylist(), query_vectors, bounds
    ):
        # Request one extra neighbour, since the query's own row may be in the block.
        candidates, scores = rerank(query, index_vectors, *pair, k + 1)
        order = np.lexsort((vec_ids[candidates], scores))
        yield from (
            (row_id, query_id, vec_ids[candidates[i]], scores[i])
            for i in order[row_ids[candidates[order]] != row_id][:k]
        )


def _replicate_to_tiles(
    df: DataFrame, side: int, block_counts: list[int]
) -> GroupedData:
    """Hash-partition one side's rows into blocks and replicate them for every block of the other side."""
    block_id = pmod(F.hash("row"), lit(block_counts[side]))
    other_blocks = sequence(lit(0), lit(block_counts[1 - side] - 1))
    replicated = df.withColumns(
        {_TILE_KEY[side]: block_id, _TILE_KEY[1 - side]: explode(other_blocks)}
    )
    return replicated.repartition(
        shuffle_partitions(df.sparkSession), *_TILE_KEY
    ).groupBy(*_TILE_KEY)


def nearest_neighbours(
    index: BitIndex,
    is_query: Column,
    k: int = 10,
    confidence: float = CONFIDENCE,
    block_bits: int = BITS_PER_BLOCK,
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each indexed row matching ``is_query``, excluding the row itself.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision Euclidean distance
    between the original vectors. Ties are broken by lowest ``vec_id``. Duplicate rows are neighbours of each other
    at distance 0, and each duplicate query gets its own results. An empty index returns an empty result.
    """
    queries = materialize(
        index.rows.where(is_query).select("row", "vec_id", "embedding")
    )
    centre, rotation = index.centre, index.rotation
    block_counts = [
        1 + size * rotation.shape[1] // block_bits
        for size in (4 * queries.count(), index.rows.count())
    ]
    arrow_schema = to_arrow_schema(StructType.fromDDL(_NEIGHBOURS_SCHEMA))

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        if not (len(query_block) and len(index_block)):
            return arrow_schema.empty_table()
        rotated = (
            _to_matrix(query_block["embedding"].combine_chunks()) - centre
        ) @ rotation
        neighbours = _search_block(query_block, rotated, index_block, k, confidence)
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in neighbours], arrow_schema
        )

    candidates = (
        _replicate_to_tiles(queries, 0, block_counts)
        .cogroup(_replicate_to_tiles(index.rows, 1, block_counts))
        .applyInArrow(search_tile, _NEIGHBOURS_SCHEMA)
    )
    return get_top_n_per_group(
        candidates, ["query"], ["score", "vec_id"], k, "rank"
    ).select("query_id", "rank", "vec_id", "score")
