"""Count the words in a corpus and build a size-bounded vocabulary of the most frequent ones."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, octet_length

from ebbline.llm.arrays import get_bytes_and_offsets, split_words
from ebbline.llm.documents import MAX_FILTER_BITS
from ebbline.llm.execution import Batches, map_batches, map_partitions

MAX_VOCABULARY_WORD_BYTES = 64

# A task aggregates and flushes its partial counts once it has buffered about this many.
_MAX_BUFFERED_COUNTS = 1_000_000

_BITS_PER_WORD = 64


def split_lowercase_words(texts: pa.Array) -> tuple:
    """Lowercase ASCII letters, then apply ``split_words``."""
    return split_words(pc.ascii_lower(texts))


def count_values(
    df: DataFrame, extract_values: Callable[[pa.RecordBatch], pa.Array], field_ddl: str
) -> DataFrame:
    """Return the count ``n`` of each value from ``extract_values``. ``field_ddl`` is the value column's name and type."""

    def merge_counts(counts: list[pa.StructArray]) -> list[pa.Array]:
        table = pa.Table.from_struct_array(pa.chunked_array(counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return [sums[name].combine_chunks() for name in ("values", "counts_sum")]

    def count_partition(batches: Batches) -> Iterator[list]:
        buffer = []
        for batch in batches:
            buffer.append(pc.value_counts(extract_values(batch)))
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts = map_partitions(df, count_partition, f"{field_ddl}, n bigint")
    return partial_counts.groupBy(partial_counts.columns[0]).agg(F.sum("n").alias("n"))


def count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` from ``split_lowercase_words`` and its count ``n``. The ``text`` column must be non-null."""
    return count_values(
        texts.select("text"),
        lambda batch: split_lowercase_words(batch["text"])[0],
        "word string",
    )


def get_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` rows of materialized word counts, most frequent first. Ties are kept or dropped together.

    Word length is also capped, so the result has a bounded size and is safe to broadcast.
    """
    candidates = counts.where(octet_length("word") <= MAX_VOCABULARY_WORD_BYTES)
    total_words, cutoff = 0, 0
    for frequency, n_words in (
        candidates.groupBy("n").count().orderBy(desc("n")).limit(limit + 1).collect()
    ):
        total_words += n_words
        if total_words > limit:
            cutoff = frequency
            break
    return (
        candidates.where(col("n") > cutoff)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )


def _hash_to_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each word into ``[0, n_buckets)`` by summing its bytes mixed with their positions. Words must be non-empty."""
    data, offsets = get_bytes_and_offsets(words)
    positions = np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets))
    mixed = (positions << 8 | data).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 29) * np.uint64(0xBF58476D1CE4E5B9)
    return (np.add.reduceat(mixed, offsets[:-1]) >> 16).view(np.int64) % n_buckets


class WordFilter(NamedTuple):
    """Size-bounded, single-hash Bloom filter of words. No false negatives, and few false positives unless saturated."""

    bitmap: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, n_words: int) -> "WordFilter":
        """Build a filter from the ``word`` column, sized for ``n_words`` rows."""
        size = min(_BITS_PER_WORD * n_words, MAX_FILTER_BITS) // 64 + 1
        slots = map_batches(
            words.select("word"),
            lambda batch: [_hash_to_buckets(batch["word"], 64 * size)],
            "slot bigint",
        )
        bitmasks = (
            slots.groupBy(expr("slot div 64"))
            .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
            .toArrow()
        )
        bitmap = np.zeros(size, np.int64)
        bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
        return cls(bitmap)

    def passes(self, words: pa.Array) -> np.ndarray:
        slots = _hash_to_buckets(words, 64 * len(self.bitmap))
        return self.bitmap[slots >> 6] >> (slots & 63) & 1 > 0
