"""Exchange clustering: reassign words between classes to increase the likelihood of a class bigram model.

As in Uszkoreit and Brants (2008), each pass aggregates every word's bigram counts by the class of the other word, and
then reassigns only a subset of the words, because parallel updates are computed independently of each other.

Bigrams, aggregated counts and class assignments are all DataFrames. Word IDs are split into blocks, and each block is
reassigned in one task using the class transition counts. Blocks are grouped into pages. A tile holds the bigrams
between one block and one page, so it needs a bounded number of class assignments regardless of vocabulary size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

from ebbline.llm.execution import Batches, map_batches, map_partitions
from ebbline.operators.joins import lookup
from ebbline.session import shuffle_partitions
from ebbline.sources.tables import Materializer, scratch_tables

# Token that marks the start and end of a text. It is always the only member of the class with the same ID.
BOUNDARY_ID = 0

_TURNS = 2

# A bigram is counted as _AFTER for its left word, _BEFORE for its right word, and also _DOUBLED if they are equal.
_AFTER, _BEFORE, _DOUBLED, _SIDES = range(4)

# Low IDs are frequent words, so to limit skew the nth block's tiles are split into _TILE_SHARDS / n shards (``lane``).
_TILE_SHARDS = 128
_MAX_BUFFERED_COUNTS = 1_000_000
_COUNTS_PER_ROW = 250_000

_TILE_KEY = "block", "page", "lane"
_PACKED_COUNTS_SCHEMA = "size int, keys binary, counts binary"
_TILES_SCHEMA = f"block int, page int, lane int, {_PACKED_COUNTS_SCHEMA}"
_CLASSES_SCHEMA = "block int, classes binary"


@dataclass(frozen=True)
class Tiling:
    """Partitioning settings. Up to ``broadcast_words`` words, class assignments are broadcast to avoid a shuffle."""

    block_words: int = 4096
    page_blocks: int = 64
    broadcast_words: int = 8_000_000

    @property
    def page_words(self) -> int:
        return self.block_words * self.page_blocks


def class_type(n_classes: int) -> np.dtype:
    """Return the dtype used for class IDs in binary columns."""
    return np.min_scalar_type(n_classes - 1)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1e-300))


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def _packed(keys: np.ndarray, counts: np.ndarray) -> tuple[int, bytes, bytes]:
    """Serialize keys and counts to ``_PACKED_COUNTS_SCHEMA`` fields, using the narrowest dtype that fits each array."""
    return len(keys), *(
        arr.astype(np.min_scalar_type(int(arr.max(initial=0)))).tobytes()
        for arr in (keys, counts)
    )


def _unpack_counts(row: dict) -> list[np.ndarray]:
    return [
        np.frombuffer(row[name], f"u{len(row[name]) // row['size']}")
        for name in ("keys", "counts")
    ]


def _rows_to_columns(rows: Sequence[tuple]) -> list[list]:
    return [list(column) for column in zip(*rows)]


def _group_rows(batches: Batches, *by: str) -> Iterator[tuple]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*by)
    )


def bigram_tiles(
    df: DataFrame,
    get_bigrams: Callable[[pa.RecordBatch], Sequence],
    n_words: int,
    tiling: Tiling,
) -> DataFrame:
    """Compute partial bigram counts per tile. ``get_bigrams`` returns the left and right word IDs for a batch."""
    n_pages = -(-n_words // tiling.page_words)

    def build_tiles(left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        self_loops = left[left == right]
        sides = (
            (left, _AFTER, right),
            (right, _BEFORE, left),
            (self_loops, _DOUBLED, self_loops),
        )
        keys = np.concatenate(
            [
                (word * _SIDES + side) * n_words + neighbour
                for word, side, neighbour in sides
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        block, tile_row = np.divmod(keys // n_words, tiling.block_words * _SIDES)
        page, tile_col = np.divmod(keys % n_words, tiling.page_words)
        tile_ids = (
            block * n_pages + page
        ) * _TILE_SHARDS + tile_row // _SIDES % np.maximum(
            _TILE_SHARDS // (block + 1), 1
        )
        order = np.argsort(tile_ids, kind="stable")
        tile_ids = tile_ids[order]
        keys = (tile_row * tiling.page_words + tile_col)[order]
        counts = counts[order]
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(tile_ids, prepend=-1)), len(tile_ids)]
        ):
            tile, shard = divmod(int(tile_ids[start]), _TILE_SHARDS)
            yield *divmod(tile, n_pages), shard, *_packed(
                keys[start:end], counts[start:end]
            )

    def count_bigrams(batches: Batches) -> Iterator[list]:
        for batch in batches:
            bigrams = np.array(get_bigrams(batch), np.int64)
            for start in range(0, bigrams.shape[1], _MAX_BUFFERED_COUNTS // 2):
                yield _rows_to_columns(
                    list(
                        build_tiles(
                            *bigrams[:, start : start + _MAX_BUFFERED_COUNTS // 2]
                        )
                    )
                )

    return map_partitions(df, count_bigrams, _TILES_SCHEMA)


def _merge_tile_counts(tiles: DataFrame) -> DataFrame:
    """Merge partial counts into fewer rows. A very large tile may still split a bigram's count across several rows."""

    def sum_counts(tile_key: tuple, buffer: list) -> Iterator[list]:
        keys, counts = map(np.concatenate, zip(*buffer))
        keys, inverse = np.unique(keys, return_inverse=True)
        split_points = range(_COUNTS_PER_ROW, len(keys), _COUNTS_PER_ROW)
        for chunk in zip(
            np.split(keys, split_points),
            np.split(np.bincount(inverse, counts), split_points),
        ):
            yield _rows_to_columns([(*tile_key, *_packed(*chunk))])

    def merge_partition(batches: Batches) -> Iterator[list]:
        for tile_key, rows in _group_rows(batches, *_TILE_KEY):
            buffer, n_buffered = [], 0
            for row in rows:
                if n_buffered >= _MAX_BUFFERED_COUNTS:
                    yield from sum_counts(tile_key, buffer)
                    buffer, n_buffered = [], 0
                buffer.append(_unpack_counts(row))
                n_buffered += row["size"]
            yield from sum_counts(tile_key, buffer)

    return map_partitions(
        tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY),
        merge_partition,
        _TILES_SCHEMA,
    )


def reassign_words(
    word_ids: range,
    word_classes: np.ndarray,
    profiles: np.ndarray,
    self_loop_counts: dict[int, int],
    transitions: np.ndarray | None = None,
) -> np.ndarray:
    """Greedily move each word in ``word_ids`` to its best class and return the updated assignments.

    ``self_loop_counts`` holds how often each word follows itself. ``transitions`` holds the corpus-wide transition
    counts, and is required if ``profiles`` covers only part of the vocabulary.
    """
    if transitions is None:
        transitions = np.eye(profiles.shape[2])[word_classes].T @ profiles[:, _AFTER]
    word_classes = word_classes.copy()
    n_classes = len(transitions)
    sizes = transitions.sum(axis=1)
    # Each column holds a class's outgoing and then incoming transition counts, matching the layout of a word profile.
    class_profiles = np.vstack([transitions.T, transitions]).copy(order="C")
    likelihood_terms = _x_log_x(class_profiles)
    diagonal = class_profiles.diagonal()

    def update_class_counts(
        word_class: int, delta: np.ndarray, self_loop_delta: float, size_delta: float
    ) -> None:
        column = class_profiles[:, word_class] + delta
        column[word_class] = column[n_classes + word_class] = (
            column[word_class] + delta[n_classes + word_class] + self_loop_delta
        )
        np.maximum(column, 0, out=column)
        for matrix, values in (
            (class_profiles, column),
            (likelihood_terms, _x_log_x(column)),
        ):
            matrix[:, word_class] = values
            matrix[n_classes + word_class], matrix[word_class] = (
                values[:n_classes],
                values[n_classes:],
            )
        sizes[word_class] += size_delta

    totals = profiles[:, _AFTER].sum(axis=1).tolist()
    for word in filter(totals.__getitem__, word_ids):
        self_loops = self_loop_counts.get(word, 0)
        total = totals[word]
        current_class = int(word_classes[word])
        counts = profiles[word].flatten()
        if self_loops:
            counts[current_class::n_classes] -= self_loops
        update_class_counts(current_class, -counts, -self_loops, -total)
        # Only classes observed adjacent to the word contribute to the gain.
        (adjacent,) = counts.nonzero()
        new_counts = (
            class_profiles.take(adjacent, axis=0) + counts.take(adjacent)[:, None]
        )
        gains = (
            new_counts * np.log(new_counts) - likelihood_terms.take(adjacent, axis=0)
        ).sum(axis=0)
        outgoing = diagonal + counts[:n_classes]
        incoming = diagonal + counts[n_classes:]
        terms = _x_log_x(
            np.array(
                [
                    outgoing + counts[n_classes:] + self_loops,
                    diagonal,
                    outgoing,
                    incoming,
                    sizes + total,
                    sizes,
                ]
            )
        )
        gains += terms[0] + terms[1]
        gains -= terms[2] + terms[3]
        gains -= 2 * (terms[4] - terms[5])
        gains[BOUNDARY_ID] = -np.inf
        word_classes[word] = best_class = int(gains.argmax())
        update_class_counts(best_class, counts, self_loops, total)
    return word_classes


@dataclass(frozen=True)
class _Steps:
    """The steps of a clustering pass. ``assignments`` has one row per ``block`` with the ``classes`` of its words."""

    words: int
    classes: int
    tiling: Tiling

    @property
    def blocks(self) -> int:
        return -(-self.words // self.tiling.block_words)

    def _words_of(self, block: int) -> np.ndarray:
        return np.arange(
            block * self.tiling.block_words,
            min((block + 1) * self.tiling.block_words, self.words),
        )

    def _read(self, packed_classes: bytes) -> np.ndarray:
        return np.frombuffer(packed_classes, class_type(self.classes))

    def dealt(self, blocks: DataFrame) -> DataFrame:
        def assign_round_robin(block: int) -> bytes:
            word_ids = self._words_of(block)
            word_classes = np.where(
                word_ids == BOUNDARY_ID, BOUNDARY_ID, 1 + word_ids % (self.classes - 1)
            )
            return word_classes.astype(class_type(self.classes)).tobytes()

        return map_batches(
            blocks,
            lambda batch: _rows_to_columns(
                [(n, assign_round_robin(n)) for n in batch[0].to_pylist()]
            ),
            _CLASSES_SCHEMA,
        )

    def profiles(self, tiles: DataFrame, assignments: DataFrame) -> DataFrame:
        """Compute partial bigram counts by word, side and neighbouring class, plus each batch's ``transitions``."""
        n_classes, tiling = self.classes, self.tiling

        def sum_by_class(batch: pa.RecordBatch) -> list:
            rows = []
            transitions = np.zeros((n_classes, n_classes))
            for tile in batch.to_pylist():
                keys, counts = _unpack_counts(tile)
                tile_row, tile_col = np.divmod(keys.astype(np.int64), tiling.page_words)
                sums = np.bincount(
                    tile_row * n_classes
                    + self._read(b"".join(tile["others"]))[tile_col],
                    counts,
                )
                cells = np.flatnonzero(sums > 0)
                word, side, neighbour_class = np.unravel_index(
                    cells, (tiling.block_words, _SIDES, n_classes)
                )
                np.add.at(
                    transitions,
                    (self._read(tile["classes"])[word], neighbour_class),
                    sums[cells] * (side == _AFTER),
                )
                rows.append((tile["block"], *_packed(cells, sums[cells])))
            return [
                *_rows_to_columns(rows),
                [transitions.ravel(), *[None] * (len(rows) - 1)],
            ]

        page_classes = sort_array(
            collect_list(struct("block", "classes"))
        ).classes.alias("others")
        pages = assignments.groupBy(
            expr(f"int(block div {tiling.page_blocks})").alias("page")
        ).agg(page_classes)
        if self.words <= tiling.broadcast_words:
            joined_df = tiles.join(broadcast(assignments), "block").join(
                broadcast(pages), "page"
            )
        else:
            joined_df = lookup(lookup(tiles, assignments, ["block"]), pages, ["page"])
        return map_batches(
            joined_df,
            sum_by_class,
            f"block int, {_PACKED_COUNTS_SCHEMA}, transitions array<double>",
        )

    def transitions(self, profiles: DataFrame) -> np.ndarray:
        cells = (
            profiles.select(posexplode("transitions"))
            .groupBy("pos")
            .sum("col")
            .toArrow()
        )
        return (
            np.bincount(*cells.columns, self.classes**2)
            .astype(float)
            .reshape(self.classes, self.classes)
        )

    def moved(
        self,
        profiles: DataFrame,
        assignments: DataFrame,
        transitions: np.ndarray,
        pass_index: int,
    ) -> DataFrame:
        def reassign_blocks(batches: Batches) -> Iterator[list]:
            for block, rows in _group_rows(batches, "block"):
                word_ids = self._words_of(block)
                sums = np.zeros((len(word_ids), _SIDES, self.classes))
                for row in rows:
                    if row["classes"]:
                        word_classes = self._read(row["classes"])
                    elif row["size"]:
                        cells, counts = _unpack_counts(row)
                        sums.reshape(-1)[cells] += counts
                start = 1 + pass_index % _TURNS - int(word_ids[0])
                candidates = range(max(start, start % _TURNS), len(word_ids), _TURNS)
                self_loop_counts = dict(enumerate(sums[:, _DOUBLED].sum(axis=1)))
                yield [
                    [block],
                    [
                        reassign_words(
                            candidates,
                            word_classes,
                            sums[:, :_DOUBLED],
                            self_loop_counts,
                            transitions,
                        ).tobytes()
                    ],
                ]

        combined_df = profiles.drop("transitions").unionByName(
            assignments, allowMissingColumns=True
        )
        partitioned_df = combined_df.repartitionById(
            shuffle_partitions(combined_df.sparkSession), "block"
        )
        return map_partitions(
            partitioned_df.sortWithinPartitions("block"),
            reassign_blocks,
            _CLASSES_SCHEMA,
        )

    def by_word(self, assignments: DataFrame) -> DataFrame:
        def explode_blocks(batches: Batches) -> Iterator[list]:
            for block, (row,) in _group_rows(batches, "block"):
                yield [
                    self._words_of(block),
                    self._read(row["classes"]).astype(np.int32),
                ]

        return map_partitions(
            assignments, explode_blocks, "number bigint, word_class int"
        )


def cluster_words(
    tiles: DataFrame,
    n_words: int,
    n_classes: int,
    n_passes: int,
    tiling: Tiling,
    materializer: Materializer,
) -> tuple[DataFrame, np.ndarray]:
    """Return a DataFrame of each word's ID (``number``) and ``word_class``, and the exact class transition counts.

    ``tiles`` is the output of ``bigram_tiles``. The result comes from the pass with the highest log-likelihood.
    """
    spark = tiles.sparkSession
    steps = _Steps(n_words, n_classes, tiling)
    blocks = spark.range(
        steps.blocks, numPartitions=-(-steps.blocks // tiling.page_blocks)
    )
    tiles = materializer(_merge_tile_counts(tiles))
    assignments = materializer(steps.dealt(blocks))
    history = []
    for pass_index in range(n_passes):
        with scratch_tables(spark) as pass_materializer:
            profiles = pass_materializer(steps.profiles(tiles, assignments))
            history.append((assignments, steps.transitions(profiles)))
            if pass_index + 1 < n_passes:
                assignments = materializer(
                    steps.moved(profiles, *history[-1], pass_index)
                )
    assignments, transitions = max(
        history, key=lambda result: log_likelihood(result[1])
    )
    return materializer(steps.by_word(assignments)), transitions
