"""Random forests of arbitrary depth and width.

The top of each tree grows one level per pass: tasks aggregate their rows into a histogram per open node,
and Spark sums the histograms. Deeper nodes are numerous and small, so their rows are shuffled into partitions of
bounded size, where the subtrees are grown locally. Both strategies choose the same splits. In the first levels,
histograms cover all fields, so only the smaller child of a split is aggregated, and its sibling's histogram is
derived by subtraction from the parent's.

Unlike MLlib's forest, this supports a minimum node size for splitting, and its sampling depends only on row keys
and node paths. A tree pruned to a lower depth or a larger minimum split size is therefore identical to one trained
with those settings, and one forest can serve many candidates in a hyperparameter search.
"""

import math
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate, chain, groupby, islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from ebbline.learning import stored_forest
from ebbline.learning.binning import Binning, Bundles, binned
from ebbline.learning.blocks import Block, TrainingRows, long_blocks, run_pass
from ebbline.learning.settings import Forest
from ebbline.learning.stored_forest import (
    PARTS_SCHEMA,
    ForestPart,
    StoredForest,
    attach_subtrees,
)
from ebbline.learning.trees import (
    SAMPLING_BUCKETS,
    BinnedRows,
    BundledRows,
    NodeTable,
    Routes,
    RowPaths,
    TreeEnsemble,
    gather,
    iter_row_chunks,
    select_row_indices,
    take_rows,
    sample_features,
    row_offsets,
    row_sampling_buckets,
    mix64,
    tree_keys,
)
from ebbline.session import cached
from ebbline.sources.tables import materialize

TREES_PER_GROUP = 25

# A node with at most this many rows has its subtree grown in one task, if it is a root or at least this deep.
MAX_SUBTREE_ROWS = 200_000
CROWN_DEPTH = 12

# Deeper trees need a shuffle anyway, so their tops stop at this depth, which uses far less memory.
DEEP_TREE_TOP_DEPTH = 9

# Approximate row limit for the subtrees of one partition, counting each row once per tree.
ROWS_PER_PART = 2_000_000

# Maximum rows per shuffle record. A map task buffers about a thousand records.
ROWS_PER_RECORD = 8_000

# A task holds all histograms of a pass in memory, so a wide level is split across several aggregators and passes.
BYTES_PER_QUESTION = 2 << 20
QUESTIONS_PER_PASS = 16

# Number of levels with few enough nodes for all-field histograms, and the maximum total bins for using them.
# Deeper levels also qualify as long as they are no wider.
HISTOGRAM_LEVELS = 10
MAX_TALLIED_BINS = 512

# Each block builds and reduces its own all-field histograms, so large blocks amortize that cost.
HISTOGRAM_BLOCK_ROWS = 550_000

# An open node is one that has yet to be split.
_OPEN_NODE_DTYPE = np.dtype(
    [("node", "i8"), ("tree", "i4"), ("key", "u8"), ("depth", "i4"), ("rows", "f8")]
)

# Map a row's sampling bucket to its bootstrap count, using the quantiles of a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
_BOOTSTRAP_COUNTS = _POISSON_CDF.searchsorted(
    (np.arange(SAMPLING_BUCKETS) + 0.5) / SAMPLING_BUCKETS
).astype("u1")
_FIRST_SAMPLED_BUCKET = int(_BOOTSTRAP_COUNTS.searchsorted(1))

# Each row adds bootstrap count * factor + 1, so one sum holds both the sample count and the distinct row count.
_COUNT_PACKING_FACTOR = float(1 << 26)

# With at most this many features, indicators are expanded once up front instead of at each node that samples them.
MAX_SPELLED_INPUTS = 96

# Features share a joint histogram while the cell index and label fit in a byte, and samples far outnumber cells.
_JOINT_CELLS = 128
_MEMBERS_PER_CELL = 4


def bootstrap_counts(tree_key: np.uint64, draws: np.ndarray) -> np.ndarray:
    return gather(_BOOTSTRAP_COUNTS, row_sampling_buckets(tree_key, draws))


def _unpack_counts(sums: np.ndarray) -> np.ndarray:
    """Unpack per-class sums into counts of negatives, positives and distinct rows."""
    class_counts = np.floor(sums / _COUNT_PACKING_FACTOR)
    return np.concatenate(
        [
            class_counts,
            (sums - class_counts * _COUNT_PACKING_FACTOR).sum(axis=0, keepdims=True),
        ]
    )


class _Rows(NamedTuple):
    """A block with ``bins`` for routing and, unless there are too many features, ``by_input`` for aggregation."""

    block: Block
    bins: BinnedRows
    by_input: np.ndarray | None

    @classmethod
    def of(cls, binning: Binning, block: Block) -> "_Rows":
        bins, (field, code) = BinnedRows(block.inputs), binning.inputs
        if not code.any():
            return cls(block, bins, bins.by_row)
        if len(field) > MAX_SPELLED_INPUTS:
            return cls(block, bins, None)
        by_input = bins.by_row.take(field, axis=1, mode="wrap")
        by_input -= code.astype(by_input.dtype)
        return cls(
            block,
            bins,
            np.minimum(
                by_input,
                (binning.bins_per_input - 1).astype(by_input.dtype),
                out=by_input,
            ),
        )


class _Members(NamedTuple):
    """The row index, open-node position and bootstrap count of each row of a block that is in an open node."""

    rows: np.ndarray
    places: np.ndarray
    copies: np.ndarray

    def slices(self) -> Iterator["_Members"]:
        for chunk in iter_row_chunks(len(self.rows)):
            yield _Members(*(column[chunk] for column in self))


class _TreeTops(NamedTuple):
    """Routing data for assigning rows to a tree group's open nodes. The group's roots are its first nodes."""

    routes: Routes
    tree_keys: np.ndarray

    def members_by_tree(
        self, draws: np.ndarray, bins: BinnedRows, open_nodes: np.ndarray
    ) -> Iterator[_Members]:
        node_positions = _places(open_nodes, len(self.routes.left))
        depth = int(open_nodes["depth"].max())
        for tree in np.unique(open_nodes["tree"]):
            paths, key = (
                self.routes.trace(
                    bins, tree, depth, node_positions, node_positions >= 0
                ),
                self.tree_keys[tree],
            )
            if chunks := [
                (rows, paths.marks_of(rows), counts)
                for rows, counts in _iter_sampled_rows(key, draws, paths)
            ]:
                yield _Members(*map(np.concatenate, zip(*chunks)))

    def sorted_members(
        self, block: Block, bundles: Bundles, open_nodes: np.ndarray
    ) -> tuple[Block, _Members]:
        """Return all members and a new block of their rows, sorted by node for CPU cache locality."""
        by_tree = self.members_by_tree(
            block.draws, BundledRows(bundles, bundles.pack(block.inputs)), open_nodes
        )
        rows, positions, sample_counts = map(np.concatenate, zip(*by_tree))
        order = positions.astype(np.min_scalar_type(len(open_nodes))).argsort(
            stable=True
        )
        members = _Members(
            np.arange(len(order)),
            gather(positions, order),
            gather(sample_counts, order),
        )
        return block.at(gather(rows, order)), members


def _iter_sampled_rows(
    tree_key: np.uint64, draws: np.ndarray, paths: RowPaths
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices and bootstrap counts for the selected rows in a tree's bootstrap sample."""
    for chunk in iter_row_chunks(paths.among):
        buckets = row_sampling_buckets(tree_key, take_rows(draws, chunk))
        sampled = np.flatnonzero(buckets >= _FIRST_SAMPLED_BUCKET)
        yield select_row_indices(chunk, sampled), gather(
            _BOOTSTRAP_COUNTS, gather(buckets, sampled)
        )


def _places(open_nodes: np.ndarray, nodes: int) -> np.ndarray:
    """Return each node's position in ``open_nodes``, or -1 if it is not open."""
    node_positions = np.full(nodes, -1)
    node_positions[open_nodes["node"]] = np.arange(len(open_nodes))
    return node_positions


class _Splits(NamedTuple):
    """The best split of each open node that has one. Counts are of negatives, positives and distinct rows."""

    open_counts: np.ndarray
    places: np.ndarray
    features: np.ndarray
    limits: np.ndarray
    child_counts: np.ndarray


class _GrowthParams(NamedTuple):
    """Parameters for growing the trees of one group."""

    settings: Forest
    binning: Binning
    class_weights: np.ndarray

    def weigh(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total class-weighted count and the weighted fraction of positives."""
        negatives, positives = self.class_weights[:, None] * counts[:2]
        weight = negatives + positives
        return weight, np.divide(
            positives, weight, out=np.full(len(weight), 0.5), where=weight > 0
        )

    def gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return half the decrease in weighted Gini impurity, which equals the weighted between-child variance."""
        (left_weight, left_rate), (right_weight, right_rate) = self.weigh(
            left
        ), self.weigh(right)
        return (
            left_weight
            * right_weight
            / (left_weight + right_weight)
            * (left_rate - right_rate) ** 2
        )

    def grow(
        self, table: NodeTable, open_nodes: np.ndarray, splits: _Splits
    ) -> np.ndarray:
        """Apply the splits and return the children that can be split further."""
        table.update(
            open_nodes["node"],
            value=self.weigh(splits.open_counts)[1],
            rows=splits.open_counts[2],
        )
        parents = open_nodes[splits.places]
        gains = self.gains(*np.moveaxis(splits.child_counts, 2, 0))
        negatives, positives, rows = counts = splits.child_counts.reshape(3, -1)
        children = parents.repeat(2)
        children["node"] = table.split(
            parents["node"], feature=splits.features, limit=splits.limits, gain=gains
        ).flat
        children["key"] = mix64(parents["key"][:, None] + np.array([1, 2], "u8")).flat
        children["depth"], children["rows"] = children["depth"] + 1, rows
        table.update(children["node"], value=self.weigh(counts)[1], rows=rows)
        is_large = rows >= max(
            self.settings.min_samples_split, 2 * self.settings.min_samples_leaf
        )
        return children[
            is_large
            & (negatives > 0)
            & (positives > 0)
            & (children["depth"] < self.settings.max_depth)
        ]


@dataclass(frozen=True)
class _SplitAggregator:
    """Aggregates histograms for a batch of open nodes and selects their best splits."""

    rules: _GrowthParams
    opened: np.ndarray
    crown: _TreeTops | None = None

    @cached_property
    def _layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The features sampled for each open node, with the histogram offset and bin count of each."""
        bins = self.rules.binning.bins_per_input
        features = sample_features(self.opened["key"], len(bins), math.isqrt(len(bins)))
        sizes = bins[features]
        return features, sizes.cumsum().reshape(sizes.shape) - sizes, sizes

    def summary_bytes(self) -> int:
        bins = self.rules.binning.bins_per_input
        return int(3 * 8 * len(self.opened) * math.isqrt(len(bins)) * bins.mean())

    @cached_property
    def _tries(self) -> tuple[np.ndarray, ...]:
        """``_layout`` transposed to one row per sampled feature, ordered by ascending bin count within each node."""
        order = self._layout[2].argsort(axis=1, stable=True)
        return tuple(
            column.take(order.T + row_offsets(order)) for column in self._layout
        )

    def summarize(self, rows: _Rows) -> np.ndarray:
        members = self.crown.members_by_tree(rows.block.draws, rows.bins, self.opened)
        return self.count(
            rows, members, rows.bins.count * len(np.unique(self.opened["tree"]))
        )

    def _sums_by_field(self, block: Block, members: Iterable[_Members]) -> np.ndarray:
        (features, starts, sizes), inputs, dtype = (
            self._tries,
            self.rules.binning.inputs,
            block.inputs.dtype,
        )
        lookups = list(
            zip(
                inputs.field[features],
                inputs.code[features].astype(dtype),
                (sizes - 1).astype(dtype),
                starts,
            )
        )
        sums = np.zeros((2, sizes.sum()))
        for rows, positions, sample_counts in members:
            offsets = rows * block.inputs.shape[1]
            weights = sample_counts * _COUNT_PACKING_FACTOR + 1
            class_start = gather(block.labels, rows) * np.intp(sums.shape[1])
            for columns in lookups:
                field, code, last_bin, cells = (
                    gather(column, positions) for column in columns
                )
                field += offsets
                cells += class_start
                cells += np.minimum(gather(block.inputs, field) - code, last_bin)
                np.add.at(sums.ravel(), cells, weights)
        return sums

    def _sums_by_input(
        self, source: _Rows, members: Iterable[_Members], max_joint_cells: float
    ) -> np.ndarray:
        """Sum packed counts. The first features share a histogram of up to ``max_joint_cells`` per node and class."""
        (features, starts, sizes), bins = self._tries, source.by_input
        features, sums, max_sizes = (
            features.astype(np.intp),
            np.zeros((2, sizes.sum())),
            sizes.max(axis=1),
        )
        shape = max_sizes[max_sizes.cumprod(dtype=float) <= max_joint_cells].tolist()
        joint = np.zeros((2, *shape, len(self.opened)))
        for rows, positions, sample_counts in members:
            offsets, weights, labels = (
                rows * bins.shape[1],
                sample_counts * _COUNT_PACKING_FACTOR + 1,
                gather(source.block.labels, rows),
            )
            feature_bins = (
                gather(bins, gather(feature, positions) + offsets)
                for feature in features
            )
            cells = labels
            for size in shape:
                cells = cells * size + next(feature_bins)
            if shape:
                np.add.at(
                    joint.ravel(),
                    cells * np.intp(len(self.opened)) + positions,
                    weights,
                )
            class_start = labels * np.intp(sums.shape[1])
            for node_starts, row_bins in zip(starts[len(shape) :], feature_bins):
                cells = gather(node_starts, positions)
                cells += class_start
                cells += row_bins
                np.add.at(sums.ravel(), cells, weights)
        for size, node_starts, bin_counts in zip(shape, starts, sizes):
            bin_indices, positions = np.nonzero(np.arange(size)[:, None] < bin_counts)
            marginal = joint.reshape(2, size, -1, len(self.opened)).sum(axis=2)
            sums[:, node_starts[positions] + bin_indices], joint = marginal[
                :, bin_indices, positions
            ], joint.sum(axis=1)
        return sums

    def count(
        self, rows: _Rows, members: Iterable[_Members], max_members: int
    ) -> np.ndarray:
        """Count negatives, positives and distinct rows per open node, sampled feature and bin."""
        chunks = (chunk for batch in members for chunk in batch.slices())
        if rows.by_input is None:
            return _unpack_counts(self._sums_by_field(rows.block, chunks))
        max_joint_cells = min(
            _JOINT_CELLS, max_members / len(self.opened) / _MEMBERS_PER_CELL
        )
        return _unpack_counts(self._sums_by_input(rows, chunks, max_joint_cells))

    def pick(self, histograms: np.ndarray) -> np.ndarray:
        """Extract the sampled features from the open nodes' all-field histograms, matching the totals of ``count``."""
        (features, starts, sizes), binning = self._layout, self.rules.binning
        segment = np.arange(sizes.size).repeat(sizes.ravel())
        field_starts = Bundles.of(binning).first_cells()
        field, code = (column[features.take(segment)] for column in binning.inputs)
        positions = segment // sizes.shape[1]
        bins = np.arange(len(segment)) - starts.take(segment)
        selected = histograms[
            :, positions, field_starts[field] + np.where(code > 0, code, bins)
        ]
        node_counts = histograms[
            :, :, field_starts[0] : field_starts[0] + binning.bins_per_field[0]
        ].sum(axis=2)
        return np.where(
            code * bins > 0, node_counts[:, positions] - selected, selected
        ).astype(float)

    def conclude(self, total: np.ndarray) -> _Splits:
        features, starts, sizes = self._layout
        cumulative = total.cumsum(axis=1)
        preceding = cumulative[:, starts.ravel()] - total[:, starts.ravel()]
        node_counts = (
            cumulative[:, starts[:, 0] + sizes[:, 0] - 1]
            - preceding[:, :: sizes.shape[1]]
        )
        cells = np.flatnonzero(total[2] > 0)
        segment = np.arange(sizes.size).repeat(sizes.ravel())[cells]
        positions = segment // sizes.shape[1]
        left = cumulative.take(cells, axis=1) - preceding.take(segment, axis=1)
        right = node_counts.take(positions, axis=1) - left
        valid = np.flatnonzero(
            np.minimum(left[2], right[2]) >= self.rules.settings.min_samples_leaf
        )
        gains = self.rules.gains(left[:, valid], right[:, valid])
        max_gains = np.zeros(len(self.opened))
        np.maximum.at(max_gains, positions[valid], gains)
        tied = valid[gains == max_gains[positions[valid]]]
        best = tied[np.diff(positions[tied], prepend=-1) > 0]
        thresholds = cells[best] - starts.take(segment[best])
        child_counts = np.dstack([left[:, best], right[:, best]])
        return _Splits(
            node_counts,
            positions[best],
            features.take(segment[best]),
            thresholds,
            child_counts,
        )


class _PackedRows(NamedTuple):
    """Rows with their bins ``packed`` into bundles, as cached for histogram passes and shuffled to subtree tasks."""

    bundles: Bundles
    packed: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    @classmethod
    def of(cls, bundles: Bundles, blocks: Iterable[Block]) -> Iterator["_PackedRows"]:
        packed_blocks = (
            block._replace(inputs=bundles.pack(block.inputs).T) for block in blocks
        )
        for block in long_blocks(packed_blocks, HISTOGRAM_BLOCK_ROWS):
            yield cls(
                bundles, np.ascontiguousarray(block.inputs.T), block.labels, block.draws
            )

    def opened(self) -> tuple["_PackedRows", BundledRows]:
        return self, BundledRows(self.bundles, self.packed)

    def sample(
        self, tree_key: np.uint64, paths: RowPaths
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield packed bins, group indices (offset by label) and weights for the selected rows in a tree's sample."""
        for rows, counts in _iter_sampled_rows(tree_key, self.draws, paths):
            yield take_rows(self.packed, rows), paths.marks_of(rows) + gather(
                self.labels, rows
            ), counts * _COUNT_PACKING_FACTOR + 1

    def at(self, rows: np.ndarray) -> "_PackedRows":
        return _PackedRows(
            self.bundles, *(take_rows(column, rows) for column in self[1:])
        )

    def unpacked(self) -> Block:
        return Block(
            self.bundles.unpack(self.packed),
            self.labels,
            np.zeros_like(self.labels),
            self.draws,
        )


class _HistogramAggregator(NamedTuple):
    """Aggregates all-field histograms for a batch of nodes at one level. The nodes must be sorted by tree."""

    bundles: Bundles
    crown: _TreeTops
    counted: np.ndarray

    @staticmethod
    def bytes_per_node(bundles: Bundles) -> int:
        return 3 * 8 * sum(size for _, _, size in chain(*bundles.members))

    def summary_bytes(self) -> int:
        return len(self.counted) * self.bytes_per_node(self.bundles)

    def summarize(self, batch: tuple[_PackedRows, BundledRows]) -> np.ndarray:
        (rows, bins), routes, sums = batch, self.crown.routes, []
        node_positions = _places(self.counted, len(routes.left))
        depth = int(self.counted["depth"][0])
        for tree, start, count in zip(
            *np.unique(self.counted["tree"], return_index=True, return_counts=True)
        ):
            paths = routes.trace(bins, tree, depth, node_positions, node_positions >= 0)
            sample = rows.sample(
                self.crown.tree_keys[tree],
                paths._replace(marks=2 * (paths.marks - start)),
            )
            sums.append(self.bundles.histograms(sample, 2 * count, float))
        return _unpack_counts(
            np.vstack(sums).reshape(len(self.counted), 2, -1).swapaxes(0, 1)
        )

    def conclude(self, total: np.ndarray) -> np.ndarray:
        return total.astype(np.min_scalar_type(int(total.max())))


def _grow_subtrees(
    params: _GrowthParams, tree_tops: _TreeTops, open_nodes: np.ndarray, block: Block
) -> np.ndarray:
    """Grow the subtrees of the open nodes from a block of all their rows. Return their nodes, roots first."""
    block, members = tree_tops.sorted_members(
        block, Bundles.of(params.binning), open_nodes
    )
    table = NodeTable(len(open_nodes))
    open_nodes = open_nodes.copy()
    chunks = list(members.slices())
    open_nodes["node"], rows = np.arange(len(open_nodes)), _Rows.of(
        params.binning, block
    )
    del members
    while True:
        level = _SplitAggregator(params, open_nodes)
        parents = open_nodes["node"]
        counts = level.count(rows, chunks, sum(len(chunk.rows) for chunk in chunks))
        if not len(
            open_nodes := params.grow(table, open_nodes, level.conclude(counts))
        ):
            return table.nodes
        routes = Routes.of(table.nodes[parents], params.binning)._replace(
            left=parents + table.nodes["jump"][parents]
        )
        node_positions = _places(open_nodes, len(table.nodes))
        for i, chunk in enumerate(chunks):
            positions = gather(
                node_positions,
                routes.descend(
                    block.inputs, chunk.rows * block.inputs.shape[1], chunk.places, 1
                ),
            )
            active = np.flatnonzero(positions >= 0)
            chunks[i] = _Members(
                gather(chunk.rows, active),
                gather(positions, active),
                gather(chunk.copies, active),
            )


class _TreeGroup:
    """The tops of a group of trees. ``opened`` nodes grow in distributed passes, ``set_aside`` ones in single tasks."""

    def __init__(self, params: _GrowthParams, keys: np.ndarray, rows: int) -> None:
        self.rules = params
        self.keys = keys
        self.table = NodeTable(len(keys))
        roots = np.array(
            [(tree, tree, key, 0, rows) for tree, key in enumerate(keys)],
            _OPEN_NODE_DTYPE,
        )
        self.opened, self.set_aside = (
            (roots[:0], roots) if rows <= MAX_SUBTREE_ROWS else (roots, roots[:0])
        )

    def crown(self) -> _TreeTops:
        return _TreeTops(Routes.of(self.table.nodes, self.rules.binning), self.keys)

    def next_level(self) -> list[_SplitAggregator]:
        """Drain the open nodes into aggregators of bounded size."""
        open_nodes, self.opened, tree_tops = self.opened, self.opened[:0], self.crown()
        num_batches = min(
            len(open_nodes),
            math.ceil(
                _SplitAggregator(self.rules, open_nodes).summary_bytes()
                / BYTES_PER_QUESTION
            ),
        )
        return [
            _SplitAggregator(self.rules, batch, tree_tops)
            for batch in np.array_split(open_nodes, num_batches)
        ]

    def grow(self, open_nodes: np.ndarray, splits: _Splits) -> None:
        children = self.rules.grow(self.table, open_nodes, splits)
        depth = (
            min(CROWN_DEPTH, DEEP_TREE_TOP_DEPTH)
            if self.rules.settings.max_depth > CROWN_DEPTH
            else CROWN_DEPTH
        )
        is_deferred = (children["rows"] <= MAX_SUBTREE_ROWS) & (
            children["depth"] >= depth
        )
        self.table.update(children["node"][is_deferred], value=0)
        self.opened = np.concatenate([self.opened, children[~is_deferred]])
        self.set_aside = np.concatenate([self.set_aside, children[is_deferred]])

    def tallied_levels(
        self, bundles: Bundles
    ) -> Generator[list[_HistogramAggregator], np.ndarray, None]:
        """Grow the first levels using histogram subtraction.

        Yields each level's aggregators and expects their horizontally stacked results via ``send``.
        Yields an empty list when done.
        """
        counted, siblings, parent_histograms = self.opened, self.opened[:0], None
        batch_size = max(
            1, BYTES_PER_QUESTION // _HistogramAggregator.bytes_per_node(bundles)
        )
        while len(self.opened) and len(counted) <= len(self.keys) * 2 ** (
            HISTOGRAM_LEVELS - 2
        ):
            level, self.opened, tree_tops = (
                _SplitAggregator(self.rules, self.opened),
                self.opened[:0],
                self.crown(),
            )
            histograms = yield [
                _HistogramAggregator(bundles, tree_tops, counted[i : i + batch_size])
                for i in range(0, len(counted), batch_size)
            ]
            positions = _places(
                np.concatenate([counted, siblings]), len(self.table.nodes)
            )[level.opened["node"]]
            histograms = (
                histograms
                if parent_histograms is None
                else np.hstack([histograms, parent_histograms - histograms]).take(
                    positions, axis=1
                )
            )
            splits = level.conclude(level.pick(histograms))
            self.grow(level.opened, splits)
            counted, siblings, parent_histograms = (
                level.opened[splits.places],
                level.opened[splits.places],
                histograms[:, splits.places],
            )
            left = counted["node"] + self.table.nodes["jump"][counted["node"]]
            smaller = splits.child_counts[2].argmin(axis=1)
            counted["node"], counted["depth"], siblings["node"] = (
                left + smaller,
                counted["depth"] + 1,
                left + 1 - smaller,
            )
            needed = np.isin(
                [counted["node"], siblings["node"]], self.opened["node"]
            ).any(axis=0)
            counted, siblings, parent_histograms = (
                counted[needed],
                siblings[needed],
                parent_histograms[:, needed],
            )
            del histograms
        del parent_histograms
        yield []


def _run_aggregators(
    rows: RDD, aggregators: Sequence[_SplitAggregator | _HistogramAggregator]
) -> Iterator:
    for start in range(0, len(aggregators), QUESTIONS_PER_PASS):
        yield from run_pass(rows, aggregators[start : start + QUESTIONS_PER_PASS])


def _grow_by_histograms(groups: list[_TreeGroup], bundles: Bundles, rows: RDD) -> None:
    """Grow the first levels, batching as many tree groups as fit in one pass at their widest level."""
    max_level_bytes = (
        TREES_PER_GROUP
        * 2 ** (HISTOGRAM_LEVELS - 1)
        * _HistogramAggregator.bytes_per_node(bundles)
    )
    batch_size = max(1, QUESTIONS_PER_PASS * BYTES_PER_QUESTION // max_level_bytes)
    for start in range(0, len(groups), batch_size):
        generators = (
            group.tallied_levels(bundles)
            for group in groups[start : start + batch_size]
        )
        pending = {gen: next(gen) for gen in generators}
        while pending := {gen: aggs for gen, aggs in pending.items() if aggs}:
            results = _run_aggregators(rows, list(chain(*pending.values())))
            pending = {
                gen: gen.send(np.hstack([*islice(results, len(aggs))]))
                for gen, aggs in pending.items()
            }


def _grow_tree_tops(groups: list[_TreeGroup], blocks: RDD) -> None:
    binning = groups[0].rules.binning
    if binning.bins_per_field.sum() <= MAX_TALLIED_BINS:
        bundles = Bundles.of(binning)
        with cached(blocks.mapPartitions(partial(_PackedRows.of, bundles))) as packed:
            _grow_by_histograms(groups, bundles, packed.map(_PackedRows.opened))
    rows = blocks.mapPartitions(long_blocks).map(partial(_Rows.of, binning))
    while pending := [
        (group, agg)
        for group in groups
        if len(group.opened)
        for agg in group.next_level()
    ]:
        for (group, agg), splits in zip(
            pending, _run_aggregators(rows, [agg for _, agg in pending])
        ):
            group.grow(agg.opened, splits)


class _SubtreeAssignment(NamedTuple):
    """A tree group's deferred nodes, the partition ID assigned to each, and the group's offsets in the forest."""

    rules: _GrowthParams
    crown: _TreeTops
    opened: np.ndarray
    parts: np.ndarray
    first_tree: int
    first_node: int

    def _visits(
        self, source: _PackedRows, bins: BundledRows
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each tree, yield its partition IDs in ascending order with the indices of the rows routed to each."""
        node_parts = self.parts.astype(np.min_scalar_type(self.parts[-1]))
        for rows, positions, _ in self.crown.members_by_tree(
            source.draws, bins, self.opened
        ):
            row_parts = gather(node_parts, positions)
            rows = gather(rows, row_parts.argsort(stable=True))
            sizes = np.bincount(row_parts)
            nonempty_parts = np.flatnonzero(sizes)
            yield from zip(
                nonempty_parts.tolist(),
                np.split(rows, sizes[nonempty_parts].cumsum()[:-1]),
            )

    def deal(
        self, source: _PackedRows, bins: BundledRows
    ) -> Iterator[tuple[int, _PackedRows]]:
        for part, pairs in groupby(self._visits(source, bins), lambda pair: pair[0]):
            by_tree = [rows for _, rows in pairs]
            rows = (
                by_tree[0]
                if len(by_tree) == 1
                else np.flatnonzero(np.bincount(np.concatenate(by_tree)))
            )
            for start in range(0, len(rows), ROWS_PER_RECORD):
                yield part, source.at(rows[start : start + ROWS_PER_RECORD])

    def finish(self, part: int, batches: Iterable[_PackedRows]) -> ForestPart:
        subtree_roots = self.opened[self.parts == part]
        nodes = _grow_subtrees(
            self.rules,
            self.crown,
            subtree_roots,
            Block.joined(map(_PackedRows.unpacked, batches)),
        )
        trees = self.first_tree + np.unique(subtree_roots["tree"])
        leaves = self.first_node + subtree_roots["node"]
        return ForestPart(
            part, nodes.nbytes, trees.tolist(), leaves.tolist(), nodes.tobytes()
        )


def _assign_subtrees(
    groups: list[_TreeGroup], node_offsets: Sequence[int]
) -> Iterator[_SubtreeAssignment]:
    next_part = 0
    for i, (group, node_offset) in enumerate(zip(groups, node_offsets)):
        if len(deferred := np.sort(group.set_aside, order=["tree", "node"])):
            parts = (
                next_part
                + np.unique_inverse(
                    deferred["rows"].cumsum() // (ROWS_PER_PART + 1)
                ).inverse_indices
            )
            yield _SubtreeAssignment(
                group.rules,
                group.crown(),
                deferred,
                parts,
                i * TREES_PER_GROUP,
                node_offset,
            )
            next_part = parts[-1] + 1


def _with_subtrees(
    crowns: TreeEnsemble, handovers: list[_SubtreeAssignment], blocks: RDD
) -> TreeEnsemble:
    """Grow the subtrees and return the full forest, in memory if it fits, otherwise with its subtrees in a table."""
    assignments_bc = blocks.context.broadcast(handovers)
    bundles = Bundles.of(crowns.binning)

    def key_by_partition(
        partition_blocks: Iterator[Block],
    ) -> Iterator[tuple[int, _PackedRows]]:
        for batch in map(_PackedRows.opened, _PackedRows.of(bundles, partition_blocks)):
            for assignment in assignments_bc.value:
                yield from assignment.deal(*batch)

    def grow_partition_subtrees(
        part: int, records: Iterator[tuple[int, _PackedRows]]
    ) -> list[ForestPart]:
        assignment = next(
            assignment
            for assignment in assignments_bc.value
            if part <= assignment.parts[-1]
        )
        batches = [batch for _, batch in records]
        return [assignment.finish(part, batches)] if batches else []

    shuffled = blocks.mapPartitions(key_by_partition).partitionBy(
        int(handovers[-1].parts[-1]) + 1, int
    )
    with cached(shuffled.mapPartitionsWithIndex(grow_partition_subtrees)) as parts:
        try:
            if parts.map(lambda part: part.size).sum() <= stored_forest.MAX_HELD_BYTES:
                return replace(
                    crowns, nodes=attach_subtrees(crowns.nodes, parts.collect())
                )
            parts_df = SparkSession.active().createDataFrame(
                parts, PARTS_SCHEMA, verifySchema=False
            )
            return StoredForest(**vars(crowns), parts=materialize(parts_df))
        finally:
            parts.cleanShuffleDependencies()
            assignments_bc.destroy()


def _covering_settings(candidates: Sequence[Forest]) -> Forest:
    """Return the settings of the smallest forest that can be pruned to match every candidate."""
    return replace(
        candidates[0],
        n_estimators=max(settings.n_estimators for settings in candidates),
        max_depth=max(settings.max_depth for settings in candidates),
        min_samples_split=min(settings.min_samples_split for settings in candidates),
    )


def _grow_forest(rows: TrainingRows, candidates: Sequence[Forest]) -> TreeEnsemble:
    """Grow one shared forest for candidates that differ only in tree count, depth and minimum split size."""
    covering = _covering_settings(candidates)
    groups = []
    keys = tree_keys(covering.seed, covering.n_estimators)
    class_weights = rows.class_weights(covering.class_weight)
    with binned(rows, covering.max_bins) as (blocks, binning):
        for start in range(0, len(keys), TREES_PER_GROUP):
            params = _GrowthParams(
                _covering_settings([s for s in candidates if s.n_estimators > start]),
                binning,
                class_weights,
            )
            groups.append(
                _TreeGroup(
                    params,
                    keys[start : start + TREES_PER_GROUP],
                    sum(rows.class_sizes()),
                )
            )
        _grow_tree_tops(groups, blocks)
        node_offsets = list(
            accumulate((len(group.table.nodes) for group in groups), initial=0)
        )
        roots = [
            offset + tree
            for offset, group in zip(node_offsets, groups)
            for tree in range(len(group.keys))
        ]
        tree_tops = TreeEnsemble(
            np.concatenate([group.table.nodes for group in groups]),
            binning,
            roots,
            covering.max_depth,
        )
        assignments = list(_assign_subtrees(groups, node_offsets))
        return (
            _with_subtrees(tree_tops, assignments, blocks) if assignments else tree_tops
        )


def shared_forest_settings(settings: Forest) -> Forest:
    """Return a grouping key that is equal for candidates that can be pruned from the same forest."""
    return replace(settings, n_estimators=1, max_depth=1, min_samples_split=2)


def fit_forests(rows: TrainingRows, candidates: Sequence[Forest]) -> list[TreeEnsemble]:
    """Fit one model per candidate."""
    candidates_by_key = defaultdict(list)
    for settings in candidates:
        candidates_by_key[shared_forest_settings(settings)].append(settings)
    forests = {
        key: _grow_forest(rows, group) for key, group in candidates_by_key.items()
    }
    return [
        replace(
            forest,
            roots=forest.roots[: s.n_estimators],
            depth=s.max_depth,
            min_rows=s.min_samples_split,
        )
        for s, forest in (
            (settings, forests[shared_forest_settings(settings)])
            for settings in candidates
        )
    ]
