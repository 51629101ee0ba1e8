"""Shared code for random forests and boosted trees: deterministic sampling, the node table and the fitted ensemble."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from ebbline.learning.binning import Binning, Bundles
from ebbline.learning.logistic import sigmoid

# ``jump`` is the offset to the left child, or 0 in a leaf. A row goes to the right child, one node further, if
# ``feature`` is numeric and its bin is above ``limit``, or is an indicator that is not set.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("limit", "u2"),
        ("jump", "i4"),
        ("value", "f4"),
        ("gain", "f4"),
        ("rows", "f4"),
    ]
)

SAMPLING_BUCKETS = 1 << 16

# The top levels have few enough nodes to route rows as bitsets, and a path through them fits in one byte.
_TOP_LEVELS = 8
_REMEMBERED_SPLITS = 1024

# Large blocks amortise the per-node overhead, so they are routed as bitsets through trees up to this size.
_TRACED_LEVELS = 16
_TRACED_LEAVES = 1024

# Small enough for the arrays to stay in the CPU cache.
ROWS_AT_ONCE = 1 << 14


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at the given flat indices. Indices are always in range; wrap mode is just the fastest."""
    return values.take(indices, mode="wrap")


def iter_row_chunks(selection: np.ndarray | int) -> Iterator[np.ndarray | slice]:
    """Split an array of row indices into chunks, or a row count into slices."""
    if isinstance(selection, int):
        return (
            slice(start, start + ROWS_AT_ONCE)
            for start in range(0, selection, ROWS_AT_ONCE)
        )
    return (selection[chunk] for chunk in iter_row_chunks(len(selection)))


def take_rows(values: np.ndarray, few: np.ndarray | slice) -> np.ndarray:
    """Select the chunk of rows ``few`` along the last axis of ``values``."""
    return (
        values[..., few]
        if isinstance(few, slice)
        else values.take(few, axis=-1, mode="wrap")
    )


def select_row_indices(few: np.ndarray | slice, positions: np.ndarray) -> np.ndarray:
    """Convert positions within the chunk ``few`` to row indices."""
    return positions + few.start if isinstance(few, slice) else gather(few, positions)


def mix64(bits: np.ndarray) -> np.ndarray:
    """Hash 64-bit values to pseudorandom bits with the SplitMix64 finaliser."""
    bits = bits + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def tree_keys(seed: int, trees: int) -> np.ndarray:
    """Derive a pseudorandom key for each tree, independent of the total number of trees."""
    return mix64(mix64(np.array([seed], "u8")) + np.arange(trees, dtype="u8"))


def row_sampling_buckets(key: np.uint64, draws: np.ndarray) -> np.ndarray:
    """Assign each row a bucket below ``SAMPLING_BUCKETS`` by multiply-shift hashing with the tree's key."""
    return (((key | np.uint64(1)) * draws) >> 48).view("i8")


def sample_features(keys: np.ndarray, n_features: int, count: int) -> np.ndarray:
    """Sample ``count`` distinct features per key with Floyd's algorithm, at a cost independent of ``n_features``."""
    sampled = np.empty((count, len(keys)), "i4")
    for step, max_index in enumerate(range(n_features - count, n_features)):
        candidates = (
            mix64(keys - np.uint64(step + 1)) % np.uint64(max_index + 1)
        ).astype("i4")
        sampled[step] = np.where(
            (sampled[:step] == candidates).any(axis=0), max_index, candidates
        )
    return sampled.T


class BinnedRows:
    """A block of binned rows. Caches the bitset of each split, since trees reuse the same few splits."""

    def __init__(self, bins: np.ndarray) -> None:
        self._bins = bins
        self._sides = {}
        self.count = len(bins)
        self.words = -(-len(bins) // 64)

    @cached_property
    def by_row(self) -> np.ndarray:
        return np.ascontiguousarray(self._bins)

    @cached_property
    def _by_field(self) -> np.ndarray:
        return np.ascontiguousarray(self._bins.T)

    @cached_property
    def everyone(self) -> np.ndarray:
        return self._as_bits(np.ones(self.count, bool))

    def _as_bits(self, mask: np.ndarray) -> np.ndarray:
        words = np.zeros(self.words, "u8")
        bits = np.packbits(mask)
        words.view("u1")[: len(bits)] = bits
        return words

    def flags(self, bits: np.ndarray) -> np.ndarray:
        """Unpack a bitset into one byte per row."""
        return np.unpackbits(bits.view("u1"), count=self.count)

    def _right_side(self, field: int, code: int, limit: int) -> np.ndarray:
        return self._as_bits(self._by_field[field] - code > limit)

    def going_right(self, split: tuple[int, int, int]) -> np.ndarray:
        """Return the bitset of rows that go right at a ``(field, code, limit)`` split."""
        if (bitset := self._sides.get(split)) is None:
            if len(self._sides) == _REMEMBERED_SPLITS:
                self._sides.clear()
            bitset = self._sides[split] = self._right_side(*split)
        return bitset


class BundledRows(BinnedRows):
    """Rows whose bins are packed in bundles. Splits use bit-sliced comparisons on 64 rows at a time."""

    def __init__(self, bundles: Bundles, packed: np.ndarray) -> None:
        super().__init__(packed.T)
        self._bundles = bundles
        self._packed = packed
        self._digits = {}
        self._places = {
            field: (values, *layout)
            for values, members in zip(packed, bundles.members)
            for field, *layout in members
        }

    @cached_property
    def by_row(self) -> np.ndarray:
        return np.ascontiguousarray(self._bundles.unpack(self._packed))

    def _above(self, field: int, threshold: int) -> np.ndarray:
        values, shift, size = self._places[field]
        if threshold < 0:
            return self.everyone
        above = np.zeros(self.words, "u8")
        if threshold >= size - 1:
            return above
        if field not in self._digits:
            self._digits[field] = [
                self._as_bits(values & 1 << shift + n)
                for n in range((size - 1).bit_length())
            ]
        for bit, bit_slice in enumerate(self._digits[field]):
            (np.bitwise_and if threshold >> bit & 1 else np.bitwise_or)(
                above, bit_slice, out=above
            )
        return above

    def _right_side(self, field: int, code: int, limit: int) -> np.ndarray:
        bitset = self._above(field, code + limit)
        if code:
            # Bins below the code wrap around in unsigned subtraction.
            bitset |= self._above(
                field, code + limit - 256**self._packed.itemsize
            ) ^ self._above(field, code - 1)
        return bitset


class RowPaths(NamedTuple):
    """Each row's path through a tree, the value at the end of each path (``marks``) and the selected rows (``among``)."""

    paths: np.ndarray
    marks: np.ndarray
    among: np.ndarray | int

    def marks_of(self, few: np.ndarray | slice) -> np.ndarray:
        return gather(self.marks, take_rows(self.paths, few))


class Routes(NamedTuple):
    """The node table columns needed for tree traversal.

    A row goes to the right child, ``left + 1``, if its bin for ``field`` minus ``code`` exceeds ``limit``. Bins are
    unsigned, so for an indicator this holds for every bin except its code.
    """

    field: np.ndarray
    code: np.ndarray
    limit: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, binning: Binning, min_rows: int = 0) -> "Routes":
        jump = nodes["jump"] * (nodes["rows"] >= min_rows)
        feature = nodes["feature"]
        dtype = binning.bin_type
        limit = np.where(jump > 0, nodes["limit"].astype(dtype), np.iinfo(dtype).max)
        field, code = (column[feature] for column in binning.inputs)
        return cls(field, code.astype(dtype), limit, np.arange(len(nodes)) + jump)

    def descend(
        self,
        bins: np.ndarray,
        offsets: np.ndarray,
        start: np.ndarray | int,
        levels: int,
    ) -> np.ndarray:
        """Return the node each row reaches from ``start``. ``offsets`` locates each row in the flattened bins."""
        nodes = np.full(len(offsets), start, np.intp)
        for _ in range(levels):
            field, code, limit, left = (gather(column, nodes) for column in self)
            nodes = left + (gather(bins, offsets + field) - code > limit)
        return nodes

    def top(
        self, root: int, levels: int
    ) -> tuple[list[tuple[int, int, int]], np.ndarray]:
        """Return the splits of a tree's top levels, padded to a complete tree, and the end node of each path."""
        splits, end_nodes = [], np.array([root])
        for _ in range(min(levels, _TOP_LEVELS)):
            *columns, left = (column.take(end_nodes) for column in self)
            splits += zip(*(column.tolist() for column in columns))
            end_nodes = np.concatenate([left, left + (left != end_nodes)])
        return splits, end_nodes

    def reach(
        self,
        rows: BinnedRows,
        root: int,
        levels: int,
        subset: np.ndarray | None = None,
        marks: np.ndarray | None = None,
    ) -> np.ndarray:
        """Like ``descend`` from one root, for all rows or a ``subset``. The top levels process 64 rows at a time.

        If ``marks`` gives one value per node, return the value of each row's node instead of its index.
        """
        splits, end_nodes = self.top(root, levels)
        bitsets = np.concatenate(
            [rows.everyone, *map(rows.going_right, splits)]
        ).reshape(len(end_nodes), rows.words)
        return self.reach_by(bitsets, end_nodes, rows, levels, subset, marks)

    def reach_by(
        self,
        bitsets: np.ndarray,
        end_nodes: np.ndarray,
        rows: BinnedRows,
        levels: int,
        subset: np.ndarray | None = None,
        marks: np.ndarray | None = None,
    ) -> np.ndarray:
        """Like ``reach``, with a precomputed ``top``.

        ``bitsets`` holds all rows first, then the rows going right at each split. It is modified in place.
        """
        top_levels = min(levels, _TOP_LEVELS)
        paths = np.zeros(rows.count, "u1")
        for width in (1 << level for level in range(top_levels)):
            left = bitsets[:width]
            right = bitsets[width : 2 * width]
            right &= left
            left ^= right
            paths += rows.flags(np.bitwise_or.reduce(right)) * width
        paths = paths if subset is None else gather(paths, subset)
        if levels == top_levels:
            return gather(end_nodes if marks is None else marks[end_nodes], paths)
        offsets = (
            row_offsets(rows.by_row)
            if subset is None
            else subset * rows.by_row.shape[1]
        )
        nodes = self.descend(
            rows.by_row, offsets, gather(end_nodes, paths), levels - top_levels
        )
        return nodes if marks is None else gather(marks, nodes)

    def is_traceable(self, root: int, levels: int) -> bool:
        if 1 << levels <= _TRACED_LEAVES or levels > _TRACED_LEVELS:
            return levels <= _TRACED_LEVELS
        end_nodes = np.array([root])
        for _ in range(levels):
            left = self.left[end_nodes]
            end_nodes = np.concatenate([left, left[left != end_nodes] + 1])
        return len(end_nodes) <= _TRACED_LEAVES

    def trace(
        self,
        rows: BinnedRows,
        root: int,
        levels: int,
        marks: np.ndarray,
        node_mask: np.ndarray | None = None,
    ) -> RowPaths:
        """Like ``reach`` for a large block, but also select the rows that end at nodes in ``node_mask``.

        Traversal is depth-first, so only one bitset per level is in use at a time.
        """
        if not self.is_traceable(root, levels):
            nodes = self.reach(rows, root, levels)
            return RowPaths(
                nodes,
                marks,
                (
                    rows.count
                    if node_mask is None
                    else np.flatnonzero(gather(node_mask, nodes))
                ),
            )
        path_bits = np.zeros((levels, rows.words), "u8")
        matched = np.zeros(rows.words, "u8")
        end_nodes = np.zeros(1 << levels, np.intp)
        stack = [(int(root), 0, 0, rows.everyone.copy())]
        field, code, limit, left_child = (column.item for column in self)
        while stack:
            node, level, path, bitset = stack.pop()
            while level < levels and (left := left_child(node)) != node:
                right = bitset & rows.going_right(
                    (field(node), code(node), limit(node))
                )
                level_bits = path_bits[level]
                bitset ^= right
                level_bits |= right
                stack.append((left + 1, level + 1, path | 1 << level, right))
                node, level = left, level + 1
            end_nodes[path] = node
            if node_mask is not None and node_mask[node]:
                matched |= bitset
        paths = np.zeros(rows.count, np.min_scalar_type(len(end_nodes) - 1))
        for level_bits in path_bits[::-1]:
            paths += paths
            paths += rows.flags(level_bits)
        subset = (
            rows.count
            if node_mask is None or node_mask[root]
            else np.flatnonzero(rows.flags(matched).view(bool))
        )
        return RowPaths(paths, marks[end_nodes], subset)


def row_offsets(bins: np.ndarray) -> np.ndarray:
    return np.arange(0, bins.size, bins.shape[1])


class NodeTable:
    """Resizable node storage for trees being trained. Siblings are adjacent and come after their parent."""

    def __init__(self, roots: int) -> None:
        self._storage = self.nodes = np.zeros(roots, NODE_DTYPE)

    def split(self, parents: np.ndarray, **fields: np.ndarray) -> np.ndarray:
        """Turn leaves into splits with the given fields, and return the two children of each."""
        start = len(self.nodes)
        end = len(self.nodes) + 2 * len(parents)
        if end > len(self._storage):
            self._storage = np.zeros(2 * end + 64, NODE_DTYPE)
            self._storage[:start] = self.nodes
        self.nodes, children = self._storage[:end], np.arange(start, end).reshape(-1, 2)
        self.update(parents, jump=children[:, 0] - parents, **fields)
        return children

    def update(self, nodes: np.ndarray, **fields: np.ndarray) -> None:
        for name, values in fields.items():
            self.nodes[name][nodes] = values


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted trees whose outputs are averaged (random forest) or added to ``base_margin`` (boosting).

    Traversal stops at ``depth`` and at nodes with fewer than ``min_rows`` rows. Together with a subset of
    ``roots``, this lets one node table represent many smaller models.
    """

    nodes: np.ndarray
    binning: Binning
    roots: list[int]
    depth: int
    min_rows: int = 0
    base_margin: float | None = None

    @cached_property
    def _routes_and_values(self) -> tuple[Routes, np.ndarray]:
        return Routes.of(self.nodes, self.binning, self.min_rows), self.nodes[
            "value"
        ].astype(float)

    @cached_property
    def _tops(
        self,
    ) -> tuple[list[tuple[int, int, int]], list[tuple[np.ndarray, np.ndarray]]]:
        """A bounded list of distinct splits, and the first trees' top levels, which refer to them by 1-based id."""
        split_ids, tops = {}, []
        for root in self.roots:
            if len(split_ids) > _REMEMBERED_SPLITS:
                break
            splits, end_nodes = self._routes_and_values[0].top(root, self.depth)
            tops.append(
                (
                    np.array(
                        [
                            0,
                            *(
                                split_ids.setdefault(split, len(split_ids) + 1)
                                for split in splits
                            ),
                        ],
                        "u2",
                    ),
                    end_nodes,
                )
            )
        return list(split_ids), tops

    def predict(self, fields: np.ndarray) -> np.ndarray:
        (routes, values), (splits, tops) = self._routes_and_values, self._tops
        rows = BinnedRows(self.binning.apply(fields))
        total = np.zeros(len(fields))
        bitsets = np.array([rows.everyone, *map(rows.going_right, splits)])
        for split_ids, end_nodes in tops:
            total += routes.reach_by(
                bitsets.take(split_ids, axis=0),
                end_nodes,
                rows,
                self.depth,
                marks=values,
            )
        for root in self.roots[len(tops) :]:
            total += routes.reach(rows, root, self.depth, marks=values)
        return (
            total / len(self.roots)
            if self.base_margin is None
            else sigmoid(self.base_margin + total)
        )

    def pieces(self) -> Iterator[tuple[float, "TreeEnsemble"]]:
        """Yield ``(weight, ensemble)`` pairs of bounded size whose weighted predictions sum to this ensemble's."""
        yield 1.0, self

    def gains(self) -> np.ndarray:
        """Return the total split gain per feature."""
        gains = np.zeros(len(self.binning.inputs.field))
        nodes = self.nodes
        frontier = np.array(self.roots)
        jump = nodes["jump"] * (nodes["rows"] >= self.min_rows)
        for _ in range(self.depth):
            splits = frontier[jump[frontier] > 0]
            gains += np.bincount(
                nodes["feature"][splits], nodes["gain"][splits], len(gains)
            )
            frontier = np.concatenate(
                [splits + jump[splits], splits + jump[splits] + 1]
            )
        return gains

    def importances(self) -> np.ndarray:
        """Return each feature's share of the total split gain."""
        gains = self.gains()
        return gains / (gains.sum() or 1)
