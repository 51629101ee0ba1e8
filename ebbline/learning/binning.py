"""Binning of numeric features into candidate tree splits, using a quantile sketch of all their values."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from ebbline.learning.blocks import FAN_IN, InputMap, TrainingRows
from ebbline.session import cached

CELLS_PER_BIN = 128


class ValueSketch(NamedTuple):
    """A mergeable quantile sketch storing the min, max and count of at most ``capacity`` ascending cells.

    Each distinct value has its own cell up to the capacity. Beyond that, values share a cell if they differ only in
    their lowest ``dropped`` bits, dropping as few as possible. A merged sketch is therefore independent of row order
    and partitioning.
    """

    capacity: int
    dropped: int
    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, capacity: int) -> "ValueSketch":
        distinct, counts = np.unique(values + 0.0, return_counts=True)
        return cls(capacity, 0, distinct, distinct, counts)._fitted()

    def merge(self, other: "ValueSketch") -> "ValueSketch":
        lows, highs, counts = map(np.concatenate, zip(self[2:], other[2:]))
        order = lows.argsort(stable=True)
        dropped_bits = max(self.dropped, other.dropped)
        return ValueSketch(
            self.capacity, dropped_bits, lows[order], highs[order], counts[order]
        )._fitted()

    def _fitted(self) -> "ValueSketch":
        differing_bits = self.lows.view("u8")[1:] ^ self.lows.view("u8")[:-1]
        dropped_bits = self.dropped
        while np.count_nonzero(differing_bits >> dropped_bits) >= self.capacity:
            dropped_bits += 1
        starts = np.flatnonzero(np.append(True, differing_bits >> dropped_bits > 0))
        cells = (
            self.lows[starts],
            np.maximum.reduceat(self.highs, starts),
            np.add.reduceat(self.counts, starts),
        )
        return ValueSketch(self.capacity, dropped_bits, *cells)

    def edges(self, max_bins: int) -> np.ndarray:
        """Return midpoints between adjacent cells, only at evenly spaced quantiles if cells exceed ``max_bins``."""
        left_indices = np.arange(len(self.counts) - 1)
        if len(self.counts) > max_bins:
            ranks = np.arange(1, max_bins) * (self.counts.sum() / max_bins)
            left_indices = np.unique(
                self.counts.cumsum().searchsorted(ranks).clip(max=left_indices[-1])
            )
        return self.highs[left_indices] / 2 + self.lows[left_indices + 1] / 2


@dataclass(frozen=True)
class Binning:
    """The bin ``edges`` for each field. Categorical fields have none, since their codes are used as bin indices."""

    inputs: InputMap
    edges: list[np.ndarray]

    @classmethod
    def of(cls, rows: TrainingRows, max_bins: int) -> "Binning":
        """Compute the bin edges from all rows, without sampling."""
        input_map = InputMap.of(rows.encoding)
        capacity = CELLS_PER_BIN * max_bins
        numeric_fields = np.flatnonzero(input_map.indicators == 0)
        non_empty = rows.blocks.filter(lambda block: len(block.labels))
        sketches = non_empty.map(
            lambda block: [
                ValueSketch.of(block.inputs[:, field], capacity)
                for field in numeric_fields
            ]
        )
        depth = 1 if sketches.getNumPartitions() <= FAN_IN else 3
        merged = dict(
            zip(
                numeric_fields,
                sketches.treeReduce(
                    lambda *pair: list(map(ValueSketch.merge, *pair)), depth
                ),
            )
        )
        fields = range(len(rows.encoding.fields))
        return cls(
            input_map,
            [
                merged[field].edges(max_bins) if field in merged else np.zeros(0)
                for field in fields
            ],
        )

    @cached_property
    def bins_per_field(self) -> np.ndarray:
        return (
            1
            + self.inputs.indicators
            + [len(field_edges) for field_edges in self.edges]
        )

    @cached_property
    def bins_per_input(self) -> np.ndarray:
        return np.where(self.inputs.code > 0, 2, self.bins_per_field[self.inputs.field])

    @cached_property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.bins_per_field.max())

    def apply(self, features: np.ndarray) -> np.ndarray:
        bins = np.empty(features.shape, self.bin_type)
        for field, (n_indicators, field_edges) in enumerate(
            zip(self.inputs.indicators, self.edges)
        ):
            bins[:, field] = (
                features[:, field]
                if n_indicators
                else field_edges.searchsorted(features[:, field])
            )
        return bins


def _value_count(members: tuple[tuple[int, int, int], ...]) -> int:
    return 1 + sum(n_bins - 1 << shift for _, shift, n_bins in members)


@lru_cache(maxsize=64)
def _byte_to_bin_matrix(members: tuple[tuple[int, int, int], ...]) -> np.ndarray:
    """Build a matrix with one row per packed byte value, one-hot encoding the bin of each field in the bundle."""
    values = np.arange(_value_count(members))[:, None]
    return (
        np.hstack(
            [
                _member_bins(values, shift, n_bins) == np.arange(n_bins)
                for _, shift, n_bins in members
            ]
        )
        * 1.0
    )


def _member_bins(values: np.ndarray, shift: int, n_bins: int) -> np.ndarray:
    return (values >> shift) & ((1 << (n_bins - 1).bit_length()) - 1)


class Bundles(NamedTuple):
    """Low-cardinality fields bit-packed into shared bytes, so rows are smaller and one count covers several fields.

    Each bundle's ``members`` are (field index, bit offset, bin count) tuples. A field with many bins gets its own bundle.
    """

    members: list[tuple[tuple[int, int, int], ...]]

    @classmethod
    def of(cls, binning: Binning) -> "Bundles":
        members = defaultdict(tuple)
        used_bits = defaultdict(int)
        for field, n_bins in sorted(
            enumerate(binning.bins_per_field.tolist()), key=lambda entry: -entry[1]
        ):
            n_bits = (n_bins - 1).bit_length()
            bundle = next(
                (bundle for bundle in used_bits if used_bits[bundle] + n_bits <= 8),
                len(used_bits),
            )
            members[bundle] += ((field, used_bits[bundle], n_bins),)
            used_bits[bundle] += n_bits
        return cls(list(members.values()))

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Bit-pack bin indices into an array of shape (n_bundles, n_rows)."""
        return np.array(
            [
                sum(bins[:, field] << shift for field, shift, _ in bundle)
                for bundle in self.members
            ]
        )

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        bins = np.empty(
            (packed.shape[1], sum(map(len, self.members))), packed.dtype, order="F"
        )
        for values, bundle in zip(packed, self.members):
            for field, shift, n_bins in bundle:
                bins[:, field] = _member_bins(values, shift, n_bins)
        return bins

    def first_cells(self) -> np.ndarray:
        """Return the offset of each field's first bin in a histogram."""
        fields, _, bin_counts = np.concatenate(self.members).T
        return (bin_counts.cumsum() - bin_counts)[fields.argsort()]

    def histograms(
        self, chunks: Iterable[tuple[np.ndarray, ...]], n_groups: int, dtype: type
    ) -> np.ndarray:
        """Sum the weights by group, field and bin, returning one histogram for each of ``n_groups`` groups.

        Each item in ``chunks`` holds the packed bins, group indices and weights for a small batch of rows.
        """
        bundle_offsets = list(accumulate(map(_value_count, self.members), initial=0))
        sums = np.zeros((n_groups, bundle_offsets[-1]), dtype)
        for packed, groups, weights in chunks:
            group_offsets = groups * bundle_offsets[-1]
            for values, start in zip(packed, bundle_offsets):
                np.add.at(sums.ravel()[start:], group_offsets + values, weights)
        bundle_hists = (sums[:, start:end] for start, end in pairwise(bundle_offsets))
        field_hists = (
            hist if len(bundle) == 1 else hist @ _byte_to_bin_matrix(bundle)
            for hist, bundle in zip(bundle_hists, self.members)
        )
        return np.hstack(list(field_hists))


@contextmanager
def binned(rows: TrainingRows, max_bins: int) -> Iterator[tuple[RDD, Binning]]:
    """Yield the cached blocks, with each field replaced by its bin index, and the fitted binning."""
    binning = Binning.of(rows, max_bins)
    non_empty = rows.blocks.filter(lambda block: len(block.labels))
    with cached(
        non_empty.map(lambda block: block._replace(inputs=binning.apply(block.inputs)))
    ) as blocks:
        yield blocks, binning
