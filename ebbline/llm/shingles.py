"""MinHash signatures and exact overlap counts for the word shingles of a batch of texts."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ebbline.llm.arrays import (
    binary_rows,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
    split_words,
)

SIGNATURE_TYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard index of their sets of ``words``-word shingles is at least ``threshold``.

    With the defaults, a pair exactly at the threshold shares no LSH band with probability about 5e-9, and is
    even less likely to be pruned. Both false negative rates fall sharply above the threshold.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_values: int = 5
    values_per_look: int = 40
    tolerance: float = 1e-10

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def chance_of_similar(self, matches: int, n_compared: int) -> float:
        """Return the posterior probability of meeting the threshold (a beta distribution tail, with a uniform prior)."""
        n_trials, t = n_compared + 1, self.threshold
        return sum(
            math.comb(n_trials, k) * t**k * (1 - t) ** (n_trials - k)
            for k in range(matches + 1)
        )

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The signature slice for each pruning round, and the minimum cumulative matches needed to keep a pair."""
        bounds = pairwise([*range(0, self.values, self.values_per_look), self.values])
        return [
            (
                slice(start, end),
                sum(
                    self.chance_of_similar(matches, end) < self.tolerance
                    for matches in range(end)
                ),
            )
            for start, end in bounds
        ]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures in rounds, dropping a pair once its probability of being similar is below ``tolerance``."""
        matches = np.zeros(len(left), np.int32)
        for columns, min_matches in self.looks:
            matches += (signatures[left, columns] == signatures[right, columns]).sum(
                axis=1, dtype=np.int32
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def holds(
        self, overlaps: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard index meets the threshold."""
        intersection = overlaps[left, right]
        return (
            intersection
            / (overlaps[left, left] + overlaps[right, right] - intersection)
            >= self.threshold
        )

    def clique(self, overlaps: np.ndarray) -> np.ndarray:
        """Return a mask of the texts close enough to the consensus (last in ``overlaps``) to be pairwise similar.

        A pair's intersection is at least the consensus minus what either text lacks, and its union is at most the
        consensus plus what either adds. So it suffices that each text uses at most half of the threshold's slack.
        """
        consensus_size = overlaps[-1, -1]
        intersection = overlaps[-1, :-1]
        n_missing = consensus_size - intersection
        n_extra = overlaps.diagonal()[:-1] - intersection
        return (
            n_missing + self.threshold * n_extra
            < (1 - self.threshold) * consensus_size / 2 - 1e-6
        )


class Shingles:
    """Shingles of lowercased texts, stored as rows of word ids. A text shorter than ``width`` words is one shingle."""

    def __init__(self, texts: pa.Array, width: int):
        words, word_offsets = split_words(pc.utf8_lower(texts))
        encoded = words.dictionary_encode()
        n_words = np.diff(word_offsets)
        self._words = encoded.dictionary
        self._offsets = lengths_to_offsets(np.maximum(n_words - width + 1, 1))
        self._owners = offsets_to_run_ids(self._offsets)
        padded = np.insert(
            encoded.indices.to_numpy(),
            np.repeat(word_offsets[1:], np.maximum(width - n_words, 0)),
            -1,
        )
        starts = np.arange(len(self._owners)) + self._owners * (width - 1)
        self._rows = np.stack(
            [padded[starts + offset] for offset in range(width)], axis=1
        )

    def _hashes(self) -> np.ndarray:
        word_bytes = [*self._words.cast(pa.binary()).to_pylist(), b""]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        hashes = np.zeros(len(self._rows), np.uint64)
        for column in self._rows.T:
            hashes = (hashes + word_hashes[column]) * _HASH_MULTIPLIER
        return hashes

    def sole_holders(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes, the text index of each (-1 if shared), and distinct counts per text."""
        hashes = self._hashes()
        order = hashes.argsort(stable=True)
        hashes = hashes[order]
        text_indices = self._owners[order]
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        first_text = text_indices[is_first]
        last_text = text_indices[np.roll(is_first, -1)]
        shingle_counts = np.bincount(
            text_indices[is_first | (text_indices != np.roll(text_indices, 1))]
        )
        return (
            hashes[is_first],
            np.where(first_text == last_text, first_text, -1),
            shingle_counts,
        )

    def sketches(self, n_permutations: int) -> tuple[list[bytes], np.ndarray]:
        """Return a 128-bit digest of each text's words, and its MinHash signature with 16 bits per value."""
        hashes = self._hashes()
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        multipliers = np.random.default_rng(0).integers(
            1 << 32, size=n_permutations, dtype=np.uint32
        ) | np.uint32(1)
        signatures = np.full(
            (len(self._offsets) - 1, n_permutations), np.iinfo(np.uint32).max, np.uint32
        )
        digests = []
        for signature, (start, end) in zip(
            signatures, pairwise(self._offsets.tolist())
        ):
            digests.append(xxhash.xxh3_128_digest(hashes[start:end]))
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                permuted = (
                    hashes32[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)]
                    * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return digests, (signatures * _HASH_MULTIPLIER >> np.uint64(48)).astype(
            SIGNATURE_TYPE
        )

    def overlaps(self, n_consensus_texts: int = 0) -> np.ndarray:
        """Return the pairwise counts of shared distinct shingles, with each text's own count on the diagonal.

        The last row and column are the consensus set: shingles in a majority of the first ``n_consensus_texts`` texts.
        Shingles are compared by their words, not by hash. Those that occur in exactly the same texts are collapsed
        into one weighted column of a matrix product, so a group of near-duplicates needs few columns.
        """
        n_texts = len(self._offsets) - 1
        encoded = binary_rows(self._rows).dictionary_encode()
        membership = np.zeros((len(encoded.dictionary), -(-n_texts // 8)), np.uint8)
        text_bits = (128 >> (self._owners & 7)).astype(np.uint8)
        np.bitwise_or.at(
            membership, (encoded.indices.to_numpy(), self._owners >> 3), text_bits
        )
        pattern_counts = pc.value_counts(binary_rows(membership))
        intersections = np.zeros((n_texts + 1, n_texts + 1))
        for start in range(0, len(pattern_counts), _COLUMN_BATCH_SIZE):
            packed, weights = pattern_counts.slice(start, _COLUMN_BATCH_SIZE).flatten()
            bits = np.unpackbits(
                get_bytes_and_offsets(packed)[0].reshape(len(packed), -1),
                axis=1,
                count=n_texts,
            )
            columns = np.column_stack(
                [bits, 2 * bits[:, :n_consensus_texts].sum(axis=1) > n_consensus_texts]
            ).astype(float)
            intersections += (columns.T * weights.to_numpy()) @ columns
        return intersections
