"""Split texts into overlapping segments so that identical byte windows hash to the same bucket.

A window's anchor is its minimizer: the fixed-length substring with the lowest hash. Identical windows therefore have
the same anchor at the same offset. A segment is a run of windows sharing an anchor, bucketed by the anchor's hash.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ebbline.llm.documents import KEY_TYPE
from ebbline.llm.execution import map_batches

_SEGMENTS_SCHEMA = f"doc {KEY_TYPE}, copies bigint, start int, size int, anchor int, bucket bigint, digest bigint"

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 15


@lru_cache(maxsize=2)
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the rolling hash base and of its inverse, modulo 2**64."""
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


def _find_anchors(data: np.ndarray, window_size: int, anchor_size: int) -> np.ndarray:
    """Return a (window start, anchor start, anchor hash) column for each window where the anchor changes."""
    powers, inverse_powers = _compute_hash_powers(_WINDOW_BATCH_SIZE + window_size)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    hashes = (prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]) * inverse_powers[
        : len(prefix_sums) - anchor_size
    ]
    position_mask = np.uint64((1 << len(powers).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    n_candidates = window_size - anchor_size + 1
    while step := min(span, n_candidates - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    starts = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
    anchor_starts = (minima[starts] & position_mask).view(np.int64)
    return np.array([starts, anchor_starts, hashes[anchor_starts].view(np.int64)])


def _segment_text(text: bytes, window_size: int, anchor_size: int) -> np.ndarray:
    """Return a (start, size, anchor offset within the segment, bucket, digest) column for each segment."""
    data = np.frombuffer(text, np.uint8)
    n_windows = len(text) - window_size + 1
    if n_windows < 1:
        return np.zeros((5, 0), np.int64)
    anchors = np.hstack(
        [
            _find_anchors(
                data[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1],
                window_size,
                anchor_size,
            )
            + [[offset], [offset], [0]]
            for offset in range(0, n_windows, _WINDOW_BATCH_SIZE)
        ]
    )
    starts, anchor_starts, buckets = anchors[
        :, np.append(True, anchors[1, 1:] != anchors[1, :-1])
    ]
    ends = np.append(starts[1:], n_windows) + window_size - 1
    digests = b"".join(
        [
            xxhash.xxh3_64_digest(text[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )
    return np.array(
        [
            starts,
            ends - starts,
            anchor_starts - starts,
            buckets,
            np.frombuffer(digests, np.int64),
        ]
    )


def split_into_segments(
    texts: DataFrame, window_size: int, anchor_size: int
) -> DataFrame:
    """Split rows of ``doc``, ``copies`` and binary ``text`` into segments, returning metadata without the bytes.

    Segments with the same ``bucket`` and ``digest`` (128 bits combined) are treated as identical.
    """

    def segment_batch(batch: pa.RecordBatch) -> list:
        segments_per_text = [
            _segment_text(text, window_size, anchor_size)
            for text in batch["text"].to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(batch)), [segments.shape[1] for segments in segments_per_text]
        )
        return [
            batch["doc"].take(row_indices),
            batch["copies"].take(row_indices),
            *np.hstack(segments_per_text),
        ]

    return map_batches(
        texts.select("doc", "copies", "text"), segment_batch, _SEGMENTS_SCHEMA
    )
