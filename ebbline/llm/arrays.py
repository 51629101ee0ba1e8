"""Helpers for representing the texts, words and token ids of an Arrow batch as flat arrays with offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, values.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per run of ``data``. Offsets are in elements, not bytes."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * data.itemsize).cast(
        pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Build a binary array with one value per matrix row."""
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def concatenate_runs(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each run of values into one binary value."""
    data, value_offsets = get_bytes_and_offsets(values)
    return binary_array(data, value_offsets[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with the offsets of each text's words."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
