"""A file format for token ids that compresses each byte or bit plane separately.

Ids are split into fixed-size blocks. Each block is transposed into 4 byte planes or 32 bit planes, and each plane
is compressed with Zstandard. High-order planes are nearly constant, so they compress very well. All numbers are
little-endian. A file contains, in order:

- the chunks, each containing the compressed planes of one block, least significant plane first;
- the chunk index: the compressed size of each plane of each chunk, as unsigned 32-bit integers;
- the document index, as ``DOCUMENT_DTYPE`` records;
- a trailer: the document count, chunk count, ids per block, planes per chunk and ``MAGIC``.
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from ebbline.llm.arrays import ID_TYPE, lengths_to_offsets

MAGIC = b"PLANES01"
PLANE_COUNTS = {"byte": 4, "bit": 32}
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<i8")])

_TRAILER = struct.Struct("<QQII8s")
_SIZE_TYPE = np.dtype("<u4")


def split_planes(ids: np.ndarray, num_planes: int) -> list[bytes]:
    byte_planes = np.ascontiguousarray(
        ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    )
    if num_planes == PLANE_COUNTS["byte"]:
        return [plane.tobytes() for plane in byte_planes]
    return [
        np.packbits(plane & (1 << bit), bitorder="little").tobytes()
        for plane in byte_planes
        for bit in range(8)
    ]


def join_planes(planes: list[bytes], num_ids: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if len(planes) == PLANE_COUNTS["bit"]:
        bits = np.unpackbits(rows, axis=1, count=num_ids, bitorder="little").reshape(
            -1, 8, num_ids
        )
        rows = np.bitwise_or.reduce(
            bits << np.arange(8, dtype=np.uint8)[:, None], axis=1
        )
    return np.stack(list(rows), axis=1).view(ID_TYPE).ravel()


class PlaneWriter:
    """Writes documents to a stream, buffering only a partial block of ids and the two indexes."""

    def __init__(self, stream: pa.NativeFile, block_ids: int, num_planes: int):
        self._stream = stream
        self._block_ids = block_ids
        self._planes = num_planes
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self._waiting = np.zeros(0, ID_TYPE)
        self._sizes = []
        self._documents = [np.zeros(0, DOCUMENT_DTYPE)]

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        fields = [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets)]
        self._documents.append(np.rec.fromarrays(fields, dtype=DOCUMENT_DTYPE))
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_chunk()

    def finish(self) -> np.ndarray:
        """Flush buffered ids, write the indexes and trailer, and return the document index."""
        if len(self._waiting):
            self._write_chunk()
        documents = np.concatenate(self._documents)
        trailer = _TRAILER.pack(
            len(documents), len(self._sizes), self._block_ids, self._planes, MAGIC
        )
        self._stream.write(
            np.array(self._sizes, _SIZE_TYPE).tobytes() + documents.tobytes() + trailer
        )
        return documents

    def _write_chunk(self) -> None:
        block, self._waiting = (
            self._waiting[: self._block_ids],
            self._waiting[self._block_ids :],
        )
        compressed = [
            self._compress(plane) for plane in split_planes(block, self._planes)
        ]
        self._sizes.append([len(plane) for plane in compressed])
        self._stream.write(b"".join(compressed))


class PlaneReader:
    """Reads arbitrary ranges of token ids from a file, fetching only the chunks that overlap the range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        trailer_offset = file.size() - _TRAILER.size
        num_documents, num_chunks, self._block_ids, self._planes, magic = (
            _TRAILER.unpack(file.read_at(_TRAILER.size, trailer_offset))
        )
        if magic != MAGIC:
            raise ValueError("This is not a complete file of token planes.")
        chunk_index_bytes = num_chunks * self._planes * _SIZE_TYPE.itemsize
        total_index_bytes = chunk_index_bytes + num_documents * DOCUMENT_DTYPE.itemsize
        indexes = file.read_at(total_index_bytes, trailer_offset - total_index_bytes)
        self._plane_offsets = lengths_to_offsets(
            np.frombuffer(indexes[:chunk_index_bytes], _SIZE_TYPE)
        )
        self.documents = np.frombuffer(indexes[chunk_index_bytes:], DOCUMENT_DTYPE)
        self.offsets = lengths_to_offsets(self.documents["n_ids"])

    def ids(self, start: int, end: int) -> np.ndarray:
        first_chunk, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(chunk)
            for chunk in range(first_chunk, -(-end // self._block_ids))
        ]
        return np.concatenate(blocks)[offset : offset + end - start]

    def _block(self, chunk: int) -> np.ndarray:
        offsets = self._plane_offsets[
            chunk * self._planes : (chunk + 1) * self._planes + 1
        ]
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            self._decompress(data[start:end])
            for start, end in pairwise(offsets - offsets[0])
        ]
        return join_planes(
            planes, min(self._block_ids, self.offsets[-1] - chunk * self._block_ids)
        )
