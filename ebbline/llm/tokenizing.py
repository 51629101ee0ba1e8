"""Tokenize documents with a ``tokenizers`` file into binary columns of little-endian uint32 token ids."""

import itertools
import os
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from ebbline.llm.arrays import (
    ID_TYPE,
    binary_array,
    get_bytes_and_offsets,
    concatenate_runs,
    lengths_to_offsets,
    split_words,
)
from ebbline.llm.documents import text_or_empty
from ebbline.llm.execution import map_batches
from ebbline.sources import files

EncodeFn = Callable[[list[str]], Iterable[Sequence[int]]]

MAX_CACHED_WORDS = 1_000_000

# Keep batches small so that results are freed before the garbage collector scans them.
_STRINGS_PER_CALL = 256
_BYTES_PER_WORD = 32
_MARKER = " ~ "
_SPACING_PROBE = " It's  two\tWords,\n\nand 12 more. "


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes. A path without a scheme is read from the driver's local filesystem."""
    return spark.sparkContext.broadcast(
        files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    )


def count_ids(ids: Column | str) -> Column:
    return (length(ids) / ID_TYPE.itemsize).cast("bigint")


def _encode_strings(strings: pa.Array, encode: EncodeFn) -> pa.Array:
    chunks = [pa.array([], pa.binary())]
    for start in range(0, len(strings), _STRINGS_PER_CALL):
        encoded = list(encode(strings.slice(start, _STRINGS_PER_CALL).to_pylist()))
        ids = np.fromiter(itertools.chain.from_iterable(encoded), ID_TYPE)
        chunks.append(binary_array(ids, lengths_to_offsets(list(map(len, encoded)))))
    return pa.concat_arrays(chunks)


class WordTokenCache:
    """LFU cache of token ids per word. Evicts down to half capacity when the word or byte limit is exceeded."""

    def __init__(self, encode: EncodeFn, capacity: int = MAX_CACHED_WORDS):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def ids(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the token ids for each run of words delimited by ``offsets``."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        self._uses[cache_indices] += 1
        if (
            len(self._words) > self._capacity
            or self._ids.nbytes > self._capacity * _BYTES_PER_WORD
        ):
            self._forget()
        return concatenate_runs(ids, offsets)

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Cache any new words and return each word's cache index. Builds a hash table of the small input only."""
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays(
            [self._ids, _encode_strings(new_words, self._encode)]
        )
        self._words, self._uses = pa.concat_arrays([self._words, new_words]), np.pad(
            self._uses, (0, len(new_words))
        )
        return cache_indices

    def _forget(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[: self._capacity // 2]
        sizes = pc.binary_length(self._ids).to_numpy()[most_used]
        retained = most_used[sizes.cumsum() <= self._capacity * _BYTES_PER_WORD // 2]
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained],
        )


class TextEncoder:
    """Batch text encoder. If the tokenizer discards whitespace, it runs on distinct words instead of full texts."""

    def __init__(self, definition: bytes):
        # Disable tokenizer parallelism because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marker, probe_ids, *ids_per_word = self._encode(
            [_MARKER, _SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self._memo = (
            WordTokenCache(self._encode_words)
            if probe_ids == sum(ids_per_word, [])
            else None
        )

    def _encode(self, strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words as one marker-delimited string for speed, or separately if a word yields the marker token."""
        (ids,) = self._encode([_MARKER.join([*words, ""])])
        marker_positions = np.flatnonzero(np.isin(ids, self._marker)).tolist()
        if len(marker_positions) != len(words):
            return self._encode(words)
        return [
            ids[prev_end + 1 : end]
            for prev_end, end in itertools.pairwise([-1, *marker_positions])
        ]

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets into them."""
        encoded = (
            self._memo.ids(*split_words(texts))
            if self._memo
            else _encode_strings(texts, self._encode)
        )
        data, byte_offsets = get_bytes_and_offsets(encoded)
        offsets = byte_offsets // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    return TextEncoder(definition)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``: its token ids without special tokens, followed by ``end_id``.

    Null texts are treated as empty, null and duplicate ``doc_id`` values pass through, and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            binary_array(
                *text_encoder(tokenizer_broadcast.value).ids(batch["text"], end_id)
            ),
        ]

    return map_batches(
        docs.select("doc_id", text_or_empty().alias("text")),
        encode_batch,
        "doc_id bigint, ids binary",
    )
