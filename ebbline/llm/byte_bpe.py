"""Byte-level BPE encoding and decoding of documents using a rank file. Token ids match those of ``tiktoken``.

Both operations are projections without a shuffle. Ids are stored as binary: little-endian unsigned 32-bit integers.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex, pre_tokenizers

from ebbline.llm.arrays import ID_TYPE, binary_array, get_bytes_and_offsets
from ebbline.llm.documents import text_or_empty
from ebbline.llm.execution import map_batches
from ebbline.llm.tokenizing import WordTokenCache, broadcast_vocabulary
from ebbline.llm.transducer import MergeTransducer, Utf8StreamDecoder, parse_ranks

# The pre-tokenization pattern that byte-level vocabularies expect. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ASCII_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
)

IDS_PER_STEP = 512

_ENCODED_SCHEMA = "doc_id bigint, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

# UTF-8 lead bytes that never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space followed by a visible character, which is always a pre-token boundary."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


@lru_cache(maxsize=1)
def _load_encoder(rank_file: bytes) -> WordTokenCache:
    transducer = MergeTransducer(parse_ranks(rank_file))
    # Python's re uses a different Unicode version from the tokenizer libraries, so only use it for ASCII input.
    split_ascii = re.compile(_ASCII_SPLIT_PATTERN, re.ASCII).findall
    split_unicode = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        for word in words:
            pre_tokens = (
                split_ascii(word)
                if word.isascii()
                else [pre_token for pre_token, _ in split_unicode(word)]
            )
            yield [
                token
                for pre_token in pre_tokens
                for token in transducer.encode(pre_token.encode())
            ]

    return WordTokenCache(encode_words)


@lru_cache(maxsize=1)
def _load_token_bytes(rank_file: bytes) -> pa.Array:
    """Return token bytes indexed by id, with U+FFFD for unused ids and for one id past the highest."""
    tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array(
        [tokens.get(rank, "\ufffd".encode()) for rank in range(max(tokens) + 2)],
        pa.binary(),
    )


def _decode_ids(ids: pa.Array, token_bytes: pa.Array, ids_per_step: int) -> list[str]:
    packed, offsets = get_bytes_and_offsets(ids)
    data, token_offsets = get_bytes_and_offsets(
        token_bytes.take(np.minimum(packed.view(ID_TYPE), len(token_bytes) - 1))
    )
    decoder, texts = Utf8StreamDecoder(), []
    for start, end in pairwise((offsets // ID_TYPE.itemsize).tolist()):
        byte_ranges = pairwise(
            [*token_offsets[start:end:ids_per_step], token_offsets[end]]
        )
        texts.append(
            "".join(decoder.feed(data[low:high].tobytes()) for low, high in byte_ranges)
            + decoder.finish()
        )
    return texts


def encode(docs: DataFrame, ranks_path: str, round_trip: bool = False) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and ``ids``. No string is treated as a special token.

    With ``round_trip``, the ids are also decoded as in ``decode``, which avoids a second Python worker per task.
    Null or empty texts produce no ids, and texts are never truncated. Null document ids and duplicate rows pass
    through, other columns are ignored, and an empty table gives an empty result.
    """
    rank_file = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> list:
        columns = [
            batch["doc_id"],
            _load_encoder(rank_file.value).ids(*_split_before_spaces(batch["text"])),
        ]
        return (
            [
                *columns,
                _decode_ids(
                    columns[1], _load_token_bytes(rank_file.value), IDS_PER_STEP
                ),
            ]
            if round_trip
            else columns
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_batches(
        texts, encode_batch, _DECODED_SCHEMA if round_trip else _ENCODED_SCHEMA
    )


def decode(
    encoded: DataFrame, ranks_path: str, ids_per_step: int = IDS_PER_STEP
) -> DataFrame:
    """Decode each row in chunks of ``ids_per_step`` ids and return its ``doc_id``, ``ids`` and ``text``.

    A chunk may end mid-character. Null ``ids`` are treated as empty, and unknown ids and invalid UTF-8 bytes
    become U+FFFD. Other edge cases are handled as in ``encode``.
    """
    rank_file = broadcast_vocabulary(encoded.sparkSession, ranks_path)

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns,
            _decode_ids(batch["ids"], _load_token_bytes(rank_file.value), ids_per_step),
        ]

    return map_batches(
        encoded.select("doc_id", coalesce("ids", lit(b"")).alias("ids")),
        decode_batch,
        _DECODED_SCHEMA,
    )
