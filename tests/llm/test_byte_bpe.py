import hashlib
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm import byte_bpe, queries
from ebbline.llm.transducer import MergeTransducer, Utf8StreamDecoder, parse_ranks
from tests.helpers import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return queries.tokenizer_file(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    encoder = make_tiktoken_encoder(parse_ranks(Path(ranks_path).read_bytes()))
    return lambda text: np.array(encoder.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_for_random_ranks_despite_cache_eviction(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    transducer = MergeTransducer(ranks, max_transitions=rng.choice([7, 10_000]))
    reference = make_tiktoken_encoder(ranks)
    for _ in range(100):
        text = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        assert transducer.encode(text.encode()) == reference.encode_ordinary(text)


def test_emits_tokens_with_bounded_lookahead(ranks_path):
    ranks = parse_ranks(Path(ranks_path).read_bytes())
    transducer = MergeTransducer(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    state, pending_bytes = 0, 0
    for byte in b"a" * 500 + b"internationalization" * 50 + b"-" * 500:
        state, emitted = transducer.step(state, byte)
        pending_bytes += 1 - sum(token_lengths[token] for token in emitted)
        assert pending_bytes <= 3 * max(token_lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xff"
        )
    ),
    st.integers(1, 4),
)
def test_stream_decoding_is_independent_of_chunk_boundaries(byte_values, chunk_size):
    data = bytes(byte_values)
    decoder = Utf8StreamDecoder()
    parts = [
        decoder.feed(data[start:end])
        for start, end in pairwise(range(0, len(data) + chunk_size, chunk_size))
    ]
    assert "".join(parts) + decoder.finish() == data.decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "é😀".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks_path, expected_ids):
    rng = random.Random(0)
    alphabet = [
        *"   \n\t\x0b\x1c\u0085\u00a0\u2003\u3000\u0558aZé漢1²!'",
        "'s",
        "'LL",
        "😀",
    ]
    rows = [
        *((n, "".join(rng.choices(alphabet, k=30))) for n in range(500)),
        *make_edge_case_rows(),
    ]
    decoded = byte_bpe.decode(
        byte_bpe.encode(documents(spark, rows), ranks_path), ranks_path, ids_per_step=1
    )
    assert_rows(decoded, [(row[0], expected_ids(row[1]), row[1] or "") for row in rows])


def test_decodes_null_and_unknown_ids(spark, ranks_path):
    encoded = spark.createDataFrame(
        [(1, None), (2, b"\xff" * 4)], "doc_id bigint, ids binary"
    )
    assert_rows(
        byte_bpe.decode(encoded, ranks_path).select("doc_id", "text"),
        [(1, ""), (2, "\ufffd")],
    )


def test_query_matches_tiktoken_on_sample_data(spark, tiny, expected_ids):
    def get_token_count_and_digests(text: str) -> tuple:
        ids = expected_ids(text)
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert_rows(
        queries.bpe_round_trip(spark, tiny),
        [
            (row[0], *get_token_count_and_digests(row[1]))
            for row in read_sample_rows(tiny)
        ],
    )


def test_handles_empty_input_and_empty_text(spark, ranks_path):
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), ranks_path), ranks_path
    ).isEmpty()
    assert_rows(
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, [(1, "")]), ranks_path), ranks_path
        ),
        [(1, b"", "")],
    )
