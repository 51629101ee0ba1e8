import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from ebbline.llm import queries
from ebbline.llm.arrays import lengths_to_offsets
from ebbline.llm.plane_files import PLANE_COUNTS, PlaneReader, PlaneWriter
from ebbline.llm.token_store import read_tokens, write_tokens
from ebbline.llm.tokenizing import WordTokenCache, tokenize
from tests.helpers import assert_rows
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    path = queries.tokenizer_file(name)
    rows = [*make_edge_case_rows(), (1, "a ~ b~ \u00a0 ~~")]
    assert_rows(
        tokenize(documents(spark, rows), path, 7), reference_token_ids(rows, path, 7)
    )


def test_full_cache_evicts_rare_words_and_returns_correct_ids():
    cache_misses = []
    cache = WordTokenCache(
        lambda words: cache_misses.extend(words)
        or [[len(word)] * len(word) for word in words],
        capacity=4,
    )
    for rare_words in ("bb ccc", "dd eee", "ff ggg", "bb ccc"):
        ids = cache.ids(pa.array(["a", "a", *rare_words.split()]), np.array([0, 0, 4]))
        assert ids.to_pylist() == [
            b"",
            np.array([1, 1, 2, 2, 3, 3, 3], "<u4").tobytes(),
        ]
    assert cache_misses.count("a") == 1 and cache_misses.count("ccc") == 2


def serialize_token_ids(ids: np.ndarray, planes: int, ids_per_block: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, ids_per_block, planes)
    writer.add(pa.array([1]), ids, lengths_to_offsets([len(ids)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("planes", PLANE_COUNTS.values())
@pytest.mark.parametrize("count", [1, 99, 100, 1003])
def test_range_reads_return_written_ids(planes, count):
    ids = np.random.default_rng(count).integers(2**32, size=count, dtype=np.uint32)
    reader = PlaneReader(pa.BufferReader(serialize_token_ids(ids, planes, 100)))
    for start, end in ((0, count), (count // 2, count // 2 + 1), (count // 3, count)):
        assert np.array_equal(reader.ids(start, end), ids[start:end])


@pytest.mark.parametrize("planes", PLANE_COUNTS.values())
def test_plane_encoding_compresses_better_than_raw_ids(planes):
    ids = np.random.default_rng(0).integers(50_000, size=200_000, dtype=np.uint32)
    assert len(serialize_token_ids(ids, planes, 1 << 16)) < 0.85 * len(
        zstandard.compress(ids.tobytes())
    )


def test_corruption_is_isolated_to_affected_block():
    ids = np.arange(1000, dtype=np.uint32)
    # Simulate corruption by flipping one bit in the first block.
    content = bytearray(serialize_token_ids(ids, 4, 100))
    content[30] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert np.array_equal(reader.ids(100, 1000), ids[100:])
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))


@pytest.mark.parametrize("planes", PLANE_COUNTS)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, output, word_tokenizer, planes
):
    rows = [
        *((n * 7 % 40, make_random_text(n, n)) for n in range(40)),
        *make_edge_case_rows(),
    ]
    manifest = write_tokens(
        documents(spark, rows), output, word_tokenizer, 2, planes, block_ids=1000
    ).collect()
    assert len(manifest) > 1 and all(
        Path(output, row.file).stat().st_size == row.n_bytes for row in manifest
    )
    # Orphan files left by failed tasks must be ignored when reading the store.
    Path(output, "shard-000000-lost.planes").write_bytes(b"unfinished")
    stored_rows = read_tokens(spark, output).orderBy("start").collect()
    expected = reference_token_ids(rows, word_tokenizer, 2)
    assert_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [row.start for row in stored_rows] == lengths_to_offsets(
        [len(row.ids) // 4 for row in stored_rows]
    )[:-1].tolist()
    rows_in_range = [tuple(row) for row in stored_rows if row.doc_id in range(0, 26)]
    assert_rows(read_tokens(spark, output, between=(0, 25)), rows_in_range)


def test_stored_tokens_query_matches_reference_on_sample_data(
    spark, tiny, word_tokenizer
):
    encoded = sorted(reference_token_ids(read_sample_rows(tiny), word_tokenizer, 2))
    offsets = lengths_to_offsets([len(ids) // 4 for _, ids in encoded]).tolist()
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, offsets)
    ]
    assert_rows(queries.stored_tokens(spark, tiny), expected)


def test_empty_input_overwrites_existing_store(spark, output, word_tokenizer):
    write_tokens(documents(spark, [(1, "earlier")]), output, word_tokenizer, 2)
    assert write_tokens(documents(spark, []), output, word_tokenizer, 2).isEmpty()
    assert read_tokens(spark, output).isEmpty()
