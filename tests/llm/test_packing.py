import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from ebbline.llm import queries
from ebbline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from ebbline.llm.packing_plan import fit_patterns, pattern_layouts, plan_layouts
from ebbline.llm.tokenizing import tokenize
from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_contiguous_packing,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)


def pieces_of(encoded: list[tuple], capacity: int) -> list[tuple]:
    return [
        (
            doc_id,
            start // capacity,
            start,
            min(capacity, len(ids) // 4 - start),
            ids[4 * start :][: 4 * capacity],
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids) // 4, capacity)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_fit_is_optimal_over_all_enumerated_patterns(seed):
    demand = np.append(0, np.random.default_rng(seed).integers(0, 100, 16)).astype(
        float
    )
    all_patterns = [
        lengths
        for lengths in itertools.combinations_with_replacement(range(17), 3)
        if sum(lengths) == 16
    ]
    patterns, repeats = fit_patterns(demand, 3)
    residual = demand - repeats @ patterns
    assert (
        (repeats >= 0).all()
        and (patterns @ np.arange(17) == 16).all()
        and (patterns.sum(axis=1) <= 3).all()
    )
    assert np.allclose(patterns @ residual, 0, atol=1e-6)
    assert max(residual[list(lengths)].sum() for lengths in all_patterns) < 1


@pytest.mark.parametrize("capacity", [1, 7, 100, 4096])
@pytest.mark.parametrize("shape", ["short", "long", "mixed", "equal"])
def test_plan_matches_length_histogram_exactly(capacity, shape):
    rng = np.random.default_rng(capacity)
    low, high = {
        "short": (0, 0.02),
        "long": (0.5, 1),
        "mixed": (0, 1),
        "equal": (0.3, 0.3),
    }[shape]
    lengths = np.ceil(rng.uniform(low, high, 60) * capacity).astype(int).tolist()
    histogram = {length: int(10 ** rng.uniform(0, 11)) for length in lengths}
    planned_counts = Counter()
    for remaining_capacity, repeats, runs in plan_layouts(histogram, capacity):
        assert repeats > 0 and 0 <= remaining_capacity == capacity - sum(
            length * count for length, count in runs
        )
        for length, count in runs:
            planned_counts[length] += count * repeats
    assert planned_counts == histogram


def test_patterns_pack_nearly_all_of_large_corpus_with_little_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1.1, 300_000).astype(int) % 4096 + 1
    )
    histogram = {
        length: count * 100_000 for length, count in Counter(lengths.tolist()).items()
    }
    assert pattern_layouts(histogram, 4096)[1].total() < 0.01 * sum(histogram.values())
    assert (
        sum(layout.repeats for layout in plan_layouts(histogram, 4096))
        < 1.001 * lengths.sum() * 100_000 / 4096
    )


def test_packs_edge_case_rows_without_data_loss(spark, word_tokenizer):
    rows = [
        *((n, make_random_text(n, n % 30)) for n in range(200)),
        (200, "a " * 63),
        (201, "a " * 64),
        *make_edge_case_rows(),
    ]
    pieces = split_into_pieces(tokenize(documents(spark, rows), word_tokenizer, 1), 64)
    conflicting_columns_df = pieces.selectExpr(
        "*", "NULL AS offset", "'extra' AS rank", "'extra' AS row", "'extra' AS `a.b`"
    )
    packed_df = pack_pieces(conflicting_columns_df, 64)
    packed_rows = packed_df.collect()
    assert_rows(
        [row[:5] for row in packed_rows],
        pieces_of(reference_token_ids(rows, word_tokenizer, 1), 64),
    )
    assert {row[5:8] for row in packed_rows} == {("extra",) * 3}
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert assert_contiguous_packing(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_query_packs_sample_data_correctly_with_little_padding(
    spark, small, word_tokenizer
):
    packed_rows = queries.packed_pieces(spark, small).collect()
    expected = pieces_of(
        reference_token_ids(read_sample_rows(small), word_tokenizer, 1), 4096
    )
    assert_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        assert_contiguous_packing(packed_rows, 4096)
        <= 1.01 * sum(row.length for row in packed_rows) / 4096 + 1
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark, word_tokenizer):
    assert pack_pieces(
        split_into_pieces(tokenize(documents(spark, []), word_tokenizer, 1))
    ).isEmpty()
    assert split_into_pieces(
        spark.createDataFrame([(1, None), (2, b"")], "doc_id long, ids binary")
    ).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_pieces(spark.range(3).toDF("length"), 8)
