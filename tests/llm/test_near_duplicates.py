import itertools
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ebbline.llm import near_duplicates, queries
from ebbline.llm.components import component_roots
from ebbline.llm.near_duplicates import BlockSizes, drop_near_duplicates, jaccard_join
from ebbline.llm.shingles import Shingles, SimilarityConfig
from ebbline.sources.tables import materialize, create_small_table
from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)

BLOCK_SIZES = [BlockSizes(), BlockSizes(signatures=5, texts=7, text_bytes=4000)]


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def reference_clusters_and_links(rows: list[tuple]) -> list[tuple]:
    """Return each row's document id, cluster id and link count, using all-pairs Jaccard similarity."""
    shingle_sets = [get_shingles(row[1]) for row in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        pair
        for row_indices in inverted_index.values()
        for pair in itertools.combinations(row_indices, 2)
    )
    clusters = [{row_index} for row_index in range(len(rows))]
    link_counts = Counter()
    for (a, b), overlap in overlaps.items():
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    member_ids = [[rows[member][0] for member in members] for members in clusters]
    return [
        (row[0], None if None in member_ids[n] else min(member_ids[n]), link_counts[n])
        for n, row in enumerate(rows)
    ]


def make_near_duplicate_rows() -> list[tuple]:
    base_text = make_random_text(1, 150)
    chain_words = make_random_text(2, 300).split()
    boundary_words = make_random_text(3, 54).split()
    texts = [apply_random_edits(base_text, n, n % 6) for n in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[11:]),
        base_text.upper().replace(" ", "\n "),
    ]
    texts += [
        f"{make_random_text(4, 60)} {make_random_text(100 + n, 25)}" for n in range(20)
    ]
    texts += ["a b", "A  b", "a b c", "a b " * 9, "a b " * 7]
    return [(n * 37 % 127, text, "site") for n, text in enumerate(texts)]


@pytest.mark.parametrize("sizes", BLOCK_SIZES)
def test_clusters_and_links_match_brute_force_across_block_sizes(spark, sizes):
    rows = [
        *make_near_duplicate_rows(),
        *make_edge_case_rows(),
        (500, apply_random_edits(make_random_text(9004, 30_000), 0, 300)),
    ]
    joined = jaccard_join(documents(spark, rows), sizes=sizes)
    assert_rows(
        joined.select("doc_id", "class_id", "n_links"),
        reference_clusters_and_links(rows),
    )


def test_skew_from_near_duplicates_and_shared_passage_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    def map_groups_spy(df, by, *args, map_groups=near_duplicates.map_groups):
        input_row_counts.append(df.count())
        return map_groups(df, by, *args)

    base_text = make_random_text(1, 120)
    passage = make_random_text(2, 120)
    input_row_counts = []
    rows = [(n, apply_random_edits(base_text, n, 1 if n else 3)) for n in range(200)]
    rows += [(n, f"{passage} {make_random_text(n, 32)}") for n in range(200, 400)] + [
        (400, f"{passage} {make_random_text(200, 31)}")
    ]
    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    joined = jaccard_join(
        documents(spark, rows), sizes=BlockSizes(signatures=10, texts=10)
    )
    assert_rows(
        joined.select("doc_id", "class_id", "n_links"),
        reference_clusters_and_links(rows),
    )
    _, prune_input_count, verify_input_count = input_row_counts
    assert prune_input_count < len(
        rows
    ) * SimilarityConfig().bands / 2 and verify_input_count < 2 * len(rows)


def test_query_matches_brute_force_on_sample_data(spark, small):
    assert_rows(
        queries.similar_documents(spark, small),
        reference_clusters_and_links(read_sample_rows(small)),
    )


@pytest.mark.parametrize("sizes", BLOCK_SIZES)
def test_deduplication_keeps_one_row_per_cluster(spark, sizes):
    rows = [*make_near_duplicate_rows(), *make_edge_case_rows()]
    docs = documents(spark, rows)
    representatives = {
        row
        for row, (doc_id, cluster_id, _) in zip(
            rows, reference_clusters_and_links(rows)
        )
        if doc_id == cluster_id
    }
    assert_rows(
        assert_columns_preserved(drop_near_duplicates(docs, sizes=sizes), docs),
        list(representatives),
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config, retention_rates = SimilarityConfig(), {}
    for prefix_length, jaccard in ((84, 0.8), (44, 0.4)):
        full_texts = [make_random_text(n, 104) for n in range(1000)]
        truncated_texts = [
            " ".join(text.split()[:prefix_length]) for text in full_texts
        ]
        _, signatures = Shingles(pa.array(full_texts + truncated_texts), 5).sketches(
            config.values
        )
        match_rates = (signatures[:1000] == signatures[1000:]).mean(axis=1)
        assert match_rates.mean() == pytest.approx(jaccard, abs=0.005)
        assert match_rates.var() == pytest.approx(
            jaccard * (1 - jaccard) / config.values, rel=0.15
        )
        retention_rates[jaccard] = (
            len(config.prune(signatures, np.arange(1000), np.arange(1000, 2000))[0])
            / 1000
        )
    assert retention_rates == {0.8: 1, 0.4: 0}


def test_posterior_matches_beta_tail_probability():
    jaccard = np.linspace(0, 1, 200_001)
    density = jaccard**20 * (1 - jaccard) ** 12
    tail_probability = density[jaccard >= 0.8].sum() / density.sum()
    assert SimilarityConfig().chance_of_similar(20, 32) == pytest.approx(
        tail_probability, rel=1e-3
    )


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path_nodes = np.random.default_rng(0).permutation(24).tolist()
    edges = [sorted(pair) for pair in itertools.pairwise(path_nodes)] + [
        (n, 200) for n in range(100, 140)
    ]
    roots = component_roots(
        create_small_table(spark, edges, "low long, high long"), materialize
    )
    assert_rows(
        roots,
        [*((n, 0) for n in range(1, 24)), *((n, 100) for n in (*range(101, 140), 200))],
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
