import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ebbline.llm import neighbours, queries
from ebbline.llm.neighbours import build_index, nearest_neighbours
from ebbline.sources.tables import create_small_table
from tests.helpers import assert_rows


def brute_force_neighbours(
    rows: list[tuple], query_stride: int, k: int = 10
) -> list[tuple]:
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows], float)
    results = []
    for query_index in (
        n for n, vec_id in enumerate(ids) if vec_id % query_stride == 0
    ):
        distances = np.linalg.norm(vectors - vectors[query_index], axis=1).tolist()
        nearest = sorted(
            pair for n, pair in enumerate(zip(distances, ids)) if n != query_index
        )[:k]
        results += [
            (ids[query_index], rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return results


def search(spark, rows: list[tuple], query_stride: int, **options):
    vectors = create_small_table(
        spark, rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 AS row", "2 AS code")
    return nearest_neighbours(
        build_index(vectors), col("vec_id") % query_stride == 0, **options
    )


def recall(actual: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_distance_bounds_are_unbiased_have_high_coverage_and_prune_candidates():
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.standard_normal((256, 64)))[0].T
    vectors = rng.standard_normal((5000, 64)) @ rotation
    query_vectors = rng.standard_normal((20, 64)) @ rotation
    codes, *scalars = neighbours.encode(vectors)
    lower, upper = neighbours.distance_bounds(
        query_vectors, neighbours.unpack_signs(codes), *scalars, neighbours.CONFIDENCE
    )
    exact_sq_distances = ((query_vectors[:, None] - vectors) ** 2).sum(axis=2)
    assert ((lower + upper) / 2 - exact_sq_distances).mean() == pytest.approx(
        0, abs=0.1
    )
    assert ((lower <= exact_sq_distances) & (exact_sq_distances <= upper)).mean() > 0.98
    candidates = [
        neighbours.rerank(query, vectors, *bounds, 10)[0]
        for query, *bounds in zip(query_vectors, lower, upper)
    ]
    assert np.mean(list(map(len, candidates))) < 0.05 * len(vectors)


def test_recall_across_multiple_blocks_with_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = (
        50
        + rng.standard_normal((12, 40))[rng.integers(12, size=3000)] * 3
        + rng.standard_normal((3000, 40))
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    actual = search(spark, rows, 50, block_bits=200 * 256).collect()
    expected = brute_force_neighbours(rows, 50)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.99
    assert_rows(
        [tuple(row) for row in actual if row[0] % 3 == 0],
        [row for row in expected if row[0] % 3 == 0],
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (1, [2.0, 1.0]),
        (-10, [1e30, 0.0]),
        (2, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 1.0]),
        *((10 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    assert_rows(search(spark, rows, 10), brute_force_neighbours(valid_rows, 10))


def test_query_recall_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.1"
    rows = list(
        zip(*pq.read_table(data_dir / "embeddings.parquet").to_pydict().values())
    )
    assert (
        recall(
            queries.nearest_vectors(spark, str(data_dir)).collect(),
            brute_force_neighbours(rows, 100),
        )
        >= 0.99
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 10).isEmpty()
