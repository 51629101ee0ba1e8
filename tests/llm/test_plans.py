"""Check that every query's physical plans, including those of intermediate steps, scale on a cluster."""

import re

import pytest

from ebbline.llm import queries
from tests.helpers import assert_scalable, get_physical_plan, record_plans

NATIVE_QUERIES = (queries.host_quality, queries.boilerplate_removal)
PYTHON_QUERIES = (
    queries.repeat_removal,
    queries.nearest_vectors,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.similar_documents,
    queries.secret_findings,
    queries.class_model_scores,
    queries.stored_tokens,
)


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + PYTHON_QUERIES, ids=lambda query: query.__name__
)
def test_plans_avoid_single_partition_shuffles_cross_joins_and_unexpected_python_udfs(
    spark, tiny, monkeypatch, query
):
    plans = record_plans(spark, monkeypatch)
    plans.append(get_physical_plan(query(spark, tiny)))
    assert_scalable(plans)
    assert any(re.search("Python|Pandas|Arrow", plan) for plan in plans) == (
        query in PYTHON_QUERIES
    )
