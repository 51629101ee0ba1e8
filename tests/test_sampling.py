import math
from collections import Counter

import numpy as np
import pytest

from ebbline.operators import sampling, weights
from ebbline.plans import sampling as plans
from ebbline.schema import CONTINUOUS
from ebbline.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    to_indexed_pandas,
    collect_column,
    make_indexed_df,
    get_physical_plan,
    collect_sorted_rows,
)


def held_out(split_df) -> set:
    return {row.id for row in split_df.where("split = 'test'").collect()}


@pytest.mark.parametrize(
    "rows, expected", [(0, 0), (1, 1), (11, 3), (15, 3), (5001, 1001)]
)
def test_split_sizes_are_exact(spark, rows, expected):
    split_df = sampling.train_test_split(spark.range(rows), "id")
    assert (split_df.count(), len(held_out(split_df))) == (rows, expected)


def test_split_depends_only_on_seed(spark, monkeypatch):
    split_df = sampling.train_test_split(spark.range(5000), "id")
    assert "Exchange" not in get_physical_plan(split_df)
    assert abs(len(held_out(split_df) & set(range(1000))) - 200) <= 2 * math.sqrt(1000)
    assert held_out(
        sampling.train_test_split(spark.range(5000), "id", seed=1)
    ) != held_out(split_df)
    monkeypatch.setattr(sampling, "BITS_PER_SCAN", 3)
    monkeypatch.setattr(sampling, "MAX_ROWS_IN_QUESTION", 5)
    assert held_out(
        sampling.train_test_split(spark.range(4999, -1, -1, 3), "id")
    ) == held_out(split_df)


def test_split_rejects_out_of_range_test_size(spark):
    with pytest.raises(ValueError, match="test_size"):
        sampling.train_test_split(spark.range(5), "id", test_size=20)


def test_stable_split_preserves_assignments_as_table_grows(spark):
    before, after = (
        held_out(sampling.stable_split(spark.range(n_rows), "id"))
        for n_rows in (2000, 9000)
    )
    assert before == after & set(range(2000))
    assert abs(len(after) - 1800) <= 2 * math.sqrt(9000)


@pytest.mark.parametrize("query", [plans.train_test_split, plans.stable_split_approx])
def test_subscriber_splits_are_independent_of_label(spark, small, query):
    split = to_indexed_pandas(
        query(spark, small).join(read_table(spark, small, "subscribers"), "customer_id")
    )
    assert len(split) == read_table(spark, small, "subscribers").count()
    for group in (split, split[split.churn == "Yes"], split[:500]):
        assert abs((group.split == "test").sum() - len(group) / 5) <= 2 * math.sqrt(
            len(group)
        )


def test_stratified_folds_assign_remainder_to_first_folds(spark):
    folds_df = sampling.assign_stratified_folds(
        make_indexed_df(spark, "y int", [0] * 12 + [1] * 3), "y", "id"
    )
    assert collect_column(folds_df, "fold") == [
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        5,
        1,
        2,
        3,
    ]


def test_bootstrap_samples_uniformly_with_replacement(spark, monkeypatch):
    sampled_rows = collect_sorted_rows(
        sampling.bootstrap_sample(spark.range(4), "id", n=2000)
    )
    assert [draw for draw, _ in sampled_rows] == list(range(1, 2001))
    assert Counter(row_id for _, row_id in sampled_rows) == pytest.approx(
        dict.fromkeys(range(4), 500), abs=80
    )
    monkeypatch.setattr(sampling, "MAX_BROADCAST_DRAWS", 0)
    assert (
        collect_sorted_rows(
            sampling.bootstrap_sample(spark.range(3, -1, -1), "id", n=2000)
        )
        == sampled_rows
    )


def test_bootstrap_returns_subscribers_unchanged(spark, awkward, empty):
    sample_df = plans.bootstrap_sample(spark, awkward).drop("draw")
    assert sample_df.count() == 100
    assert sample_df.subtract(
        read_table(spark, awkward, "subscribers").select(sample_df.columns)
    ).isEmpty()
    assert plans.bootstrap_sample(spark, empty).isEmpty()


def test_jitter_is_independent_gaussian_noise(spark, small):
    jittered = to_indexed_pandas(plans.gaussian_jitter(spark, small))
    clean = jittered[list(CONTINUOUS)]
    noise = (jittered[[f"noisy_{name}" for name in CONTINUOUS]].to_numpy() - clean) / (
        0.1 * clean.std()
    )
    tolerance = 4 / math.sqrt(len(noise))
    assert noise.isna().equals(clean.isna())
    np.testing.assert_allclose(noise.mean(), 0, atol=tolerance)
    np.testing.assert_allclose(noise.std(), 1, atol=tolerance)
    np.testing.assert_allclose(noise.corr(), np.eye(3), atol=tolerance)
    np.testing.assert_allclose(noise.kurt(), 0, atol=5 * tolerance)


def test_gaussian_noise_is_partition_independent_and_leaves_single_value_unchanged(
    spark,
):
    df = make_indexed_df(spark, "x double", [1.0, 5.0, None])
    noisy_rows = collect_sorted_rows(sampling.add_gaussian_noise(df, "id", ["x"]))
    assert_rows(sampling.add_gaussian_noise(df.repartition(2), "id", ["x"]), noisy_rows)
    assert collect_column(
        sampling.add_gaussian_noise(df.where("id > 0"), "id", ["x"]), "noisy_x"
    ) == [5, None]


def test_class_weights(spark):
    df = make_indexed_df(spark, "y int", [0, 0, 0, 1])
    assert collect_column(
        weights.with_balanced_weights(df, "y"), "balanced_weight"
    ) == pytest.approx([2 / 3] * 3 + [2])
    assert collect_column(weights.positive_weight(df, "y"), "positive_weight") == [
        1,
        1,
        1,
        3,
    ]
    assert collect_column(
        weights.with_balanced_weights(df.where("y = 0"), "y"), "balanced_weight"
    ) == [1, 1, 1]
