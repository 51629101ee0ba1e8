"""Tests that hyperparameter search optimizations (warm starts, passing scores as arrays) preserve exact results."""

import gc
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ebbline.learning import blocks, forest, logistic, stored_forest
from ebbline.learning.binning import Binning, Bundles
from ebbline.learning.settings import Forest, Logistic
from ebbline.learning.trees import BinnedRows, BundledRows, tree_keys
from ebbline.operators.encoding import Encoding
from ebbline.session import ship_package


def test_logistic_fits_share_work_across_regularization_strengths(spark, monkeypatch):
    def run_pass_spy(rows, aggregators):
        submitted.extend(aggregators)
        return blocks.run_pass(rows, aggregators)

    df = spark.range(20_000).selectExpr(
        "id", "sin(id) AS x", "int(sin(id) > cos(id * id)) AS label"
    )
    candidates = [Logistic(C=c) for c in range(1, 11)]
    submitted = []
    with blocks.training_rows(df, "id", Encoding.of_numbers(["x"])) as rows:
        (separate,) = logistic.fit_logistic(rows, candidates[-1:])
        monkeypatch.setattr(logistic, "run_pass", run_pass_spy)
        joint = logistic.fit_logistic(rows, candidates)[-1]
    assert joint.weights == pytest.approx(separate.weights, abs=1e-9) and len(
        submitted
    ) < 3 * len(candidates)


def test_deep_tree_keeps_only_top_levels_in_memory(spark, monkeypatch):
    binary_features = {
        f"coin{n}": expr(f"shiftright(xxhash64(id, 1), {n}) & 1") for n in range(25)
    }
    df = (
        spark.range(20_000)
        .selectExpr("id", "int(id % 2) AS label")
        .withColumns(binary_features)
    )
    with blocks.training_rows(df, "id", Encoding.of_numbers(binary_features)) as rows:
        (in_memory,) = forest.fit_forests(rows, [Forest(1, 20)])
        monkeypatch.setattr(forest, "MAX_SUBTREE_ROWS", 5000)
        monkeypatch.setattr(stored_forest, "MAX_HELD_BYTES", 1)
        (stored,) = forest.fit_forests(rows, [Forest(1, 20)])
    features = np.random.default_rng(0).integers(0, 2, (500, 25)).astype(float)
    np.testing.assert_array_equal(stored.predict(features), in_memory.predict(features))
    assert len(stored.nodes) < 1024 < len(in_memory.nodes) / 8


@pytest.mark.parametrize("kind, widest", [("u1", 255), ("u2", 300)])
def test_bundled_rows_are_split_without_being_unpacked(monkeypatch, kind, widest):
    monkeypatch.setattr(
        Bundles, "unpack", lambda *_: pytest.fail("The rows were unpacked.")
    )
    sizes = [20, 3, 2, 1, widest]
    bundles = Bundles(
        [((0, 0, 20), (1, 5, 3), (2, 7, 2), (3, 8, 1)), ((4, 0, widest),)]
    )
    bins = np.random.default_rng(0).integers(0, sizes, (333, 5)).astype(kind)
    unbundled = BinnedRows(bins)
    bundled = BundledRows(bundles, bundles.pack(bins))
    for field, size in enumerate(sizes):
        for split in [
            *product([field], [0], range(size)),
            *product([field], range(size), [0, np.iinfo(kind).max]),
        ]:
            np.testing.assert_array_equal(
                bundled.going_right(split), unbundled.going_right(split)
            )


@pytest.fixture(scope="module")
def mixed_rows(spark):
    """Yield training rows with high- and low-cardinality numeric features and one-hot indicators."""
    numeric = {"x": "sin(id)", "few": "id % 3", "flag": "id % 2"}
    categorical = {
        "a": "string(id % 5)",
        "b": "string(id % 7)",
        "label": "int(sin(id) + id % 5 / 4 > cos(id * id))",
    }
    df = spark.range(3000).withColumns(
        {name: expr(sql) for name, sql in (numeric | categorical).items()}
    )
    encoding = Encoding.of_numbers(numeric) + Encoding.of_indicators(
        {"a": list("01234"), "b": list("12345")}
    )
    with blocks.training_rows(df, "id", encoding) as rows:
        yield rows


def test_joint_aggregation_of_few_features_gives_same_subtrees(mixed_rows, monkeypatch):
    binning, (block,) = Binning.of(mixed_rows, 32), mixed_rows.blocks.collect()
    trees = forest._TreeGroup(
        forest._GrowthParams(Forest(4), binning, np.ones(2)),
        tree_keys(42, 4),
        len(block.labels),
    )
    args = (
        trees.rules,
        trees.crown(),
        trees.set_aside,
        block._replace(inputs=binning.apply(block.inputs)),
    )
    with monkeypatch.context() as patch:
        patch.setattr(forest, "MAX_SPELLED_INPUTS", 0)
        expected = forest._grow_subtrees(*args)
    monkeypatch.setattr(
        forest._SplitAggregator,
        "_sums_by_field",
        lambda *_: pytest.fail("Inputs were counted one by one."),
    )
    np.testing.assert_array_equal(forest._grow_subtrees(*args), expected)


def test_top_forest_levels_use_histogram_subtraction(mixed_rows, monkeypatch):
    def run_pass_spy(rows, aggregators):
        counted_nodes.extend(
            node for aggregator in aggregators for node in aggregator.counted["node"]
        )
        return blocks.run_pass(rows, aggregators)

    settings = Forest(6, 7, min_samples_leaf=3, class_weight="balanced")
    counted_nodes = []
    monkeypatch.setattr(forest, "MAX_SUBTREE_ROWS", 0)
    with monkeypatch.context() as patch:
        patch.setattr(forest, "MAX_TALLIED_BINS", 0)
        (expected,) = forest.fit_forests(mixed_rows, [settings])
    monkeypatch.setattr(forest, "run_pass", run_pass_spy)
    (model,) = forest.fit_forests(mixed_rows, [settings])
    np.testing.assert_array_equal(model.nodes, expected.nodes)
    splits = model.nodes[model.nodes["jump"] > 0]
    children = model.nodes[counted_nodes[settings.n_estimators :]]
    assert 0 < children["rows"].sum() < splits["rows"].sum() / 2


def test_run_pass_freezes_gc_on_workers_only(spark):
    ship_package(spark)
    freeze_counts_rdd = spark.sparkContext.parallelize([0], 1).map(
        lambda _: gc.get_freeze_count()
    )
    (worker_freeze_count,) = blocks.run_pass(
        freeze_counts_rdd, [SimpleNamespace(summarize=np.array, conclude=int)]
    )
    assert gc.get_freeze_count() < 10_000 < worker_freeze_count
