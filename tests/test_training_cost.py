"""Large-scale training optimizations, such as row blocks and chunked aggregation, must not change results."""

import threading

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ebbline.learning import blocks, boosting, classifier, forest, trees
from ebbline.learning.binning import Binning, Bundles
from ebbline.learning.settings import Boosted, Forest, Logistic
from ebbline.learning.trees import BinnedRows, BundledRows, Routes, row_offsets
from ebbline.operators.encoding import Encoding

NUMERIC_FEATURES = {
    "x": "sin(id)",
    "y": "cos(3 * id)",
    "z": "sin(7 * id)",
    "few": "id % 3",
    "flag": "id % 2",
}
ENCODING = Encoding.of_numbers(NUMERIC_FEATURES) + Encoding.of_indicators(
    {"kind": list("1234")}
)


@pytest.fixture(scope="module")
def table(spark):
    extra_columns = {
        "kind": "string(id % 5)",
        "label": "int(sin(id) / 2 + id % 5 / 8 > cos(id * id))",
    }
    return spark.range(4000).withColumns(
        {name: expr(sql) for name, sql in (NUMERIC_FEATURES | extra_columns).items()}
    )


@pytest.fixture(scope="module")
def rows(table):
    with blocks.training_rows(table, "id", ENCODING) as cached:
        yield cached


@pytest.fixture(scope="module")
def block(rows):
    return blocks.Block.joined(rows.blocks.collect())


@pytest.mark.parametrize("max_bins", [32, 300])
def test_trace_matches_per_row_traversal(rows, block, max_bins):
    (model,) = forest.fit_forests(rows, [Forest(1, 18, max_bins=max_bins)])
    routes = Routes.of(model.nodes, model.binning)
    bundles = Bundles.of(model.binning)
    bins = model.binning.apply(block.inputs[:1999])
    node_ids = np.arange(len(model.nodes))
    for source in (BinnedRows(bins), BundledRows(bundles, bundles.pack(bins))):
        for levels in (0, 1, 8, 10, 13, 18):
            expected = routes.descend(bins, row_offsets(bins), 0, levels)
            trace = routes.trace(source, 0, levels, node_ids, node_ids % 3 == 1)
            np.testing.assert_array_equal(trace.marks_of(slice(None)), expected)
            np.testing.assert_array_equal(
                trace.among, np.flatnonzero(expected % 3 == 1)
            )


def test_depth_ten_forest_trains_on_packed_rows_only(rows, block, monkeypatch):
    (expected,) = forest.fit_forests(rows, [Forest(3, 10)])
    monkeypatch.setattr(forest, "MAX_SUBTREE_ROWS", 0)
    monkeypatch.setattr(
        forest._TreeGroup,
        "next_level",
        lambda _: pytest.fail("Both children were counted."),
    )
    (model,) = forest.fit_forests(rows, [Forest(3, 10)])
    np.testing.assert_array_equal(
        model.predict(block.inputs), expected.predict(block.inputs)
    )


@pytest.mark.parametrize("subsample", [1.0, 0.7])
def test_boosted_trees_are_independent_of_chunk_size(
    rows, block, monkeypatch, subsample
):
    settings = Boosted(3, 4, subsample=subsample)
    view = boosting._TrainingView(-1, 32)
    binning = Binning.of(rows, 32)
    (expected,) = boosting.fit_boosted(rows, [settings])
    monkeypatch.setattr(trees, "ROWS_AT_ONCE", 333)
    (packed,), fitted_trees = (
        boosting._TrainingViews({view: binning}, True).all_rows(1, [block]),
        [],
    )
    booster = boosting._Booster(settings, rows, binning)
    steps = booster.steps(fitted_trees.append)
    request = booster.question(0, view)
    sums = None
    while step := steps.send(sums):
        request = request.then(step)
        sums = request.summarize(packed.opened())
    np.testing.assert_array_equal(np.concatenate(fitted_trees), expected.nodes)


def test_task_count_uses_few_full_waves_for_large_inputs():
    counts = [
        blocks._task_count(size, 19, 1, 12)
        for size in (0, 50_000, 40_000_000, 50_000_000, 400_000_000)
    ]
    assert counts == [1, 5, 12, 24, 120]


def test_rows_are_partitioned_evenly_without_loss(table, block, monkeypatch):
    monkeypatch.setattr(blocks, "_task_count", lambda *_: 5)
    with blocks.training_rows(table, "id", ENCODING) as partitioned_rows:
        partitions = [
            blocks.Block.joined(partition_blocks)
            for partition_blocks in partitioned_rows.blocks.glom().collect()
        ]
    assert [len(partition.labels) for partition in partitions] == pytest.approx(
        [800] * 5, rel=0.15
    )
    combined = blocks.Block.joined(partitions)
    np.testing.assert_equal(
        combined.at(combined.draws.argsort()), block.at(block.draws.argsort())
    )


def test_models_train_sequentially_when_each_saturates_cluster(
    spark, rows, monkeypatch
):
    def fake_fit(*_):
        return threading.get_ident(), threading.Event().wait(0.05)

    monkeypatch.setattr(classifier, "fit_classifier", fake_fit)
    monkeypatch.setattr(blocks, "BUSY_ROWS_PER_CORE", 1)
    assert (
        len(
            set(
                classifier.fit_classifiers(
                    spark, rows, dict.fromkeys("abc", Logistic())
                ).values()
            )
        )
        == 1
    )


def test_deep_forest_aggregates_large_nodes_and_shuffles_packed_rows(
    rows, block, monkeypatch
):
    def spy_with_subtrees(tree_tops, assignments, binned):
        captured_assignments.extend(assignments)
        return original_with_subtrees(tree_tops, assignments, binned)

    (expected,), original_with_subtrees, captured_assignments = (
        forest.fit_forests(rows, [Forest(4, 15)]),
        forest._with_subtrees,
        [],
    )
    for name, value in {
        "MAX_SUBTREE_ROWS": 60,
        "ROWS_PER_PART": 1500,
        "_with_subtrees": spy_with_subtrees,
    }.items():
        monkeypatch.setattr(forest, name, value)
    monkeypatch.setattr(
        forest._TreeGroup,
        "next_level",
        lambda _: pytest.fail("Both children were counted."),
    )
    (model,) = forest.fit_forests(rows, [Forest(4, 15)])
    np.testing.assert_array_equal(
        model.predict(block.inputs), expected.predict(block.inputs)
    )

    monkeypatch.setattr(forest, "ROWS_PER_RECORD", 100)
    binned = block._replace(inputs=model.binning.apply(block.inputs))
    (source,) = forest._PackedRows.of(Bundles.of(model.binning), [binned])
    records = [record for _, record in captured_assignments[0].deal(*source.opened())]
    assert max(record.packed.nbytes for record in records) == 300


@pytest.mark.parametrize("remembered", [1024, 20])
def test_scoring_caches_top_tree_levels_across_batches(
    rows, block, monkeypatch, remembered
):
    def spy_top(routes, root, levels):
        captured_roots.append(root)
        return original_top(routes, root, levels)

    (model,), original_top, captured_roots = (
        forest.fit_forests(rows, [Forest(5, 10)]),
        Routes.top,
        [],
    )
    routes = Routes.of(model.nodes, model.binning)
    bins = model.binning.apply(block.inputs)
    leaves = [routes.descend(bins, row_offsets(bins), root, 10) for root in model.roots]
    monkeypatch.setattr(Routes, "top", spy_top)
    monkeypatch.setattr(trees, "_REMEMBERED_SPLITS", remembered)
    scores = np.concatenate(
        [model.predict(batch) for batch in np.split(block.inputs, [0, 1, 1000])]
    )
    np.testing.assert_array_equal(
        scores,
        sum(model.nodes["value"][leaf_ids].astype(float) for leaf_ids in leaves) / 5,
    )
    assert captured_roots.count(model.roots[0]) == 1
