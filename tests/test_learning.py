from collections import Counter
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from ebbline.learning import blocks, boosting, forest, logistic, stored_forest
from ebbline.learning.binning import ValueSketch
from ebbline.learning.blocks import training_rows
from ebbline.learning.classifier import (
    Classifier,
    fit_models,
    train_classifier,
    train_classifiers,
)
from ebbline.learning.settings import Boosted, Forest, Logistic, settings_for
from ebbline.learning.trees import BinnedRows, Routes, tree_keys
from ebbline.operators.encoding import Encoding, learn_vocabulary
from ebbline.sources.tables import materialize
from tests.helpers import collect_column, pairwise_auc

INPUTS = ["x", "y", "flag", "noise", "constant"]
ENCODING = Encoding.of_numbers(INPUTS)
SMALL_MODELS = {
    "logistic": Logistic(C=0.05, class_weight="balanced"),
    "forest": Forest(n_estimators=25, max_depth=6),
    "boosted": Boosted(
        n_estimators=14, max_depth=3, subsample=0.8, colsample_bytree=0.8
    ),
}


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def sample(seed: int, size: int = 2000) -> pd.DataFrame:
    """Generate labeled data whose positive-class probability rises with x, and with y only where flag is set."""
    rng = np.random.default_rng(seed)
    x, y, noise = rng.normal(size=(3, size))
    flag = rng.integers(0, 2, size)
    true_prob = sigmoid(2 * x + 2 * y * flag - 1)
    label = (rng.random(size) < true_prob).astype(int)
    columns = {"x": x, "y": y, "flag": flag, "noise": noise, "constant": 3.0}
    return pd.DataFrame(
        {"id": range(size), **columns, "truth": true_prob, "label": label}
    )


TRAIN, TEST = sample(0), sample(1)
X = TRAIN[INPUTS].to_numpy()
X_TEST = TEST[INPUTS].to_numpy()
Y = TRAIN.label.to_numpy()


@pytest.fixture(scope="module")
def train(spark):
    return materialize(spark.createDataFrame(TRAIN).coalesce(1))


@pytest.fixture(scope="module")
def rows(train):
    with training_rows(train, "id", ENCODING) as cached:
        yield cached


@pytest.fixture(scope="module")
def classifiers(train):
    return train_classifiers(train, "id", ENCODING, SMALL_MODELS)


def test_logistic_regression_converges_to_optimum(rows):
    candidates = [
        Logistic(C=c, class_weight=scheme)
        for c in (0.001, 10)
        for scheme in (None, "balanced")
    ]
    for settings, model in zip(candidates, fit_models(rows, candidates)):
        weights = (
            len(Y) / (2 * np.bincount(Y)[Y])
            if settings.class_weight
            else np.ones(len(Y))
        )
        p = model.predict(X)
        coefficients = np.array(model.coefficients)
        residuals = settings.C * weights * (p - Y)
        np.testing.assert_allclose(
            [residuals.sum(), *(residuals @ X + coefficients)], 0, atol=1e-7
        )
        losses = -np.log(np.where(Y, p, 1 - p))
        assert model.objective == pytest.approx(
            coefficients @ coefficients / 2 + settings.C * weights @ losses, 1e-10
        )


@pytest.mark.parametrize("family", ["forest", "boosted"])
def test_tree_models_learn_informative_features(classifiers, family):
    importances = dict(classifiers[family].importances())
    auc = pairwise_auc(TEST.label, classifiers[family].model.predict(X_TEST))
    assert auc > pairwise_auc(TEST.label, TEST.truth) - 0.03
    assert classifiers[family].top_features(2) == ["x", "y"]
    assert (sum(importances.values()), importances["constant"]) == (pytest.approx(1), 0)


def brute_force_tree(g, h, in_node, edges, depth, settings) -> np.ndarray:
    """Fit a greedy second-order tree on the rows selected by `in_node` and return each row's leaf value."""

    def score(mask):
        return g[mask].sum() ** 2 / (h[mask].sum() + 1)

    splits = [
        (in_node & (X[:, i] <= cut), in_node & (X[:, i] > cut))
        for i, cuts in enumerate(edges)
        for cut in cuts
    ]
    valid = [
        pair
        for pair in splits
        if depth and min(h[mask].sum() for mask in pair) >= settings.min_child_weight
    ]
    best_split = max(valid, key=lambda pair: sum(map(score, pair)), default=())
    if sum(map(score, best_split)) <= score(in_node):
        return (
            in_node
            * -settings.learning_rate
            * g[in_node].sum()
            / (h[in_node].sum() + 1)
        )
    return sum(
        brute_force_tree(g, h, mask, edges, depth - 1, settings) for mask in best_split
    )


@pytest.mark.parametrize(
    "settings",
    [
        Boosted(n_estimators=8, max_depth=4, min_child_weight=7),
        Boosted(23, max_depth=1, class_weight="positive"),
    ],
    ids=["deep trees", "many stumps"],
)
def test_boosting_matches_brute_force(rows, settings):
    (model,) = fit_models(rows, [settings])
    weights = np.where(Y, (Y == 0).sum() / Y.sum() if settings.class_weight else 1, 1)
    margins = np.full(len(Y), np.log((weights @ Y) / (weights @ (1 - Y))))
    for _ in range(settings.n_estimators):
        g = weights * (sigmoid(margins) - Y)
        h = weights * sigmoid(margins) * sigmoid(-margins)
        margins += brute_force_tree(
            g, h, Y >= 0, model.binning.edges, settings.max_depth, settings
        )
    np.testing.assert_allclose(model.predict(X), sigmoid(margins), atol=1e-5)


def traverse_tree(model, row, node, depth) -> int:
    feature, cut, offset, *_ = model.nodes[node].item()
    if not (offset and depth):
        return node
    return traverse_tree(
        model,
        row,
        node + offset + int(row[feature] > model.binning.edges[feature][cut]),
        depth - 1,
    )


def test_deep_boosted_trees_take_exact_newton_steps_each_round(rows):
    (model,) = fit_models(rows, [Boosted(n_estimators=6, max_depth=15, max_bins=300)])
    margins = np.full(len(Y), model.base_margin)
    for root in model.roots:
        leaves = np.array([traverse_tree(model, row, root, 15) for row in X])
        g, h = (
            np.bincount(leaves, d)[leaves]
            for d in (sigmoid(margins) - Y, sigmoid(margins) * sigmoid(-margins))
        )
        np.testing.assert_allclose(
            model.nodes["value"][leaves], -0.3 * g / (h + 1), atol=1e-5
        )
        assert not model.nodes["jump"][leaves].any()
        margins += model.nodes["value"][leaves]


def test_joint_training_matches_separate_training(rows):
    pruned = replace(SMALL_MODELS["forest"], min_samples_split=40)
    boosted = SMALL_MODELS["boosted"]
    larger = [
        Forest(n_estimators=45, max_depth=8),
        replace(boosted, n_estimators=20),
        replace(boosted, max_depth=5),
    ]
    for joint, separate in zip(
        fit_models(rows, [pruned, boosted, *larger]),
        fit_models(rows, [pruned, boosted]),
    ):
        np.testing.assert_array_equal(joint.predict(X_TEST), separate.predict(X_TEST))
        np.testing.assert_allclose(joint.importances(), separate.importances())


def test_forest_tree_matches_brute_force(train):
    with training_rows(train, "id", Encoding.of_numbers(["x"])) as cached:
        (model,) = fit_models(
            cached, [Forest(1, 3, min_samples_leaf=150, class_weight="positive")]
        )
        (block,) = cached.blocks.collect()
    x, y = block.inputs[:, 0], block.labels
    counts = forest.bootstrap_counts(tree_keys(42, 1)[0], block.draws)
    weights = counts * np.where(y, (y == 0).sum() / y.sum(), 1)

    def impurity(mask):
        positive_rate = np.average(y[mask], weights=weights[mask])
        return weights[mask].sum() * positive_rate * (1 - positive_rate)

    def predict_proba(in_node, depth):
        splits = [
            (in_node & (x <= cut), in_node & (x > cut))
            for cut in model.binning.edges[0]
        ]
        valid = [pair for pair in splits if depth and min(map(np.sum, pair)) >= 150]
        if not valid:
            return in_node * np.average(y[in_node], weights=weights[in_node])
        return sum(
            predict_proba(mask, depth - 1)
            for mask in min(valid, key=lambda pair: sum(map(impurity, pair)))
        )

    np.testing.assert_allclose(
        model.predict(block.inputs) * (counts > 0),
        predict_proba(counts > 0, 3),
        atol=1e-6,
    )


def test_forest_respects_min_samples_and_bootstrap_rate(rows):
    (model,) = fit_models(rows, [Forest(5, 12, 30, 7)])
    nodes = model.nodes
    assert nodes["rows"][nodes["jump"] > 0].min() == 30 and nodes["rows"].min() == 7
    np.testing.assert_allclose(
        nodes["rows"][model.roots] / len(Y), 1 - 1 / np.e, atol=0.04
    )
    draws = np.concatenate(rows.blocks.map(lambda block: block.draws).collect())
    np.testing.assert_allclose(
        [forest.bootstrap_counts(key, draws).mean() for key in tree_keys(42, 5)],
        1,
        atol=0.08,
    )


def test_wide_tree_splits_every_impure_node(spark):
    binary_features = {
        f"coin{n}": expr(f"shiftright(xxhash64(id, 1), {n}) & 1") for n in range(64)
    }
    df = (
        spark.range(250_000)
        .selectExpr("id", "int(id % 2) AS label")
        .withColumns(binary_features)
    )
    model = train_classifier(
        df, "id", Encoding.of_numbers(binary_features), Forest(1, 13)
    ).model
    level_nodes = np.array(model.roots)
    child_offsets = model.nodes["jump"]
    for _ in range(12):
        splits = level_nodes[child_offsets[level_nodes] > 0]
        level_nodes = np.concatenate(
            [splits + child_offsets[splits], splits + child_offsets[splits] + 1]
        )
    impure_nodes = level_nodes[model.nodes["value"][level_nodes] % 1 > 0]
    assert len(impure_nodes) > 4000 and child_offsets[impure_nodes].all()


def test_sketch_is_partition_independent_with_equal_frequency_bins():
    values = np.random.default_rng(0).lognormal(size=100_000) - 1
    sketches = [
        ValueSketch.of(partition, 4096)
        for partition in np.array_split(np.sort(values), 7)
    ]
    edges = ValueSketch.of(values, 4096).edges(32)
    np.testing.assert_array_equal(
        reduce(ValueSketch.merge, reversed(sketches)).edges(32), edges
    )
    np.testing.assert_allclose(
        np.bincount(edges.searchsorted(values)), len(values) / 32, rtol=0.1
    )


def test_rare_feature_value_gets_its_own_split(spark):
    df = spark.range(2_000_000).selectExpr(
        "id", "int(id < 10) AS rare", "int(id < 10 OR id % 4 = 0) AS label"
    )
    model = train_classifier(
        df, "id", Encoding.of_numbers(["rare"]), Boosted(1, 1)
    ).model
    p_common, p_rare = model.predict(np.array([[0.0], [1.0]]))
    assert (
        list(model.binning.edges[0]) == [0.5]
        and p_common == pytest.approx(0.25, abs=1e-4)
        and p_rare > 0.4
    )


@pytest.mark.parametrize("family", SMALL_MODELS)
@pytest.mark.parametrize("newton_inputs", [1000, 0], ids=["newton", "l-bfgs"])
def test_categorical_fields_give_same_model_as_one_hot_columns(
    train, monkeypatch, family, newton_inputs
):
    if family != "logistic" and not newton_inputs:
        monkeypatch.setattr(boosting, "MAX_COPIED_FIELDS", 0)
        monkeypatch.setattr(forest, "MAX_SUBTREE_ROWS", 0)
    df = train.selectExpr(
        "id", "label", "y", "if(id % 50 = 0, NULL, string(floor(x * 4))) AS band"
    )
    encoding = Encoding.of_numbers(["y"]) + Encoding.of_indicators(
        learn_vocabulary(df, ["band"])
    ).scaled(df)
    # Negate the indicators because trees route rows with an indicator set to the left, like low numeric values.
    one_hot_df = df.withColumns(
        {f"i{n}": -expr(feature.sql()) for n, feature in enumerate(encoding.inputs[1:])}
    )
    numeric_encoding = Encoding.of_numbers(["y", *one_hot_df.columns[4:]])
    expected = train_classifier(
        one_hot_df, "id", numeric_encoding, SMALL_MODELS[family]
    )
    monkeypatch.setattr(logistic, "MAX_NEWTON_INPUTS", newton_inputs)
    actual = train_classifier(df, "id", encoding, SMALL_MODELS[family])
    probabilities = (
        collect_column(model.transform(one_hot_df), "probability")
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*probabilities, atol=1e-4)
    np.testing.assert_allclose(
        actual.model.importances(), expected.model.importances(), atol=1e-4
    )


def test_stored_forest_scores_without_fetching_subtrees(
    train, classifiers, monkeypatch
):
    in_memory = classifiers["forest"]
    for name, value in {
        "MAX_SUBTREE_ROWS": 500,
        "CROWN_DEPTH": 2,
        "ROWS_PER_PART": 7000,
    }.items():
        monkeypatch.setattr(forest, name, value)
    monkeypatch.setattr(stored_forest, "MAX_HELD_BYTES", 0)
    monkeypatch.setattr(stored_forest, "ROWS_PER_LANE", 900)
    monkeypatch.setattr(
        stored_forest.StoredForest,
        "pieces",
        lambda _: pytest.fail("The subtrees were fetched."),
    )
    stored = train_classifier(train, "id", ENCODING, in_memory.settings)
    dirty_df = train.selectExpr("id", "if(id = 0, NULL, x) AS x", *INPUTS[1:]).union(
        train.select("id", *INPUTS)
    )
    assert Counter(stored.transform(dirty_df).collect()) == Counter(
        in_memory.transform(dirty_df).collect()
    )
    assert stored.transform(dirty_df.limit(0)).isEmpty()
    np.testing.assert_allclose(
        stored.model.importances(), in_memory.model.importances()
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_FETCHED_BYTES": 0, "MAX_INLINED_BYTES": 0, "FAN_IN": 2}],
    ids=["fetched", "broadcast and shuffled twice"],
)
def test_models_do_not_depend_on_partitioning(
    spark, train, classifiers, monkeypatch, limits
):
    for name, value in {"MAX_BYTES_PER_TASK": 18_000, **limits}.items():
        monkeypatch.setattr(blocks, name, value)
    for name, value in {
        "MAX_SUBTREE_ROWS": 300,
        "CROWN_DEPTH": 2,
        "ROWS_PER_PART": 5000,
    }.items():
        monkeypatch.setattr(forest, name, value)
    monkeypatch.setattr(boosting, "MAX_COPIED_FIELDS", 0)
    monkeypatch.setattr(boosting, "REFRESHES_PER_CHECKPOINT", 1)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for family, actual in train_classifiers(
        train, "id", ENCODING, SMALL_MODELS
    ).items():
        np.testing.assert_allclose(
            actual.model.predict(X_TEST),
            classifiers[family].model.predict(X_TEST),
            atol=1e-12,
        )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize("size", [0, 1, 64, 1999])
def test_bitset_routing_matches_tree_traversal(rows, size):
    (model,) = fit_models(rows, [Forest(1, 11, max_bins=300)])
    routes = Routes.of(model.nodes, model.binning)
    bins = BinnedRows(model.binning.apply(X_TEST[:size]))
    for depth in (0, 3, 8, 11):
        expected = [traverse_tree(model, row, 0, depth) for row in X_TEST[:size]]
        assert routes.reach(bins, 0, depth).tolist() == expected
        assert (
            routes.reach(bins, 0, depth, np.arange(0, size, 3)).tolist()
            == expected[::3]
        )


def test_wide_forest_levels_use_multiple_passes_of_bounded_size(
    rows, classifiers, monkeypatch
):
    def run_pass_spy(cached, aggregators):
        pass_bytes.append(sum(aggregator.summary_bytes() for aggregator in aggregators))
        return blocks.run_pass(cached, aggregators)

    pass_bytes = []
    limits = {
        "MAX_SUBTREE_ROWS": 0,
        "BYTES_PER_QUESTION": 50_000,
        "QUESTIONS_PER_PASS": 3,
    }
    for name, value in {**limits, "run_pass": run_pass_spy}.items():
        monkeypatch.setattr(forest, name, value)
    (model,) = fit_models(rows, [SMALL_MODELS["forest"]])
    np.testing.assert_array_equal(
        model.predict(X_TEST), classifiers["forest"].model.predict(X_TEST)
    )
    assert (
        len(pass_bytes) > SMALL_MODELS["forest"].max_depth and max(pass_bytes) < 155_000
    )


def test_boosting_recovers_from_cache_eviction(spark, train, classifiers, monkeypatch):
    def unpersist_and_run_pass(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return blocks.run_pass(*args)

    monkeypatch.setattr(boosting, "MAX_COPIED_FIELDS", 0)
    monkeypatch.setattr(boosting, "run_pass", unpersist_and_run_pass)
    model = train_classifier(train, "id", ENCODING, SMALL_MODELS["boosted"]).model
    np.testing.assert_array_equal(
        model.predict(X_TEST), classifiers["boosted"].model.predict(X_TEST)
    )


@pytest.mark.parametrize("family", SMALL_MODELS)
def test_reloaded_classifier_scores_identically(
    spark, train, classifiers, output, family
):
    classifiers["logistic"].save(spark, output)
    classifiers[family].save(spark, output)
    reloaded = Classifier.load(spark, output)
    with_null_df = train.selectExpr("id", "if(id = 0, NULL, x) AS x", *INPUTS[1:])
    expected = [None, *classifiers[family].model.predict(X)[1:]]
    assert collect_column(
        reloaded.transform(with_null_df), "probability"
    ) == pytest.approx(expected, abs=1e-12)
    assert (reloaded.settings, reloaded.importances()) == (
        SMALL_MODELS[family],
        classifiers[family].importances(),
    )


def test_trains_on_two_rows_with_identical_features(spark):
    df = spark.range(2).selectExpr("id", "int(id) AS label", "1 AS x")
    for classifier in train_classifiers(
        df, "id", Encoding.of_numbers(["x"]), SMALL_MODELS
    ).values():
        assert classifier.model.predict(np.ones((1, 1))) == pytest.approx(0.5, abs=0.25)
        assert classifier.importances() == [("x", pytest.approx(0))]


def test_rejects_invalid_input(train):
    with pytest.raises(ValueError, match="both classes"):
        train_classifier(train.where("label = 1"), "id", ENCODING, Logistic())
    with pytest.raises(Exception, match="missing input"):
        train_classifier(train.replace(1, None, "flag"), "id", ENCODING, Logistic())
    with pytest.raises(ValueError, match="Unknown model family"):
        settings_for("neural")
    with pytest.raises(ValueError, match="subsample"):
        settings_for("boosted", subsample=80)
