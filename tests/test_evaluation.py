import numpy as np
import pandas as pd
import pytest

from ebbline.operators import evaluation
from ebbline.operators.correlation import correlation_matrix
from ebbline.plans import evaluation as plans
from ebbline.plans import shared_sql as sql
from tests.helpers import assert_rows, pairwise_auc, collect_sorted_rows, run_sql


def predictions(spark, labels, probabilities):
    return spark.createDataFrame(
        list(zip(labels, probabilities)), "label int, probability double"
    )


def test_metrics_match_hand_computed_values(spark):
    df = predictions(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert_rows(evaluation.evaluate(df), [(4, 1, 0, 1, 2, 0.75, 1, 0.5, 2 / 3, 0.75)])
    assert_rows(
        evaluation.compute_classification_metrics(df), [(4, 0.75, 1, 0.5, 2 / 3)]
    )
    assert_rows(evaluation.compute_hard_label_metrics(df), [(4, 0.75, 1, 0.5, 2 / 3)])
    assert_rows(
        evaluation.confusion_matrix(df), [(0, 0, 2), (0, 1, 0), (1, 0, 1), (1, 1, 1)]
    )


def test_undefined_metrics(spark):
    tied_metrics = evaluation.evaluate(predictions(spark, [0, 1, 1], [0.5] * 3)).first()
    assert (
        tied_metrics.precision,
        tied_metrics.recall,
        tied_metrics.f1,
        tied_metrics.roc_auc,
    ) == (0, 0, 0, 0.5)
    assert (
        evaluation.roc_auc(predictions(spark, [1, 1], [0.2, 0.9])).first().roc_auc
        is None
    )


def test_roc_curve_drops_intermediate_points_between_equal_steps(spark):
    df = predictions(spark, [1, 1, 1, 0, 0], [0.9, 0.8, 0.7, 0.6, 0.5])
    assert_rows(
        evaluation.roc_curve(df),
        [(0, None, 0, 0), (1, 0.9, 0, 1 / 3), (2, 0.7, 0, 1), (3, 0.5, 1, 1)],
    )


@pytest.fixture(scope="module")
def difficult() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 6000)
    base_scores = 1 / (1 + np.exp(-rng.normal(labels, 1)))
    scores_by_model = {
        "spread": base_scores,
        "bunched": 0.5 + base_scores * 1e-9,
        "coarse": np.floor(base_scores * 4) / 4,
        "few": base_scores[:9],
    }
    frames = [
        pd.DataFrame(
            {"model_name": name, "label": labels[: len(scores)], "probability": scores}
        )
        for name, scores in scores_by_model.items()
    ]
    return pd.concat(
        [
            *frames,
            pd.DataFrame(
                {"model_name": "one class", "label": 1, "probability": [0.2, 0.3]}
            ),
        ]
    )


def assert_auc_is_close(estimates_df, predictions_pdf: pd.DataFrame):
    groups = predictions_pdf.groupby("model_name")
    for (name, positives, negatives, auc), (expected_name, group) in zip(
        collect_sorted_rows(estimates_df), groups, strict=True
    ):
        assert (name, positives, negatives) == (
            expected_name,
            group.label.sum(),
            len(group) - group.label.sum(),
        )
        assert auc == pytest.approx(
            pairwise_auc(group.label, group.probability), abs=0.002
        )


def assert_curve_is_close(estimates_df, predictions_pdf: pd.DataFrame):
    curves = estimates_df.toPandas().sort_values("point_no").groupby("model_name")
    groups = [
        (name, group)
        for name, group in predictions_pdf.groupby("model_name")
        if group.label.nunique() == 2
    ]
    for (name, curve), (expected_name, group) in zip(curves, groups, strict=True):
        counts = pd.crosstab(-group.probability, group.label).cumsum()
        fpr, tpr = (counts / counts.iloc[-1]).to_numpy().T
        min_tpr, max_tpr = (
            [tpr[fpr <= x + tolerance].max(initial=0) for x in curve.fpr]
            for tolerance in (-0.002, 0.002)
        )
        assert name == expected_name and list(curve.fpr) == [
            n / 100 for n in range(101)
        ]
        assert (
            curve.tpr.between(min_tpr, max_tpr).all()
            and curve.tpr.is_monotonic_increasing
            and curve.tpr.iloc[-1] == 1
        )


def test_approximate_roc_is_within_tolerance_for_clustered_and_tied_scores(
    spark, difficult
):
    df = spark.createDataFrame(difficult).repartition(5)
    assert_auc_is_close(evaluation.roc_auc_approx(df, ["model_name"]), difficult)
    assert_curve_is_close(evaluation.roc_curve_approx(df, ["model_name"]), difficult)


def test_approximate_roc_is_within_tolerance_for_prediction_log(spark, tables):
    predictions_pdf = run_sql(
        f"WITH {sql.PREDICTIONS_CTE} FROM predictions", tables
    ).to_pandas()
    assert_auc_is_close(plans.roc_auc_approx(spark, tables), predictions_pdf)
    assert_curve_is_close(plans.roc_curve_approx(spark, tables), predictions_pdf)


def test_correlations_match_pandas_across_partitions(spark):
    rng = np.random.default_rng(0)
    x = np.sort(rng.normal(size=500))
    pdf = pd.DataFrame(
        {
            "x": x,
            "far": 1e6 + x + rng.normal(size=500),
            "upper half": np.where(x > 0, rng.normal(x), np.nan),
            "step": np.where(x > 0, 0.1, 0.7),
            "absent": np.nan,
        }
    )
    result = correlation_matrix(
        spark.createDataFrame(pdf).repartitionByRange(6, "x"), list(pdf)
    ).toPandas()
    matrices = result.pivot(index="column_a", columns="column_b")
    columns = list(pdf)
    non_null_mask = pdf.notna().astype(int)
    np.testing.assert_allclose(
        matrices.correlation.loc[columns, columns], pdf.corr(), atol=1e-9
    )
    np.testing.assert_array_equal(
        matrices.n_rows.loc[columns, columns], non_null_mask.T @ non_null_mask
    )
