"""End-to-end tests for training and tuning jobs, from input tables to persisted runs, models and versions.

Tests that check job behavior rather than model quality replace the tree presets with smaller ones.
"""

import json

import numpy as np
import pandas as pd
import pytest

from ebbline.jobs import life_cycle, training
from ebbline.learning import blocks, forest, presets
from ebbline.learning.classifier import Classifier
from ebbline.learning.settings import Logistic
from ebbline.operators import history
from ebbline.plans import shared_sql as sql
from ebbline.sources.quality_log import scan_metrics_log
from ebbline.sources.tables import read_table
from ebbline.sources.tracking import model_path
from tests.helpers import to_indexed_pandas, pairwise_auc, collect_sorted_rows, run_sql


def read_complete_inputs(folder: str) -> pd.DataFrame:
    fold_expr = "ntile(5) OVER (PARTITION BY label ORDER BY customer_id) AS fold"
    query = f"WITH {sql.COMPLETE_CTE} SELECT customer_id, label, {sql.INPUT_LIST}, {fold_expr} FROM complete"
    return to_indexed_pandas(run_sql(query, folder))


def fit_locally(train_pdf: pd.DataFrame, c: float, balanced: bool = True):
    """Fit L2-regularized logistic regression by iteratively reweighted least squares and return a scoring function."""

    def build_design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), np.stack(pdf.inputs)])

    x = build_design_matrix(train_pdf)
    y = train_pdf.label.to_numpy()
    weights = c * (len(y) / (2 * np.bincount(y)[y]) if balanced else np.ones(len(y)))
    ridge, beta = np.diag([0] + [1] * 45), np.zeros(46)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + ridge,
            x.T @ (weights * (y - p)) - ridge @ beta,
        )
    return lambda pdf: 1 / (1 + np.exp(-(build_design_matrix(pdf) * beta).sum(axis=1)))


def local_fold_aucs(pdf: pd.DataFrame, c: float, balanced: bool = True) -> list[float]:
    folds = pdf.groupby("fold")
    return [
        pairwise_auc(
            holdout_pdf.label, fit_locally(pdf[pdf.fold != k], c, balanced)(holdout_pdf)
        )
        for k, holdout_pdf in folds
    ]


def read_logged_runs(spark, output: str) -> pd.DataFrame:
    """Return one row per run name, with its experiment, latest metrics and tags."""
    run_history = history.History.read(spark, output)
    grouped_runs = history.search_runs(run_history).groupBy(
        "run_uuid", "experiment_name"
    )
    metrics_df = grouped_runs.pivot("metric_key").max("metric_value")
    tags_pdf = run_history.tags.toPandas().pivot(
        index="run_uuid", columns="tag_key", values="tag_value"
    )
    return (
        metrics_df.toPandas()
        .join(tags_pdf, "run_uuid")
        .set_index("run_name")
        .sort_index()
    )


def assert_registered(spark, folder: str, output: str, results: pd.DataFrame) -> None:
    before_df, after_df = (
        read_table(spark, path, "model_versions") for path in (folder, output)
    )
    max_versions = dict(before_df.groupBy("model_name").max("model_version").collect())
    assert list(results.model_version) == [
        max_versions.get(name, 0) + 1 for name in results.index
    ]
    added_df = after_df.exceptAll(before_df).select(
        "model_name", "model_version", "current_stage", "run_uuid"
    )
    run_uuids = read_logged_runs(spark, output).run_uuid
    assert collect_sorted_rows(added_df) == list(
        zip(results.index, results.model_version, results.current_stage, run_uuids)
    )
    assert before_df.exceptAll(after_df).isEmpty()


def test_refits_best_trial_with_valid_regularization(spark, tables, empty, output):
    best_trial_sql = f"""WITH {sql.LATEST_METRICS_CTE} SELECT run_uuid, {sql.parse_number("param_value")} AS c
               FROM experiments JOIN runs USING (experiment_id) JOIN latest USING (run_uuid)
               JOIN run_params USING (run_uuid)
               WHERE experiment_name = 'logistic_regression_experiment' AND metric_key = 'mean_cv_auc'
                 AND metric_value IS NOT NULL AND param_key = 'C' AND c > 0
               ORDER BY metric_value DESC, start_time DESC NULLS LAST, run_uuid LIMIT 1"""
    train_pdf = read_complete_inputs(tables)
    refit = training.refit_best_trial(spark, tables, output).first()
    assert [{"run_uuid": refit.run_uuid, "c": refit.c}] == run_sql(
        best_trial_sql, tables
    ).to_pylist()
    assert refit.train_auc == pytest.approx(
        pairwise_auc(train_pdf.label, fit_locally(train_pdf, refit.c)(train_pdf))
    )
    assert (
        Classifier.load(spark, model_path(output, refit.run_uuid)).model.objective
        == refit.objective
    )
    assert training.refit_best_trial(spark, empty).isEmpty()


def test_worse_retrained_model_does_not_replace_serving_model(
    spark, small, output, monkeypatch
):
    served_models = []
    for c in (1.0, 1e-9):
        monkeypatch.setattr(
            life_cycle, "RETRAINED", {"logistic_retrained": Logistic(C=c)}
        )
        served_models.append(
            life_cycle.retrain_promote_serve_cycle(spark, small, output)
            .where("is_retrained")
            .first()
        )
    assert (
        served_models[0].run_uuid == served_models[1].run_uuid
        and served_models[1].n_answers > 0
    )
