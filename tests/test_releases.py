"""Tests for serving, monitoring and deploying the models produced by the training and tuning jobs."""

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbline import recipes
from ebbline.jobs import deployment, releases
from ebbline.learning.classifier import Classifier
from ebbline.learning.settings import Boosted, Forest
from ebbline.operators.scoring import NoUsableModel
from ebbline.plans import preparation_sql
from ebbline.schema import KEY
from ebbline.serving import Release
from ebbline.sources.quality_log import log_path, scan_metrics_log
from ebbline.sources.tables import read_table
from ebbline.sources.tracking import Run, log_runs, model_path, list_saved_runs
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    to_indexed_pandas,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def served(spark, small, tmp_path_factory):
    """Return the directory and predictions of a release built with the production presets."""
    release_dir = str(tmp_path_factory.mktemp("release"))
    return release_dir, releases.serve_registered_models(spark, small, release_dir)


def test_all_model_families_score_every_valid_request(spark, small, served):
    release_dir, predictions = served
    scores = predictions.toPandas().pivot(
        index="request_id", columns="model_name", values="probability"
    )
    requests = to_indexed_pandas(
        run_sql(preparation_sql.VALIDATED_REQUESTS, small), "request_id"
    )
    assert list(scores) == ["boosted_tuned", "forest_tuned", "logistic_tuned"]
    assert list(scores.index) == list(requests.index[requests.is_valid])
    churn_rate = (
        to_indexed_pandas(run_sql("FROM subscribers", small)).churn == "Yes"
    ).mean()
    assert (
        scores.corr().logistic_tuned.min() > 0.75
        and (scores.mean() - churn_rate).abs().max() < 0.03
    )
    rejected_sql = f"SELECT request_id, errors FROM ({preparation_sql.VALIDATED_REQUESTS}) WHERE NOT is_valid"
    assert assert_matches_sql(
        read_table(spark, release_dir, "rejected_requests").drop("received_at"),
        rejected_sql,
        small,
    )


def test_streaming_matches_batch_after_restart_without_retraining(
    spark, small, served, tmp_path
):
    (release_dir, predictions), requests = served, pq.read_table(
        f"{small}/score_requests.parquet"
    )
    (tmp_path / "score_requests.parquet").mkdir()
    for i, part in enumerate([requests[1000:], requests[:1000]]):
        pq.write_table(part, tmp_path / "score_requests.parquet" / f"part-{i}.parquet")
        streamed_df = releases.stream_registered_models(
            spark, str(tmp_path), release_dir
        )
    assert_rows(
        streamed_df.select(predictions.columns), collect_sorted_rows(predictions)
    )
    assert len(list_saved_runs(spark, release_dir)) == 3


def test_unloadable_models_are_skipped_without_fallback(
    spark, served, tmp_path, output
):
    versions = [
        ("any name", 7, "good"),
        ("broken", 1, "good"),
        ("broken", 2, "bad"),
        ("unsaved", 1, None),
    ]
    release_dir = write_tables(
        tmp_path / "a",
        model_versions=[(*version, None, "Production") for version in versions],
    )
    Release.load(spark, served[0], output).classifiers["forest_tuned"].save(
        spark, model_path(release_dir, "good")
    )
    Path(model_path(release_dir, "bad")).mkdir(parents=True)
    assert Release.load(spark, release_dir, output).versions == {"any name": 7}
    skipped_df = read_table(spark, output, "skipped_models").select(
        "model_name", "problem"
    )
    assert collect_sorted_rows(skipped_df) == [
        ("broken", "cannot be loaded"),
        ("unsaved", "no saved model"),
    ]
    with pytest.raises(NoUsableModel):
        releases.stream_release(spark, write_tables(tmp_path / "b"), output)


def test_holdout_metrics_match_source_rows_without_training_leakage(
    spark, small, output, monkeypatch
):
    train_ids = []

    def release_spy(subscribers, *dirs, original=releases.release_fixed_models):
        train_ids.extend(to_indexed_pandas(subscribers).index)
        original(subscribers, *dirs)

    monkeypatch.setattr(releases, "release_fixed_models", release_spy)
    batches = releases.monitor_saved_holdout(spark, small, output)
    holdout_ids = read_table(spark, output, "holdout").select(KEY)
    subscribers = recipes.get_complete_subscribers(
        read_table(spark, small, "subscribers")
    ).join(holdout_ids, KEY)
    scored = to_indexed_pandas(Release.load(spark, output, output).score(subscribers))
    expected = []
    for name, rows in scored.groupby("model_name"):
        for batch_no, batch in rows.groupby(np.arange(len(rows)) // 100 + 1):
            true_positives = int((batch.label & (batch.probability > 0.5)).sum())
            expected.append(
                (
                    name,
                    batch_no,
                    len(batch),
                    true_positives,
                    pairwise_auc(batch.label, batch.probability),
                )
            )
    assert_rows(
        batches.select("model_name", "batch_no", "n_rows", "tp", "roc_auc"), expected
    )
    assert train_ids and not set(train_ids) & set(scored.index)
    assert all(
        0.75 < auc < 0.95
        for _, auc in batches.groupBy("model_name").avg("roc_auc").collect()
    )
    assert (
        scan_metrics_log(spark, log_path(output)).count()
        == len(expected)
        == 3 * -(-holdout_ids.count() // 100)
    )


def test_deploys_best_tree_trials_with_logged_hyperparameters(
    spark, small, tmp_path, output
):
    forest = {
        "n_estimators": " 1e2",
        "max_depth": None,
        "min_samples_split": "7.0",
        "min_samples_leaf": 4,
    }
    boosted = {
        "n_estimators": 100,
        "max_depth": 3,
        "learning_rate": 0.05,
        "subsample": 0.7,
        "colsample_bytree": 1,
    }
    trials = [
        ("forests", forest, 0.8),
        ("forests", forest | {"min_samples_leaf": 3}, 0.9),
        ("boosters", boosted | {"min_child_weight": 2}, 0.7),
        ("boosters", boosted | {"min_child_weight": 1, "max_depth": None}, 0.9),
        ("boosters", boosted, 0.9),
        ("unscored", {"C": 1, "max_iter": 500}, None),
    ]
    runs = [
        Run(experiment, "trial", 0, params, {"mean_cv_auc": auc})
        for experiment, params, auc in trials
    ]
    log_runs(spark, str(tmp_path), runs)
    families = {
        "forests": "forest",
        "boosters": "boosted",
        "unscored": "logistic",
        "absent": "forest",
    }
    deployed = deployment.deploy_best_trials(
        spark, small, output, families, str(tmp_path)
    ).collect()
    assert [row.run_uuid for row in deployed] == [runs[0].run_uuid, runs[2].run_uuid]
    saved_settings = [
        Classifier.load(spark, model_path(output, row.run_uuid)).settings
        for row in deployed
    ]
    assert saved_settings == [
        Forest(100, 30, 7, 4, "balanced"),
        Boosted(100, 3, 0.05, 0.7, 1.0, 2),
    ]
    assert all(
        0.75 < row.roc_auc < 0.95 and row.tp + row.fp + row.fn + row.tn == row.n_test
        for row in deployed
    )
    expected_skipped = [
        ("absent", "unknown experiment"),
        ("unscored", "no qualifying run"),
    ]
    assert (
        collect_sorted_rows(read_table(spark, output, "skipped_experiments"))
        == expected_skipped
    )
    f1_df = read_table(spark, output, "run_metrics").where(
        "metric_key = 'monitoring_f1'"
    )
    assert (
        f1_df.count()
        == scan_metrics_log(spark, log_path(output)).count()
        == 2 * -(-deployed[0].n_test // 100)
    )
