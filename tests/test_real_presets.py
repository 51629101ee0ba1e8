"""Model quality tests for the training and tuning jobs with their production presets."""

import json

import pytest

from ebbline.jobs import training


@pytest.fixture(scope="module")
def run(spark, small):
    return lambda job: job(spark, small).toPandas()


@pytest.mark.parametrize(
    "job", [training.train_weighted_baselines, training.train_default_models]
)
def test_holdout_auc_is_in_expected_range(run, job):
    assert run(job).roc_auc.between(0.75, 0.95).all()


def test_released_models_beat_majority_class_baseline(run):
    assert (
        run(training.train_and_register_fixed)[["train_accuracy", "test_accuracy"]]
        > 0.79
    ).all(axis=None)


def test_predictions_correlate_across_model_families(run):
    scores = run(training.score_with_reloaded_models).pivot(
        index="request_id", columns="family", values="probability"
    )
    assert (scores.corr().logistic > 0.75).all()
