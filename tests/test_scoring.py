import numpy as np
import pytest

from ebbline import recipes, serving
from ebbline.operators.scoring import ModelPanel, add_churn_decision
from ebbline.plans import scoring
from ebbline.plans import shared_sql as sql
from ebbline.schema import KEY
from ebbline.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    make_indexed_df,
    pairwise_auc,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def test_churn_decision_threshold_is_inclusive(spark):
    decisions = add_churn_decision(
        make_indexed_df(spark, "probability double", [0.5, 0.25, 55.0])
    ).drop("id", "probability")
    assert_rows(
        decisions,
        [(1, "Likely to Churn", 50), (0, "Likely to Stay", 25), (None, "Error", 0)],
    )


def test_inlined_scoring_avoids_shuffle_and_matches_join_scoring(spark, awkward):
    features_df, encoding = recipes.prep_scoring(
        read_table(spark, awkward, "subscribers")
    )
    models = serving.stored_models(spark, awkward)
    inlined_df = ModelPanel.of(models).score(features_df, KEY, encoding)
    joined_df = ModelPanel.of(models, max_inlined=2).score(features_df, KEY, encoding)
    assert "Exchange" not in get_physical_plan(
        inlined_df
    ) and "Join" in get_physical_plan(joined_df)
    assert_rows(joined_df, collect_sorted_rows(inlined_df))


def test_noise_robustness_matches_independent_simulation(spark, small):
    complete = run_sql(
        f"WITH {sql.COMPLETE_CTE} SELECT label, {sql.INPUT_LIST} FROM complete", small
    ).to_pandas()
    clean = np.stack(complete.inputs)
    noisy = clean + np.random.default_rng(0).normal(0, 0.1, clean.shape) * (
        np.arange(45) < 3
    )
    models = {
        row.run_uuid: row
        for row in serving.stored_models(spark, small)
        .where("problem IS NULL")
        .collect()
    }
    results = scoring.noise_robustness(spark, small).collect()
    assert {row.run_uuid for row in results} == set(models)
    for row in results:
        model = models[row.run_uuid]
        margins = [
            model.intercept + (features * model.coefficients).sum(axis=1)
            for features in (clean, noisy)
        ]
        aucs = [
            pairwise_auc(complete.label, z if model.gives_probability else z > 0)
            for z in margins
        ]
        assert (row.n_rows, row.clean_auc) == (
            len(complete),
            pytest.approx(aucs[0], abs=1e-9),
        )
        assert (
            row.noisy_auc == pytest.approx(aucs[1], abs=0.01)
            and row.noisy_auc != row.clean_auc
        )
        assert row.flip_share == pytest.approx(
            np.mean((margins[0] > 0) != (margins[1] > 0)), abs=0.005
        )
