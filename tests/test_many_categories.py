"""High-cardinality tests: thousands of synthetic misspellings each get their own one-hot indicator."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from ebbline.jobs import datasets, datasets_sql, training
from ebbline.plans import preparation, preparation_sql
from ebbline.plans import shared_sql as sql
from ebbline.schema import CATEGORICAL, NUMERIC
from ebbline.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    to_indexed_pandas,
    get_physical_plan,
    run_sql,
    write_tables,
)
from tests.test_encoding import standardise

NUM_RARE_CATEGORIES = 6000
MISSPELLED_COLUMNS = (
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "streaming_tv",
    "streaming_movies",
)


@pytest.fixture(scope="module")
def strays(small, tmp_path_factory) -> str:
    subscribers = pq.read_table(f"{small}/subscribers.parquet")[:1500].to_pylist()
    for i, row in enumerate(
        subscribers[: NUM_RARE_CATEGORIES // len(MISSPELLED_COLUMNS)]
    ):
        row.update(dict.fromkeys(MISSPELLED_COLUMNS, f"stray 'é{i}"))
    requests = pq.read_table(f"{small}/score_requests.parquet")[:20].to_pylist()
    return write_tables(
        tmp_path_factory.mktemp("strays"),
        subscribers=subscribers,
        score_requests=requests,
    )


def test_one_hot_encoding_matches_pandas_with_bounded_plan_size(spark, strays):
    categories = to_indexed_pandas(run_sql("FROM subscribers", strays))[
        list(CATEGORICAL)
    ]
    encoded_df = preparation.one_hot_encode(spark, strays)
    drop_first = pd.get_dummies(categories, drop_first=True)
    assert (
        get_physical_plan(encoded_df).count("<=>") < 200
        and drop_first.shape[1] > NUM_RARE_CATEGORIES
    )
    actual = to_indexed_pandas(encoded_df)
    np.testing.assert_array_equal(
        np.stack(actual.indicators), pd.get_dummies(categories)
    )
    np.testing.assert_array_equal(np.stack(actual.indicators_drop_first), drop_first)
    np.testing.assert_array_equal(
        np.stack(to_indexed_pandas(preparation.prep_dummy(spark, strays)).indicators),
        drop_first,
    )


def test_scaled_features_and_holdout_match_pandas(spark, strays, output):
    complete = to_indexed_pandas(
        run_sql(f"WITH {sql.COMPLETE_CTE} FROM complete", strays)
    )
    features = pd.get_dummies(complete[[*NUMERIC, *CATEGORICAL]], dtype=float)
    scaled = to_indexed_pandas(preparation.prep_scaled(spark, strays))
    np.testing.assert_allclose(
        np.stack(scaled.features), standardise(features, scaled.split), atol=1e-9
    )
    snapshot = to_indexed_pandas(datasets.save_holdout_snapshot(spark, strays, output))
    np.testing.assert_array_equal(
        np.stack(snapshot.indicators), features.drop(columns=list(NUMERIC))
    )


def test_ordinal_and_fitted_encodings_match_sql(spark, strays, output):
    assert assert_matches_sql(
        preparation.prep_ordinal(spark, strays),
        preparation_sql.ORDINAL_SUBSCRIBERS,
        strays,
    )
    encoded_df = datasets.apply_fitted_encoding(spark, strays, output)
    assert assert_matches_sql(encoded_df, datasets_sql.REQUEST_INDICATORS, strays)


def test_all_model_families_train_on_high_cardinality_features(spark, strays, output):
    aucs = to_indexed_pandas(
        training.train_default_models(spark, strays, output), "family"
    ).roc_auc
    assert aucs.boosted > 0.75 and aucs.logistic > 0.75 and aucs.forest > 0.7
