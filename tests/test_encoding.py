import numpy as np
import pandas as pd
import pytest

from ebbline import recipes
from ebbline.operators import encoding
from ebbline.operators.encoding import Encoding
from ebbline.plans import preparation
from ebbline.plans import shared_sql as sql
from ebbline.schema import CATEGORICAL, CONTINUOUS, ALLOWED_VALUES, KEY, NUMERIC
from ebbline.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    to_indexed_pandas,
    collect_column,
    make_indexed_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def letters(spark):
    return make_indexed_df(spark, "g string", ["b", "a", None, "C"])


@pytest.mark.parametrize(
    "limit", [encoding.MAX_INLINED_CODES, 2], ids=["inlined", "joined"]
)
def test_label_encode_uses_code_point_order(letters, limit):
    assert collect_sorted_rows(encoding.label_encode(letters, ["g"], limit)) == [
        (0, 2),
        (1, 1),
        (2, None),
        (3, 0),
    ]


@pytest.mark.parametrize("size", [3, 40])
def test_indicators_decode_to_original_categories(spark, size):
    values = ["", 'it\'s \\ "é😀"\n', *map(str, range(size - 2))]
    encoder = Encoding.of_indicators({"g": values})
    encoded_df = make_indexed_df(spark, "g string", [*values, None, "unknown"]).select(
        "id", encoder.indicators()
    )
    assert (
        collect_column(encoded_df, "indicators")
        == np.eye(size + 2, size, dtype=int).tolist()
    )
    assert collect_column(encoded_df.withColumns(encoder.categories()), "g") == [
        *values,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "operator, drop_first",
    [(encoding.one_hot, False), (encoding.one_hot_drop_first, True)],
)
def test_one_hot_matches_pandas(spark, operator, drop_first):
    df = make_indexed_df(spark, "g string", ["b", "a.`x`", None, "C (auto)", "", "b"])
    expected = pd.get_dummies(df.toPandas(), drop_first=drop_first, dtype="int32")
    pd.testing.assert_frame_equal(operator(df, ["g"]).toPandas(), expected)


def test_one_hot_rejects_case_insensitive_column_name_collisions(spark):
    with pytest.raises(ValueError, match="collide"):
        encoding.one_hot(make_indexed_df(spark, "g string", ["a", "A"]), ["g"])


def test_out_of_vocabulary_values_encode_as_all_zeros(letters):
    assert collect_sorted_rows(
        encoding.one_hot_encode_with_vocabulary(letters, {"g": ["a", "z"]})
    ) == [(0, 0, 0), (1, 1, 0), (2, 0, 0), (3, 0, 0)]


def test_columns_are_aligned(letters):
    aligned_df = encoding.align_columns(letters, ["new one", "id"])
    assert (aligned_df.columns, collect_sorted_rows(aligned_df)[-1]) == (
        ["new one", "id"],
        (0, 3),
    )


def test_scaling_uses_population_standard_deviation(spark):
    df = make_indexed_df(spark, "x int", [1, 2, 3, None])
    assert collect_column(encoding.standard_scale(df, ["x"]), "x") == pytest.approx(
        [-1.224745, 0, 1.224745, None]
    )
    assert collect_column(
        encoding.standard_scale(df, ["x"], fit_on=df.where("x < 3")), "x"
    ) == [-1, 1, 3, None]


def test_constant_column_scales_to_exactly_zero(spark):
    constant_df = spark.range(0, 1000, 1, 7).selectExpr("0.1D AS x")
    assert collect_sorted_rows(
        encoding.standard_scale(constant_df, ["x"]).distinct()
    ) == [(0,)]


def test_interaction_terms_do_not_overflow(spark):
    interactions_df = encoding.add_interaction_terms(
        make_indexed_df(spark, "x int", [0, 2**31 - 1]), ["id", "x"], ["x_x", "id_x"]
    )
    assert collect_sorted_rows(interactions_df) == [
        (0, 0),
        (float((2**31 - 1) ** 2), 2**31 - 1),
    ]


def test_reloaded_encoding_produces_same_features_without_shuffle(
    spark, awkward, output
):
    prepared_df, encoder = recipes.prep_ordinal(
        read_table(spark, awkward, "subscribers")
    )
    encoder.save(spark, output)
    encoded_df = prepared_df.select(KEY, Encoding.load(spark, output).vector())
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert_rows(
        encoded_df, collect_sorted_rows(prepared_df.select(KEY, encoder.vector()))
    )


def test_allowed_values_produce_expected_feature_counts():
    assert len(recipes.SCORING_ENCODING.names) == 45
    assert len(Encoding.of_indicators(ALLOWED_VALUES, drop_first=True).names) == 26


def test_indicator_arrays_store_feature_names_in_metadata(spark, awkward):
    names = (
        preparation.one_hot_encode(spark, awkward)
        .schema["indicators"]
        .metadata["names"]
    )
    assert names == list(
        pd.get_dummies(
            to_indexed_pandas(run_sql("FROM subscribers", awkward))[list(CATEGORICAL)]
        )
    )


def standardise(features: pd.DataFrame, split: pd.Series) -> pd.DataFrame:
    assert (split == "test").sum() == -(-len(split) // 5)
    train = features[split == "train"]
    return (features - train.mean()) / train.std(ddof=0).replace(0, 1)


def test_dummy_recipe_matches_pandas(spark, tables):
    actual = to_indexed_pandas(preparation.prep_dummy(spark, tables))
    parsed_pdf = to_indexed_pandas(
        run_sql(f"WITH {sql.PARSED_CTE} FROM parsed", tables)
    )
    imputed_pdf = parsed_pdf[list(CONTINUOUS)].fillna(
        {"total_charges": parsed_pdf.total_charges.mean()}
    )
    np.testing.assert_allclose(
        actual[list(CONTINUOUS)], standardise(imputed_pdf, actual.split), atol=1e-9
    )
    np.testing.assert_array_equal(
        actual.label, parsed_pdf.churn.map({"Yes": 1, "No": 0})
    )
    np.testing.assert_array_equal(actual.senior_citizen, parsed_pdf.senior_citizen)
    np.testing.assert_array_equal(
        np.stack(actual.indicators),
        pd.get_dummies(parsed_pdf[list(CATEGORICAL)], drop_first=True),
    )


def test_scaled_recipe_matches_pandas(spark, tables):
    actual = to_indexed_pandas(preparation.prep_scaled(spark, tables))
    complete_pdf = to_indexed_pandas(
        run_sql(f"WITH {sql.COMPLETE_CTE} FROM complete", tables)
    )
    features_pdf = pd.get_dummies(complete_pdf[[*NUMERIC, *CATEGORICAL]], dtype=float)
    np.testing.assert_allclose(
        np.stack(actual.features), standardise(features_pdf, actual.split), atol=1e-9
    )
    np.testing.assert_array_equal(actual.label, complete_pdf.label)
    assert set(actual.n_features) == {features_pdf.shape[1]}
