import math
import re
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from ebbline.functions.sql_text import literal
from ebbline.operators import cleaning
from tests.helpers import collect_column, make_indexed_df, collect_sorted_rows


def test_coerce_numeric_accepts_only_finite_decimal_strings(spark):
    texts = [
        " ",
        "",
        " 1.5 ",
        "1e3",
        "12d",
        "1_000",
        "NaN",
        "Infinity",
        "0x1p3",
        "1\n",
        "1e999",
        ".5",
        "5.",
        None,
    ]
    coerced_df = cleaning.coerce_numeric(
        make_indexed_df(spark, "x string", texts), ["x"]
    )
    assert collect_column(coerced_df, "x") == [
        None,
        None,
        1.5,
        1000,
        *[None] * 7,
        0.5,
        5,
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789.eE+- \t_d", max_size=6), min_size=150, max_size=150)
)
def test_coerce_numeric_matches_python_parsing(spark, texts):
    def parse(text):
        try:
            number = float(text)
        except ValueError:
            return None
        return (
            number if math.isfinite(number) and not re.search("[\t_]", text) else None
        )

    assert collect_column(
        cleaning.coerce_numeric(make_indexed_df(spark, "x string", texts), ["x"]), "x"
    ) == list(map(parse, texts))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text() | st.floats(allow_nan=False), min_size=20, max_size=20))
def test_values_round_trip_as_sql_literals(spark, values):
    values = [*values, "'", "\\", "${spark.app.name}", "') OR ('"]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_strict_cast_error_includes_column_name(spark):
    assert collect_column(
        cleaning.strict_cast(
            make_indexed_df(spark, "x string", ["3", None]), {"x": "int"}
        ),
        "x",
    ) == [3, None]
    with pytest.raises(
        SparkRuntimeException, match="Column x cannot be cast to int, found 3.5"
    ):
        cleaning.strict_cast(
            make_indexed_df(spark, "x string", ["3.5"]), {"x": "int"}
        ).collect()


def test_selects_columns_by_name_and_type(spark):
    df = spark.createDataFrame(
        [], "`a.b` string, n int, x double, flag boolean, y string"
    )
    assert cleaning.drop_columns(df, ["n", "absent"]).columns == [
        "a.b",
        "x",
        "flag",
        "y",
    ]
    assert cleaning.select_features(df, "y").columns == ["a.b", "n", "x", "flag"]
    assert cleaning.select_features(df, "y", ["x", "a.b"]).columns == ["x", "a.b"]
    assert cleaning.select_by_type(df, "string").columns == ["a.b", "y"]
    assert cleaning.select_by_type(df, "numeric").columns == ["n", "x"]
    with pytest.raises(ValueError, match="Unknown column kind"):
        cleaning.select_by_type(df, "date")


def test_missing_values_are_dropped_or_imputed(spark):
    df = make_indexed_df(spark, "x double", [10.0, None, 30.0, nan, -inf])
    assert collect_column(cleaning.drop_missing(df), "x") == [10, 30]
    assert collect_column(cleaning.impute_mean(df, ["x"]), "x") == [10, 20, 30, 20, 20]
    assert collect_column(
        cleaning.impute_mean(df, ["x"], fit_on=df.where("id = 0")), "x"
    ) == [10, 10, 30, 10, 10]
    assert collect_column(cleaning.impute_expression(df, "x", col("id") * 60), "x") == [
        10,
        60,
        30,
        180,
        240,
    ]
    assert collect_column(cleaning.impute_expression(df, "x", lit(nan)), "x") == [
        10,
        None,
        30,
        None,
        None,
    ]


def test_mapped_and_binary_labels_differ_on_unknown_values(spark):
    df = make_indexed_df(spark, "churn string", ["Yes", "No", "yes", None])
    assert collect_column(
        cleaning.add_mapped_label(df, "churn", {"Yes": 1, "No": 0}), "label"
    ) == [1, 0, None, None]
    assert collect_column(cleaning.add_binary_label(df, "churn", "Yes"), "label") == [
        1,
        0,
        0,
        0,
    ]


def test_preview_returns_shape_and_first_rows(spark):
    preview_df = cleaning.preview_table(
        make_indexed_df(spark, "x string", "cab"), ["x"], 2
    )
    assert collect_sorted_rows(preview_df) == [(3, 2, 1, "a"), (3, 2, 2, "b")]
