import pytest

from ebbline.operators import monitoring
from ebbline.schema import MONITORED_METRICS
from tests.helpers import (
    assert_rows,
    collect_column,
    make_indexed_df,
    collect_sorted_rows,
)


def make_metrics_log(spark, values):
    metrics = [f"double(x) AS {metric}" for metric in MONITORED_METRICS]
    return make_indexed_df(spark, "x string", values).selectExpr("id", *metrics)


def test_last_batch_can_be_partial(spark):
    predictions = spark.range(250).selectExpr(
        "id", "int(id % 2) AS label", "id / 250 AS probability"
    )
    assert collect_column(
        monitoring.compute_batch_metrics(predictions, [], ["id"]), "n_rows", "batch_no"
    ) == [100, 100, 50]


def test_rolling_mean_is_null_when_window_contains_null(spark):
    means = monitoring.rolling_metrics(
        make_metrics_log(spark, [1, 2, 3, None, 5, 6, 7]), [], "id", window=3
    )
    assert collect_column(means, "f1") == [None, None, 2, None, None, None, 6]


def test_metric_equal_to_threshold_is_not_a_breach(spark):
    breaches = monitoring.find_threshold_breaches(
        make_metrics_log(spark, [0.8] * 10 + [0.79]), [], "id"
    )
    assert_rows(breaches, [(10, metric, 0.799) for metric in MONITORED_METRICS])


@pytest.mark.parametrize(
    "values, expected",
    [
        (range(1, 12), (5.5, 6.5, 1, 100 / 5.5)),
        (range(1, 11), (5.5, 5.5, 0, 0)),
        ([0] * 10 + [None] * 10, (0, None, None, 0)),
    ],
)
def test_drift(spark, values, expected):
    drift = monitoring.compute_metric_drift(make_metrics_log(spark, values), [], "id")
    assert_rows(drift, [(metric, *expected) for metric in MONITORED_METRICS])


def test_drift_from_first_and_last_windows_matches_drift_over_all_batches(spark):
    predictions = spark.range(900).selectExpr(
        "id",
        "int(sqrt(id)) AS model",
        "pmod(hash(id), 2) AS label",
        "pmod(hash(-id), 9) / 8 AS probability",
    )
    batches = monitoring.compute_batch_metrics(
        predictions, ["model"], ["id"], batch_size=7
    )
    drift = monitoring.compute_prediction_drift(
        predictions, ["model"], "id", batch_size=7, window=3
    )
    assert_rows(
        drift.drop("n_batches"),
        collect_sorted_rows(
            monitoring.compute_metric_drift(batches, ["model"], "batch_no", 3)
        ),
    )
