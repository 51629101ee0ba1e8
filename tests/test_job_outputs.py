"""Tests for job side outputs and rerun behaviour."""

import shutil

import numpy as np
import pandas as pd
import pytest
from ebbline.jobs import datasets, monitoring, registry, serving, tracking
from ebbline.operators import history
from ebbline.operators.encoding import Encoding
from ebbline.plans import preparation_sql
from ebbline.plans import shared_sql as sql
from ebbline.schema import CATEGORICAL, NUMERIC
from ebbline.session import get_shared_dir
from ebbline.sources import files
from ebbline.sources.quality_log import log_path, scan_metrics_log
from ebbline.sources.tables import read_table, table_path
from tests.awkward_tables import make_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    to_indexed_pandas,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def read_problems(spark, output_dir: str, table: str) -> set[str]:
    return {row.problem for row in read_table(spark, output_dir, table).collect()}


def test_ingest_overwrites_previous_load(spark, tiny, awkward, output):
    for input_dir in (tiny, awkward):
        datasets.ingest_subscriber_csv(spark, input_dir, output)
    ids = sorted(
        row.customer_id
        for row in spark.read.parquet(table_path(output, "subscribers")).collect()
    )
    report_df = read_table(spark, output, "load_report").select(
        "n_rows", "n_columns", "customer_id"
    )
    assert len(ids) == 450 and collect_sorted_rows(report_df) == [
        (450, 21, customer_id) for customer_id in ids[:5]
    ]


def test_holdout_has_20_percent_of_rows_and_preserves_feature_names(
    spark, tiny, awkward, output
):
    datasets.save_holdout_snapshot(spark, tiny, output)
    actual = to_indexed_pandas(datasets.save_holdout_snapshot(spark, awkward, output))
    complete_pdf = to_indexed_pandas(
        run_sql(f"WITH {sql.COMPLETE_CTE} FROM complete", awkward)
    )
    expected = pd.get_dummies(complete_pdf[[*NUMERIC, *CATEGORICAL]], dtype=float)
    np.testing.assert_array_equal(
        np.column_stack([actual[list(NUMERIC)], np.stack(actual.indicators)]), expected
    )
    holdout_pdf = to_indexed_pandas(spark.read.parquet(table_path(output, "holdout")))
    assert list(holdout_pdf.index) == list(actual.index[actual.in_snapshot]) and len(
        holdout_pdf
    ) == -(-len(actual) // 5)
    assert Encoding.load(spark, table_path(output, "holdout")).names == list(expected)


def test_serving_records_rejected_requests_and_skipped_models(spark, awkward, output):
    serving.serve_production_models(spark, awkward, output)
    invalid_requests_sql = f"SELECT request_id, errors FROM ({preparation_sql.VALIDATED_REQUESTS}) WHERE NOT is_valid"
    assert assert_matches_sql(
        read_table(spark, output, "rejected_requests").drop("received_at"),
        invalid_requests_sql,
        awkward,
    )
    assert read_problems(spark, output, "skipped_models") == {
        "unknown feature",
        "missing value",
    }


def test_every_request_gets_one_response(spark, awkward, output):
    prediction = serving.serve_best_run_models(spark, awkward, output).first()
    responses = {
        row.request_id: row for row in read_table(spark, output, "responses").collect()
    }
    assert len(responses) == read_table(spark, output, "responses").count() == 300
    assert {(row.success, row.error is None) for row in responses.values()} == {
        (True, True),
        (False, False),
    }
    assert (
        responses[prediction.request_id].predictions[prediction.model_name]
        == prediction.verdict
    )
    assert (
        responses[prediction.request_id].probabilities[prediction.model_name]
        == prediction.churn_percent
    )


def test_all_requests_fail_when_no_model_is_available(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path / "input", **{**make_edge_case_tables(), "stored_models": []}
    )
    assert serving.serve_best_run_models(spark, input_dir, output).isEmpty()
    outcomes_df = (
        read_table(spark, output, "responses").groupBy("success", "error").count()
    )
    assert collect_sorted_rows(outcomes_df) == [(False, "No model is available", 300)]


def test_monitoring_rerun_appends_to_dashboard_log(spark, awkward, output):
    assert monitoring.report_on_log(spark, log_path(output), output).isEmpty()
    for _ in range(2):
        batches_pdf = monitoring.monitor_production_models(
            spark, awkward, output
        ).toPandas()
    report_pdf = monitoring.report_on_log(spark, log_path(output), output).toPandas()
    assert set(report_pdf.n_batches) == {2 * batches_pdf.batch_no.max()}
    assert (
        read_table(spark, output, "monitoring_report").count()
        == 4 * batches_pdf.model_name.nunique()
    )
    assert read_table(spark, output, "rolling_series").where(
        "minimum = 0.8"
    ).count() == 8 * len(batches_pdf)


def test_trial_batches_are_written_to_log_and_run_metrics(spark, awkward, output):
    averages_pdf = monitoring.monitor_best_trials(spark, awkward, output).toPandas()
    assert (
        scan_metrics_log(spark, log_path(output)).where("logged_at IS NOT NULL").count()
        == averages_pdf.n_batches.sum()
    )
    metrics_df = read_table(spark, output, "run_metrics").where(
        "metric_key = 'monitoring_f1'"
    )
    mean_f1_by_run = dict(metrics_df.groupBy("run_uuid").avg("metric_value").collect())
    assert mean_f1_by_run == pytest.approx(
        dict(zip(averages_pdf.run_uuid, averages_pdf.f1))
    )


def test_monitoring_metrics_are_appended_to_run_metrics(spark, awkward, output):
    metrics_df = monitoring.log_monitoring_to_runs(spark, awkward, output)
    assert collect_sorted_rows(
        read_table(spark, output, "run_metrics")
    ) == collect_sorted_rows(metrics_df.drop("entry_id"))


def test_invalid_registry_requests_are_reported(spark, awkward, output):
    registry.register_requested_runs(spark, awkward, output)
    registry.apply_stage_changes(spark, awkward, output)
    assert read_problems(spark, output, "rejected_registrations") == {
        "no run",
        "unknown run",
    }
    assert read_problems(spark, output, "rejected_transitions") == {
        "unknown version",
        "unknown stage",
    }


@pytest.fixture
def store(awkward, tmp_path) -> str:
    """Copy the edge-case tables into Parquet directories so that jobs can update them in place."""
    for name in [*history.HISTORY_TABLES, "model_versions", "registry_requests"]:
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(
            f"{awkward}/{name}.parquet", tmp_path / f"{name}.parquet" / "part-0.parquet"
        )
    return str(tmp_path)


def test_in_place_promotion_rerun_increments_version_and_archives_previous(
    spark, store
):
    first, second = (
        to_indexed_pandas(registry.promote_best_runs(spark, store, store), "model_name")
        for _ in range(2)
    )
    assert set(first.outcome) == {"SUCCESS", "FAILED VALIDATION", "ERROR"}
    assert second.new_version.equals(first.new_version + 1)
    assert list(second.n_archived) == list(first.outcome == "SUCCESS")


def test_apply_stage_changes_is_idempotent(spark, store):
    first, second = (
        collect_sorted_rows(registry.apply_stage_changes(spark, store, store))
        for _ in range(2)
    )
    assert first == second


def test_close_running_runs_is_idempotent(spark, store):
    first, second = (
        tracking.close_running_runs(spark, store, store).where("closed").count()
        for _ in range(2)
    )
    assert first > 0 and second == 0


def test_close_running_runs_creates_missing_experiment_once(spark, store):
    initial_count = read_table(spark, store, "experiments").count()
    for _ in range(2):
        assert (
            tracking.close_running_runs(spark, store, store, experiment="new")
            .where("closed")
            .isEmpty()
        )
    assert (
        read_table(spark, store, "experiments")
        .select("experiment_id")
        .distinct()
        .count()
        == initial_count + 1
    )


@pytest.mark.parametrize(
    "job", [serving.serve_best_run_models, registry.register_requested_runs]
)
def test_job_with_output_path_leaves_no_temp_tables(spark, awkward, output, job):
    initial_files = set(files.names(spark, get_shared_dir(spark)))
    assert job(spark, awkward, output).count() > 0
    assert set(files.names(spark, get_shared_dir(spark))) <= initial_files
