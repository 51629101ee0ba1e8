"""Compare job results with reference queries for every job that has an exact SQL equivalent."""

import pytest

from ebbline.jobs import (
    backfills,
    backfills_sql,
    datasets,
    datasets_sql,
    monitoring,
    monitoring_sql,
    registry,
    registry_sql,
    serving,
    serving_sql,
    tracking,
    tracking_sql,
)
from ebbline.operators.scoring import NoUsableModel
from ebbline.plans.monitoring_sql import LOG_DRIFT, LOG_SUMMARY
from tests.helpers import assert_matches_sql_on

CASES = {
    datasets.ingest_subscriber_csv: datasets_sql.LOADED_SUBSCRIBERS,
    datasets.apply_fitted_encoding: datasets_sql.REQUEST_INDICATORS,
    serving.serve_production_models: serving_sql.PRODUCTION_PREDICTIONS,
    serving.serve_best_run_models: serving_sql.BEST_RUN_PREDICTIONS,
    monitoring.monitor_production_models: monitoring_sql.PRODUCTION_BATCHES,
    monitoring.monitor_best_trials: monitoring_sql.BEST_TRIAL_QUALITY,
    monitoring.append_and_read_monitor_log: monitoring_sql.TYPED_LOG,
    monitoring.monitoring_report: monitoring_sql.DASHBOARD,
    monitoring.log_monitoring_to_runs: monitoring_sql.MONITORING_POINTS,
    registry.promote_best_runs: registry_sql.PROMOTIONS,
    registry.registry_after_promotion: registry_sql.PROMOTED_REGISTRY,
    registry.register_requested_runs: registry_sql.REGISTRY_WITH_REQUESTED_RUNS,
    registry.apply_stage_changes: registry_sql.REGISTRY_WITH_TRANSITIONS,
    tracking.tracking_report: tracking_sql.RUN_QUALITY,
    tracking.close_running_runs: tracking_sql.RUNS_AFTER_CLOSING,
    backfills.stream_score_requests: backfills_sql.TIMESTAMPED_PREDICTIONS,
    backfills.stream_batch_metrics: backfills_sql.FULL_BATCHES,
    backfills.stream_rolling_metrics: backfills_sql.ROLLING_MEANS_WITH_BREACHES,
    backfills.stream_stage_changes: backfills_sql.LIVE_REGISTRY,
    backfills.stream_latest_run_metrics: backfills_sql.LATEST_METRICS,
    backfills.stream_drift: LOG_DRIFT,
    backfills.stream_monitoring_summary: LOG_SUMMARY,
}
JOBS_REQUIRING_MODEL = [
    serving.serve_production_models,
    backfills.stream_score_requests,
]


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, small, awkward, empty, job
):
    input_dirs = (
        [small, awkward] if job in JOBS_REQUIRING_MODEL else [small, awkward, empty]
    )
    sample_row_count, edge_case_row_count, *_ = assert_matches_sql_on(
        spark, job, CASES[job], input_dirs
    )
    assert sample_row_count > 0 and edge_case_row_count > 0


@pytest.mark.parametrize("job", JOBS_REQUIRING_MODEL, ids=lambda job: job.__name__)
def test_serving_without_a_usable_model_fails(spark, empty, job):
    with pytest.raises(NoUsableModel):
        job(spark, empty)
