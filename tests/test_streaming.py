"""Streams end in the same state however they are cut, stopped or repeated."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbline.jobs import backfills, backfills_sql
from ebbline.plans import monitoring_sql
from ebbline.session import run_concurrently
from ebbline.sources.quality_log import log_path, scan_metrics_log
from ebbline.sources.tables import materialize
from ebbline.streaming import monitoring, scoring, sinks, tracking
from ebbline.streaming import replay as replaying
from ebbline.streaming.replay import replay
from tests.helpers import assert_matches_sql, collect_column, collect_sorted_rows

STREAM_CASES = {
    backfills.stream_score_requests: backfills_sql.TIMESTAMPED_PREDICTIONS,
    backfills.stream_batch_metrics: backfills_sql.FULL_BATCHES,
    backfills.stream_rolling_metrics: backfills_sql.ROLLING_MEANS_WITH_BREACHES,
    backfills.stream_drift: monitoring_sql.LOG_DRIFT,
    backfills.stream_monitoring_summary: monitoring_sql.LOG_SUMMARY,
    backfills.stream_stage_changes: backfills_sql.LIVE_REGISTRY,
    backfills.stream_latest_run_metrics: backfills_sql.LATEST_METRICS,
}

ORDER_COLUMNS = {
    "score_requests": "request_id",
    "prediction_log": "prediction_id",
    "monitor_log": "entry_id",
    "registry_requests": "change_id",
    "run_metrics": "logged_time",
}


def crashing_after_its_writes(stream, folder, process):
    def process_and_crash(arrived, batch_id):
        process(arrived, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    return sinks.for_each_batch(stream, folder, process_and_crash)


def in_four_deliveries(table, *arguments):
    replay(table, *arguments, rows_per_delivery=-(-table.count() // 4))


@pytest.fixture(scope="module")
def resumed(spark, awkward, tmp_path_factory):
    """Each stream's folder and result, after it crashed in the second of four micro-batches and ran again."""
    folders = {job: tmp_path_factory.mktemp(job.__name__) for job in STREAM_CASES}
    runs = [
        partial(job, spark, awkward, str(folder)) for job, folder in folders.items()
    ]

    def until_the_crash(run):
        with pytest.raises(StreamingQueryException, match="power cut"):
            run()

    with pytest.MonkeyPatch.context() as patch:
        for module in (backfills, replaying):
            patch.setattr(module, "replay", in_four_deliveries)
        with patch.context() as crash:
            for module in (monitoring, scoring, tracking):
                crash.setattr(module, "for_each_batch", crashing_after_its_writes)
            run_concurrently(spark, [partial(until_the_crash, run) for run in runs])
        return dict(
            zip(STREAM_CASES, zip(folders.values(), run_concurrently(spark, runs)))
        )


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_a_crash_before_the_commit_loses_and_doubles_nothing(resumed, awkward, job):
    folder, result = resumed[job]
    assert assert_matches_sql(result, STREAM_CASES[job], awkward)
    # Equal times share a delivery, and the metric points have only a few.
    deliveries = 3 if job is backfills.stream_latest_run_metrics else 4
    assert len(list((folder / "checkpoint" / "commits").glob("[0-9]*"))) == deliveries


@pytest.mark.parametrize("grows_by", ["new files", "rewriting"])
def test_rows_that_arrive_during_a_stop_are_taken_on(
    spark, awkward, tmp_path, grows_by
):
    folder = tmp_path / "in put"
    shutil.copytree(
        awkward,
        folder,
        ignore=shutil.ignore_patterns(*(f"{name}.parquet" for name in ORDER_COLUMNS)),
    )
    tables = {
        name: pq.read_table(f"{awkward}/{name}.parquet").sort_by(order)
        for name, order in ORDER_COLUMNS.items()
    }
    for is_rerun in (False, True):
        for name, table in tables.items():
            path = folder / f"{name}.parquet"
            half = len(table) // 2
            if grows_by == "rewriting":
                pq.write_table(table if is_rerun else table[:half], path)
            else:
                path.mkdir(exist_ok=True)
                pq.write_table(
                    table[half:] if is_rerun else table[:half],
                    path / f"part-{is_rerun:d}.parquet",
                )
        runs = [
            partial(job, spark, str(folder), str(tmp_path / job.__name__))
            for job in STREAM_CASES
        ]
        results = run_concurrently(spark, runs)
    assert all(
        assert_matches_sql(result, sql, awkward)
        for result, sql in zip(results, STREAM_CASES.values())
    )


@pytest.mark.parametrize("batch_size", [1, 4])
def test_batches_fill_across_micro_batches(spark, output, batch_size):
    predictions = spark.range(10).selectExpr(
        "id", "'m' AS model_name", "1 AS label", "double(id >= 4) AS probability"
    )
    job = partial(
        monitoring.stream_batch_metrics,
        folder=output,
        by=["model_name"],
        order_by=["id"],
    )
    replay(
        materialize(predictions),
        "id",
        output,
        partial(job, batch_size=batch_size),
        rows_per_delivery=2,
    )
    recalls = collect_column(
        scan_metrics_log(spark, log_path(output)), "recall", "entry_id"
    )
    assert recalls == ([0] * 4 + [1] * 6 if batch_size == 1 else [0, 1])


def test_any_reader_finds_one_current_row_per_key_after_every_upsert(spark, output):
    table = sinks.KeyedTable(output, "t", ["key"], ["version"])
    schema = "version int, key int, x string"
    table.upsert(spark.createDataFrame([(0, key, "0") for key in range(20)], schema))
    before = set(table.read(spark).inputFiles())
    for version, current in [(1, 1), (3, 3), (2, 3), (3, 3), (None, 3)]:
        table.upsert(spark.createDataFrame([(version, 0, str(version))], schema))
        plain = spark.read.parquet(f"{output}/t.parquet").drop("bucket")
        assert collect_sorted_rows(plain) == [
            *((0, key, "0") for key in range(1, 20)),
            (current, 0, str(current)),
        ]
    assert len(before - set(plain.inputFiles())) == 1 < len(before)
