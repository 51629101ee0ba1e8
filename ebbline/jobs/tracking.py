"""Reporting and cleanup jobs for the tracking store."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import history
from ebbline.schema import FAMILY_EXPERIMENTS
from ebbline.session import new_shared_path
from ebbline.sources.tables import releases_scratch, replace_tables
from ebbline.sources.tracking import ensure_experiments

# 2025-07-01T00:00:00Z. Using a fixed timestamp instead of the current time keeps the job deterministic.
DEFAULT_END_TIME_MS = 1_751_328_000_000


def tracking_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    experiment: str | None = None,
) -> DataFrame:
    """Pivot the five evaluation metrics into one row per run and write the sorted result to ``run_quality``.

    Also writes ``experiment_list``, ``artifact_list`` and ``param_list``. If ``experiment`` is given,
    ``param_list`` is filtered to that experiment.
    """
    run_history = history.History.read(spark, input_dir)
    run_quality_df, *_ = replace_tables(
        output_dir or new_shared_path(spark, "tracking"),
        run_quality=history.pivot_run_metrics(run_history).orderBy(
            "experiment_name", "run_uuid"
        ),
        experiment_list=history.list_experiments(run_history.experiments),
        param_list=history.compare_run_params(run_history, experiment).orderBy(
            "experiment_name", "run_uuid", "param_key"
        ),
        artifact_list=history.get_run_artifacts(run_history),
    )
    return run_quality_df


@releases_scratch
def close_running_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    experiment: str = FAMILY_EXPERIMENTS["logistic"],
    closed_at: int = DEFAULT_END_TIME_MS,
) -> DataFrame:
    """Mark an interrupted experiment's RUNNING runs as FINISHED, with end time ``closed_at`` in epoch milliseconds.

    Writes ``runs`` and ``experiments``, creating the experiment if it is missing so that training can resume.
    """
    output_dir = output_dir or new_shared_path(spark, "tracking")
    run_history = history.History.read(spark, input_dir)
    updated_runs_df = history.close_running_runs(run_history, experiment, closed_at)
    runs_df, _ = replace_tables(
        output_dir, runs=updated_runs_df, experiments=run_history.experiments
    )
    ensure_experiments(spark, output_dir, [experiment])
    return runs_df
