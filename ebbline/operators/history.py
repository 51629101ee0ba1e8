"""Queries over run history: experiments, their runs, and the runs' metrics, parameters and tags.

The data can be skewed: one experiment may hold a large share of the runs, and one run of the metric points. Points
are therefore aggregated per run, and runs per experiment, before joining, and queries that keep every row salt
their hot keys. All five tables grow over time, so none is broadcast unconditionally.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from ebbline.functions.numbers import finite_or_null
from ebbline.operators.joins import lookup, lookup_with_auto_broadcast
from ebbline.operators.ordering import add_row_numbers
from ebbline.schema import EVALUATION_METRICS
from ebbline.sources.tables import materialize, read_tables

HISTORY_TABLES = ("experiments", "runs", "run_metrics", "run_params", "run_tags")

# Sort key that determines the latest metric point, applied after NaN is replaced with null.
METRIC_POINT_ORDER = ("step", "logged_time", "metric_value")

# Ascending sort key that puts the newest run first and null start times last.
_NEWEST_FIRST = ("start_time IS NULL", "~start_time", "run_uuid")


class History(NamedTuple):
    """The five tables of a tracking store, from any source."""

    experiments: DataFrame
    runs: DataFrame
    metrics: DataFrame
    params: DataFrame
    tags: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "History":
        return cls(*read_tables(spark, folder, *HISTORY_TABLES))

    def joined(self, other: "History") -> "History":
        """Union two histories table by table, deduplicating experiments."""
        combined = History(*map(DataFrame.unionByName, self, other))
        return combined._replace(experiments=combined.experiments.distinct())

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(HISTORY_TABLES, self))


def _apply_optional_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.where(col(column) == value)


def list_experiments(
    experiments_df: DataFrame, experiment_name: str | None = None
) -> DataFrame:
    """List experiments, optionally filtered by exact name."""
    selected_df = experiments_df.select(
        "experiment_id", "experiment_name", "artifact_location", "lifecycle_stage"
    )
    return _apply_optional_filter(selected_df, "experiment_name", experiment_name)


def _get_experiment_names(
    history: History, experiment_name: str | None = None
) -> DataFrame:
    return list_experiments(history.experiments, experiment_name).select(
        "experiment_id", "experiment_name"
    )


def _get_runs_with_experiment_name(
    history: History, columns: Sequence[str], experiment_name: str | None = None
) -> DataFrame:
    """Return ``experiment_name``, ``run_uuid`` and ``columns`` for the runs of one or all known experiments."""
    runs_df = history.runs.select("experiment_id", "run_uuid", *columns)
    return lookup(
        runs_df, _get_experiment_names(history, experiment_name), ["experiment_id"]
    ).select("experiment_name", "run_uuid", *columns)


def get_experiment_run_metrics(history: History, experiment_name: str) -> DataFrame:
    """Return all metric points for an experiment's runs, with each run's status, start time and end time."""
    run_cols = ["status", "start_time", "end_time"]
    metric_cols = ["metric_key", "metric_value"]
    points_df = lookup(
        history.metrics.select("run_uuid", *metric_cols),
        _get_runs_with_experiment_name(history, run_cols, experiment_name),
        ["run_uuid"],
    )
    return points_df.select("run_uuid", *run_cols, *metric_cols)


def get_run_metric_history(
    metrics_df: DataFrame, run_uuid: str | None = None
) -> DataFrame:
    """Return the metric points of one or all runs, numbered per run in logging order as ``point_no``.

    If present, the ``copy_id`` column breaks ties between exact duplicates.
    """
    order_by = [
        "logged_time",
        "metric_key",
        "step",
        isnull("metric_value"),
        "metric_value",
    ]
    order_by += ["copy_id"] if "copy_id" in metrics_df.columns else []
    numbered_df = add_row_numbers(
        _apply_optional_filter(metrics_df, "run_uuid", run_uuid),
        ["run_uuid"],
        order_by,
        "point_no",
    )
    return numbered_df.select(
        "run_uuid", "point_no", "metric_key", "metric_value", "step", "logged_time"
    )


def run_params(params_df: DataFrame, run_uuid: str) -> DataFrame:
    """Return the parameters of one run."""
    return _apply_optional_filter(params_df, "run_uuid", run_uuid).select(
        "param_key", "param_value"
    )


def run_tags(history: History) -> DataFrame:
    """Return the tags of all known runs."""
    return lookup(history.tags, history.runs, ["run_uuid"], "semi")


def get_run_artifacts(history: History) -> DataFrame:
    """Return each run's experiment name and artifact URI."""
    return _get_runs_with_experiment_name(history, ["artifact_uri"])


def compare_run_params(
    history: History, experiment_name: str | None = None
) -> DataFrame:
    """Return run parameters with their experiment name, optionally filtered to one experiment."""
    params_df = lookup(
        history.params,
        _get_runs_with_experiment_name(history, [], experiment_name),
        ["run_uuid"],
    )
    return params_df.select("experiment_name", "run_uuid", "param_key", "param_value")


def _without_nan(metrics_df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above every number and it would rank as the best value."""
    return metrics_df.withColumn("metric_value", expr("nanvl(metric_value, NULL)"))


def pivot_run_metrics(
    history: History, metric_keys: Sequence[str] = EVALUATION_METRICS
) -> DataFrame:
    """Pivot to one row per run that has any metric point, with the maximum (not the latest) value of each key."""
    max_exprs = [
        F.max(when(col("metric_key") == key, col("metric_value"))).alias(key)
        for key in metric_keys
    ]
    pivoted_df = _without_nan(history.metrics).groupBy("run_uuid").agg(*max_exprs)
    return (
        _get_runs_with_experiment_name(history, [])
        .join(pivoted_df, "run_uuid")
        .select("experiment_name", "run_uuid", *metric_keys)
    )


def get_latest_metrics(
    metrics_df: DataFrame, metric_keys: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest point per run and metric key, by highest step, then time, then value. NaN becomes null."""
    points_df = (
        metrics_df
        if metric_keys is None
        else metrics_df.where(col("metric_key").isin(list(metric_keys)))
    )
    latest_df = (
        _without_nan(points_df)
        .groupBy("run_uuid", "metric_key")
        .agg(F.max(struct(*METRIC_POINT_ORDER)).alias("point"))
    )
    return latest_df.select(
        "run_uuid",
        "metric_key",
        "point.metric_value",
        "point.step",
        "point.logged_time",
    )


def get_latest_metric_value(
    metrics_df: DataFrame, metric_key: str, output_col: str = "metric_value"
) -> DataFrame:
    """Return ``run_uuid`` and each run's latest value of ``metric_key`` as ``output_col``."""
    return get_latest_metrics(metrics_df, [metric_key]).select(
        "run_uuid", col("metric_value").alias(output_col)
    )


def search_runs(
    history: History, experiment_name: str | None = None, status: str | None = None
) -> DataFrame:
    """Return matching runs with their latest metric values, numbered newest first within each experiment."""
    runs_df = _get_runs_with_experiment_name(
        history._replace(runs=_apply_optional_filter(history.runs, "status", status)),
        ["start_time"],
        experiment_name,
    )
    numbered_df = add_row_numbers(
        materialize(runs_df),
        ["experiment_name"],
        [expr(key) for key in _NEWEST_FIRST],
        "run_no",
    )
    joined_df = numbered_df.join(
        get_latest_metrics(history.metrics), "run_uuid", "left"
    )
    return joined_df.select(
        "experiment_name",
        "run_no",
        "run_uuid",
        "start_time",
        "metric_key",
        "metric_value",
    )


def get_best_runs(history: History, metric_keys: Sequence[str]) -> DataFrame:
    """Return the run with the highest latest ``metric_value`` for each experiment and ``metric_key``.

    Runs without a value rank last, and ties go to the newest run. All columns of the selected run are retained.
    """
    candidates_df = history.runs.withColumn(
        "metric_key", explode(lit(list(metric_keys)))
    ).join(
        get_latest_metrics(history.metrics, metric_keys),
        ["run_uuid", "metric_key"],
        "left",
    )
    sort_key = expr(
        f"struct(metric_value IS NULL, -metric_value, {', '.join(_NEWEST_FIRST)})"
    )
    run_struct = struct("metric_value", *history.runs.drop("experiment_id").columns)
    best_df = candidates_df.groupBy("experiment_id", "metric_key").agg(
        min_by(run_struct, sort_key).alias("run")
    )
    return best_df.join(_get_experiment_names(history), "experiment_id").select(
        "experiment_name", "metric_key", "run.*"
    )


def get_best_trials(history: History) -> DataFrame:
    """Return each experiment's best tuning trial with its ``mean_cv_auc``. Runs without it are not trials."""
    best_df = get_best_runs(history, ["mean_cv_auc"]).where("metric_value IS NOT NULL")
    return best_df.drop("metric_key").withColumnRenamed("metric_value", "mean_cv_auc")


def close_running_runs(
    history: History, experiment_name: str, closed_at: int
) -> DataFrame:
    """Return all runs, with the experiment's RUNNING runs set to FINISHED at ``closed_at`` and flagged ``closed``."""
    stopped_df = list_experiments(history.experiments, experiment_name).selectExpr(
        "experiment_id", "true AS is_stopped"
    )
    return (
        lookup_with_auto_broadcast(history.runs, stopped_df, ["experiment_id"], "left")
        .withColumn("closed", expr("(is_stopped AND status = 'RUNNING') IS TRUE"))
        .withColumn("status", expr("if(closed, 'FINISHED', status)"))
        .withColumn(
            "end_time", when(col("closed"), closed_at).otherwise(col("end_time"))
        )
        .select(*history.runs.columns, "closed")
    )


def unpivot_results(
    df: DataFrame,
    metric_cols: Sequence[str],
    logged_time: Column,
    prefix: str = "",
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot rows with a ``run_uuid`` and one column per metric into metric points, dropping missing values."""
    return (
        df.withColumns(
            {
                **{name: finite_or_null(name) for name in metric_cols},
                "logged_time": logged_time,
            }
        )
        .unpivot(
            [*id_cols, "run_uuid", "logged_time"],
            list(metric_cols),
            "metric_key",
            "metric_value",
        )
        .where("metric_value IS NOT NULL")
        .withColumn("metric_key", concat(lit(prefix), "metric_key"))
        .selectExpr(
            *id_cols,
            "run_uuid",
            "metric_key",
            "metric_value",
            "0L AS step",
            "bigint(logged_time)",
        )
    )
