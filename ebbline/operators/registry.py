"""The model registry as a table: versions, stages, the quality gate and promotion, for all models at once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ebbline.operators.history import History, get_best_runs, get_latest_metric_value
from ebbline.operators.joins import lookup
from ebbline.operators.ordering import Keys, running_sums
from ebbline.schema import ARCHIVED, EXPERIMENT_SUFFIX, PRODUCTION, STAGES, UNSTAGED
from ebbline.sources.tables import materialize

GATE_METRIC = "roc_auc"
GATE_THRESHOLD = 0.75

SUCCESS = "SUCCESS"
FAILED_VALIDATION = "FAILED VALIDATION"
ERROR = "ERROR"

VERSION_KEY = ["model_name", "model_version"]
VERSION_COLUMNS = [*VERSION_KEY, "run_uuid", "source_uri", "current_stage", "status"]


def passes_gate(metric: str, threshold: float = GATE_THRESHOLD) -> Column:
    """Check whether the metric column is strictly above the threshold, treating null as 0."""
    return zeroifnull(metric) > threshold


def apply_quality_gate(
    history: History, metric: str = GATE_METRIC, threshold: float = GATE_THRESHOLD
) -> DataFrame:
    """Return every run with its latest metric value (0 if missing) and a ``passed`` flag."""
    runs_with_metric = history.runs.join(
        get_latest_metric_value(history.metrics, metric), "run_uuid", "left"
    )
    return runs_with_metric.select(
        "run_uuid",
        "experiment_id",
        zeroifnull("metric_value").alias(metric),
        passes_gate("metric_value", threshold).alias("passed"),
    )


def get_latest_versions(versions: DataFrame, stage: str | None = None) -> DataFrame:
    """Return each model's latest version per stage, or in ``stage`` only, with its run and status."""
    filled_df = versions.fillna({"current_stage": UNSTAGED})
    filtered_df = (
        filled_df if stage is None else filled_df.where(col("current_stage") == stage)
    )
    latest = F.max(struct("model_version", "run_uuid", "status")).alias("highest")
    return (
        filtered_df.groupBy("model_name", "current_stage")
        .agg(latest)
        .select("model_name", "current_stage", "highest.*")
    )


def get_available_versions(versions: DataFrame) -> DataFrame:
    """Return ``get_latest_versions`` for all stages, with ``is_newest`` flagging each model's latest version."""
    latest_version = F.max("model_version").over(Window.partitionBy("model_name"))
    return get_latest_versions(versions).withColumn(
        "is_newest", col("model_version") == latest_version
    )


def get_production_versions(versions: DataFrame) -> DataFrame:
    """Return each model's serving version (the latest in Production) and its run."""
    return get_latest_versions(versions, PRODUCTION).select(*VERSION_KEY, "run_uuid")


def get_model_details(versions: DataFrame, model_name: str) -> DataFrame:
    """Return a model's latest version with its run and status, and its ``production_version``.

    The result is empty if the model has no version in Production.
    """
    latest = F.max(struct("model_version", "run_uuid", "status")).alias("newest")
    production_version = F.max(
        when(col("current_stage") == PRODUCTION, col("model_version"))
    ).alias("production_version")
    details = (
        versions.where(col("model_name") == model_name)
        .groupBy("model_name")
        .agg(latest, production_version)
    )
    return details.where("production_version IS NOT NULL").select(
        "model_name", "newest.*", "production_version"
    )


def get_best_run_per_model(history: History, metric: str = GATE_METRIC) -> DataFrame:
    """Return the best run and its ``metric_value`` for each model whose experiment has runs."""
    return _map_experiments_to_models(get_best_runs(history, [metric])).select(
        "model_name", "run_uuid", "metric_value"
    )


def _map_experiments_to_models(experiments: DataFrame) -> DataFrame:
    model_name = expr(
        f"left(experiment_name, length(experiment_name) - {len(EXPERIMENT_SUFFIX)})"
    )
    return experiments.where(
        col("experiment_name").endswith(EXPERIMENT_SUFFIX)
    ).withColumn("model_name", model_name)


def _as_new_versions(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns(
        {"source_uri": expr("'runs:/' || run_uuid || '/model'"), "status": lit("READY")}
    )


def assign_versions(
    versions: DataFrame, candidates: DataFrame, order_by: Keys
) -> DataFrame:
    """Build new registry rows for candidates with a ``model_name``, ``run_uuid`` and ``current_stage``.

    Each gets its model's next version number, computed as a running sum from the highest registered version.
    """
    max_versions = versions.groupBy("model_name").agg(
        F.max("model_version").alias("_highest")
    )
    combined_df = materialize(
        candidates.unionByName(max_versions, allowMissingColumns=True)
    )
    is_candidate = isnull("_highest")
    increment = coalesce("_highest", lit(1))
    numbered_df = running_sums(
        combined_df,
        ["model_name"],
        [is_candidate, *order_by],
        {"model_version": increment},
    )
    return _as_new_versions(numbered_df.where(is_candidate).drop("_highest"))


def validate_registrations(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the distinct registration requests with a ``problem`` column, which is null for valid requests."""
    registrations = requests.where("request_kind = 'register'").select(
        "change_id", "requested_at", "model_name", "run_uuid"
    )
    problem_sql = "CASE WHEN run_uuid IS NULL THEN 'no run' WHEN is_known IS NULL THEN 'unknown run' END"
    joined_df = lookup(
        registrations,
        runs.selectExpr("run_uuid", "true AS is_known"),
        ["run_uuid"],
        "left",
    )
    return joined_df.selectExpr(
        *registrations.columns, f"{problem_sql} AS problem"
    ).distinct()


def _transitions(requests: DataFrame) -> DataFrame:
    transitions = requests.where("request_kind = 'transition'")
    return transitions.select("change_id", "requested_at", *VERSION_KEY, "target_stage")


def rejected_transitions(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """The distinct transition requests that name an unknown version or stage, with that ``problem``."""
    transitions = _transitions(requests)
    problem_sql = f"""CASE WHEN is_known IS NULL THEN 'unknown version'
                       WHEN (target_stage IN {STAGES}) IS NOT TRUE THEN 'unknown stage' END"""
    joined_df = lookup(
        transitions,
        versions.selectExpr(*VERSION_KEY, "true AS is_known"),
        VERSION_KEY,
        "left",
    )
    return (
        joined_df.selectExpr(*transitions.columns, f"{problem_sql} AS problem")
        .where("problem IS NOT NULL")
        .distinct()
    )


def get_latest_transitions(requests: DataFrame) -> DataFrame:
    """Return each version's latest request for a known stage: ``changed_at``, ``change_id`` and ``target_stage``."""
    latest = expr(
        "max(struct(requested_at AS changed_at, change_id, target_stage)) AS last"
    )
    valid_df = _transitions(requests).where(col("target_stage").isin(*STAGES))
    return valid_df.groupBy(*VERSION_KEY).agg(latest).select(*VERSION_KEY, "last.*")


def apply_stage_changes(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply each version's latest transition to the registry, recording its ``change_id`` and ``changed_at``.

    The quality gate is not checked and no other versions are archived.
    """
    joined_df = versions.join(get_latest_transitions(requests), VERSION_KEY, "left")
    return joined_df.withColumn(
        "current_stage", coalesce("target_stage", "current_stage")
    ).drop("target_stage")


def build_promotion_plan(
    history: History, versions: DataFrame, threshold: float = GATE_THRESHOLD
) -> DataFrame:
    """Build a per-model plan for promoting each experiment's best run.

    The run becomes ``new_version``. Its ``outcome`` depends only on the quality gate, not on how the current
    Production version performs. On success, ``n_archived`` Production versions are archived. A model without
    runs has the outcome ERROR.
    """
    experiment_models = _map_experiments_to_models(history.experiments).select(
        "model_name"
    )
    models = (
        versions.unionByName(experiment_models, allowMissingColumns=True)
        .groupBy("model_name")
        .agg(
            expr("zeroifnull(max(model_version)) AS highest"),
            expr(f"count_if(current_stage = '{PRODUCTION}') AS n_production"),
        )
    )
    has_run = col("run_uuid").isNotNull()
    passed = has_run & passes_gate("metric_value", threshold)
    return models.join(get_best_run_per_model(history), "model_name", "left").select(
        "model_name",
        "run_uuid",
        when(has_run, zeroifnull("metric_value")).alias(GATE_METRIC),
        when(has_run, col("highest") + 1).alias("new_version"),
        when(passed, SUCCESS)
        .when(has_run, FAILED_VALIDATION)
        .otherwise(ERROR)
        .alias("outcome"),
        when(passed, col("n_production")).otherwise(0).alias("n_archived"),
    )


def apply_promotions(versions: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan from ``build_promotion_plan`` to the registry, flagging added versions with ``is_new``."""
    succeeded = col("outcome") == SUCCESS
    is_superseded = succeeded & (col("current_stage") == PRODUCTION)
    existing_versions = lookup(
        versions, plan.select("model_name", "outcome"), ["model_name"], "left"
    ).withColumns(
        {
            "current_stage": when(is_superseded, ARCHIVED).otherwise(
                col("current_stage")
            ),
            "is_new": lit(False),
        }
    )
    new_versions = _as_new_versions(plan.where("new_version IS NOT NULL")).withColumns(
        {
            "model_version": col("new_version"),
            "current_stage": when(succeeded, PRODUCTION).otherwise(ARCHIVED),
            "is_new": lit(True),
        }
    )
    return existing_versions.select(*VERSION_COLUMNS, "is_new").union(
        new_versions.select(*VERSION_COLUMNS, "is_new")
    )
