"""Jobs that update the model registry. Each overwrites ``model_versions`` with the full merged table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbline.operators import registry
from ebbline.operators.history import History
from ebbline.schema import PRODUCTION
from ebbline.session import new_shared_path
from ebbline.sources.tables import (
    materialize,
    read_table,
    read_tables,
    releases_scratch,
    replace_table,
    replace_tables,
)


def promote(
    history: History, versions: DataFrame, output_dir: str, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``promotions`` table (one outcome per model) and the updated registry."""
    plan = replace_table(
        registry.build_promotion_plan(history, versions, threshold),
        output_dir,
        "promotions",
    )
    return plan, replace_table(
        registry.apply_promotions(versions, plan), output_dir, "model_versions"
    )


def _promote_from_dir(
    spark: SparkSession, input_dir: str, output_dir: str | None, threshold: float
) -> tuple[DataFrame, DataFrame]:
    versions = read_table(spark, input_dir, "model_versions")
    return promote(
        History.read(spark, input_dir),
        versions,
        output_dir or new_shared_path(spark, "promotion"),
        threshold,
    )


def promote_best_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: float = registry.GATE_THRESHOLD,
) -> DataFrame:
    """Register each experiment's best run and promote or archive it based on ROC AUC. Returns one row per model."""
    return _promote_from_dir(spark, input_dir, output_dir, threshold)[0]


def registry_after_promotion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: float = registry.GATE_THRESHOLD,
) -> DataFrame:
    """Run the same promotion as ``promote_best_runs`` and return the full updated registry."""
    return _promote_from_dir(spark, input_dir, output_dir, threshold)[1]


@releases_scratch
def register_requested_runs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the requested runs as new Production model versions, in request order.

    Requests without a known run are written to ``rejected_registrations``.
    """
    requests, runs, versions = read_tables(
        spark, input_dir, "registry_requests", "runs", "model_versions"
    )
    validated_requests = materialize(registry.validate_registrations(requests, runs))
    accepted_requests = validated_requests.where("problem IS NULL").withColumn(
        "current_stage", lit(PRODUCTION)
    )
    new_versions = registry.assign_versions(
        versions, accepted_requests, ["requested_at", "change_id"]
    )
    merged_versions, _ = replace_tables(
        output_dir or new_shared_path(spark, "registry"),
        model_versions=versions.unionByName(
            new_versions.select(*versions.columns, "change_id"),
            allowMissingColumns=True,
        ),
        rejected_registrations=validated_requests.where("problem IS NOT NULL"),
    )
    return merged_versions


def apply_stage_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge requested stage transitions into the registry, applying the latest request for each version.

    Requests for an unknown version or stage are written to ``rejected_transitions``.
    """
    requests, versions = read_tables(
        spark, input_dir, "registry_requests", "model_versions"
    )
    merged_versions, _ = replace_tables(
        output_dir or new_shared_path(spark, "registry"),
        model_versions=registry.apply_stage_changes(versions, requests).drop(
            "changed_at"
        ),
        rejected_transitions=registry.rejected_transitions(requests, versions),
    )
    return merged_versions
