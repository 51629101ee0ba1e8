"""Batch scoring jobs that validate a table of JSON requests and score each request with every model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ebbline import recipes, serving
from ebbline.operators.history import History
from ebbline.operators.registry import VERSION_KEY, get_best_run_per_model
from ebbline.operators.scoring import ModelPanel, NoUsableModel, add_churn_decision
from ebbline.schema import FEATURE_TYPES
from ebbline.session import run_concurrently, new_shared_path
from ebbline.sources.tables import (
    materialize,
    read_table,
    read_tables,
    releases_scratch,
    replace_table,
    replace_tables,
)


@releases_scratch
def serve_production_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every valid request with every Production model and write the predictions to the ``answers`` table.

    Invalid requests go to ``rejected_requests`` and unusable models to ``skipped_models``. Raises
    ``NoUsableModel`` if no model is usable.
    """
    output_dir = output_dir or new_shared_path(spark, "serving")
    requests, versions, subscribers = read_tables(
        spark, input_dir, "score_requests", "model_versions", "subscribers"
    )
    panel = serving.build_production_panel(
        versions, serving.stored_models(spark, input_dir), output_dir
    )
    if panel.is_empty:
        raise NoUsableModel(
            f"No Production model can be used; see skipped_models under {output_dir}."
        )
    validated_df, prepared = run_concurrently(
        spark,
        [
            lambda: materialize(recipes.validate_requests(requests)),
            lambda: recipes.prep_scoring(subscribers),
        ],
    )
    scored_df = add_churn_decision(
        panel.score(validated_df.where("is_valid"), "request_id", prepared.encoding)
    )
    predictions_df, _ = replace_tables(
        output_dir,
        answers=scored_df.select(
            "request_id", *VERSION_KEY, "probability", "prediction"
        ),
        rejected_requests=validated_df.where("NOT is_valid").select(
            "request_id", "received_at", "errors"
        ),
    )
    return predictions_df


def _build_responses(
    validated_df: DataFrame, predictions_df: DataFrame, has_models: bool
) -> DataFrame:
    """Build one response per request, with either verdicts and churn percentages keyed by model or an error."""
    grouped_df = predictions_df.groupBy("request_id").agg(
        expr(
            "sort_array(collect_list(struct(model_name, verdict, churn_percent))) AS answers"
        )
    )
    success_df = grouped_df.selectExpr(
        "request_id",
        "true AS success",
        "map_from_arrays(answers.model_name, answers.verdict) AS predictions",
        "map_from_arrays(answers.model_name, answers.churn_percent) AS probabilities",
    )
    error_expr = (
        "'Invalid fields: ' || array_join(errors, ', ')"
        if has_models
        else "'No model is available'"
    )
    failed_requests_df = (
        validated_df.where("NOT is_valid") if has_models else validated_df
    )
    error_df = failed_requests_df.selectExpr(
        "request_id", "false AS success", f"{error_expr} AS error"
    )
    return success_df.unionByName(error_df, allowMissingColumns=True)


@releases_scratch
def serve_best_run_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every valid request with the stored model from each experiment's best run and write ``answers``.

    Fractional tenures are accepted, and an unusable model returns the verdict ``Error``.
    ``responses`` has one row for every request, valid or not.
    """
    output_dir = output_dir or new_shared_path(spark, "serving")
    requests = read_table(spark, input_dir, "score_requests")
    best_runs_df = get_best_run_per_model(History.read(spark, input_dir)).select(
        "model_name", "run_uuid"
    )
    panel, validated_df, prepared = run_concurrently(
        spark,
        [
            lambda: ModelPanel.of(
                best_runs_df.join(serving.stored_models(spark, input_dir), "run_uuid")
            ),
            lambda: materialize(
                recipes.validate_requests(
                    requests, {**FEATURE_TYPES, "tenure": "double"}
                )
            ),
            lambda: recipes.prep_scoring(read_table(spark, input_dir, "subscribers")),
        ],
    )
    scored_df = add_churn_decision(
        panel.score(validated_df.where("is_valid"), "request_id", prepared.encoding)
    )
    output_df = scored_df.select(
        "request_id", "model_name", "run_uuid", "verdict", "churn_percent"
    )
    predictions_df = replace_table(output_df, output_dir, "answers")
    replace_table(
        _build_responses(validated_df, predictions_df, not panel.is_empty),
        output_dir,
        "responses",
    )
    return predictions_df
