"""End-to-end model lifecycle job: train, log, promote, serve and monitor."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from ebbline import recipes, serving
from ebbline.jobs import steps
from ebbline.jobs.registry import promote
from ebbline.learning.classifier import Classifier, train_classifiers
from ebbline.learning.panel import score_all_models
from ebbline.learning.presets import FIXED
from ebbline.operators import evaluation, monitoring, registry
from ebbline.operators.encoding import Encoding
from ebbline.operators.history import History
from ebbline.operators.sampling import train_test_split
from ebbline.operators.scoring import ModelPanel, NoUsableModel, add_churn_decision
from ebbline.schema import EXPERIMENT_SUFFIX, KEY
from ebbline.session import new_shared_path
from ebbline.sources.quality_log import log_batches, log_path
from ebbline.sources.tables import materialize, read_table, replace_tables
from ebbline.sources.tracking import Run, log_runs, now_millis

RETRAINED = {f"{family}_retrained": settings for family, settings in FIXED.items()}


def _retrain(
    prepared: recipes.PreparedDataset, input_dir: str, output_dir: str
) -> None:
    """Train and save one model per family, logging each run to the experiment that the model is promoted from."""
    spark = prepared.rows.sparkSession
    start_time = now_millis()
    classifiers = train_classifiers(prepared.train, KEY, prepared.encoding, RETRAINED)
    runs = []
    for name, result in steps.evaluations(
        steps.held_out_scores(prepared.test, classifiers)
    ).items():
        run = Run(
            name + EXPERIMENT_SUFFIX,
            name,
            start_time,
            metrics=steps.five_metrics(result),
        )
        runs.append(steps.saved_run(spark, output_dir, classifiers[name], run))
    log_runs(spark, output_dir, runs, input_dir)


def _score(
    df: DataFrame,
    key: str,
    panel: ModelPanel,
    encoding: Encoding,
    classifiers: Mapping[str, Classifier],
) -> DataFrame:
    scored_df = panel.score(df, key, encoding).select(
        *df.columns, "model_name", "probability"
    )
    return (
        scored_df.union(score_all_models(df, classifiers)) if classifiers else scored_df
    )


def retrain_promote_serve_cycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain three model families, promote each experiment's best run, then serve and monitor Production models.

    Retrained models are loaded from their saved artifacts and served alongside the existing stored models.
    Returns one row per served model with its version, scored request count, predicted churn rate and
    average metrics across holdout batches.
    """
    output_dir = output_dir or new_shared_path(spark, "cycle")
    subscribers, encoding = recipes.prep_scoring(
        read_table(spark, input_dir, "subscribers")
    )
    prepared = recipes.PreparedDataset(train_test_split(subscribers, KEY), encoding)
    _retrain(prepared, input_dir, output_dir)

    history = History.read(spark, input_dir).joined(History.read(spark, output_dir))
    _, versions = promote(
        history,
        read_table(spark, input_dir, "model_versions"),
        output_dir,
        registry.GATE_THRESHOLD,
    )
    prod_versions = registry.get_production_versions(versions).withColumn(
        "is_retrained", col("model_name").isin(*RETRAINED)
    )
    classifiers = serving.Release.of(prod_versions, output_dir).classifiers
    remaining_versions = versions.where(~col("model_name").isin(list(classifiers)))
    panel = serving.build_production_panel(
        remaining_versions, serving.stored_models(spark, input_dir), output_dir
    )
    if panel.is_empty and not classifiers:
        raise NoUsableModel(
            f"No Production model can be used; see promotions under {output_dir}."
        )

    requests = materialize(
        recipes.validate_requests(read_table(spark, input_dir, "score_requests"))
    )
    predictions = add_churn_decision(
        _score(requests.where("is_valid"), "request_id", panel, encoding, classifiers)
    )
    holdout = materialize(monitoring.assign_batches(prepared.test, [], [KEY]))
    responses, batch_metrics, _ = replace_tables(
        output_dir,
        answers=predictions.select(
            "request_id", "model_name", "probability", "prediction"
        ),
        batches=evaluation.evaluate_batches(
            _score(holdout, KEY, panel, encoding, classifiers),
            ["model_name", "batch_no"],
        ),
        rejected_requests=requests.where("NOT is_valid").select(
            "request_id", "received_at", "errors"
        ),
    )
    log_batches(batch_metrics, log_path(output_dir))

    traffic = responses.groupBy("model_name").agg(
        count("*").alias("n_answers"), avg("prediction").alias("churn_share")
    )
    avg_metrics = monitoring.average_metrics(batch_metrics, ["model_name"])
    return (
        prod_versions.join(traffic, "model_name", "left")
        .fillna({"n_answers": 0})
        .join(avg_metrics, "model_name")
    )
