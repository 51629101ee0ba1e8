"""Jobs that serve and monitor the Production classifiers in a release's model registry.

A release is a directory containing ``model_versions`` and ``artifacts``, as written by the training jobs. The first
three jobs load their models from an existing release. The others create a release first.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbline import recipes
from ebbline.jobs.datasets import save_holdout_snapshot
from ebbline.jobs.training import release_fixed_models, train_and_register_fixed
from ebbline.operators.encoding import Encoding
from ebbline.operators.evaluation import evaluate_batches
from ebbline.operators.monitoring import assign_batches
from ebbline.operators.registry import VERSION_KEY
from ebbline.operators.scoring import add_churn_decision
from ebbline.schema import KEY
from ebbline.serving import Release
from ebbline.session import new_shared_path
from ebbline.sources import snapshots
from ebbline.sources.quality_log import log_batches, log_path
from ebbline.sources.tables import (
    materialize,
    read_table,
    releases_scratch,
    releasing_scratch,
    replace_tables,
    table_exists,
    table_path,
)
from ebbline.sources.tracking import list_saved_runs
from ebbline.streaming import scoring
from ebbline.streaming.replay import follow


@releases_scratch
def serve_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Score every valid request with each Production model in ``release_dir``, which defaults to ``input_dir``.

    Writes ``answers``, ``rejected_requests`` and ``skipped_models``. Raises an error if no model can be loaded.
    """
    output_dir = output_dir or new_shared_path(spark, "serving")
    release = Release.load(spark, release_dir or input_dir, output_dir)
    validated_df = materialize(
        recipes.validate_requests(read_table(spark, input_dir, "score_requests"))
    )
    scored_df = add_churn_decision(release.score(validated_df.where("is_valid")))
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


def stream_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Score the requests received since the last run with a release's Production models."""
    stream_dir = output_dir or new_shared_path(spark, "stream")
    release = Release.load(spark, release_dir or input_dir, stream_dir)
    job = partial(
        scoring.stream_answers,
        folder=stream_dir,
        score=release.score,
        model_columns=VERSION_KEY,
    )
    follow(spark, input_dir, "score_requests", "request_id", stream_dir, job)
    return scoring.responses_folder(stream_dir).read(spark)


def monitor_release(
    spark: SparkSession, release_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a release's Production models on 100-row batches of its ``holdout`` and append the metrics to the log.

    The snapshot's indicators are decoded back into categories, so each model applies its own encoding.
    """
    output_dir = output_dir or new_shared_path(spark, "monitoring")
    release = Release.load(spark, release_dir, output_dir)
    encoding = Encoding.load(
        spark, snapshots.resolve_current_path(spark, table_path(release_dir, "holdout"))
    )
    holdout_df = (
        read_table(spark, release_dir, "holdout")
        .withColumns(encoding.categories())
        .drop("indicators")
    )
    scored_df = release.score(assign_batches(holdout_df, [], [KEY]))
    metrics_df = materialize(
        evaluate_batches(
            scored_df, ["model_name", "batch_no", "model_version"], with_cells=True
        )
    )
    log_batches(metrics_df, log_path(output_dir))
    return metrics_df


def serve_registered_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and register the three model families, then score every valid request with the Production models."""
    output_dir = output_dir or new_shared_path(spark, "release")
    train_and_register_fixed(spark, input_dir, output_dir)
    return serve_release(spark, input_dir, output_dir, output_dir)


def stream_registered_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the three model families, training and registering them on the first run only."""
    output_dir = output_dir or new_shared_path(spark, "release")
    if not (
        table_exists(spark, output_dir, "model_versions")
        and list_saved_runs(spark, output_dir)
    ):
        train_and_register_fixed(spark, input_dir, output_dir)
    return stream_release(spark, input_dir, output_dir, output_dir)


def monitor_saved_holdout(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a holdout, release the three families trained on the other subscribers, and monitor them on the holdout."""
    output_dir = output_dir or new_shared_path(spark, "release")
    save_holdout_snapshot(spark, input_dir, output_dir)
    holdout_keys_df = read_table(spark, output_dir, "holdout").select(KEY)
    with releasing_scratch(spark):
        remaining_df = materialize(
            read_table(spark, input_dir, "subscribers").join(
                holdout_keys_df, KEY, "left_anti"
            )
        )
        release_fixed_models(remaining_df, input_dir, output_dir)
    return monitor_release(spark, output_dir, output_dir)
