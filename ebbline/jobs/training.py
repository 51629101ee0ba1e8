"""Jobs that train classifiers with given settings. Runs go to the tracking tables, models to ``artifacts``."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline

from ebbline import recipes
from ebbline.functions.numbers import parse_double
from ebbline.jobs import steps
from ebbline.learning import presets
from ebbline.learning.blocks import training_rows
from ebbline.learning.classifier import (
    Classifier,
    feature_importance,
    fit_classifiers,
    train_classifier,
    train_classifiers,
)
from ebbline.learning.mllib import train_mllib_model
from ebbline.learning.panel import score_all_models, with_probability
from ebbline.learning.settings import FAMILIES, Logistic, Settings, check_families
from ebbline.operators import evaluation, history
from ebbline.operators.scoring import add_churn_decision
from ebbline.operators.weights import BALANCED
from ebbline.plans.evaluation import correlation_matrix
from ebbline.schema import EVALUATION_METRICS, FAMILY_EXPERIMENTS, KEY, PRODUCTION
from ebbline.session import run_concurrently, new_shared_path
from ebbline.sources import snapshots
from ebbline.sources.tables import (
    materialize,
    read_table,
    releases_scratch,
    replace_tables,
    create_small_table,
)
from ebbline.sources.tracking import Run, log_runs, model_path, now_millis

_COMPARISON_SCHEMA = """family string, n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint,
                 accuracy double, precision double, recall double, f1 double, roc_auc double,
                 top_features array<string>"""


def compare_models(
    prepared: recipes.PreparedDataset,
    settings: Mapping[str, Settings],
    experiments: Mapping[str, str],
    input_dir: str,
    output_dir: str,
) -> tuple[DataFrame, dict[str, Classifier], DataFrame]:
    """Train, evaluate, save and log each model family on the same train/test split.

    Returns a row of results per family, the classifiers, and their scores on the test set.
    """
    spark = prepared.rows.sparkSession
    start_time = now_millis()
    with training_rows(prepared.train, KEY, prepared.encoding) as train_data:
        classifiers = fit_classifiers(spark, train_data, settings)
        n_train = train_data.size()
    scores_df = steps.held_out_scores(prepared.test, classifiers)
    results = steps.evaluations(scores_df)
    runs, rows = [], []
    for family, classifier in classifiers.items():
        run = Run(
            experiments[family],
            family,
            start_time,
            metrics=steps.five_metrics(results[family]),
        )
        runs.append(steps.saved_run(spark, output_dir, classifier, run))
        metric_values = [
            results[family][name]
            for name in ("n_rows", *evaluation.CONFUSION_CELLS, *EVALUATION_METRICS)
        ]
        rows.append((family, n_train, *metric_values, classifier.top_features()))
    log_runs(spark, output_dir, runs, input_dir)
    return create_small_table(spark, rows, _COMPARISON_SCHEMA), classifiers, scores_df


@releases_scratch
def train_weighted_baselines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] = tuple(FAMILIES),
) -> DataFrame:
    """Compare class-weighted baselines on ordinal-encoded features, returning one row per model family.

    Also writes the chart data: ``correlations``, ``confusion_matrices``, ``roc_curves`` and
    ``feature_importances``.
    """
    check_families(families)
    output_dir = output_dir or new_shared_path(spark, "baselines")
    prepared = recipes.prep_ordinal(read_table(spark, input_dir, "subscribers"))
    settings = {family: presets.WEIGHTED_BASELINES[family] for family in families}
    experiments = dict.fromkeys(families, steps.SHARED_EXPERIMENT)
    comparison_df, classifiers, scores_df = compare_models(
        prepared, settings, experiments, input_dir, output_dir
    )
    replace_tables(
        output_dir,
        correlations=correlation_matrix(spark, input_dir),
        confusion_matrices=evaluation.confusion_matrix(scores_df, ["model_name"]),
        roc_curves=evaluation.roc_curve(scores_df, ["model_name"]),
        feature_importances=feature_importance(spark, classifiers, "model_name"),
    )
    return comparison_df


@releases_scratch
def train_default_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the families' default settings on fully scaled one-hot features, each under its own experiment."""
    output_dir = output_dir or new_shared_path(spark, "defaults")
    prepared = recipes.prep_scaled(read_table(spark, input_dir, "subscribers"))
    return compare_models(
        prepared, presets.DEFAULTS, FAMILY_EXPERIMENTS, input_dir, output_dir
    )[0]


def train_and_register_fixed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train each model family with fixed hyperparameters and register it in Production without a quality gate."""
    subscribers = read_table(spark, input_dir, "subscribers")
    return release_fixed_models(
        subscribers, input_dir, output_dir or new_shared_path(spark, "release")
    )


def release_fixed_models(
    subscribers: DataFrame, input_dir: str, output_dir: str
) -> DataFrame:
    """Train, save and log each family on ``subscribers``, extending the input registry with Production versions."""
    spark = subscribers.sparkSession
    start_time = now_millis()
    prepared = recipes.prep_dummy(subscribers, trainable_only=True)
    settings = {f"{family}_tuned": preset for family, preset in presets.FIXED.items()}
    classifiers = train_classifiers(prepared.train, KEY, prepared.encoding, settings)
    metrics_df = evaluation.compute_classification_metrics(
        score_all_models(prepared.rows, classifiers), ["model_name", "split"]
    )
    results = {(row.model_name, row.split): row for row in metrics_df.collect()}
    runs, rows = [], []
    for name, classifier in classifiers.items():
        train_result = results[name, "train"]
        test_result = results[name, "test"]
        metrics = {
            "train_accuracy": train_result.accuracy,
            "test_accuracy": test_result.accuracy,
        }
        run = Run(steps.SHARED_EXPERIMENT, name, start_time, metrics=metrics)
        runs.append(steps.saved_run(spark, output_dir, classifier, run))
        rows.append(
            (
                name,
                train_result.n_rows,
                test_result.n_rows,
                train_result.accuracy,
                test_result.accuracy,
            )
        )
    log_runs(spark, output_dir, runs, input_dir)
    versions_df = steps.register_runs(
        spark, input_dir, output_dir, [(run, PRODUCTION) for run in runs]
    )
    schema = "model_name string, n_train bigint, n_test bigint, train_accuracy double, test_accuracy double"
    return versions_df.join(create_small_table(spark, rows, schema), "model_name")


def score_with_reloaded_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each model family to ``models``, reload it, and score valid requests with both copies.

    The reloaded model depends only on its directory, so matching predictions show that the saved model is portable.
    """
    models_dir = f"{output_dir or new_shared_path(spark, 'handover')}/models"
    train_df, encoding = recipes.prep_scoring(
        read_table(spark, input_dir, "subscribers")
    )
    scored_df = recipes.validate_requests(
        read_table(spark, input_dir, "score_requests")
    ).where("is_valid")
    score_structs = []
    for family, classifier in train_classifiers(
        train_df, KEY, encoding, presets.FIXED
    ).items():
        classifier.save(spark, f"{models_dir}/{family}")
        scored_df = with_probability(scored_df, classifier, f"fresh_{family}")
        scored_df = with_probability(
            scored_df,
            Classifier.load(spark, f"{models_dir}/{family}"),
            f"loaded_{family}",
        )
        score_structs.append(
            expr(
                f"struct('{family}' AS family, fresh_{family} AS fresh, loaded_{family} AS probability)"
            )
        )
    return add_churn_decision(
        scored_df.select("request_id", inline(array(*score_structs)))
    ).selectExpr(
        "request_id",
        "family",
        "fresh AS probability",
        "probability AS reloaded_probability",
        "prediction",
    )


def train_mllib_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train each family as a plain MLlib model, save it to ``mllib_models``, and evaluate the reloaded copy."""
    models_dir = f"{output_dir or new_shared_path(spark, 'handover')}/mllib_models"
    prepared = recipes.prep_dummy(
        read_table(spark, input_dir, "subscribers"), trainable_only=True
    )

    def train_and_reload(family: str) -> PipelineModel:
        with snapshots.replacing(spark, f"{models_dir}/{family}") as staging_path:
            train_mllib_model(
                prepared.train, prepared.encoding, presets.FIXED[family]
            ).save(staging_path)
        return PipelineModel.load(f"{models_dir}/{family}")

    models = run_concurrently(
        spark, [partial(train_and_reload, family) for family in FAMILIES]
    )
    scores_df = steps.held_out_scores(prepared.test, dict(zip(FAMILIES, models)))
    metrics_df = evaluation.evaluate(scores_df, ["model_name"])
    return metrics_df.selectExpr(
        "model_name AS family", "n_rows AS n_test", *EVALUATION_METRICS
    )


@releases_scratch
def refit_best_trial(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    experiment: str = FAMILY_EXPERIMENTS["logistic"],
) -> DataFrame:
    """Refit the best logged logistic trial on all complete subscriber records, and save it under the trial's run.

    Trials do not save their own models. Returns one row, or an empty DataFrame if no trial has a valid ``C``.
    """
    schema = (
        "run_uuid string, c double, n_rows bigint, objective double, train_auc double"
    )
    run_history = history.History.read(spark, input_dir)
    c_values_df = run_history.params.where("param_key = 'C'").select(
        "run_uuid", parse_double("param_value").alias("c")
    )
    candidates = run_history._replace(
        experiments=history.list_experiments(run_history.experiments, experiment),
        runs=run_history.runs.join(c_values_df.where("c > 0"), "run_uuid"),
    )
    best_trial = history.get_best_trials(candidates).first()
    if best_trial is None:
        return create_small_table(spark, [], schema)
    train_df, encoding = recipes.prep_scoring(
        read_table(spark, input_dir, "subscribers")
    )
    classifier = train_classifier(
        train_df, KEY, encoding, Logistic(C=best_trial.c, class_weight=BALANCED)
    )
    classifier.save(
        spark,
        model_path(output_dir or new_shared_path(spark, "refit"), best_trial.run_uuid),
    )
    metrics = evaluation.evaluate(
        materialize(classifier.transform(train_df).select("label", "probability"))
    ).first()
    return create_small_table(
        spark,
        [
            (
                best_trial.run_uuid,
                best_trial.c,
                metrics.n_rows,
                classifier.model.objective,
                metrics.roc_auc,
            )
        ],
        schema,
    )
