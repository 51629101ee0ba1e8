"""Deploy tuned models by refitting, saving and evaluating the best logged trial of each model family."""

import json
import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, isnotnull, lit, when

from ebbline import recipes
from ebbline.functions.numbers import parse_double
from ebbline.jobs import steps
from ebbline.jobs.monitoring import log_trial_batches
from ebbline.learning.blocks import training_rows
from ebbline.learning.classifier import Classifier, fit_classifiers
from ebbline.learning.panel import score_all_models
from ebbline.learning.presets import BASELINES, SEARCH_SPACES
from ebbline.learning.settings import UNLIMITED_DEPTH, Forest, check_families
from ebbline.operators.evaluation import CONFUSION_CELLS
from ebbline.operators.history import History, get_best_trials, list_experiments
from ebbline.operators.monitoring import assign_batches
from ebbline.schema import FAMILY_EXPERIMENTS, KEY
from ebbline.session import run_concurrently, new_shared_path
from ebbline.sources.tables import (
    materialize,
    read_table,
    releases_scratch,
    replace_table,
    create_small_table,
)
from ebbline.sources.tracking import model_path

log = logging.getLogger(__name__)

_DEPLOYMENT_SCHEMA = """experiment_name string, family string, run_uuid string, mean_cv_auc double, params string,
               n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint, roc_auc double"""


def best_usable_trial(history: History, experiment: str, family: str) -> Row | None:
    """Return an experiment's best trial with a valid value for every hyperparameter in the family's search space."""
    space = SEARCH_SPACES[family]
    key = col("param_key")
    raw_value = col("param_value")
    is_unlimited = (
        lit(family == Forest.family) & (key == "max_depth") & (raw_value == "None")
    )
    parsed = parse_double("param_value")
    values = {
        name: when(is_unlimited, UNLIMITED_DEPTH).when(
            space[name].holds(parsed), parsed
        )
        for name in space
    }
    param_aggs = [
        F.max(when(key == name, value)).alias(name) for name, value in values.items()
    ]
    run_params = (
        history.params.where(key.isin(*space)).groupBy("run_uuid").agg(*param_aggs)
    )
    usable_runs = history.runs.join(
        run_params.where(reduce(and_, map(isnotnull, space))), "run_uuid"
    )
    matching_experiments = list_experiments(history.experiments, experiment)
    return get_best_trials(
        history._replace(experiments=matching_experiments, runs=usable_runs)
    ).first()


def _report_skipped(history: History, names: list[str], output_dir: str) -> None:
    known = {
        row.experiment_name
        for row in history.experiments.where(
            col("experiment_name").isin(names)
        ).collect()
    }
    skipped = [
        (name, "no qualifying run" if name in known else "unknown experiment")
        for name in names
    ]
    for name, reason in skipped:
        log.warning("Nothing is deployed from %s: %s.", name, reason)
    skipped_df = create_small_table(
        history.runs.sparkSession, skipped, "experiment_name string, problem string"
    )
    replace_table(skipped_df, output_dir, "skipped_experiments")


@releases_scratch
def deploy_best_trials(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    experiments: Mapping[str, str] | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Refit each experiment's best trial, save the model under the trial's run, and evaluate it on the holdout set.

    ``experiments`` maps experiment names to model families. ``history_dir`` contains the logged tuning trials and
    defaults to ``input_dir``. Metrics for each batch of 100 test rows are appended to the quality log and to the
    run. Experiments without a usable trial are listed in ``skipped_experiments``.
    """
    experiments = experiments or {
        name: family for family, name in FAMILY_EXPERIMENTS.items()
    }
    check_families(experiments.values())
    output_dir = output_dir or new_shared_path(spark, "deployment")
    history = History.read(spark, history_dir or input_dir)
    best_trials = run_concurrently(
        spark,
        [partial(best_usable_trial, history, *pair) for pair in experiments.items()],
    )
    trials = {trial.experiment_name: trial for trial in best_trials if trial}
    _report_skipped(
        history, [name for name in experiments if name not in trials], output_dir
    )
    if not trials:
        return create_small_table(spark, [], _DEPLOYMENT_SCHEMA)

    params = {
        name: {
            key: domain.value_type(trial[key])
            for key, domain in SEARCH_SPACES[experiments[name]].items()
        }
        for name, trial in trials.items()
    }
    settings = {
        name: replace(BASELINES[experiments[name]], **params[name]) for name in trials
    }
    prepared = recipes.prep_ordinal(read_table(spark, input_dir, "subscribers"))
    loaded_models = {}
    with training_rows(prepared.train, KEY, prepared.encoding) as train_data:
        classifiers = fit_classifiers(spark, train_data, settings)
        n_train = train_data.size()
    for name, classifier in classifiers.items():
        classifier.save(spark, model_path(output_dir, trials[name].run_uuid))
        loaded_models[name] = Classifier.load(
            spark, model_path(output_dir, trials[name].run_uuid)
        )

    run_uuid_map = create_map(
        *(
            lit(item)
            for name, trial in trials.items()
            for item in (name, trial.run_uuid)
        )
    )
    scored_df = score_all_models(
        assign_batches(prepared.test, [], [KEY]), loaded_models
    )
    scores = materialize(
        scored_df.select("model_name", "batch_no", "label", "probability")
    )
    trial_columns = {
        "experiment_name": col("model_name"),
        "run_uuid": run_uuid_map[col("model_name")],
    }
    log_trial_batches(scores.withColumns(trial_columns), output_dir)
    results = steps.evaluations(scores)
    rows = [
        (
            name,
            experiments[name],
            trial.run_uuid,
            trial.mean_cv_auc,
            json.dumps(params[name]),
            n_train,
        )
        + tuple(
            results[name][metric] for metric in ("n_rows", *CONFUSION_CELLS, "roc_auc")
        )
        for name, trial in trials.items()
    ]
    return create_small_table(spark, rows, _DEPLOYMENT_SCHEMA)
