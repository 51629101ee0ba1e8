"""DuckDB reference SQL for the monitoring jobs."""

from ebbline.plans import shared_sql as sql
from ebbline.plans.monitoring_sql import LOG_DRIFT, LOG_SUMMARY
from ebbline.schema import MONITORED_METRICS

_HOLDOUT = f"""{sql.COMPLETE_CTE}, {sql.MODELS_CTE}, holdout AS (
    SELECT label, {sql.INPUT_LIST}, (row_number() OVER (ORDER BY customer_id) - 1) // 100 + 1 AS batch_no
    FROM complete)"""

PRODUCTION_BATCHES = f"""
WITH {_HOLDOUT}, {sql.PRODUCTION_CTE}, scored AS (
    SELECT model_name, batch_no, model_version, label, {sql.PROBABILITY}
    FROM holdout, (FROM production JOIN models USING (run_uuid) WHERE usable))
SELECT model_name, batch_no, model_version, n_rows, {sql.METRIC_COLUMNS}
FROM {sql.build_metrics_subquery("scored", "model_name, batch_no, model_version")}
"""

BEST_TRIAL_QUALITY = f"""
WITH {_HOLDOUT}, {sql.LATEST_METRICS_CTE}, scored AS (
    SELECT experiment_name, run_uuid, batch_no, label, {sql.PROBABILITY}
    FROM holdout,
         (FROM {sql.build_best_run_subquery("mean_cv_auc")} JOIN models USING (run_uuid) WHERE usable AND metric_value IS NOT NULL))
SELECT experiment_name, run_uuid, count(*) AS n_batches, {sql.expand_template('avg("@") AS "@"', MONITORED_METRICS)}
FROM {sql.build_metrics_subquery("scored", "experiment_name, run_uuid, batch_no", "probability > 0.5")}
GROUP BY experiment_name, run_uuid
"""

TYPED_LOG = f"WITH {sql.ENTRIES_CTE} FROM entries"

DASHBOARD = f"""
SELECT model_name, metric, n_batches, last_update, current_value, baseline_mean, recent_mean, drift, drift_percentage
FROM ({LOG_SUMMARY}) JOIN ({LOG_DRIFT}) USING (model_name, metric, n_batches)
"""

MONITORING_POINTS = f"""
WITH {sql.ENTRIES_CTE}, {sql.PRODUCTION_CTE}
SELECT entry_id, run_uuid, 'monitoring_' || metric AS metric_key, reading AS metric_value, 0::BIGINT AS step,
       epoch_ms(date_trunc('millisecond', logged_at)) AS logged_time
FROM readings JOIN production USING (model_name)
WHERE run_uuid IS NOT NULL AND logged_at IS NOT NULL AND reading IS NOT NULL
"""
