"""DuckDB reference SQL for the tracking queries."""

from ebbline.plans import shared_sql as sql

EXPERIMENTS = "SELECT experiment_id, experiment_name, artifact_location, lifecycle_stage FROM experiments"

EXPERIMENT_RUN_METRICS = """
SELECT run_uuid, status, start_time, end_time, metric_key, metric_value
FROM experiments JOIN runs USING (experiment_id) JOIN run_metrics USING (run_uuid)
WHERE experiment_name = 'logistic_regression_experiment'
"""

RUN_METRIC_HISTORY = """
SELECT run_uuid,
       row_number() OVER (
           PARTITION BY run_uuid ORDER BY logged_time, metric_key, step, metric_value NULLS LAST) AS point_no,
       metric_key, metric_value, step, logged_time
FROM run_metrics
"""

KNOWN_RUN_TAGS = "FROM run_tags SEMI JOIN runs USING (run_uuid)"

RUN_ARTIFACTS = "SELECT experiment_name, run_uuid, artifact_uri FROM runs JOIN experiments USING (experiment_id)"

NUMBERED_PARAMS = """
SELECT row_number() OVER (ORDER BY experiment_name, run_uuid, param_key) AS line_no,
       experiment_name, run_uuid, param_key, param_value
FROM run_params JOIN runs USING (run_uuid) JOIN experiments USING (experiment_id)
"""

FINISHED_RUNS = f"""
WITH {sql.LATEST_METRICS_CTE}, finished AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC NULLS LAST, run_uuid) AS run_no
    FROM runs WHERE status = 'FINISHED')
SELECT experiment_name, run_no, run_uuid, start_time, metric_key, metric_value
FROM finished JOIN experiments USING (experiment_id) LEFT JOIN latest USING (run_uuid)
"""

BEST_RUNS = f"WITH {sql.LATEST_METRICS_CTE} FROM {sql.build_best_run_subquery('roc_auc')} UNION ALL FROM {sql.build_best_run_subquery('mean_cv_auc')}"

BEST_TRIAL_PARAMS = f"""
WITH {sql.LATEST_METRICS_CTE}
SELECT experiment_name, run_uuid, metric_value AS mean_cv_auc, param_key, param_value
FROM {sql.build_best_run_subquery("mean_cv_auc")} JOIN run_params USING (run_uuid)
WHERE metric_value IS NOT NULL
"""

GATED_RUNS = f"""
WITH {sql.LATEST_METRICS_CTE}
SELECT run_uuid, experiment_id, coalesce(metric_value, 0) AS roc_auc, roc_auc > 0.75 AS passed
FROM runs LEFT JOIN (FROM latest WHERE metric_key = 'roc_auc') USING (run_uuid)
"""

LATEST_VERSIONS = """
SELECT model_name, current_stage, model_version, run_uuid, status,
       model_version = max(model_version) OVER (PARTITION BY model_name) AS is_newest
FROM (SELECT * REPLACE (coalesce(current_stage, 'None') AS current_stage) FROM model_versions)
QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name, current_stage)
"""

SINGLE_RUN_PARAMS = "SELECT param_key, param_value FROM run_params WHERE run_uuid = '1fdd7128f310c3893329f979f9a0baa4'"

MODEL_DETAILS = """
SELECT model_name, model_version, run_uuid, status,
       max(model_version) FILTER (current_stage = 'Production') OVER () AS production_version
FROM model_versions WHERE model_name = 'logistic_regression'
QUALIFY production_version IS NOT NULL ORDER BY model_version DESC LIMIT 1
"""

RUN_COUNTS = """
SELECT experiment_name, status, count(*) AS n_runs
FROM experiments e, runs r WHERE e.experiment_id = r.experiment_id GROUP BY ALL
"""
