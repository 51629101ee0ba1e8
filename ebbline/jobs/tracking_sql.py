"""DuckDB reference queries for the output of the tracking jobs."""

from ebbline.plans import shared_sql as sql
from ebbline.schema import EVALUATION_METRICS

_MAX_METRIC_TEMPLATE = """max(metric_value) FILTER (metric_key = '@' AND NOT isnan(metric_value)) AS "@" """
RUN_QUALITY = f"""
SELECT experiment_name, run_uuid, {sql.expand_template(_MAX_METRIC_TEMPLATE, EVALUATION_METRICS)}
FROM run_metrics JOIN runs USING (run_uuid) JOIN experiments USING (experiment_id)
GROUP BY experiment_name, run_uuid
"""

RUNS_AFTER_CLOSING = """
SELECT * REPLACE (if(closed, 'FINISHED', status) AS status, if(closed, 1751328000000, end_time) AS end_time)
FROM (
    SELECT runs.*,
           coalesce(status = 'RUNNING' AND experiment_name = 'logistic_regression_experiment', false) AS closed
    FROM runs LEFT JOIN experiments USING (experiment_id))
"""
