"""DuckDB reference SQL for the monitoring queries."""

from ebbline.plans import shared_sql as sql
from ebbline.schema import MONITORED_METRICS

BATCH_QUALITY = f"""
WITH {sql.BATCHED_CTE}
SELECT model_name, batch_no, n_rows, {sql.METRIC_COLUMNS} FROM {sql.build_metrics_subquery("batched", "model_name, batch_no")}
"""

_ROLLING_MEAN = 'if(count("@") OVER last_ten = 10, avg("@") OVER last_ten, NULL) AS "@"'
ROLLING_MEANS = f"""
WITH {sql.ENTRIES_CTE}
SELECT entry_id, model_name, {sql.expand_template(_ROLLING_MEAN, MONITORED_METRICS)}
FROM entries WINDOW last_ten AS (PARTITION BY model_name ORDER BY entry_id ROWS 9 PRECEDING)
"""

AVERAGE_QUALITY = f"""
WITH {sql.ENTRIES_CTE}
SELECT model_name, count(*) AS n_batches, {sql.expand_template('avg("@") AS "@"', MONITORED_METRICS)}
FROM entries GROUP BY model_name
"""

BREACHES = f"""
SELECT entry_id, metric, model_name, rolling_mean
FROM ({ROLLING_MEANS}) UNPIVOT (rolling_mean FOR metric IN ({sql.METRIC_COLUMNS}))
WHERE 0.80 - rolling_mean > 1e-9
"""

LOG_DRIFT = f"WITH {sql.ENTRIES_CTE} FROM {sql.drift('readings', 'entry_id')}"

METRIC_DRIFT = f"SELECT * EXCLUDE (n_batches) FROM ({LOG_DRIFT})"

LOG_SUMMARY = f"""
WITH {sql.ENTRIES_CTE}
SELECT model_name, metric, count(*) AS n_batches, max(logged_at) AS last_update,
       last(reading ORDER BY entry_id) AS current_value, avg(reading) AS mean_value
FROM readings GROUP BY model_name, metric
"""

PREDICTION_DRIFT = f"""
WITH readings AS (FROM ({BATCH_QUALITY}) UNPIVOT INCLUDE NULLS (reading FOR metric IN ({sql.METRIC_COLUMNS})))
FROM {sql.drift("readings", "batch_no")}
"""
