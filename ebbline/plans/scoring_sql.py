"""DuckDB reference SQL for the scoring queries."""

from ebbline.plans import shared_sql as sql

SUBSCRIBER_SCORES = f"""
WITH {sql.COMPLETE_CTE}, {sql.MODELS_CTE}
SELECT customer_id, run_uuid, {sql.PROBABILITY}, (probability > 0.5)::INT AS prediction
FROM (SELECT customer_id, {sql.INPUT_LIST} FROM scorable), (FROM models WHERE usable)
"""

CHURN_DECISIONS = """
SELECT prediction_id, model_name, (p >= 0.5)::INT AS prediction,
       CASE WHEN p >= 0.5 THEN 'Likely to Churn' WHEN p < 0.5 THEN 'Likely to Stay' ELSE 'Error' END AS verdict,
       coalesce(100 * p, 0) AS churn_percent
FROM (SELECT *, if(probability BETWEEN 0 AND 1, probability, NULL) AS p FROM prediction_log)
"""

TOP_MODEL_FEATURES = """
SELECT run_uuid, (row_number() OVER (PARTITION BY run_uuid ORDER BY abs(w.weight) DESC, w.feature))::INT AS place,
       w.feature AS feature, abs(w.weight) AS importance
FROM (SELECT run_uuid, unnest(weights) AS w FROM stored_models)
WHERE w.feature IS NOT NULL AND isfinite(w.weight)
QUALIFY place <= 5
"""
