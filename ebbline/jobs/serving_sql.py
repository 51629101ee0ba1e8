"""DuckDB reference queries for the output of the serving jobs."""

from ebbline.plans import shared_sql as sql
from ebbline.schema import FEATURE_TYPES

PRODUCTION_PREDICTIONS = f"""
WITH {sql.COMPLETE_CTE}, {sql.MODELS_CTE}, {sql.PRODUCTION_CTE}, {sql.build_request_validation_ctes()}
SELECT request_id, model_name, model_version, {sql.PROBABILITY}, (probability >= 0.5)::INT AS prediction
FROM (SELECT request_id, {sql.INPUT_LIST} FROM valid), (FROM production JOIN models USING (run_uuid) WHERE usable)
"""

BEST_RUN_PREDICTIONS = f"""
WITH {sql.COMPLETE_CTE}, {sql.MODELS_CTE}, {sql.BEST_RUN_PER_MODEL_CTE}, {sql.build_request_validation_ctes({**FEATURE_TYPES, "tenure": "double"})},
scored AS (
    SELECT request_id, model_name, run_uuid, usable, {sql.PROBABILITY}
    FROM (SELECT request_id, {sql.INPUT_LIST} FROM valid), (FROM fed JOIN models USING (run_uuid)))
SELECT request_id, model_name, run_uuid,
       CASE WHEN NOT usable THEN 'Error' WHEN probability >= 0.5 THEN 'Likely to Churn' ELSE 'Likely to Stay' END
           AS verdict,
       if(usable, 100 * probability, 0) AS churn_percent
FROM scored
"""
