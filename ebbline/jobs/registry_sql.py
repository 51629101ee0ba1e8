"""DuckDB reference SQL for the registry jobs."""

from ebbline.plans import shared_sql as sql

PROMOTIONS = f"""
WITH {sql.BEST_RUN_PER_MODEL_CTE}, registered AS (
    SELECT model_name, max(model_version) AS highest, count(*) FILTER (current_stage = 'Production') AS serving
    FROM model_versions GROUP BY model_name)
SELECT model_name, run_uuid,
       if(run_uuid IS NULL, NULL, coalesce(metric_value, 0)) AS roc_auc,
       if(run_uuid IS NULL, NULL, coalesce(highest, 0) + 1) AS new_version,
       CASE WHEN run_uuid IS NULL THEN 'ERROR' WHEN roc_auc > 0.75 THEN 'SUCCESS' ELSE 'FAILED VALIDATION' END
           AS outcome,
       if(outcome = 'SUCCESS', coalesce(serving, 0), 0) AS n_archived
FROM fed FULL JOIN registered USING (model_name)
"""

PROMOTED_REGISTRY = f"""
WITH promotions AS ({PROMOTIONS})
SELECT * REPLACE (
           if(current_stage = 'Production'
                  AND model_name IN (SELECT model_name FROM promotions WHERE outcome = 'SUCCESS'),
              'Archived', current_stage) AS current_stage),
       false AS is_new
FROM model_versions
UNION ALL
SELECT model_name, new_version, run_uuid, 'runs:/' || run_uuid || '/model',
       if(outcome = 'SUCCESS', 'Production', 'Archived'), 'READY', true
FROM promotions WHERE outcome <> 'ERROR'
"""

REGISTRY_WITH_REQUESTED_RUNS = """
SELECT *, NULL::BIGINT AS change_id FROM model_versions
UNION ALL
SELECT model_name,
       coalesce((SELECT max(model_version) FROM model_versions v WHERE v.model_name = r.model_name), 0)
           + row_number() OVER (PARTITION BY model_name ORDER BY requested_at, change_id),
       run_uuid, 'runs:/' || run_uuid || '/model', 'Production', 'READY', change_id
FROM (SELECT DISTINCT * FROM registry_requests SEMI JOIN runs USING (run_uuid) WHERE request_kind = 'register') r
"""

REGISTRY_WITH_TIMED_TRANSITIONS = """
WITH winners AS (
    SELECT model_name, model_version, target_stage, change_id, requested_at FROM registry_requests
    WHERE request_kind = 'transition' AND target_stage IN ('None', 'Staging', 'Production', 'Archived')
    QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY requested_at DESC, change_id DESC) = 1)
SELECT model_name, model_version, run_uuid, source_uri, coalesce(target_stage, current_stage) AS current_stage,
       status, change_id, requested_at AS changed_at
FROM model_versions LEFT JOIN winners USING (model_name, model_version)
"""

REGISTRY_WITH_TRANSITIONS = (
    f"SELECT * EXCLUDE (changed_at) FROM ({REGISTRY_WITH_TIMED_TRANSITIONS})"
)
