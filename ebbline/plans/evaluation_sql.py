"""DuckDB reference SQL for the exact evaluation queries."""

from ebbline.plans import shared_sql as sql
from ebbline.plans.preparation_sql import LABEL_ENCODED_SUBSCRIBERS
from ebbline.schema import FEATURES, LABEL

MODEL_QUALITY = f"WITH {sql.PREDICTIONS_CTE} FROM {sql.build_metrics_subquery('predictions', 'model_name')}"

DAILY_CLASS_QUALITY = f"""
WITH {sql.PREDICTIONS_CTE}, daily AS (SELECT *, scored_at::DATE AS scored_on FROM predictions)
SELECT model_name, scored_on, n_rows, {sql.METRIC_COLUMNS}
FROM {sql.build_metrics_subquery("daily", "model_name, scored_on", "probability > 0.5")}
"""

CONFUSION_MATRICES = f"""
WITH {sql.PREDICTIONS_CTE}
SELECT model_name, cell.actual, cell.predicted,
       count(*) FILTER (label = cell.actual AND (probability > 0.5)::INT = cell.predicted) AS n_rows
FROM predictions, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(actual, predicted)
GROUP BY ALL
"""

ROC_CURVES = f"""
WITH {sql.PREDICTIONS_CTE},
steps AS (
    SELECT model_name, probability AS threshold, sum(1 - label) AS more_fp, sum(label) AS more_tp
    FROM predictions GROUP BY ALL),
corners AS (
    SELECT model_name, threshold,
           sum(more_fp) OVER falling / nullif(sum(more_fp) OVER (PARTITION BY model_name), 0) AS fpr,
           sum(more_tp) OVER falling / nullif(sum(more_tp) OVER (PARTITION BY model_name), 0) AS tpr
    FROM steps WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1
         OR [more_fp, more_tp] IS DISTINCT FROM lead([more_fp, more_tp]) OVER falling)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point_no,
       threshold, fpr, tpr
FROM corners
UNION ALL SELECT model_name, 0, NULL, 0 * max(fpr), 0 * max(tpr) FROM corners GROUP BY model_name
"""

QUALITY_BY_CONTRACT = f"""
WITH {sql.PREDICTIONS_CTE}, joined AS (
    SELECT model_name, coalesce(contract, '(unknown)') AS contract, label, probability
    FROM predictions LEFT JOIN subscribers USING (customer_id))
FROM {sql.build_metrics_subquery("joined", "model_name, contract")}
"""

LIVE_AND_LOGGED_AUC = f"""
WITH {sql.PREDICTIONS_CTE}, {sql.LATEST_METRICS_CTE}
SELECT model_name, model_version, current_stage, n_rows, roc_auc AS live_auc, metric_value AS logged_auc,
       coalesce(roc_auc > 0.75, false) AS passes_live
FROM {sql.build_metrics_subquery("predictions", "model_name, model_version")}
JOIN model_versions USING (model_name, model_version)
LEFT JOIN (FROM latest WHERE metric_key = 'roc_auc') USING (run_uuid)
"""

CORRELATIONS = f"""
WITH cells AS (
    FROM (SELECT customer_id, {sql.expand_template("@::DOUBLE AS @", [*FEATURES, LABEL])} FROM ({LABEL_ENCODED_SUBSCRIBERS}))
    UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join([*FEATURES, LABEL])})))
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_rows,
       {sql.finite_or_null("corr(a.x, b.x)")} AS correlation
FROM cells a JOIN cells b USING (customer_id)
GROUP BY a.column_name, b.column_name
"""
