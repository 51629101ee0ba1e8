"""Shared fragments of the DuckDB reference SQL, which defines expected query results independently of Spark.

The ``*_sql`` modules are specifications: tests compare the Spark queries against them, and no job runs them.
"""

from ebbline.schema import (
    CATEGORICAL,
    CONTINUOUS,
    ALLOWED_VALUES,
    FEATURE_TYPES,
    FEATURES,
    MONITORED_METRICS,
)


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


STANDARD_SCORE = (
    "(@ - avg(@) OVER ()) / coalesce(nullif(stddev_pop(@) OVER (), 0), 1) AS @"
)

PARSED_CTE = f"""parsed AS (
    SELECT * REPLACE ({finite_or_null("monthly_charges")} AS monthly_charges, {parse_number("total_charges")} AS total_charges)
    FROM subscribers)"""

COMPLETE_CTE = f"""{PARSED_CTE},
scorable AS (FROM parsed WHERE {expand_template("@ IS NOT NULL", FEATURES, " AND ")}),
complete AS (SELECT *, (churn = 'Yes')::INT AS label FROM scorable WHERE churn IS NOT NULL),
scales AS (
    SELECT {expand_template("avg(@) AS @_mean, coalesce(nullif(stddev_pop(@), 0), 1) AS @_deviation", CONTINUOUS)}
    FROM complete)"""

SCALING_TEMPLATE = (
    "(@ - (SELECT @_mean FROM scales)) / (SELECT @_deviation FROM scales)"
)

DECLARED_INDICATORS = {
    f"{column}_{value}": f"({column} = '{value}')::INT"
    for column, values in ALLOWED_VALUES.items()
    for value in values
}
INPUT_EXPRESSIONS = {
    **{name: expand_template(SCALING_TEMPLATE, [name]) for name in CONTINUOUS},
    "senior_citizen": "senior_citizen",
    **DECLARED_INDICATORS,
}
INPUT_LIST = f"[{', '.join(INPUT_EXPRESSIONS.values())}]::DOUBLE[] AS inputs"

MODELS_CTE = f"""models AS (
    SELECT *, coalesce(gives_probability IS NOT NULL AND isfinite(intercept) AND len(weights) = len(
        [w FOR w IN weights IF isfinite(w.weight) AND list_contains({list(INPUT_EXPRESSIONS)}, w.feature)]), false) AS usable
    FROM stored_models)"""

_MARGIN = f"""(intercept + coalesce(
    list_sum([w.weight * inputs[list_position({list(INPUT_EXPRESSIONS)}, w.feature)] FOR w IN weights]), 0))"""
PROBABILITY = f"if(gives_probability, 1 / (1 + exp(-{_MARGIN})), ({_MARGIN} > 0)::DOUBLE) AS probability"

PRODUCTION_CTE = """production AS (
    SELECT model_name, model_version, run_uuid FROM model_versions WHERE current_stage = 'Production'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC) = 1)"""


def build_request_validation_ctes(types=FEATURE_TYPES) -> str:
    def build_field_expr(name: str, dtype: str) -> str:
        raw_expr = f"(body ->> '{name}')"
        if dtype == "string":
            return f"CASE WHEN json_type(body, '{name}') = 'VARCHAR' THEN {raw_expr} END AS {name}"
        int_expr = f"CASE WHEN {parse_number(raw_expr)} % 1 = 0 THEN try_cast({parse_number(raw_expr)} AS INT) END"
        return f"{int_expr if dtype == 'int' else parse_number(raw_expr)} AS {name}"

    return f"""bodies AS (
        SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
        FROM score_requests),
    fields AS (
        SELECT request_id, received_at, body, {", ".join(build_field_expr(*field) for field in types.items())} FROM bodies),
    checked AS (
        SELECT *, if(body IS NULL, ['payload'],
                     [e FOR e IN [{expand_template("if(@ IS NULL, '@', NULL)", types)}] IF e IS NOT NULL]) AS errors
        FROM fields),
    valid AS (FROM checked WHERE len(errors) = 0)"""


def vocabulary(table: str) -> str:
    distinct_value_exprs = expand_template(
        "list(DISTINCT @ ORDER BY @) FILTER (@ IS NOT NULL) AS @_values",
        [*CATEGORICAL, "churn"],
    )
    return f"vocabulary AS (SELECT {distinct_value_exprs} FROM {table})"


def indicators(start_index: int) -> str:
    """Build a one-hot array expression over each column's ``vocabulary`` values, from the 1-based ``start_index``."""
    return f"flatten([{expand_template(f'[(v IS NOT DISTINCT FROM @)::INT FOR v IN @_values[{start_index}:]]', CATEGORICAL)}])"


PREDICTIONS_CTE = """predictions AS (
    SELECT *, actual AS label FROM prediction_log WHERE actual IN (0, 1) AND probability BETWEEN 0 AND 1)"""

BATCHED_CTE = f"""{PREDICTIONS_CTE}, batched AS (
    SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY prediction_id) - 1) // 100 + 1 AS batch_no
    FROM predictions)"""


def build_metrics_subquery(table: str, by: str, score: str = "probability") -> str:
    """Build a subquery computing all metrics per group. ROC AUC uses the Mann-Whitney statistic of ``score``."""
    return f"""(
        SELECT {by}, count(*) AS n_rows, avg((label = predicted)::INT) AS accuracy,
               coalesce(sum(label * predicted) / nullif(sum(predicted), 0), 0) AS "precision",
               coalesce(sum(label * predicted) / nullif(sum(label), 0), 0) AS recall,
               coalesce(2 * sum(label * predicted) / nullif(sum(label + predicted), 0), 0) AS f1,
               (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
                   / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
        FROM (
            SELECT *, (probability > 0.5)::INT AS predicted,
                   rank() OVER (PARTITION BY {by} ORDER BY {score})
                       + (count(*) OVER (PARTITION BY {by}, {score}) - 1) / 2 AS mid_rank
            FROM {table})
        GROUP BY {by})"""


METRIC_COLUMNS = expand_template('"@"', MONITORED_METRICS)

ENTRIES_CTE = rf"""entries AS (
    SELECT entry_id, model_name,
           CASE WHEN regexp_full_match(logged_at, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
                THEN try_cast(logged_at AS TIMESTAMP) END AS logged_at,
           n_rows, {expand_template(finite_or_null('"@"') + ' AS "@"', MONITORED_METRICS)}
    FROM monitor_log),
readings AS (FROM entries UNPIVOT INCLUDE NULLS (reading FOR metric IN ({METRIC_COLUMNS})))"""


def drift(table: str, order_by: str) -> str:
    """Build a subquery computing drift per model and ``metric``, given one ``reading`` per entry and metric."""
    return f"""(
        SELECT model_name, metric, count(*) AS n_batches,
               avg(reading) FILTER (place <= 10) AS baseline_mean,
               avg(reading) FILTER (place > places - 10) AS recent_mean,
               recent_mean - baseline_mean AS drift,
               if(baseline_mean = 0, 0, 100 * drift / baseline_mean) AS drift_percentage
        FROM (
            SELECT *, row_number() OVER (PARTITION BY model_name, metric ORDER BY {order_by}) AS place,
                   count(*) OVER (PARTITION BY model_name, metric) AS places
            FROM {table})
        GROUP BY model_name, metric)"""


LATEST_METRICS_CTE = """latest AS (
    FROM (SELECT * REPLACE (if(isnan(metric_value), NULL, metric_value) AS metric_value) FROM run_metrics)
    QUALIFY row_number() OVER (
        PARTITION BY run_uuid, metric_key ORDER BY step DESC, logged_time DESC, metric_value DESC NULLS LAST) = 1)"""


def build_best_run_subquery(metric_key: str) -> str:
    """Build a subquery selecting each experiment's best run by ``metric_key``. Requires the ``latest`` CTE."""
    return f"""(
        SELECT experiment_name, '{metric_key}' AS metric_key, run_uuid, metric_value, artifact_uri
        FROM experiments JOIN runs USING (experiment_id)
        LEFT JOIN (FROM latest WHERE metric_key = '{metric_key}') USING (run_uuid)
        QUALIFY row_number() OVER (
            PARTITION BY experiment_id
            ORDER BY metric_value DESC NULLS LAST, start_time DESC NULLS LAST, run_uuid) = 1)"""


BEST_RUN_PER_MODEL_CTE = f"""{LATEST_METRICS_CTE}, fed AS (
    SELECT experiment_name[:-12] AS model_name, run_uuid, metric_value
    FROM experiments LEFT JOIN {build_best_run_subquery("roc_auc")} USING (experiment_name)
    WHERE ends_with(experiment_name, '_experiment'))"""
