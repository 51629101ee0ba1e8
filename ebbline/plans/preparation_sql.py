"""DuckDB reference SQL for the preparation queries."""

from ebbline.plans import shared_sql as sql
from ebbline.schema import CATEGORICAL, CONTINUOUS, ALLOWED_VALUES, FEATURES, LABEL

SUBSCRIBER_PREVIEW = """
SELECT count(*) OVER () AS n_rows, 21 AS n_columns, * FROM subscribers ORDER BY customer_id LIMIT 5
"""

VALIDATED_REQUESTS = f"""
WITH {sql.build_request_validation_ctes()}
SELECT request_id, len(errors) = 0 AS is_valid, errors, {", ".join(FEATURES)} FROM checked
"""

_RULES = {
    **{
        column: f"NOT IN {values} THEN 'undeclared'"
        for column, values in ALLOWED_VALUES.items()
    },
    "senior_citizen": "NOT IN (0, 1) THEN 'undeclared'",
    **dict.fromkeys(CONTINUOUS, "< 0 THEN 'negative'"),
}
_RULE_CHECKS = " UNION ALL ".join(
    f"""SELECT customer_id, '{column}' AS feature,
               CASE WHEN {column} IS NULL THEN 'missing' WHEN {column} {rule} END AS problem FROM parsed"""
    for column, rule in _RULES.items()
)
FORM_VIOLATIONS = (
    f"WITH {sql.PARSED_CTE} FROM ({_RULE_CHECKS}) WHERE problem IS NOT NULL"
)

REPAIRED_TOTAL_CHARGES = f"""
WITH {sql.PARSED_CTE}
SELECT customer_id, total_charges AS parsed,
       coalesce(total_charges, avg(total_charges) OVER ()) AS mean_filled,
       coalesce(total_charges, monthly_charges * tenure) AS tenure_filled
FROM parsed
"""

CATEGORY_CODES = f"""
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code
FROM (SELECT DISTINCT column_name, category
      FROM subscribers UNPIVOT (category FOR column_name IN ({", ".join([*CATEGORICAL, LABEL])})))
"""

STANDARD_SCORES = f"WITH {sql.PARSED_CTE} SELECT customer_id, {sql.expand_template(sql.STANDARD_SCORE, CONTINUOUS)} FROM parsed"

INDICATORS = f"""
WITH {sql.vocabulary("subscribers")}
SELECT customer_id, {sql.indicators(1)} AS indicators, {sql.indicators(2)} AS indicators_drop_first
FROM subscribers, vocabulary
"""

INTERACTION_TERMS = f"""
WITH {sql.PARSED_CTE}
SELECT customer_id, tenure, online_security, tech_support, contract, monthly_charges, total_charges,
       tenure * tenure AS tenure_tenure,
       tenure * monthly_charges AS tenure_monthly_charges,
       tenure * total_charges AS tenure_total_charges,
       monthly_charges * monthly_charges AS monthly_charges_monthly_charges,
       monthly_charges * total_charges AS monthly_charges_total_charges,
       total_charges * total_charges AS total_charges_total_charges
FROM (SELECT * REPLACE (tenure::DOUBLE AS tenure) FROM parsed)
"""

_ENCODING_EXPRESSIONS = {
    **{name: name for name in FEATURES},
    **{
        name: f"(list_position({name}_values, {name}) - 1)::INT"
        for name in [*CATEGORICAL, LABEL]
    },
    "total_charges": "coalesce(total_charges, monthly_charges * tenure)",
}
LABEL_ENCODED_SUBSCRIBERS = f"""
WITH {sql.PARSED_CTE}, {sql.vocabulary("subscribers")}
SELECT customer_id, {", ".join(f"{expr} AS {name}" for name, expr in _ENCODING_EXPRESSIONS.items())} FROM parsed, vocabulary
"""

ORDINAL_SUBSCRIBERS = f"SELECT * REPLACE ({sql.expand_template(sql.STANDARD_SCORE, CONTINUOUS)}) FROM ({LABEL_ENCODED_SUBSCRIBERS})"

_NAMED_INPUTS = ", ".join(
    f'{expr} AS "{name}"' for name, expr in sql.INPUT_EXPRESSIONS.items()
)
SCORING_INPUTS = (
    f"WITH {sql.COMPLETE_CTE} SELECT customer_id, label, {_NAMED_INPUTS} FROM complete"
)

ENCODED_REQUESTS = f"""
WITH {sql.COMPLETE_CTE}, {sql.build_request_validation_ctes()}
SELECT request_id, {sql.expand_template(sql.SCALING_TEMPLATE + " AS @", CONTINUOUS)}, senior_citizen,
       [{", ".join(sql.DECLARED_INDICATORS.values())}] AS indicators
FROM valid
"""
