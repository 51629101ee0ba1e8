"""DuckDB reference SQL for the non-random sampling queries."""

STRATIFIED_FOLDS = """
SELECT *, (ntile(5) OVER (PARTITION BY label ORDER BY customer_id))::INT AS fold
FROM (SELECT customer_id, (churn IS NOT DISTINCT FROM 'Yes')::INT AS label FROM subscribers)
"""

CLASS_WEIGHTS = """
SELECT *, count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS balanced_weight,
       if(label = 1, sum(1 - label) OVER () / sum(label) OVER (), 1) AS positive_weight
FROM (SELECT customer_id, (churn = 'Yes')::INT AS label FROM subscribers WHERE churn IN ('Yes', 'No'))
"""
