"""DuckDB reference SQL for the dataset jobs that do not use random sampling."""

from ebbline.plans import shared_sql as sql
from ebbline.schema import CATEGORICAL, LABEL
from ebbline.sources.csv_files import NULL_TOKENS

LOADED_SUBSCRIBERS = f"""
SELECT * REPLACE (
    {sql.expand_template(f"if(@ IN {NULL_TOKENS}, NULL, @) AS @", [*CATEGORICAL, "total_charges", LABEL])},
    if(isnan(monthly_charges), NULL, monthly_charges) AS monthly_charges)
FROM subscribers
"""

_UNSEEN = sql.expand_template("if(list_contains(@_values, @), NULL, '@')", CATEGORICAL)
REQUEST_INDICATORS = f"""
WITH {sql.vocabulary("subscribers")}, {sql.build_request_validation_ctes()}
SELECT request_id, {sql.indicators(2)} AS indicators, [c FOR c IN [{_UNSEEN}] IF c IS NOT NULL] AS unseen
FROM valid, vocabulary
"""
