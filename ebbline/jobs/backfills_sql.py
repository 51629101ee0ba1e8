"""DuckDB reference SQL for each stream's final state. The drift and summary streams match their batch queries."""

from ebbline.jobs.registry_sql import REGISTRY_WITH_TIMED_TRANSITIONS
from ebbline.jobs.serving_sql import PRODUCTION_PREDICTIONS
from ebbline.plans import shared_sql as sql
from ebbline.plans.monitoring_sql import BATCH_QUALITY, ROLLING_MEANS
from ebbline.schema import MONITORED_METRICS

TIMESTAMPED_PREDICTIONS = f"""
SELECT request_id, model_name, received_at, probability, prediction,
       if(prediction = 1, 'Likely to Churn', 'Likely to Stay') AS verdict
FROM ({PRODUCTION_PREDICTIONS}) JOIN score_requests USING (request_id)
"""

FULL_BATCHES = f"FROM ({BATCH_QUALITY}) WHERE n_rows = 100"

_BREACHED = sql.expand_template(
    """if(0.80 - "@" > 1e-9, '@', NULL)""", MONITORED_METRICS
)
ROLLING_MEANS_WITH_BREACHES = f"""
SELECT *, [m FOR m IN [{_BREACHED}] IF m IS NOT NULL] AS breached FROM ({ROLLING_MEANS})
"""

LIVE_REGISTRY = (
    f"SELECT * EXCLUDE (source_uri, status) FROM ({REGISTRY_WITH_TIMED_TRANSITIONS})"
)

LATEST_METRICS = f"WITH {sql.LATEST_METRICS_CTE} FROM latest"
