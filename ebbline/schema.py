"""Column names, allowed values, constants and table schemas for the subscriber domain."""

KEY = "customer_id"
LABEL = "churn"
CHURNED, STAYED = "Yes", "No"
SEED = 42

_YES_NO = ("No", "Yes")
_INTERNET_OPTION = ("No", "No internet service", "Yes")

# Values allowed by the entry form for each categorical column.
ALLOWED_VALUES = {
    "gender": ("Female", "Male"),
    "partner": _YES_NO,
    "dependents": _YES_NO,
    "phone_service": _YES_NO,
    "multiple_lines": ("No", "No phone service", "Yes"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    "online_security": _INTERNET_OPTION,
    "online_backup": _INTERNET_OPTION,
    "device_protection": _INTERNET_OPTION,
    "tech_support": _INTERNET_OPTION,
    "streaming_tv": _INTERNET_OPTION,
    "streaming_movies": _INTERNET_OPTION,
    "contract": ("Month-to-month", "One year", "Two year"),
    "paperless_billing": _YES_NO,
    "payment_method": (
        "Bank transfer (automatic)",
        "Credit card (automatic)",
        "Electronic check",
        "Mailed check",
    ),
}

# Feature columns in table order, with their data types after parsing.
FEATURE_TYPES = {
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection": "string",
    "tech_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "double",
}
FEATURES = tuple(FEATURE_TYPES)
CATEGORICAL = tuple(ALLOWED_VALUES)
CONTINUOUS = ("tenure", "monthly_charges", "total_charges")
NUMERIC = ("senior_citizen", *CONTINUOUS)

EVALUATION_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
MONITORED_METRICS = ("roc_auc", "precision", "recall", "f1")

UNSTAGED, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)

# An experiment named <model>_experiment maps to the registered model <model>.
EXPERIMENT_SUFFIX = "_experiment"
FAMILY_MODELS = {
    "logistic": "logistic_regression",
    "forest": "random_forest",
    "boosted": "boosted_trees",
}
FAMILY_EXPERIMENTS = {
    family: model + EXPERIMENT_SUFFIX for family, model in FAMILY_MODELS.items()
}

# The customer export stores total charges as a string.
SUBSCRIBER_TYPES = {
    KEY: "string",
    **FEATURE_TYPES,
    "total_charges": "string",
    LABEL: "string",
}

TABLES = {
    "subscribers": ", ".join(
        f"{name} {dtype}" for name, dtype in SUBSCRIBER_TYPES.items()
    ),
    "score_requests": "request_id bigint, received_at timestamp_ntz, payload string",
    "stored_models": (
        "run_uuid string, gives_probability boolean, intercept double, "
        "weights array<struct<feature: string, weight: double>>"
    ),
    "prediction_log": (
        "prediction_id bigint, model_name string, model_version bigint, customer_id string, "
        "scored_at timestamp_ntz, probability double, actual int"
    ),
    "monitor_log": (
        "entry_id bigint, model_name string, logged_at string, n_rows bigint, "
        "roc_auc double, precision double, recall double, f1 double"
    ),
    "experiments": (
        "experiment_id bigint, experiment_name string, artifact_location string, lifecycle_stage string"
    ),
    "runs": (
        "run_uuid string, experiment_id bigint, status string, start_time bigint, end_time bigint, "
        "artifact_uri string"
    ),
    "run_metrics": "run_uuid string, metric_key string, metric_value double, step bigint, logged_time bigint",
    "run_params": "run_uuid string, param_key string, param_value string",
    "run_tags": "run_uuid string, tag_key string, tag_value string",
    "model_versions": (
        "model_name string, model_version bigint, run_uuid string, source_uri string, "
        "current_stage string, status string"
    ),
    "registry_requests": (
        "change_id bigint, requested_at timestamp_ntz, request_kind string, model_name string, "
        "model_version bigint, run_uuid string, target_stage string"
    ),
}
