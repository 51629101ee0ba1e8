"""Small edge-case tables with missing values, duplicates, ties, unusual strings and orphaned foreign keys.

All rows, including the malformed JSON, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

from ebbline.recipes import SCORING_ENCODING
from ebbline.schema import ALLOWED_VALUES, FEATURES

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "yes",
    "No ",
    "é",
    "e\u0301",
    "😀",
    "\uffee",
    'a,"b"',
    "l\nb",
    "it's",
    "b\\",
    "${x}",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "12d",
    "1_000",
    "1,5",
    " 1e3 ",
    ".5",
    "5.",
    "-3",
    "+2",
    "1e999",
    "7\n",
    "٣",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-01-07T1",
    "2025-02-30T00:00:00",
    "2025-01-01 10:00:00",
    "2025-01-01T24:00:00",
]
MODELS = ["logistic_regression"] * 4 + ["forest", "Forest", "o'brien", "lonely"]
STAGES = ["None", "Staging", "Production", "Production", "Archived", "production", None]

# This local time falls in the daylight saving gap in America/New_York.
START = datetime(2025, 3, 9, 2)


def _make_subscriber(rng: random.Random, index: int) -> dict:
    def maybe_inject_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.02 else value

    tenure = rng.randrange(72)
    return {
        "customer_id": (
            f"{rng.choice('aZé😀')}{index}" if index > 1 else ["", "NA"][index]
        ),
        **{
            name: maybe_inject_edge_case(rng.choice(values), EDGE_CASE_TEXTS)
            for name, values in ALLOWED_VALUES.items()
        },
        "senior_citizen": maybe_inject_edge_case(rng.randrange(2), [None, 2]),
        "tenure": maybe_inject_edge_case(tenure, [None, -1, 100_000]),
        "monthly_charges": maybe_inject_edge_case(
            rng.uniform(20, 120), [None, nan, inf, -5.0, 0.0]
        ),
        "total_charges": (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.15
            else f"{rng.uniform(0, 8000):.2f}"
        ),
        "churn": maybe_inject_edge_case(
            "Yes" if rng.random() > 0.4 + tenure / 100 else "No", EDGE_CASE_TEXTS
        ),
    }


def _make_payload(rng: random.Random) -> str | None:
    fields = {
        name: value
        for name, value in _make_subscriber(rng, 2).items()
        if value not in (nan, inf)
    }
    if rng.random() < 0.3:
        fields[rng.choice([*FEATURES, "tenure", "TENURE"])] = rng.choice(
            [3.0, 3.5, "3", True, [1], {"a": 1}, 2**31]
        )
    payload = json.dumps(fields)
    return rng.choice(
        [payload] * 20
        + [None, "", "null", payload[:-9], f"[{payload}]", payload + "x", "{}"]
    )


def _make_timestamp(rng: random.Random, days: int) -> datetime:
    return START + timedelta(days=rng.randrange(days), minutes=20 * rng.randrange(3))


def _make_stored_models(rng: random.Random, run_ids: list[str]) -> list[tuple]:
    def make_weights(count: int) -> list[dict]:
        return [
            {"feature": name, "weight": rng.gauss(0, 1)}
            for name in rng.choices(SCORING_ENCODING.names, k=count)
        ]

    return [
        (run_ids[0], True, -0.5, make_weights(60)),
        (run_ids[1], False, 0.1, make_weights(9)),
        (run_ids[2], True, 0.0, []),
        (
            run_ids[3],
            True,
            0.2,
            [*make_weights(3), {"feature": "Tenure", "weight": 1.0}],
        ),
        (
            run_ids[4],
            True,
            0.2,
            [*make_weights(3), {"feature": "tenure", "weight": None}, None],
        ),
        (run_ids[5], None, nan, None),
    ]


def _make_prediction_log(rng: random.Random, customer_ids: list[str]) -> list[tuple]:
    rows = [
        (
            3 * i,
            rng.choice(MODELS[:-1]),
            rng.choice([1, 2, 99, None]),
            rng.choice([*customer_ids, *[None, "stranger"] * 20]),
            _make_timestamp(rng, 3),
            rng.choice(
                [rng.random()] * 12 + [0.5, 0.5, 0.25, 0.0, 1.0, None, nan, 55.0]
            ),
            rng.choice([0, 0, 0, 0, 1, 1, 1, None, -1]),
        )
        for i in range(3500)
    ]
    hot_key_duplicates = [(2000, "logistic_regression", 1, None, START, 0.7, 1)] * 1500
    return [
        *rows,
        *rows[::50],
        *hot_key_duplicates,
        (1, "lonely", 1, None, START, 0.5, 0),
    ]


def _make_monitor_log(rng: random.Random) -> list[tuple]:
    def make_metric() -> float | None:
        return (
            rng.choice([None, nan, inf])
            if rng.random() < 0.03
            else rng.choice([0.8, rng.uniform(0.6, 1)])
        )

    timestamps = [
        *EDGE_CASE_TIMESTAMPS,
        "1969-12-31T23:59:59.9995",
        "2025-03-09T02:30:00.5",
        *[START.isoformat()] * 9,
    ]
    rows = [
        (
            2 * i,
            rng.choice(MODELS[:-1]),
            rng.choice(timestamps),
            100,
            make_metric(),
            make_metric(),
            make_metric(),
            make_metric(),
        )
        for i in range(1200)
    ]
    return rows + [
        (2 * i + 1, "lonely", None, None, None, 0.0, 0.8, max(0.0, i - 9.0))
        for i in range(14)
    ]


def _make_run_history(rng: random.Random, run_ids: list[str]) -> dict[str, list]:
    """Build the tracking tables. Experiment 4 has runs without metrics, 6 is an orphaned ID and 9 has no runs."""
    model_names = ["logistic_regression", "forest", "o'brien", "brand_new", "weak"]
    statuses = ["RUNNING", "FINISHED", "running", "FINISHED", None]
    metric_rows = [
        (
            rng.choice([*run_ids[:30], *[run_ids[0]] * 15, "unknown"]),
            rng.choice(["roc_auc", "ROC_AUC", "mean_cv_auc", "f1"]),
            rng.choice([None, nan, 0.75, 0.7501, 0.9, 0.6]),
            rng.randrange(2),
            rng.randrange(4),
        )
        for _ in range(900)
    ]
    best_metric_rows = [
        (run_id, key, 0.99, 5, 0)
        for run_id in (run_ids[0], run_ids[1], run_ids[3])
        for key in ("roc_auc", "mean_cv_auc")
    ]
    param_values = ["None", "0.5", "1", "", "1.0", "-2"]
    return {
        "experiments": [
            *(
                (i, f"{name}_experiment", None, "deleted")
                for i, name in enumerate(model_names)
            ),
            (5, "Forest_Experiment", "here", "active"),
            (9, "idle_experiment", "there", None),
        ],
        "runs": [
            (
                run_id,
                i % 7,
                statuses[i % 5],
                rng.choice([None, -1, 5, 5]),
                None,
                run_id[:4],
            )
            for i, run_id in enumerate(run_ids)
        ],
        "run_metrics": [
            row for row in metric_rows + metric_rows[::9] if row[0] not in run_ids[4::7]
        ]
        + best_metric_rows,
        "run_params": [
            (run_id, key, param_values[i % 6])
            for i, run_id in enumerate([*run_ids[:30], "unknown"])
            for key in "Ccé"
        ],
        "run_tags": [
            (run_id, "run_name", rng.choice(EDGE_CASE_TEXTS))
            for run_id in [*run_ids[5:], "unknown"]
        ],
    }


def _make_registry(rng: random.Random, run_ids: list[str]) -> dict[str, list]:
    older_versions = [
        (
            model,
            version,
            rng.choice([*run_ids, None]),
            None,
            rng.choice(STAGES),
            "READY",
        )
        for model in MODELS[3:]
        for version in (1, 2, 9)
    ]
    production_versions = [
        (model, 10, run_id, "uri", "Production", None)
        for model, run_id in zip(MODELS[3:], run_ids)
    ]
    requests = [
        (
            request_id,
            _make_timestamp(rng, 2),
            rng.choice(["register", "transition", "transition", "Register"]),
            rng.choice([*MODELS, "new"]),
            rng.choice([1, 2, 9, 10, 77, None]),
            rng.choice([*run_ids[:9], None, "unknown"]),
            rng.choice(STAGES),
        )
        for request_id in range(150)
    ]
    return {
        "model_versions": older_versions + production_versions,
        "registry_requests": requests + requests[::7],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    run_ids = [f"{rng.getrandbits(128):032x}" for _ in range(40)]
    subscribers = [_make_subscriber(rng, i) for i in range(450)]
    return {
        "subscribers": subscribers,
        "score_requests": [
            (7 * i, _make_timestamp(rng, 9), _make_payload(rng)) for i in range(300)
        ],
        "stored_models": _make_stored_models(rng, run_ids),
        "prediction_log": _make_prediction_log(
            rng, [row["customer_id"] for row in subscribers]
        ),
        "monitor_log": _make_monitor_log(rng),
        **_make_run_history(rng, run_ids),
        **_make_registry(rng, run_ids),
    }
