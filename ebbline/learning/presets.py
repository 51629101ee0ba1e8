"""Hyperparameter presets, grids and search spaces used by the training jobs, keyed by model family."""

from dataclasses import replace

from ebbline.learning.search import choice, log_uniform, uniform, whole_numbers
from ebbline.learning.settings import Boosted, Forest, Logistic
from ebbline.operators.weights import BALANCED, POSITIVE

DEFAULTS = {"logistic": Logistic(), "forest": Forest(), "boosted": Boosted()}

FIXED = {
    "logistic": Logistic(C=1.0, max_iter=1000),
    "forest": Forest(n_estimators=100, max_depth=10),
    "boosted": Boosted(n_estimators=100, max_depth=6, learning_rate=0.1),
}

BASELINES = {
    "logistic": Logistic(C=1.0, max_iter=1000, class_weight=BALANCED),
    "forest": Forest(
        n_estimators=200, max_depth=10, min_samples_split=5, class_weight=BALANCED
    ),
    "boosted": Boosted(n_estimators=200, max_depth=6, learning_rate=0.1),
}

WEIGHTED_BASELINES = {
    **BASELINES,
    "boosted": replace(BASELINES["boosted"], class_weight=POSITIVE),
}

# Grid searches override the defaults with these values. A depth of 30 represents unlimited depth.
PARAM_GRIDS = {
    "logistic": {"C": [0.1, 1.0, 10.0]},
    "forest": {
        "n_estimators": [100, 200],
        "max_depth": [10, 20, 30],
        "min_samples_split": [2, 5],
        "min_samples_leaf": [1, 2],
    },
    "boosted": {
        "n_estimators": [100, 200],
        "max_depth": [3, 6, 9],
        "learning_rate": [0.01, 0.1],
        "subsample": [0.8, 1.0],
        "colsample_bytree": [0.8, 1.0],
    },
}

# Adaptive searches override the baselines with values sampled from these distributions.
SEARCH_SPACES = {
    "logistic": {
        "C": log_uniform(0.001, 10.0),
        "max_iter": choice([500, 1000, 1500, 2000]),
    },
    "forest": {
        "n_estimators": choice([100, 200, 300, 400, 500]),
        "max_depth": choice([5, 7, 10, 15, 20]),
        "min_samples_split": whole_numbers(2, 20),
        "min_samples_leaf": choice([1, 2, 4, 8]),
    },
    "boosted": {
        "n_estimators": choice([100, 200, 300, 400, 500]),
        "max_depth": whole_numbers(3, 8),
        "learning_rate": log_uniform(0.01, 0.3),
        "subsample": uniform(0.6, 1.0),
        "colsample_bytree": uniform(0.6, 1.0),
        "min_child_weight": whole_numbers(1, 7),
    },
}
