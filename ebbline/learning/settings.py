"""Hyperparameters for the three classifier families.

``class_weight`` names a scheme from ``operators.weights``; the weights are computed from the training rows.
Trees can split between any two values of a numeric feature with at most ``max_bins`` distinct values.
Otherwise, they split at ``max_bins`` quantiles.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import ClassVar

from ebbline.schema import SEED

MAX_BINS = 32
UNLIMITED_DEPTH = 30

_VALID_BIN_COUNTS = range(2, 1 << 16)


def _validate_settings(settings: object, **checks: bool) -> None:
    invalid = [name for name, is_valid in checks.items() if not is_valid]
    if invalid:
        raise ValueError(f"Out of range in {settings}: {', '.join(invalid)}.")


@dataclass(frozen=True)
class Logistic:
    """Logistic regression: minimizes half the coefficients' squared L2 norm plus ``C`` times the total log loss."""

    family: ClassVar[str] = "logistic"

    C: float = 1.0
    max_iter: int = 1000
    class_weight: str | None = None

    def __post_init__(self) -> None:
        _validate_settings(self, C=self.C > 0, max_iter=self.max_iter >= 1)


@dataclass(frozen=True)
class Forest:
    """Random forest with Gini impurity, bootstrap sampling and sqrt(n_features) candidate features per split."""

    family: ClassVar[str] = "forest"

    n_estimators: int = 100
    max_depth: int = UNLIMITED_DEPTH
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    class_weight: str | None = None
    seed: int = SEED
    max_bins: int = MAX_BINS

    def __post_init__(self) -> None:
        _validate_settings(
            self,
            n_estimators=self.n_estimators >= 1,
            max_depth=self.max_depth >= 1,
            min_samples_leaf=self.min_samples_leaf >= 1,
            max_bins=self.max_bins in _VALID_BIN_COUNTS,
        )


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees with logistic loss and L2-regularized Newton steps in the leaves.

    ``subsample`` and ``colsample_bytree`` are the fractions of rows and features sampled for each tree.
    ``min_child_weight`` is the minimum Hessian sum in a leaf.
    """

    family: ClassVar[str] = "boosted"

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: float = 1
    class_weight: str | None = None
    seed: int = SEED
    max_bins: int = MAX_BINS

    def __post_init__(self) -> None:
        _validate_settings(
            self,
            n_estimators=self.n_estimators >= 1,
            max_depth=self.max_depth >= 1,
            max_bins=self.max_bins in _VALID_BIN_COUNTS,
            learning_rate=self.learning_rate > 0,
            subsample=0 < self.subsample <= 1,
            colsample_bytree=0 < self.colsample_bytree <= 1,
        )


Settings = Logistic | Forest | Boosted

FAMILIES = {cls.family: cls for cls in (Logistic, Forest, Boosted)}


def check_families(names: Iterable[str]) -> None:
    for name in names:
        if name not in FAMILIES:
            raise ValueError(
                f"Unknown model family {name!r}; choose from {list(FAMILIES)}."
            )


def settings_for(family: str, **params) -> Settings:
    """Create the settings for the named model family."""
    check_families([family])
    return FAMILIES[family](**params)
