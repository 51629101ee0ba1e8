"""Logistic regression using Newton's method, or L-BFGS when there are too many features for a full Hessian.

With a few dozen features the Hessian is cheap to aggregate, and reaching the exact optimum takes under ten passes
over the data, versus over a hundred for MLlib's quasi-Newton solver. All candidates and folds share those passes.
Candidates that differ only in their penalty are warm-started from the most strongly regularized one, whose
solution is close to their own optimum.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from ebbline.learning.blocks import NO_FOLD, Block, InputMap, TrainingRows, run_pass
from ebbline.learning.settings import Logistic

# A fit converges after a step whose predicted decrease is at most this fraction of the objective.
TOLERANCE = 1e-11

MAX_NEWTON_INPUTS = 256
HISTORY_SIZE = 50

# With at least this many Newton passes allowed, a fit converges from any other fit's optimum, so a warm start is safe.
MIN_PASSES_TO_FOLLOW = 100


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-margins, 700)))


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose margin is ``offset`` plus the dot product of ``weights`` and the features.

    ``weights`` treat indicators as 0/1 even if the encoding scales them.
    ``coefficients`` and ``intercept`` give the same margin from the encoded features.
    """

    inputs: InputMap
    offset: float
    weights: Sequence[float]
    intercept: float
    coefficients: Sequence[float]
    objective: float

    def predict(self, fields: np.ndarray) -> np.ndarray:
        return sigmoid(
            _DesignMatrix(self.inputs, fields).times(np.r_[self.offset, self.weights])
        )

    def importances(self) -> np.ndarray:
        return np.abs(self.coefficients)


@dataclass(frozen=True)
class _DesignMatrix:
    """A sparse design matrix with an intercept column, stored as one column index and value per row and field."""

    inputs: InputMap
    fields: np.ndarray

    @property
    def width(self) -> int:
        return len(self.inputs.field) + 1

    @cached_property
    def columns(self) -> np.ndarray:
        offsets = np.where(
            self.inputs.indicators > 0, np.maximum(self.fields, 1), 1
        ).astype(int)
        field_starts = self.inputs.field.searchsorted(np.arange(self.fields.shape[1]))
        return np.hstack([np.zeros((len(offsets), 1), int), field_starts + offsets])

    @cached_property
    def values(self) -> np.ndarray:
        values = np.where(self.inputs.indicators > 0, self.fields > 0, self.fields)
        return np.hstack([np.ones((len(values), 1), int), values])

    def times(self, vector: np.ndarray) -> np.ndarray:
        # Sum row by row, because a matrix product can round identical rows differently and so break ties.
        return (vector[self.columns] * self.values).sum(axis=1)

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.columns.ravel(),
            (row_weights[:, None] * self.values**power).ravel(),
            self.width,
        )

    @cached_property
    def dense(self) -> np.ndarray:
        matrix = np.ones((len(self.fields), self.width), order="F")
        for column, (field, code) in enumerate(zip(*self.inputs), start=1):
            matrix[:, column] = (
                self.fields[:, field] == code if code else self.fields[:, field]
            )
        return matrix


class _ObjectiveAggregator(NamedTuple):
    """Aggregates the objective and its derivatives at a point, excluding the held-out fold."""

    point: np.ndarray
    class_weights: np.ndarray
    penalty: np.ndarray
    held_out: int
    with_hessian: bool

    def summary_bytes(self) -> int:
        return (len(self.point) + 2 if self.with_hessian else 3) * self.point.nbytes

    def summarize(self, rows: tuple[Block, _DesignMatrix]) -> np.ndarray:
        """Return the weighted log loss, its gradient, and its Hessian or Hessian diagonal, stacked as rows."""
        block, design = rows
        margins = (
            design.dense @ self.point if self.with_hessian else design.times(self.point)
        )
        weights = self.class_weights[block.labels] * (block.folds != self.held_out)
        probabilities = sigmoid(margins)
        loss = np.full(
            design.width,
            weights @ np.logaddexp(0, np.where(block.labels, -margins, margins)),
        )
        residuals = weights * (probabilities - block.labels)
        curvatures = weights * probabilities * (1 - probabilities)
        if not self.with_hessian:
            return np.vstack(
                [
                    loss,
                    design.column_sums(residuals),
                    design.column_sums(curvatures, power=2),
                ]
            )
        weighted_design = design.dense * np.sqrt(curvatures)[:, None]
        return np.vstack(
            [loss, residuals @ design.dense, weighted_design.T @ weighted_design]
        )

    def conclude(self, total: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the regularized objective divided by ``C``, its gradient, and its Hessian or Hessian diagonal."""
        curvature = (
            total[2:] + np.diag(self.penalty)
            if self.with_hessian
            else total[2] + self.penalty
        )
        return (
            total[0, 0] + self.penalty @ self.point**2 / 2,
            total[1] + self.penalty * self.point,
            curvature,
        )


class _Descent:
    """The optimizer for one candidate. Backtracks by halving any step that increases the objective.

    Indicators are fitted as 0/1 to keep rows sparse. Scaling them only changes their penalty.
    """

    def __init__(self, settings: Logistic, rows: TrainingRows, held_out: int) -> None:
        self.inputs = InputMap.of(rows.encoding)
        self.held_out = held_out
        self.c = settings.C
        self.class_weights = rows.without_fold(held_out).class_weights(
            settings.class_weight
        )
        scales = [
            (0, 1) if entry.equals is None else (entry.mean, entry.slope)
            for entry in rows.encoding.inputs
        ]
        self.means, self.slopes = np.array(scales, float).T
        self.penalty = np.r_[0.0, 1 / (settings.C * self.slopes**2)]
        self.accepted = self.point = self.gradient = np.zeros(len(self.penalty))
        self.objective = np.inf
        self.passes_left = settings.max_iter
        self.history = deque(maxlen=HISTORY_SIZE)

    def question(self) -> _ObjectiveAggregator:
        with_hessian = len(self.slopes) <= MAX_NEWTON_INPUTS
        return _ObjectiveAggregator(
            self.point, self.class_weights, self.penalty, self.held_out, with_hessian
        )

    def follow(self, source: "_Descent") -> None:
        """Warm-start with a step from a finished fit's last evaluation, adjusted for the difference in penalty."""
        self.point, objective, gradient, hessian = source.measured
        delta = self.penalty - source.penalty
        self.advance(
            objective + delta @ self.point**2 / 2,
            gradient + delta * self.point,
            hessian + np.diag(delta),
        )

    def advance(
        self, objective: float, gradient: np.ndarray, curvature: np.ndarray
    ) -> None:
        self.passes_left -= 1
        if objective > self.objective:
            self.point = (self.accepted + self.point) / 2
            return
        self.measured = self.point, objective, gradient, curvature
        step = (
            _newton_step(gradient, curvature)
            if curvature.ndim == 2
            else self._secant_step(gradient, curvature)
        )
        self.accepted, self.objective, self.gradient, self.point = (
            self.point,
            objective,
            gradient,
            self.point + step,
        )
        if -gradient @ step <= TOLERANCE * objective:
            self.accepted, self.passes_left = self.point, 0

    def _secant_step(self, gradient: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Compute a step with the L-BFGS two-loop recursion, initialized from the Hessian diagonal."""
        s = self.point - self.accepted
        y = gradient - self.gradient
        step = -gradient
        alphas = []
        inverse_diagonal = 1 / (diagonal + np.finfo(float).eps)
        if s @ y > 0:
            self.history.append((s, y))
            inverse_diagonal *= (s @ y) / (y**2 @ inverse_diagonal)
        for s, y in reversed(self.history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        step = step * inverse_diagonal
        for (s, y), alpha in zip(self.history, reversed(alphas)):
            step = step + (alpha - y @ step / (s @ y)) * s
        return step

    def model(self) -> LinearModel:
        offset = float(self.accepted[0])
        weights = self.accepted[1:]
        encoded_params = (
            float(offset + weights @ self.means),
            (weights / self.slopes).tolist(),
        )
        return LinearModel(
            self.inputs,
            offset,
            weights.tolist(),
            *encoded_params,
            float(self.c * self.objective),
        )


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.diag(hessian)) + np.finfo(float).eps
    return (
        -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0] / scale
    )


def _run_optimizers(designs: RDD, optimizers: list[_Descent]) -> None:
    while active := [optimizer for optimizer in optimizers if optimizer.passes_left]:
        for optimizer, result in zip(
            active, run_pass(designs, [optimizer.question() for optimizer in active])
        ):
            optimizer.advance(*result)


def fit_logistic(
    rows: TrainingRows,
    candidates: Sequence[Logistic],
    held_out: Sequence[int] = (NO_FOLD,),
) -> list[LinearModel]:
    """Fit one model per candidate, or one per ``held_out`` fold and candidate, ordered by fold and then candidate."""
    optimizers = [
        _Descent(settings, rows, fold) for fold in held_out for settings in candidates
    ]
    inputs = InputMap.of(rows.encoding)
    designs = rows.blocks.map(
        lambda block: (block, _DesignMatrix(inputs, block.inputs))
    )
    sources, warm_starts = {}, {}
    for optimizer in sorted(optimizers, key=lambda optimizer: optimizer.c):
        if (
            optimizer.question().with_hessian
            and optimizer.passes_left >= MIN_PASSES_TO_FOLLOW
        ):
            if (
                source := sources.setdefault(
                    (optimizer.held_out, *optimizer.class_weights), optimizer
                )
            ) is not optimizer:
                warm_starts[optimizer] = source
    _run_optimizers(
        designs, [optimizer for optimizer in optimizers if optimizer not in warm_starts]
    )
    for optimizer, source in warm_starts.items():
        optimizer.follow(source)
    _run_optimizers(designs, list(warm_starts))
    return [optimizer.model() for optimizer in optimizers]
