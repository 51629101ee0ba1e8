"""Build a sequence packing plan from a histogram of piece lengths.

A pattern is a small combination of length classes that fills a sequence. Non-negative least squares (NNLS) finds
the repeat count of each pattern that best matches the histogram (Krell et al., 2021). The counts are rounded, and
the remaining pieces are packed with best-fit decreasing. The problem size depends on the sequence length, not on
the number of pieces.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

LENGTH_CLASSES = 512
MAX_PIECES_PER_PATTERN = 8

# The fit has converged when no pattern's summed residual exceeds this fraction of the mean demand per class.
_TOLERANCE = 0.01
_STEPS_PER_CLASS = 4

# Each round refits the pieces left by the previous one, allowing slightly more padding.
_FIT_ROUNDS = 3


class Layout(NamedTuple):
    """``repeats`` sequences that share the same ``runs`` of (length, piece count), each with ``room`` unused tokens."""

    room: int
    repeats: int
    runs: tuple[tuple[int, int], ...]


def _best_pattern(class_scores: np.ndarray, max_pieces: int) -> np.ndarray:
    """Return the highest-scoring pattern that fills a sequence with up to ``max_pieces`` pieces, as counts per class.

    A piece of class ``c`` uses ``c`` units of capacity, and class 0 is an empty slot. There are billions of
    patterns, so this uses dynamic programming over pattern halves, keeping only the best half for each capacity.
    """
    size = len(class_scores)
    best_scores, best_splits = {1: class_scores}, {}

    def compute_best_scores(num_pieces: int) -> np.ndarray:
        if num_pieces not in best_scores:
            left = compute_best_scores(num_pieces // 2)
            right = compute_best_scores(num_pieces - num_pieces // 2)
            totals = (
                left
                + sliding_window_view(
                    np.append(right[::-1], np.full(size - 1, -np.inf)), size
                )[::-1]
            )
            best_splits[num_pieces] = totals.argmax(axis=1)
            best_scores[num_pieces] = totals[np.arange(size), best_splits[num_pieces]]
        return best_scores[num_pieces]

    def backtrack(num_pieces: int, capacity: int) -> list[int]:
        if num_pieces == 1:
            return [capacity]
        split = best_splits[num_pieces][capacity]
        return backtrack(num_pieces // 2, split) + backtrack(
            num_pieces - num_pieces // 2, capacity - split
        )

    compute_best_scores(max_pieces)
    return np.bincount(backtrack(max_pieces, size - 1), minlength=size) * (
        np.arange(size) > 0
    )


def fit_patterns(demand: np.ndarray, max_pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (rows of counts per class) and repeats >= 0 that minimise ``|repeats @ patterns - demand|``.

    Uses the Lawson-Hanson active-set method: add the pattern that scores highest against the residual, solve least
    squares for the selected patterns, and shorten the step to drop any whose repeats would become negative.
    """
    patterns = np.zeros((0, len(demand)))
    gram_matrix = np.zeros((0, 0))
    repeats = np.zeros(0)
    for _ in range(_STEPS_PER_CLASS * len(demand)):
        residual = demand - repeats @ patterns
        new_pattern = _best_pattern(residual, max_pieces)
        if new_pattern @ residual <= max(0.5, _TOLERANCE * demand.mean()):
            break
        patterns = np.vstack([patterns, new_pattern])
        repeats = np.append(repeats, 0.0)
        gram_matrix = np.pad(gram_matrix, (0, 1))
        gram_matrix[-1] = gram_matrix[:, -1] = patterns @ patterns[-1]
        while (solution := np.linalg.solve(gram_matrix, patterns @ demand)).min() < 0:
            step_sizes = np.divide(
                repeats,
                repeats - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            keep_mask = np.arange(len(solution)) != step_sizes.argmin()
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)[
                keep_mask
            ]
            patterns = patterns[keep_mask]
            gram_matrix = gram_matrix[keep_mask][:, keep_mask]
        repeats = solution
    return patterns.astype(int), repeats


def _fill_pattern(
    slots: list[int], repeats: int, remaining: Counter, capacity: int, max_room: int
) -> Iterator[Layout]:
    """Yield layouts for a pattern, filling each slot with the longest piece that fits. Mutates ``remaining``.

    The last slot gets all unused capacity, to compensate for earlier pieces deviating from their class lengths.
    Stops early if the available pieces would leave more than ``max_room`` tokens unused.
    """
    while repeats > 0:
        selected, room = Counter(), capacity
        for slot in [*slots[:-1], capacity]:
            length = next(
                (
                    length
                    for length in range(min(slot, room), 0, -1)
                    if remaining[length] > selected[length]
                ),
                None,
            )
            if length is None:
                return
            selected[length], room = selected[length] + 1, room - length
        if room > max_room:
            return
        num_sequences = min(
            repeats, *(remaining[length] // count for length, count in selected.items())
        )
        remaining.subtract(
            {length: count * num_sequences for length, count in selected.items()}
        )
        repeats -= num_sequences
        yield Layout(room, num_sequences, tuple(selected.items()))


def _best_fit_decreasing(
    layouts: list[Layout], remaining: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack pieces, longest first, into the fullest sequences they fit in, updating identical sequences in bulk."""
    layouts = sorted(layouts)
    for length, count in sorted(remaining.items(), reverse=True):
        while count > 0:
            index = bisect.bisect_left(layouts, (length,))
            room, repeats, runs = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(capacity, count, ())
            )
            per_sequence = min(room // length, count)
            num_filled = min(repeats, count // per_sequence)
            bisect.insort(
                layouts,
                Layout(
                    room - per_sequence * length,
                    num_filled,
                    (*runs, (length, per_sequence)),
                ),
            )
            if runs and num_filled < repeats:
                bisect.insort(layouts, Layout(room, repeats - num_filled, runs))
            count -= num_filled * per_sequence
    return layouts


def pattern_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    num_classes: int = LENGTH_CLASSES,
    max_pieces: int = MAX_PIECES_PER_PATTERN,
) -> tuple[list[Layout], Counter]:
    """Return the layouts from the rounded NNLS fit and a histogram of the pieces that remain unpacked."""
    num_classes = min(num_classes, capacity)
    class_max_lengths = (
        (np.arange(num_classes + 1) + 0.5) * capacity / num_classes
    ).astype(int)
    layouts, remaining = [], Counter(histogram)
    for fit_round in range(1, _FIT_ROUNDS + 1):
        nearest_classes = np.maximum(class_max_lengths.searchsorted(list(remaining)), 1)
        patterns, repeats = fit_patterns(
            np.bincount(nearest_classes, list(remaining.values()), num_classes + 1),
            max_pieces,
        )
        for row in np.argsort(-repeats, kind="stable"):
            slots = class_max_lengths.repeat(patterns[row])[::-1].tolist()
            layouts += _fill_pattern(
                slots,
                round(repeats[row]),
                remaining,
                capacity,
                max_room=fit_round * capacity // num_classes,
            )
    return layouts, +remaining


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    num_classes: int = LENGTH_CLASSES,
    max_pieces: int = MAX_PIECES_PER_PATTERN,
) -> list[Layout]:
    """Return layouts that pack exactly the pieces in ``histogram``. Lengths must be between 1 and ``capacity``."""
    return _best_fit_decreasing(
        *pattern_layouts(histogram, capacity, num_classes, max_pieces), capacity
    )
