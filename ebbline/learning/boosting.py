"""Gradient-boosted trees with second-order splits (Chen and Guestrin, 2016).

Trees are built sequentially, and each level needs histograms of the gradients and Hessians per leaf and bin.
Only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction. There are two
execution strategies, which produce identical models:

- Data-parallel: rows stay in their partitions, and each level takes one pass, shared by all candidates and folds.
- Task-parallel: when the rows fit in one task, scheduling overhead would dominate those passes. The rows are
  replicated to one task per candidate instead, and the candidates are trained in parallel.
"""

import os
import tempfile
from collections import defaultdict
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate, product
from typing import BinaryIO, NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from ebbline.learning.binning import Binning, Bundles
from ebbline.learning.blocks import NO_FOLD, Block, TrainingRows, long_blocks, run_pass
from ebbline.learning.logistic import sigmoid
from ebbline.learning.settings import Boosted
from ebbline.learning.trees import (
    NODE_DTYPE,
    SAMPLING_BUCKETS,
    BinnedRows,
    BundledRows,
    NodeTable,
    Routes,
    RowPaths,
    TreeEnsemble,
    gather,
    iter_row_chunks,
    select_row_indices,
    take_rows,
    sample_features,
    row_sampling_buckets,
    tree_keys,
)

L2_PENALTY = 1.0
MIN_GAIN = 1e-6

# Datasets with at most this many values (rows x fields) are replicated to one task per candidate.
MAX_COPIED_FIELDS = 4_000_000

# Row margins are cached every few passes and checkpointed less often, which bounds the recomputation needed
# after an executor is lost.
PASSES_PER_MARGIN_UPDATE = 12
REFRESHES_PER_CHECKPOINT = 11

# Each block builds and reduces its own histograms, and its rows are only a few bytes wide, so blocks are large:
# BLOCK_ROWS rows, or more as long as they hold at most MARGINS_PER_BLOCK margins.
BLOCK_ROWS = 120_000
MARGINS_PER_BLOCK = 300_000

# Derivatives are quantized to multiples of this step, so their sums are exact and independent of row order.
_QUANTIZATION_STEP = 2.0**-20


class _TrainingView(NamedTuple):
    """A view of the training data that excludes the ``held_out`` fold and uses at most ``max_bins`` bins."""

    held_out: int
    max_bins: int


class _Rows(NamedTuple):
    """One block of a training view, with its bins ``packed`` in bundles and each model's cached ``margins``."""

    view: _TrainingView
    bundles: Bundles
    packed: np.ndarray
    labels: np.ndarray
    draws: np.ndarray | None
    margins: dict[int, np.ndarray]

    def opened(self) -> tuple["_Rows", BinnedRows]:
        return self, BundledRows(self.bundles, self.packed)


class _Tree(NamedTuple):
    """A partial or complete tree, with the ``values`` of its nodes."""

    routes: Routes
    depth: int
    values: np.ndarray

    def trace(self, rows: BinnedRows, node_mask: np.ndarray | None = None) -> RowPaths:
        return self.routes.trace(rows, 0, self.depth, self.values, node_mask)


class _HistogramRequest(NamedTuple):
    """A request for the histograms of ``count`` leaves of the tree identified by ``key``.

    ``places`` maps those leaves to histogram indices and all other nodes to -1. ``ended`` holds the tree that was
    just completed, if any, which must be added to the margins first.
    """

    key: np.uint64
    places: _Tree
    count: int
    ended: tuple[_Tree, ...] = ()


class _Pass(NamedTuple):
    """The query for a model's next histograms. ``trees`` holds the trees not yet included in its cached margins.

    The gradient and Hessian of the loss are packed into one complex number, so both are summed in one operation.
    """

    model: int
    view: _TrainingView
    class_weights: np.ndarray
    subsample: float
    cells: int
    step: _HistogramRequest | None = None
    trees: tuple[_Tree, ...] = ()

    def then(self, step: _HistogramRequest) -> "_Pass":
        return self._replace(step=step, trees=self.trees + step.ended)

    def margins(self, rows: _Rows, bins: BinnedRows) -> np.ndarray:
        margins = (
            rows.margins[self.model].copy()
            if self.model in rows.margins
            else np.zeros(bins.count, "f4")
        )
        for paths in (tree.trace(bins) for tree in self.trees):
            for chunk in iter_row_chunks(bins.count):
                margins[chunk] += paths.marks_of(chunk)
        return margins

    def summary_bytes(self) -> int:
        return 16 * self.step.count * self.cells

    def summarize(self, block: tuple[_Rows, BinnedRows]) -> np.ndarray | int:
        """Sum the sampled rows' gradients and Hessians per requested leaf, field and bin."""
        rows, bins = block
        if rows.view != self.view:
            return 0
        return (
            rows.bundles.histograms(self._sample(rows, bins), self.step.count, complex)
            * _QUANTIZATION_STEP
        )

    def _sample(
        self, rows: _Rows, bins: BinnedRows
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of packed bins, histogram indices and derivatives for sampled rows in the requested leaves."""
        leaf_paths = self.step.places.trace(bins, self.step.places.values >= 0)
        cached_margins = (
            rows.margins[self.model]
            if self.model in rows.margins
            else np.zeros(bins.count, "f4")
        )
        pending_paths = [tree.trace(bins) for tree in self.trees]
        for chunk in iter_row_chunks(leaf_paths.among):
            if self.subsample < 1:
                buckets = row_sampling_buckets(
                    self.step.key, take_rows(rows.draws, chunk)
                )
                chunk = select_row_indices(
                    chunk,
                    np.flatnonzero(buckets < int(self.subsample * SAMPLING_BUCKETS)),
                )
            margins = sum(
                (paths.marks_of(chunk) for paths in pending_paths),
                take_rows(cached_margins, chunk),
            )
            yield take_rows(rows.packed, chunk), leaf_paths.marks_of(
                chunk
            ), self._derivatives(margins, take_rows(rows.labels, chunk))

    def _derivatives(self, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return gradients (real part) and Hessians (imaginary part) as whole numbers of quantization steps."""
        p = sigmoid(margins.astype(float))
        scaled_weights = gather(self.class_weights / _QUANTIZATION_STEP, labels)
        derivatives = np.empty(len(p), complex)
        derivatives.real, derivatives.imag = np.rint(
            scaled_weights * (p - labels)
        ), np.rint(scaled_weights * p * (1 - p))
        return derivatives

    def conclude(self, total: np.ndarray) -> np.ndarray:
        return total


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums.real**2 / (sums.imag + L2_PENALTY)


class _Booster:
    """Builds one model's trees from the histograms computed in each pass."""

    def __init__(self, settings: Boosted, rows: TrainingRows, binning: Binning) -> None:
        self.settings, self.binning = settings, binning
        self.class_weights = rows.class_weights(settings.class_weight)
        negatives, positives = self.class_weights * rows.class_sizes()
        self.base_margin = float(np.log(positives / negatives))
        self.first_cells = Bundles.of(binning).first_cells()
        # Enumerate every candidate split: its feature, bin threshold and the range of histogram cells that go left.
        self.features = np.arange(len(binning.bins_per_input)).repeat(
            binning.bins_per_input - 1
        )
        self.limits = np.arange(len(self.features)) - self.features.searchsorted(
            self.features
        )
        self.left_from = (self.first_cells[binning.inputs.field] + binning.inputs.code)[
            self.features
        ]
        self.left_to = self.left_from + self.limits + 1

    def question(self, model: int, view: _TrainingView) -> _Pass:
        return _Pass(
            model,
            view,
            self.class_weights,
            self.settings.subsample,
            int(self.binning.bins_per_field.sum()),
        )

    def steps(
        self, on_tree_built: Callable[[np.ndarray], None]
    ) -> Generator[_HistogramRequest | None, np.ndarray, None]:
        """Yield each request and receive its global histograms, then yield None. Pass trees to ``on_tree_built``."""
        root = _Tree(Routes.of(NodeTable(1).nodes, self.binning), 0, np.array([0]))
        previous_tree = root._replace(values=np.array([self.base_margin], "f4"))
        keys = tree_keys(self.settings.seed, self.settings.n_estimators)
        num_features = len(self.binning.bins_per_input)
        for key, sampled_features in zip(
            keys,
            sample_features(
                keys,
                num_features,
                max(1, int(self.settings.colsample_bytree * num_features)),
            ),
        ):
            histograms = yield _HistogramRequest(key, root, 1, (previous_tree,))
            nodes, depth = yield from self._tree(
                key,
                histograms,
                np.flatnonzero(np.isin(self.features, sampled_features)),
            )
            previous_tree = _Tree(
                Routes.of(nodes, self.binning), depth, nodes["value"].copy()
            )
            on_tree_built(nodes.copy())
        yield None

    def model(self, trees: list[np.ndarray]) -> TreeEnsemble:
        roots = list(accumulate(map(len, trees[:-1]), initial=0))
        return TreeEnsemble(
            np.concatenate(trees),
            self.binning,
            roots,
            self.settings.max_depth,
            0,
            self.base_margin,
        )

    def _tree(
        self, key: np.uint64, histograms: np.ndarray, split_ids: np.ndarray
    ) -> Generator[_HistogramRequest, np.ndarray, tuple]:
        """Yield histogram requests for the levels below the root, and return the tree's nodes and depth."""
        table = NodeTable(1)
        leaves = np.array([0])
        depth = 0
        leaf_sums = histograms[:, self.first_cells[0] :][
            :, : self.binning.bins_per_field[0]
        ].sum(axis=1)
        table.update(leaves, value=self._leaf_values(leaf_sums))
        for depth in range(1, self.settings.max_depth + 1 if len(split_ids) else 0):
            splittable, best_splits, gains, child_sums = self._best_splits(
                histograms, leaf_sums, split_ids
            )
            children = table.split(
                leaves[splittable],
                feature=self.features[best_splits],
                limit=self.limits[best_splits],
                gain=gains,
            )
            table.update(children, value=self._leaf_values(child_sums))
            if depth == self.settings.max_depth or not len(splittable):
                break
            smaller_children = 2 * np.arange(len(splittable)) + child_sums.imag.argmin(
                axis=1
            )
            histogram_indices = np.full(len(table.nodes), -1)
            histogram_indices[children.take(smaller_children)] = np.arange(
                len(smaller_children)
            )
            child_histograms = yield _HistogramRequest(
                key,
                _Tree(Routes.of(table.nodes, self.binning), depth, histogram_indices),
                len(smaller_children),
            )
            child_order = np.concatenate([smaller_children, smaller_children ^ 1])
            leaves = children.take(child_order)
            leaf_sums = child_sums.take(child_order)
            histograms = np.vstack(
                [child_histograms, histograms[splittable] - child_histograms]
            )
        return table.nodes, depth

    def _best_splits(
        self, histograms: np.ndarray, leaf_sums: np.ndarray, split_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index, best split, gain and child sums of each leaf whose gain exceeds ``MIN_GAIN``."""
        prefix_sums = np.zeros((len(histograms), histograms.shape[1] + 1), complex)
        np.cumsum(histograms, axis=1, out=prefix_sums[:, 1:])
        left = prefix_sums.take(self.left_to[split_ids], axis=1) - prefix_sums.take(
            self.left_from[split_ids], axis=1
        )
        right = leaf_sums[:, None] - left
        scores = (_structure_score(left) + _structure_score(right)) * (
            np.minimum(left.imag, right.imag) >= self.settings.min_child_weight
        )
        gains = scores.max(axis=1) - _structure_score(leaf_sums)
        splittable = np.flatnonzero(gains > MIN_GAIN)
        best = scores.argmax(axis=1)[splittable]
        return (
            splittable,
            split_ids[best],
            gains[splittable],
            np.column_stack([left[splittable, best], right[splittable, best]]),
        )

    def _leaf_values(self, sums: np.ndarray) -> np.ndarray:
        return -self.settings.learning_rate * sums.real / (sums.imag + L2_PENALTY)


class _TrainingViews(NamedTuple):
    """The binning of each training view, and whether any model subsamples rows."""

    binnings: dict[_TrainingView, Binning]
    with_draws: bool

    def binned(self, view: _TrainingView, block: Block) -> Block:
        return block._replace(inputs=self.binnings[view].apply(block.inputs)).where(
            block.folds != view.held_out
        )

    def packed(self, view: _TrainingView, binned: Block) -> _Rows:
        bundles = Bundles.of(self.binnings[view])
        draws = binned.draws if self.with_draws else None
        return _Rows(
            view, bundles, bundles.pack(binned.inputs), binned.labels, draws, {}
        )

    def all_rows(self, num_models: int, blocks: Iterator[Block]) -> Iterator[_Rows]:
        for block in long_blocks(
            blocks, max(BLOCK_ROWS, MARGINS_PER_BLOCK // num_models)
        ):
            yield from (
                self.packed(view, self.binned(view, block)) for view in self.binnings
            )


def _train_on_replicas(
    boosters: list[tuple[_TrainingView, _Booster]], views: _TrainingViews, blocks: RDD
) -> list[TreeEnsemble]:
    def train_partition(
        model: int, replicas: Iterator[tuple[int, Block]]
    ) -> list[TreeEnsemble]:
        (view, booster), trees = boosters[model], []
        rows, bins = views.packed(
            view, Block.joined(block for _, block in replicas)
        ).opened()
        steps = booster.steps(trees.append)
        query = booster.question(model, view)
        histograms = None
        while step := steps.send(histograms):
            if step.ended:
                rows.margins[model] = query.then(step).margins(rows, bins)
            histograms = query._replace(step=step).summarize((rows, bins))
        return [booster.model(trees)]

    def replicate_block(block: Block) -> Iterator[tuple[int, Block]]:
        binned = {view: views.binned(view, block) for view in views.binnings}
        return enumerate(binned[view] for view in model_views)

    model_views = [view for view, _ in boosters]
    return (
        blocks.flatMap(replicate_block)
        .partitionBy(len(boosters), int)
        .mapPartitionsWithIndex(train_partition)
        .collect()
    )


class _TreeSpillStore:
    """Spills completed trees to disk, indexed by model, because the trees of a full search may not fit in memory."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._places = file, defaultdict(list)

    def put(self, model: int, nodes: np.ndarray) -> None:
        self._places[model].append(
            (self._file.seek(0, os.SEEK_END), self._file.write(nodes.tobytes()))
        )

    def take(self, model: int) -> Iterator[np.ndarray]:
        for offset, size in self._places.pop(model):
            self._file.seek(offset)
            yield np.frombuffer(self._file.read(size), NODE_DTYPE)


def _update_margins(passes: Broadcast, rows: _Rows) -> _Rows:
    block = rows.opened()
    return rows._replace(
        margins={
            query.model: query.margins(*block)
            for query in passes.value
            if query.view == rows.view
        }
    )


def _run_passes(
    boosters: list[tuple[_TrainingView, _Booster]],
    views: _TrainingViews,
    blocks: RDD,
    tree_store: _TreeSpillStore,
) -> None:
    step_generators = [
        booster.steps(partial(tree_store.put, i))
        for i, (_, booster) in enumerate(boosters)
    ]
    pass_count = 0
    passes = [
        booster.question(i, view).then(next(step_generators[i]))
        for i, (view, booster) in enumerate(boosters)
    ]
    rows = blocks.mapPartitions(partial(views.all_rows, len(boosters)))
    cached_rdds = [rows.persist(StorageLevel.MEMORY_AND_DISK)]
    broadcasts = []
    try:
        while passes:
            results, pass_count = (
                run_pass(cached_rdds[-1].map(_Rows.opened), passes),
                pass_count + 1,
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
                # A checkpointed RDD still references its own broadcast, but none of the earlier ones.
                while len(broadcasts) > 1 and cached_rdds[0].isCheckpointed():
                    broadcasts.pop(0).destroy()
            steps = (
                step_generators[query.model].send(histograms)
                for query, histograms in zip(passes, results)
            )
            passes = [query.then(step) for query, step in zip(passes, steps) if step]
            if pass_count % PASSES_PER_MARGIN_UPDATE == 0:
                broadcasts.append(
                    blocks.context.broadcast(
                        [query._replace(step=None) for query in passes]
                    )
                )
                updated_rdd = (
                    cached_rdds[-1]
                    .map(partial(_update_margins, broadcasts[-1]))
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
                if (
                    pass_count % (PASSES_PER_MARGIN_UPDATE * REFRESHES_PER_CHECKPOINT)
                    == 0
                ):
                    updated_rdd.checkpoint()
                cached_rdds.append(updated_rdd)
                passes = [query._replace(trees=()) for query in passes]
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()


def _train_by_passes(
    boosters: list[tuple[_TrainingView, _Booster]], views: _TrainingViews, blocks: RDD
) -> Iterator[TreeEnsemble]:
    with tempfile.TemporaryFile() as file:
        tree_store = _TreeSpillStore(file)
        _run_passes(boosters, views, blocks, tree_store)
        for model, (_, booster) in enumerate(boosters):
            yield booster.model(list(tree_store.take(model)))


def iter_boosted_models(
    rows: TrainingRows, candidates: Sequence[Boosted], held_out: Sequence[int]
) -> Iterator[dict[tuple[int, int], TreeEnsemble]]:
    """Yield each group of models that share trees, as a dict keyed by (``held_out`` fold, candidate index).

    Candidates that differ only in ``n_estimators`` reuse the trees of the largest ensemble.
    """
    largest_candidates = {
        replace(s, n_estimators=1): s
        for s in sorted(candidates, key=lambda s: s.n_estimators)
    }
    trials = list(
        product(
            sorted(
                largest_candidates.values(), key=lambda s: -s.n_estimators * s.max_depth
            ),
            held_out,
        )
    )
    train_sets = {fold: rows.without_fold(fold) for fold in held_out}
    binnings = {}
    boosters = []
    num_values = max(
        sum(train_set.class_sizes()) for train_set in train_sets.values()
    ) * len(rows.encoding.fields)
    for settings, fold in trials:
        if (view := _TrainingView(fold, settings.max_bins)) not in binnings:
            binnings[view] = Binning.of(train_sets[fold], settings.max_bins)
        boosters.append((view, _Booster(settings, train_sets[fold], binnings[view])))
    train = _train_on_replicas if num_values <= MAX_COPIED_FIELDS else _train_by_passes
    views = _TrainingViews(
        binnings, any(settings.subsample < 1 for settings in candidates)
    )
    for (settings, fold), ensemble in zip(
        trials, train(boosters, views, rows.blocks), strict=True
    ):
        yield {
            (fold, index): replace(
                ensemble, roots=ensemble.roots[: candidate.n_estimators]
            )
            for index, candidate in enumerate(candidates)
            if largest_candidates[replace(candidate, n_estimators=1)] == settings
        }


def fit_boosted(
    rows: TrainingRows,
    candidates: Sequence[Boosted],
    held_out: Sequence[int] = (NO_FOLD,),
) -> list[TreeEnsemble]:
    """Fit one model per candidate, or one per ``held_out`` fold and candidate, ordered by fold and then candidate."""
    models = {
        key: model
        for group in iter_boosted_models(rows, candidates, held_out)
        for key, model in group.items()
    }
    return [models[key] for key in product(held_out, range(len(candidates)))]
