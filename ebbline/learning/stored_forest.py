"""Random forests too large for one machine. Subtrees are stored in a DataFrame and rows are shuffled to them."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    ceil,
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
)

from ebbline.learning.blocks import as_matrix
from ebbline.learning.trees import (
    NODE_DTYPE,
    BinnedRows,
    Routes,
    TreeEnsemble,
    row_offsets,
)
from ebbline.session import ship_package
from ebbline.sources.tables import materialize, scratch_tables

# Maximum size in bytes of the subtrees collected and broadcast at once.
MAX_HELD_BYTES = 96 << 20

# Approximate row limit per replica of a part. Parts that receive more rows are salted across several lanes.
ROWS_PER_LANE = 500_000

PARTS_SCHEMA = (
    "part bigint, size bigint, trees array<int>, leaves array<bigint>, nodes binary"
)
_ROUTED_ROWS_SCHEMA = "part bigint, n_rows bigint, numbers binary, bins binary"


class ForestPart(NamedTuple):
    """Subtrees that replace the given ``leaves`` of the given ``trees``. Their roots come first in ``nodes``."""

    part: int
    size: int
    trees: list[int]
    leaves: list[int]
    nodes: bytes


def attach_subtrees(top_nodes: np.ndarray, parts: Iterable[ForestPart]) -> np.ndarray:
    """Merge the top levels of the trees and the subtrees in ``parts`` into one node table."""
    tables, size = [top_nodes.copy()], len(top_nodes)
    for part in parts:
        nodes = np.frombuffer(part.nodes, NODE_DTYPE)
        n_roots = len(part.leaves)
        roots = nodes[:n_roots].copy()
        roots["jump"] += (roots["jump"] > 0) * (
            size - n_roots + np.arange(n_roots) - part.leaves
        )
        tables[0][part.leaves] = roots
        tables.append(nodes[n_roots:])
        size += len(nodes) - n_roots
    return np.concatenate(tables)


def _attach_to_zeroed_tops(
    top_nodes: np.ndarray, parts: Iterable[ForestPart]
) -> np.ndarray:
    """Like ``attach_subtrees``, but zero the value and gain of the top nodes so that they only route rows."""
    routing_nodes = top_nodes.copy()
    routing_nodes["value"] = routing_nodes["gain"] = 0
    return attach_subtrees(routing_nodes, parts)


@dataclass(frozen=True, kw_only=True)
class StoredForest(TreeEnsemble):
    """A forest with only its top levels in ``nodes``. Leaves with a subtree in ``parts`` have the value 0."""

    parts: DataFrame

    def top(self) -> TreeEnsemble:
        return TreeEnsemble(
            self.nodes, self.binning, self.roots, self.depth, self.min_rows
        )

    def own_parts(self) -> DataFrame:
        return self.parts.where(array_min("trees") < len(self.roots))

    def pieces(self) -> Iterator[tuple[float, TreeEnsemble]]:
        yield 1.0, self.top()
        parts = self.own_parts()
        part_ids, sizes = (
            np.array(sorted(parts.select("part", "size").collect()), int)
            .reshape(-1, 2)
            .T
        )
        group_ids = sizes.cumsum() // MAX_HELD_BYTES
        for group_id in np.unique(group_ids):
            group = parts.where(
                col("part").between(*part_ids[group_ids == group_id][[0, -1]].tolist())
            ).collect()
            trees = sorted(
                {
                    tree
                    for part in group
                    for tree in part.trees
                    if tree < len(self.roots)
                }
            )
            nodes = _attach_to_zeroed_tops(self.nodes, group)
            roots = [self.roots[tree] for tree in trees]
            yield len(roots) / len(self.roots), TreeEnsemble(
                nodes, self.binning, roots, self.depth, self.min_rows
            )

    def predict(self, fields: np.ndarray) -> np.ndarray:
        return sum(
            weight * ensemble.predict(fields) for weight, ensemble in self.pieces()
        )

    def gains(self) -> np.ndarray:
        def compute_part_gains(part: ForestPart) -> np.ndarray:
            top = top_bc.value
            roots = [top.roots[tree] for tree in part.trees if tree < len(top.roots)]
            return replace(
                top, nodes=_attach_to_zeroed_tops(top.nodes, [part]), roots=roots
            ).gains()

        ship_package(self.parts.sparkSession)
        top_bc = self.parts.sparkSession.sparkContext.broadcast(self.top())
        try:
            return self.top().gains() + self.own_parts().rdd.map(
                compute_part_gains
            ).fold(0, np.add)
        finally:
            top_bc.destroy()


class _Scorer(NamedTuple):
    """Scorer for forests that are truncated versions of the same trees.

    ``tops`` holds each forest's top levels, and ``part_of`` maps each node to the part with its subtree, or -1.
    """

    tops: list[TreeEnsemble]
    roots: list[int]
    part_of: np.ndarray

    def _binned(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, BinnedRows]]:
        """Yield the ids and bins of the rows with no missing features."""
        binning = self.tops[0].binning
        for batch in batches:
            fields = as_matrix(batch["fields"], len(binning.edges))
            if (is_complete := ~np.isnan(fields).any(axis=1)).any():
                yield batch["_row"].to_numpy()[is_complete], BinnedRows(
                    binning.apply(fields[is_complete])
                )

    def _sums(
        self, nodes: np.ndarray, trees: Sequence[int], blocks: Iterable[tuple]
    ) -> Iterator[pa.RecordBatch]:
        """Sum the predictions of ``trees`` per row and forest. Deeper forests resume where shallower ones stopped."""
        routes = {
            size: Routes.of(nodes, self.tops[0].binning, size)
            for size in {top.min_rows for top in self.tops}
        }
        values = nodes["value"].copy()
        by_depth = sorted(enumerate(self.tops), key=lambda entry: entry[1].depth)
        height = _height(nodes, self.roots)
        for row_ids, rows in blocks:
            sums, offsets = np.zeros((len(self.tops), rows.count)), row_offsets(
                rows.by_row
            )
            for tree in trees:
                for min_rows, pruned_routes in routes.items():
                    node_ids, depth = None, 0
                    for forest_index, top in by_depth:
                        if top.min_rows == min_rows and tree < len(top.roots):
                            levels = min(top.depth, height) - depth
                            if node_ids is None:
                                node_ids = pruned_routes.reach(
                                    rows, top.roots[tree], levels
                                )
                            else:
                                node_ids = pruned_routes.descend(
                                    rows.by_row, offsets, node_ids, levels
                                )
                            sums[forest_index] += values.take(node_ids)
                            depth += levels
            yield pa.record_batch(
                {"_row": row_ids}
                | {f"_sum_{i}": forest_sums for i, forest_sums in enumerate(sums)}
            )

    def in_tops(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return self._sums(
            self.tops[0].nodes, range(len(self.roots)), self._binned(batches)
        )

    def in_part(self, routed: pa.Table, part: pa.Table) -> pa.Table:
        top, (part,) = self.tops[0], (
            ForestPart(**row) for row in part.select(ForestPart._fields).to_pylist()
        )
        row_ids = np.frombuffer(b"".join(routed["numbers"].to_pylist()), "i8")
        bins = np.frombuffer(b"".join(routed["bins"].to_pylist()), top.binning.bin_type)
        rows = BinnedRows(bins.reshape(-1, len(top.binning.edges)))
        return pa.Table.from_batches(
            self._sums(
                _attach_to_zeroed_tops(top.nodes, [part]), part.trees, [(row_ids, rows)]
            )
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield, per batch and part, the rows that any tree routes to the part. Part ids ascend in tree order."""
        nodes = self.tops[0].nodes
        binning = self.tops[0].binning
        routes = Routes.of(nodes, binning)
        levels = min(_height(nodes, self.roots), max(top.depth for top in self.tops))
        for row_ids, rows in self._binned(batches):
            last_part = np.full(rows.count, -1)
            part_row_keys = []
            for root in self.roots:
                parts = self.part_of.take(routes.reach(rows, root, levels))
                changed = np.flatnonzero(parts > last_part)
                last_part[changed] = parts[changed]
                part_row_keys.append(last_part[changed] * rows.count + changed)
            parts, row_indices = np.divmod(
                np.sort(np.concatenate(part_row_keys)), rows.count
            )
            part_starts = np.flatnonzero(np.diff(parts, prepend=-1))
            for part, indices in zip(
                parts[part_starts], np.split(row_indices, part_starts[1:])
            ):
                packed = {
                    "numbers": [row_ids[indices].tobytes()],
                    "bins": [rows.by_row[indices].tobytes()],
                }
                yield pa.record_batch(
                    {"part": [part], "n_rows": [len(indices)], **packed}
                )


def _height(nodes: np.ndarray, roots: Sequence[int]) -> int:
    frontier, levels = np.array(roots), 0
    while len(splits := frontier[nodes["jump"][frontier] > 0]):
        left = splits + nodes["jump"][splits]
        frontier = np.concatenate([left, left + 1])
        levels = levels + 1
    return levels


def score_stored(
    df: DataFrame, features: Column, forests: dict[str, StoredForest]
) -> DataFrame:
    """Add a probability column per forest, named by its key. All forests must be truncations of the same trees.

    The top levels route each encoded row to its parts. Rows are then cogrouped with those parts and scored, and
    the partial sums are aggregated per row.
    """
    spark = df.sparkSession
    largest = max(forests.values(), key=lambda forest: len(forest.roots))
    ship_package(spark)
    parts = largest.own_parts().select("part", "leaves").toArrow()
    part_of = np.full(len(largest.nodes), -1, "i4")
    part_of[pc.list_flatten(parts["leaves"])] = parts["part"].take(
        pc.list_parent_indices(parts["leaves"])
    )
    scorer = _Scorer(
        [forest.top() for forest in forests.values()], largest.roots, part_of
    )
    scorer_bc = spark.sparkContext.broadcast(scorer)
    sum_cols = [f"_sum_{i}" for i in range(len(forests))]
    schema = ", ".join(["_row bigint", *(f"{name} double" for name in sum_cols)])
    try:
        with scratch_tables(spark) as persist:
            indexed = persist(df.withColumn("_row", monotonically_increasing_id()))
            rows = indexed.select("_row", features.alias("fields"))
            routed = persist(
                rows.mapInArrow(
                    lambda batches: scorer_bc.value.deal(batches), _ROUTED_ROWS_SCHEMA
                )
            )
            lanes = broadcast(
                routed.groupBy("part").agg(
                    ceil(F.sum("n_rows") / ROWS_PER_LANE).alias("lanes")
                )
            )
            salted = routed.join(lanes, "part").withColumn(
                "lane", expr("pmod(xxhash64(numbers), lanes)")
            )
            replicas = largest.parts.join(lanes, "part").withColumn(
                "lane", expr("explode(sequence(0, lanes - 1))")
            )
            cogrouped = (
                salted.drop("lanes")
                .groupBy("part", "lane")
                .cogroup(replicas.drop("lanes").groupBy("part", "lane"))
            )
            part_sums = cogrouped.applyInArrow(
                lambda group, part: scorer_bc.value.in_part(group, part), schema
            )
            top_sums = rows.mapInArrow(
                lambda batches: scorer_bc.value.in_tops(batches), schema
            )
            means = (
                least(F.sum(name) / len(forest.roots), lit(1.0)).alias(name)
                for name, forest in zip(sum_cols, forests.values())
            )
            scored = indexed.join(
                top_sums.union(part_sums).groupBy("_row").agg(*means), "_row", "left"
            )
            return materialize(
                scored.withColumns(dict(zip(forests, map(col, sum_cols)))).drop(
                    "_row", *sum_cols
                )
            )
    finally:
        scorer_bc.destroy()
