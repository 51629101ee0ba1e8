"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Documents with identical words are deduplicated into one text, so many copies cost no more than one document.
2. Texts that share a MinHash LSH band become candidate pairs. Their signatures are compared incrementally, and a
   pair is pruned once it is very unlikely to be similar (Satuluri and Parthasarathy, 2012).
3. The remaining pairs are verified by computing their exact similarity from the text.

Pairs are only generated within tasks. Each task processes a tile (a pair of bounded-size blocks) and emits one row
per text. Two exact, linear-time optimisations keep large groups out of the pairwise comparison:

- In a large group of near duplicates, each text is compared with the content most of the group shares. Texts that
  are close enough form a clique, whose pairs are guaranteed to be similar without being compared.
- Texts that land in an oversized bucket only because of a shared passage have too many unique shingles to be
  similar, and are removed from the bucket.

Only large groups of texts near the similarity threshold still take quadratic time, distributed over many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from ebbline.llm.arrays import binary_rows
from ebbline.llm.components import component_roots
from ebbline.llm.documents import (
    KEY_TYPE,
    document_key,
    might_match_key,
    apply_annotations,
    text_or_empty,
)
from ebbline.llm.execution import map_batches, map_groups, workspace
from ebbline.llm.shingles import SIGNATURE_TYPE, Shingles, SimilarityConfig
from ebbline.operators.joins import lookup
from ebbline.operators.ordering import get_top_n_per_group
from ebbline.sources.tables import Materializer, materialize

# Number of pivot texts used to estimate the shared content of a large group. Affects performance only.
NUM_PIVOTS = 7

_NO_CLIQUE = -1


@dataclass(frozen=True)
class BlockSizes:
    """Target block sizes in signatures, texts and text bytes. These affect the execution plan, not the result."""

    signatures: int = 768
    texts: int = 384
    text_bytes: int = 2 << 20


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        digests, signatures = Shingles(batch["text"], similarity.words).sketches(
            similarity.values
        )
        return [batch["doc"], batch["size"], digests, binary_rows(signatures)]

    with_size = docs.withColumn("size", octet_length("text"))
    return map_batches(
        with_size,
        sketch_batch,
        f"doc {KEY_TYPE}, size int, digest binary, signature binary",
    )


def _signature_matrix(tile: list) -> np.ndarray:
    return np.frombuffer(
        b"".join(row.signature for row in tile), SIGNATURE_TYPE
    ).reshape(len(tile), -1)


def _tile_pair_mask(tile: list) -> np.ndarray:
    """Return a mask of pairs across a tile's two blocks (or within its only block), excluding same-clique pairs."""
    sides = (
        np.arange(len(tile))
        if tile[0].low == tile[0].high
        else np.array([row.block for row in tile])
    )
    cliques = np.array([row.clique for row in tile])
    return (sides[:, None] < sides) & (
        (cliques[:, None] != cliques) | (cliques == _NO_CLIQUE)
    )


def _shared_band_mask(
    signatures: np.ndarray, num_bands: int, band_width: int
) -> np.ndarray:
    """Return a mask of the signature pairs that match on any of the first ``num_bands`` bands."""
    factors = np.uint64(0x9E3779B97F4A7C15) ** np.arange(band_width, dtype=np.uint64)
    band_hashes = (
        signatures[:, : num_bands * band_width].reshape(
            len(signatures), num_bands, band_width
        )
        @ factors
    )
    return (band_hashes.T[:, :, None] == band_hashes.T[:, None, :]).any(axis=0)


def _find_candidate_blocks(similarity: SimilarityConfig, tile: list) -> Iterator[tuple]:
    """Yield the verification blocks of each node's candidates. A pair is evaluated only in its first shared band."""
    signatures = _signature_matrix(tile)
    is_new = _tile_pair_mask(tile) & ~_shared_band_mask(
        signatures, tile[0].band, similarity.band_values
    )
    if is_new.any():
        left, right = similarity.prune(signatures, *np.nonzero(is_new))
        block_ids, block_indices = np.unique(
            [row.home for row in tile], return_inverse=True
        )
        has_candidate = np.zeros((len(tile), len(block_ids)), bool)
        has_candidate[left, block_indices[right]] = has_candidate[
            right, block_indices[left]
        ] = True
        yield from (
            (row.node, block_ids[mask].tolist())
            for row, mask in zip(tile, has_candidate)
            if mask.any()
        )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels[new_labels]
    return labels


def _verify_candidates(similarity: SimilarityConfig, tile: list) -> Iterator[tuple]:
    """Yield each matched node in a tile, its count of similar documents and the lowest node in its local component."""
    tile = sorted(tile, key=lambda row: row.node)
    signatures = _signature_matrix(tile)
    is_candidate = _tile_pair_mask(tile) & _shared_band_mask(
        signatures, similarity.bands, similarity.band_values
    )
    left, right = similarity.prune(signatures, *np.nonzero(is_candidate))
    overlaps = Shingles(
        pa.array([row.text for row in tile]), similarity.words
    ).overlaps()
    adjacency = np.zeros(is_candidate.shape, bool)
    adjacency[left, right] = adjacency[right, left] = similarity.holds(
        overlaps, left, right
    )
    link_counts = adjacency @ np.array([row.copies for row in tile])
    labels = _label_components(adjacency)
    yield from (
        (row.node, int(n), tile[root].node)
        for row, n, root in zip(tile, link_counts, labels)
        if n
    )


def _find_clique_members(
    similarity: SimilarityConfig, count_links: bool, block: list
) -> Iterator[tuple]:
    """Yield the nodes in a block that belong to the clique defined by its pivots.

    Without ``count_links``, members only need to be connected, so every text similar to the best pivot is included.
    """
    block = sorted(block, key=lambda row: (not row.is_juror, row.node))
    num_pivots = sum(row.is_juror for row in block)
    indices = np.arange(len(block))
    overlaps = Shingles(
        pa.array([row.text for row in block]), similarity.words
    ).overlaps(num_pivots)
    best_pivot = (2 * overlaps[-1] - overlaps.diagonal())[:num_pivots].argmax()
    member_mask = (
        similarity.clique(overlaps)
        if count_links
        else similarity.holds(overlaps, indices, best_pivot)
    )
    yield from (
        (row.node, row.lowest)
        for row, is_member in zip(block, member_mask)
        if is_member and not row.is_juror
    )


def _find_isolated_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``node`` of each text with too many unique shingles to be similar to any other input text."""

    def find_shingle_owners(batch: pa.RecordBatch) -> list:
        hashes, owners, sizes = Shingles(batch["text"], similarity.words).sole_holders()
        return [
            hashes.view(np.int64),
            batch["node"].to_numpy()[owners],
            (owners >= 0) / sizes[owners],
        ]

    shingles = map_batches(
        texts.select("node", "text"),
        find_shingle_owners,
        "shingle bigint, node bigint, share double",
    )
    by_shingle = shingles.groupBy("shingle").agg(
        F.max("node").alias("node"), expr("if(count(*) = 1, max(share), 0) AS share")
    )
    unique_fractions = (
        by_shingle.where("share > 0").groupBy("node").agg(F.sum("share").alias("share"))
    )
    return unique_fractions.where(
        col("share") > 1 - similarity.threshold + 1e-6
    ).select("node")


def _lane(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), num_blocks_col)


def _replicate_to_tiles(rows: DataFrame, other_blocks: Column) -> DataFrame:
    """Replicate each row to every tile that pairs its ``block`` with one of ``other_blocks``."""
    paired = rows.withColumn("other", explode(other_blocks))
    return paired.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other")


@dataclass(frozen=True)
class _SimilarityJoin:
    """The stages of a similarity self-join. Each distinct text is identified by a ``node`` id."""

    similarity: SimilarityConfig
    sizes: BlockSizes
    keep: Materializer
    count_links: bool

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc`` key, its cluster's ``first`` key, its ``first_copy`` key and ``n_links``."""
        keyed = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
        sketches = self.keep(_compute_signatures(keyed, self.similarity))
        representative = F.min(struct("doc", "size", "signature")).alias("example")
        distinct = sketches.groupBy("digest").agg(
            count("*").alias("copies"), representative
        )
        texts = self.keep(
            distinct.selectExpr(
                "monotonically_increasing_id() AS node", "digest", "copies", "example.*"
            )
        )
        links = self.keep(self._links(keyed, texts))
        edges = links.where("node != connected").selectExpr(
            "node AS high", "connected AS low"
        )
        with_roots = self.keep(
            texts.join(component_roots(edges, self.keep), "node", "left")
            .join(
                links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .selectExpr(
                "digest",
                "doc",
                "coalesce(root, node) AS root",
                "zeroifnull(n_links) + copies - 1 AS n_links",
            )
        )
        clustered = lookup(
            with_roots,
            with_roots.groupBy("root").agg(F.min("doc").alias("first")),
            ["root"],
        )
        by_digest = clustered.selectExpr(
            "digest", "first", "doc AS first_copy", "n_links"
        )
        return lookup(sketches.select("doc", "digest"), by_digest, ["digest"]).drop(
            "digest"
        )

    def _links(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``n_links`` and the lowest ``connected`` node for each ``node``, per tile or clique."""
        candidates = self.keep(
            self._with_homes(self.keep(self._collisions(texts)), "lowest")
        )
        prefiltered = docs.where(might_match_key(col("doc"), candidates))
        words = self.keep(
            prefiltered.join(candidates.select("doc", "node", "lowest", "homes"), "doc")
            .drop("doc")
            .distinct()
        )
        with_cliques = (
            candidates.drop("doc", "homes")
            .join(self._cliques(words), "node", "left")
            .fillna(_NO_CLIQUE)
        )
        with_block_counts = self._with_homes(
            self.keep(with_cliques), "lowest", "clique"
        )
        members = self.keep(
            with_block_counts.withColumn(
                "home", xxhash64("lowest", "clique", _lane("homes"))
            )
        )

        with_text = members.selectExpr(
            "node", "clique", "copies", "signature", "home AS block"
        ).join(words, "node")
        candidate_blocks = self._homes_met(members, words)
        tiles = _replicate_to_tiles(
            with_text.join(candidate_blocks, "node"), col("met")
        ).drop("met", "lowest", "homes")
        verify = partial(_verify_candidates, self.similarity)
        verified = map_groups(
            tiles,
            ["low", "high"],
            verify,
            "node bigint, n_links bigint, connected bigint",
        )

        clique_members = members.where(col("clique") != _NO_CLIQUE).select(
            "node", "clique", "copies"
        )
        totals = clique_members.groupBy("clique").agg(
            F.sum("copies").alias("total"), F.min("node").alias("connected")
        )
        return verified.union(
            lookup(clique_members, totals, ["clique"]).selectExpr(
                "node", "total - copies", "connected"
            )
        )

    def _collisions(self, texts: DataFrame) -> DataFrame:
        """Return texts with an LSH collision, with their shared ``buckets`` and the ``lowest`` node across them."""
        band_bytes = self.similarity.band_values * SIGNATURE_TYPE.itemsize
        num_bands = self.similarity.bands
        keys = (
            xxhash64(
                lit(band), substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(num_bands)
        )
        bands = texts.select("node", posexplode(array(*keys)).alias("band", "bucket"))
        buckets = bands.groupBy("bucket").agg(
            count("*").alias("members"), F.min("node").alias("lowest")
        )
        by_node = lookup(bands, buckets.where("members > 1"), ["bucket"]).groupBy(
            "node"
        )
        agg_exprs = collect_list(struct("bucket", "band")).alias("buckets"), F.min(
            "lowest"
        ).alias("lowest")
        return texts.drop("digest").join(by_node.agg(*agg_exprs), "node")

    def _with_homes(self, texts: DataFrame, *group_cols: str) -> DataFrame:
        """Add ``homes``, the number of verification blocks needed for each text's group.

        Similar texts usually share the same ``lowest`` node, so blocking on it keeps the number of tiles small.
        """
        num_blocks = ceil(
            greatest(
                count("*") / self.sizes.texts, F.sum("size") / self.sizes.text_bytes
            )
        )
        return lookup(
            texts, texts.groupBy(*group_cols).agg(num_blocks.alias("homes")), group_cols
        )

    def _cliques(self, words: DataFrame) -> DataFrame:
        """Return ``node`` and ``clique`` for texts close to the centre of a group that spans multiple blocks."""
        oversized = words.where("homes > 1")
        pivots = get_top_n_per_group(
            oversized, ["lowest"], ["node"], NUM_PIVOTS, "place"
        ).drop("place")
        replicated_pivots = pivots.selectExpr(
            "*", "explode(sequence(0, homes - 1)) AS lane", "true AS is_juror"
        )
        blocks = oversized.withColumns(
            {"lane": _lane("homes"), "is_juror": lit(False)}
        ).union(replicated_pivots)
        find_members = partial(_find_clique_members, self.similarity, self.count_links)
        return map_groups(
            blocks, ["lowest", "lane"], find_members, "node bigint, clique bigint"
        )

    def _homes_met(self, members: DataFrame, words: DataFrame) -> DataFrame:
        """For each ``node`` with candidates left after pruning, return the verification blocks that contain them."""
        entries = self.keep(
            self._with_blocks(members.select("node", "clique", inline("buckets")))
        )
        oversized = entries.where("loose > 1").select(
            "node", "clique", "bucket", "band"
        )
        if not oversized.isEmpty():
            isolated_nodes = _find_isolated_nodes(
                words.join(oversized, "node", "left_semi"), self.similarity
            )
            remaining = self._with_blocks(
                self.keep(oversized.join(isolated_nodes, "node", "left_anti"))
            )
            entries = entries.where("loose = 1").unionByName(remaining)
        in_largest_clique = col("clique") == col("largest")
        num_loose = col("loose")
        block = when(in_largest_clique, num_loose + _lane("settled")).otherwise(
            _lane("loose")
        )
        other_blocks = sequence(
            lit(0),
            when(in_largest_clique, num_loose).otherwise(num_loose + col("settled"))
            - 1,
        )
        with_signatures = entries.join(
            members.select("node", "home", "signature"), "node"
        ).withColumn("block", block)
        tiles = _replicate_to_tiles(with_signatures, other_blocks).drop(
            "largest", "settled", "loose"
        )
        prune = partial(_find_candidate_blocks, self.similarity)
        candidates = map_groups(
            tiles,
            ["bucket", "band", "low", "high"],
            prune,
            "node bigint, met array<bigint>",
        )
        return (
            candidates.select("node", explode("met"))
            .groupBy("node")
            .agg(collect_set("col").alias("met"))
        )

    def _with_blocks(self, entries: DataFrame) -> DataFrame:
        """Add block counts per bucket: ``settled`` for its ``largest`` clique and ``loose`` for all other entries.

        The largest clique only needs comparing with the other entries, so buckets that have none are dropped.
        """
        largest_clique = F.max(
            when(col("clique") != _NO_CLIQUE, struct("count", "clique"))
        )
        clique_size = zeroifnull(largest_clique["count"])
        block_counts = (
            entries.groupBy("bucket", "clique")
            .count()
            .groupBy("bucket")
            .agg(
                largest_clique["clique"].alias("largest"),
                ceil(clique_size / self.sizes.signatures).alias("settled"),
                ceil((F.sum("count") - clique_size) / self.sizes.signatures).alias(
                    "loose"
                ),
            )
        )
        return lookup(entries, block_counts.where("loose > 0"), ["bucket"])


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``copy_of`` and ``n_links`` (the number of other similar rows).

    A cluster is a connected component of the similarity graph, and ``class_id`` is its lowest ``doc_id``.
    ``copy_of`` is the lowest id with identical words. Words are split on ASCII whitespace and lowercased. A text
    shorter than one shingle only matches texts with identical words, so null, empty and blank texts form one
    cluster. Duplicate rows match each other, and null ids sort first. Texts are not truncated, other columns are
    ignored, and empty input returns an empty result.
    """
    with workspace(docs.sparkSession) as materializer:
        columns = (
            "doc.id AS doc_id",
            "first.id AS class_id",
            "first_copy.id AS copy_of",
            "n_links",
        )
        return materialize(
            _SimilarityJoin(similarity, sizes, materializer, count_links=True)
            .classes(docs)
            .selectExpr(*columns)
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each ``jaccard_join`` cluster, preserving all columns.

    If several rows have the same id and text, an arbitrary one is kept.
    """
    with workspace(docs.sparkSession) as materializer:
        matched = (
            _SimilarityJoin(similarity, sizes, materializer, count_links=False)
            .classes(docs)
            .where("n_links > 0")
        )
        annotations = materialize(
            matched.groupBy("doc").agg(expr("count_if(doc = first) AS n_first"))
        )

    def deduplicate(rows: DataFrame, annotation: Column) -> DataFrame:
        unique_rows = rows.where(annotation.isNull() | (annotation.n_first == 1))
        if annotations.where("n_first > 1").isEmpty():
            return unique_rows
        return unique_rows.union(
            rows.where(annotation.n_first > 1).dropDuplicates(["doc_id", "text"])
        )

    return apply_annotations(docs, annotations, deduplicate)
