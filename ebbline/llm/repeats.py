"""Exact substring deduplication: find and remove long repeated strings with a sparse suffix array.

Sorting every suffix would shuffle many times the corpus size. Instead, suffixes that start at an anchor (see
``segments``) are bucketed by that anchor, and each bucket's part of the array is built and scanned independently
(see ``interval_tree``). Three optimizations limit shuffle size and skew without missing any repeat:

- segment bytes are fetched only for buckets with at least two occurrences;
- identical segments, as in heavily duplicated content, are deduplicated and carry a copy count;
- segments in oversized buckets are split recursively with longer anchors, until no bucket is oversized.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from ebbline.llm.documents import (
    concat_binary,
    document_key,
    let,
    might_match_key,
    split_around_spans,
    apply_annotations,
    text_or_empty,
)
from ebbline.llm.execution import (
    Batches,
    map_batches,
    map_groups,
    map_partitions,
    workspace,
)
from ebbline.llm.interval_tree import Repeat, common_prefix, maximal_repeats
from ebbline.llm.segments import split_into_segments
from ebbline.operators.joins import lookup
from ebbline.sources.tables import Materializer, materialize

MIN_BYTES = 400
ANCHOR_BYTES = 96
MAX_BUCKET_SEGMENTS = 2048

# Each recursive split reduces the number of window bytes outside the anchor by this factor.
_NARROWING = 18

# A task flushes its context buffer at roughly this size, including a fixed overhead per repeat.
_MAX_BUFFERED_BYTES = 16 << 20
_BYTES_PER_REPEAT = 256

_CONTEXT_GROWTH_FACTOR = 64
_MATCHES_SCHEMA = "bucket bigint, digest bigint, offset int, length int, piece binary"

# Maps a bucket's segments and repeats to (segment index, offset in segment, length, substring hash) tuples.
RepeatReporter = Callable[[list, Iterable[Repeat]], Iterator[tuple]]


def _report_occurrences(segments: list, repeats: Iterable[Repeat]) -> Iterator[tuple]:
    for before, after, members in repeats:
        first_segment = segments[members[0]]
        piece_hash = xxhash.xxh3_128_digest(
            first_segment.text[
                first_segment.anchor - before : first_segment.anchor + after
            ]
        )
        yield from (
            (member, segments[member].anchor - before, before + after, piece_hash)
            for member in members
        )


def _report_covered_spans(segments: list, repeats: Iterable[Repeat]) -> Iterator[tuple]:
    """Yield the union of each segment's occurrences, which is a single span because they all contain its anchor."""
    repeats = list(repeats)
    max_before = {}
    max_after = {}
    for repeat in sorted(repeats, key=lambda repeat: repeat.before):
        max_before |= dict.fromkeys(repeat.members, repeat.before)
    for repeat in sorted(repeats, key=lambda repeat: repeat.after):
        max_after |= dict.fromkeys(repeat.members, repeat.after)
    for member, before in max_before.items():
        yield member, segments[member].anchor - before, before + max_after[member], None


def _with_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect the ``wanted`` rows into one array per ``doc`` and join it to the document's ``text``."""
    rows_by_doc = wanted.groupBy("doc").agg(
        collect_list(struct(*wanted.drop("doc").columns)).alias("wanted")
    )
    return texts.join(rows_by_doc, "doc").select("text", "wanted")


def _extract_from_texts(
    wanted: DataFrame, texts: DataFrame, extract_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply ``extract_fn(text, row)`` to each ``wanted`` row and expand the resulting struct into columns."""
    extracted = let(
        col("text"), lambda text: transform("wanted", lambda row: extract_fn(text, row))
    )
    return _with_texts(wanted, texts).select(inline(extracted))


def _distinct_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate segments, returning each with its copy count and the bytes of a representative copy."""
    representative = F.min(struct("doc", "start", "size", "anchor")).alias("example")
    unique_segments = segments.groupBy("bucket", "digest").agg(
        F.sum("copies").alias("copies"), representative
    )

    def extract_segment(text: Column, row: Column) -> Column:
        metadata_cols = (
            row[name].alias(name) for name in ("bucket", "digest", "copies", "anchor")
        )
        return struct(
            *metadata_cols, substring(text, row.start + 1, row.size).alias("text")
        )

    candidate_texts = texts.where(might_match_key(col("doc"), segments))
    return _extract_from_texts(
        unique_segments.select("bucket", "digest", "copies", "example.*"),
        candidate_texts,
        extract_segment,
    ).distinct()


@dataclass(frozen=True)
class _RepeatSearch:
    min_bytes: int
    max_bucket_segments: int
    report: RepeatReporter
    keep: Materializer

    def in_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc``, ``start``, ``length`` and ``piece`` for every match emitted by ``report``."""
        return self._in_texts(
            _keyed_texts(docs), min(ANCHOR_BYTES, (self.min_bytes + 3) // 4)
        )

    def _in_texts(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        segments = self.keep(split_into_segments(texts, self.min_bytes, anchor_bytes))
        repeated_buckets = (
            segments.groupBy("bucket")
            .agg(F.sum("copies").alias("n"))
            .where("n > 1")
            .select("bucket")
        )
        candidates = self.keep(
            lookup(segments, repeated_buckets, ["bucket"], "left_semi")
        )
        matches = self.keep(
            self._in_segments(
                self.keep(_distinct_segments(candidates, texts)), anchor_bytes
            )
        )
        occurrences = lookup(
            candidates.select("doc", "start", "bucket", "digest"),
            matches,
            ["bucket", "digest"],
        )
        return occurrences.selectExpr(
            "doc", "start + offset AS start", "length", "piece"
        )

    def _in_segments(self, unique_segments: DataFrame, anchor_bytes: int) -> DataFrame:
        bucket_sizes = unique_segments.groupBy("bucket").count()
        skewed_buckets = self.keep(
            bucket_sizes.where(col("count") > self.max_bucket_segments).select("bucket")
        )
        if anchor_bytes == self.min_bytes or skewed_buckets.isEmpty():
            return self._scan(unique_segments)
        key = struct(col("bucket").alias("id"), col("digest").alias("fingerprint"))
        skewed_texts = lookup(
            unique_segments, skewed_buckets, ["bucket"], "left_semi"
        ).select(key.alias("doc"), "copies", "text")
        skewed_matches = self._in_texts(
            self.keep(skewed_texts),
            self.min_bytes - (self.min_bytes - anchor_bytes) // _NARROWING,
        )
        # Merge each segment's covered spans before joining them back to all of its copies.
        merged_spans = skewed_matches.groupBy("doc", "piece").agg(
            F.min("start").alias("start"), expr("max(start + length) AS end")
        )
        unskewed_matches = self._scan(
            lookup(unique_segments, skewed_buckets, ["bucket"], "left_anti")
        )
        return unskewed_matches.union(
            merged_spans.selectExpr("doc.*", "start", "end - start", "piece")
        )

    def _scan(self, unique_segments: DataFrame) -> DataFrame:
        min_bytes, report = self.min_bytes, self.report

        def scan_bucket(segments: list) -> Iterator[tuple]:
            columns = zip(
                *(
                    (segment.text, segment.anchor, segment.copies)
                    for segment in segments
                )
            )
            for member, *match_fields in report(
                segments, maximal_repeats(*columns, min_bytes)
            ):
                yield segments[member].bucket, segments[member].digest, *match_fields

        return map_groups(unique_segments, ["bucket"], scan_bucket, _MATCHES_SCHEMA)


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("doc"), lit(1).alias("copies"), _text_bytes().alias("text")
    )


def _merge_spans(spans: DataFrame, by: Sequence[str], *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``length``) spans into (``start``, ``end``) spans."""
    end = col("start") + col("length")
    window = Window.partitionBy(*by).orderBy("start")
    after_gap = col("start") > F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("after_gap", after_gap).withColumn(
        "run", count_if("after_gap").over(window)
    )
    return runs.groupBy(*by, "run").agg(
        F.min("start").alias("start"), F.max(end).alias("end"), *aggregates
    )


def _merge_overlapping_pieces(
    pieces: DataFrame, materializer: Materializer
) -> DataFrame:
    """Merge a repeat's overlapping pieces from neighbouring anchors, matched by their relative occurrence offsets."""
    first_occurrences = pieces.groupBy("piece").agg(
        F.min(struct("doc", "start")).alias("first")
    )
    with_offsets = lookup(pieces, first_occurrences, ["piece"]).withColumn(
        "shift", expr("start - first.start")
    )
    layout_hash = F.sum(xxhash64("doc", "shift").cast("decimal(20)")).alias("layout")
    layouts = with_offsets.groupBy("piece", "first.doc", "first.start", "length").agg(
        layout_hash
    )
    merged_spans = _merge_spans(
        layouts, ["doc", "layout"], min_by("piece", "start").alias("piece")
    )
    return lookup(
        pieces.drop("length"),
        merged_spans.selectExpr("piece", "end - start AS length"),
        ["piece"],
    )


def _common_contexts(
    occurrences: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Return the bytes ``before`` (reversed) and ``after`` each ``piece`` shared by its occurrences within a task."""

    def get_shared_prefix(first: bytes, second: bytes) -> bytes:
        return (
            first if second.startswith(first) else first[: common_prefix(first, second)]
        )

    def compare_contexts(batches: Batches) -> Iterator[list]:
        buffer, buffered_bytes = {}, 0
        for batch in batches:
            for text, spans in zip(batch["text"].to_pylist(), batch["wanted"]):
                for piece, start, end in zip(
                    *(field.to_pylist() for field in spans.values.flatten())
                ):
                    left_len, right_len = (
                        map(len, buffer[piece])
                        if piece in buffer
                        else (context_bytes, context_bytes)
                    )
                    contexts = (
                        text[max(start - left_len, 0) : start][::-1],
                        text[end : end + right_len],
                    )
                    if piece not in buffer:
                        buffer[piece], buffered_bytes = (
                            contexts,
                            buffered_bytes
                            + sum(map(len, contexts))
                            + _BYTES_PER_REPEAT,
                        )
                    elif contexts != buffer[piece]:
                        buffer[piece] = tuple(
                            map(get_shared_prefix, buffer[piece], contexts)
                        )
                    if buffered_bytes >= _MAX_BUFFERED_BYTES:
                        yield [list(buffer), *map(list, zip(*buffer.values()))]
                        buffer, buffered_bytes = {}, 0
        if buffer:
            yield [list(buffer), *map(list, zip(*buffer.values()))]

    candidate_texts = texts.where(
        might_match_key(col("doc"), occurrences.select("doc").distinct())
    )
    texts_with_spans = _with_texts(
        occurrences.selectExpr("doc", "piece", "start", "start + length AS end"),
        candidate_texts,
    )
    return map_partitions(
        texts_with_spans, compare_contexts, "piece binary, before binary, after binary"
    )


def _common_context_lengths(
    occurrences: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Return the left (``back``) and right (``on``) context lengths shared by all occurrences of each ``piece``.

    Each is the common prefix length of the lexicographic minimum and maximum contexts, capped at ``context_bytes``.
    """

    def compute_prefix_lengths(batch: pa.RecordBatch) -> list:
        pieces, *bounds = (column.to_pylist() for column in batch.columns)
        return [
            pieces,
            *(list(map(common_prefix, *side)) for side in (bounds[:2], bounds[2:])),
        ]

    min_max_aggs = (
        agg_fn(side) for side in ("before", "after") for agg_fn in (F.min, F.max)
    )
    context_bounds = (
        _common_contexts(occurrences, texts, context_bytes)
        .repartition("piece")
        .groupBy("piece")
        .agg(*min_max_aggs)
    )
    return map_batches(
        context_bounds, compute_prefix_lengths, "piece binary, back int, on int"
    )


def _extend_repeats(
    occurrences: DataFrame, texts: DataFrame, materializer: Materializer
) -> DataFrame:
    """Extend repeats truncated at segment boundaries until they are left- and right-maximal."""
    maximal_dfs = []
    context_bytes = _CONTEXT_GROWTH_FACTOR
    while not (maximal_dfs and occurrences.isEmpty()):
        with_context_lengths = lookup(
            occurrences,
            _common_context_lengths(occurrences, texts, context_bytes),
            ["piece"],
        )
        span_exprs = (
            "start - back AS start",
            "length + back + `on` AS length",
            f"{context_bytes} IN (back, `on`) AS may_grow",
        )
        extended = materializer(
            with_context_lengths.selectExpr("piece", "doc", *span_exprs)
        )
        maximal_dfs.append(extended.where("NOT may_grow"))
        occurrences = extended.where("may_grow")
        context_bytes = context_bytes * _CONTEXT_GROWTH_FACTOR
    return reduce(DataFrame.union, maximal_dfs).drop("may_grow")


def repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return maximal repeat occurrences as ``group``, ``n_occurrences``, ``doc_id``, ``start`` and ``length``.

    Offsets are zero-based UTF-8 byte positions. No repeat can be extended at either end without losing an
    occurrence. Every repeated substring of ``min_bytes`` is contained in a returned repeat with the same occurrence
    count, so the groups cover the bytes removed by ``remove_repeats``. See that function for edge case handling.
    """
    with workspace(docs.sparkSession) as materializer:
        pieces = materializer(
            _RepeatSearch(
                min_bytes, max_bucket_segments, _report_occurrences, materializer
            ).in_documents(docs)
        )
        occurrences = _extend_repeats(
            materializer(_merge_overlapping_pieces(pieces, materializer)),
            _keyed_texts(docs),
            materializer,
        )
        first_occurrence = F.min(struct("doc", "start", "length")).alias("first")
        groups = occurrences.groupBy("piece").agg(
            first_occurrence, count("*").alias("n_occurrences")
        )
        unique_groups = groups.groupBy("first", "n_occurrences").agg(
            F.min("piece").alias("piece")
        )
        columns = (
            "hex(piece) AS group",
            "n_occurrences",
            "doc.id AS doc_id",
            "start",
            "length",
        )
        return materialize(
            lookup(occurrences, unique_groups, ["piece"]).selectExpr(*columns)
        )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that is duplicated within or across documents.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` as sorted (start, end) UTF-8 byte offsets, and the
    ``kept`` bytes, which may begin or end mid-character. Null text is treated as empty, and texts are never
    truncated. Duplicate rows count as repeats regardless of id, and null ids pass through. Other columns are
    ignored, and empty input returns an empty result. ``max_bucket_segments`` affects only the execution plan.
    """
    with workspace(docs.sparkSession) as materializer:
        covered_spans = _RepeatSearch(
            min_bytes, max_bucket_segments, _report_covered_spans, materializer
        ).in_documents(docs)
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        annotations = materialize(
            _merge_spans(covered_spans.drop("piece").distinct(), ["doc"])
            .groupBy("doc")
            .agg(sorted_spans)
        )

    def remove_spans(df: DataFrame, annotation: Column) -> DataFrame:
        spans = coalesce(annotation.spans, array())
        n_bytes = length(_text_bytes()).cast("bigint")
        remaining_bytes = concat_binary(split_around_spans(_text_bytes(), spans))
        return df.select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            spans.alias("spans"),
            remaining_bytes.alias("kept"),
        )

    return apply_annotations(docs.select("doc_id", "text"), annotations, remove_spans)
