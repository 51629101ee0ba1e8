"""Helpers for building document keys and joining annotations back to their documents."""

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bit_or,
    call_function,
    coalesce,
    col,
    get,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

KEY_TYPE = "struct<id: bigint, fingerprint: bigint>"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_FILTER_BITS = 1 << 27

_FILTER_BITS_PER_KEY = 16


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a join key that sorts by ID and is safe for null or duplicate IDs. Identical rows get the same key."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64("text").alias("fingerprint")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(array(value), lambda bound: body(bound))[0]


def split_around_spans(text: Column, spans: Column) -> Column:
    """Return the parts of a string or binary value before, between and after ascending ``start``/``end`` spans."""

    def extract_parts(full_text: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(full_text))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(full_text, start + 1, end - start),
        )

    return let(text, extract_parts)


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. Spark joins strings byte by byte, so they need not be valid UTF-8."""
    return array_join(parts.cast("array<string>"), "").cast("binary")


def might_match_key(key: Column, annotations: DataFrame) -> Column:
    """Test ``key`` against a bounded-size Bloom filter of the ``doc`` keys in materialized ``annotations``.

    There are no false negatives, so rejected texts can skip the shuffle. If the filter would saturate, all keys pass.
    """
    n_keys = annotations.count()
    if n_keys > MAX_FILTER_BITS:
        return lit(True)
    bitmap = np.zeros(
        min(_FILTER_BITS_PER_KEY * n_keys, MAX_FILTER_BITS) // 64 + 1, np.int64
    )

    def get_index_and_mask(value: Column) -> tuple[Column, Column]:
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(F.hash(value), lit(64))
        )
        return pmod(xxhash64(value), lit(len(bitmap))).cast("int"), mask

    index, mask = get_index_and_mask(col("doc"))
    indices, masks = annotations.groupBy(index).agg(bit_or(mask)).toArrow().columns
    bitmap[indices] = masks
    index, mask = get_index_and_mask(key)
    return (
        get(
            annotations.sparkSession.createDataFrame(
                pa.table({"bitmap": [bitmap]})
            ).scalar(),
            index,
        ).bitwiseAND(mask)
        != 0
    )


def apply_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join materialized ``annotations`` on ``doc`` and call ``transform(docs, annotation)``.

    The annotation is a struct column, null for unmatched documents, with a unique name to avoid column collisions.
    Only documents that may have an annotation take part in the join.
    """
    temp_col = f"_note_{uuid.uuid4().hex}"
    might_match = might_match_key(document_key(), annotations)
    struct_df = annotations.select(struct("*").alias(temp_col))
    joined_df = docs.where(might_match).join(
        struct_df, document_key() == col(temp_col)["doc"], "left"
    )
    unmatched_df = docs.where(~might_match).withColumn(temp_col, lit(None))
    return transform(joined_df.union(unmatched_df), col(temp_col)).drop(temp_col)


def with_text(docs: DataFrame, is_changed: Column, text: Column) -> DataFrame:
    """Replace the text where ``is_changed`` is true, and update ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", when(is_changed, text).otherwise(col("text")))
    if "n_chars" not in docs.columns:
        return updated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return updated_df.withColumn(
        "n_chars", when(is_changed, length).otherwise(col("n_chars"))
    )
