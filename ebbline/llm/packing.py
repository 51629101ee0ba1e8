"""Pack tokenized documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Spark computes a histogram of piece lengths. A packing plan built from it maps the n-th piece of each length to a
slot, so assigning pieces only requires a row number per length and a join to a table of bounded size.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from ebbline.llm.arrays import ID_TYPE
from ebbline.llm.documents import concat_binary, let
from ebbline.llm.packing_plan import (
    LENGTH_CLASSES,
    MAX_PIECES_PER_PATTERN,
    Layout,
    plan_layouts,
)
from ebbline.llm.tokenizing import count_ids
from ebbline.operators.ordering import add_row_numbers
from ebbline.sources.tables import materialize, create_small_table

SEQUENCE_TOKENS = 4096

_SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, first_offset bigint"


def split_into_pieces(encoded: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Split each document into pieces of ``capacity`` tokens, the last of which may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Documents without tokens produce no rows.
    """
    piece_bytes = capacity * ID_TYPE.itemsize

    def split_ids(ids: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(ids), lit(piece_bytes)),
            lambda pos: substring(ids, pos, piece_bytes),
        )

    exploded = posexplode(when(F.length("ids") > 0, let(col("ids"), split_ids))).alias(
        "piece", "ids"
    )
    start = (col("piece").cast("bigint") * capacity).alias("start")
    return encoded.select("doc_id", exploded).select(
        "doc_id", "piece", start, count_ids("ids").alias("length"), "ids"
    )


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple]:
    """Yield one row per run of each layout, mapping a rank range of equal-length pieces to sequence positions."""
    assigned_counts, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.runs:
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + layout.repeats * per_sequence, per_sequence, sequence_id, offset
            assigned_counts[length] += layout.repeats * per_sequence
            offset += length * per_sequence
        sequence_id += layout.repeats


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    num_classes: int = LENGTH_CLASSES,
    max_pieces: int = MAX_PIECES_PER_PATTERN,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a 0-based ``sequence_id`` and a contiguous ``offset``.

    Patterns contain up to ``max_pieces`` pieces, with lengths binned into ``num_classes`` classes. Duplicate rows
    each get their own slot, and pieces of equal length are assigned in storage order. Existing ``sequence_id`` and
    ``offset`` columns are replaced; other columns pass through unchanged, including nulls. Empty input returns an
    empty result. Raises ``ValueError`` unless every length is between 1 and ``capacity``, which
    ``split_into_pieces`` guarantees.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = col("length").cast("bigint")
    input_order = monotonically_increasing_id()
    materialized = materialize(
        pieces.select(length, input_order.alias("arrival"), struct("*").alias("row"))
    )
    if not materialized.where(
        col("length").isNull() | ~col("length").between(1, capacity)
    ).isEmpty():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    histogram = dict(materialized.groupBy("length").count().collect())
    slots = create_small_table(
        pieces.sparkSession,
        _iter_slots(plan_layouts(histogram, capacity, num_classes, max_pieces)),
        _SLOTS_SCHEMA,
    )
    return (
        add_row_numbers(materialized, ["length"], ["arrival"], "rank")
        .join(broadcast(slots), "length")
        .where("rank > first_rank AND rank <= end_rank")
        .withColumn("place", expr("rank - first_rank - 1"))
        .selectExpr(
            "row.*",
            "first_sequence + place div each AS sequence_id",
            "first_offset + place % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    columns = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias("offsets")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", concat_binary(col("parts.ids")).alias("ids"), *columns
    )
