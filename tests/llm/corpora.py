"""Helpers for building small document tables. All generated text is synthetic test data."""

import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from tests.helpers import run_sql

# Extra columns whose names collide with intermediate and output columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "doc host site line place places spans start end length offset ids row node kept score features n odd.`name"
).split()

_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate ids and rows."""
    return [
        (9001, None, "odd"),
        (9002, "", "odd"),
        (9003, " \t\r\n\x0b\x0c \n", None),
        (9004, make_random_text(9004, 30_000), "odd"),
        (None, make_random_text(9005, 40), "odd"),
        (None, make_random_text(9006, 40), None),
        (None, None, None),
        (9007, make_random_text(9007, 90), "odd"),
        (9007, make_random_text(9007, 90), "odd"),
        (9007, make_random_text(9008, 30), "other"),
        (
            -9009,
            "İl ΟΔΟΣ 漢字 😀👍🏽 e\u0301 a\u00a0b\u2028c\u0085d \x00\x1c It'S we'll 12345 <|endoftext|>",
            "odd",
        ),
        (2**40, "x" * 5000, "odd"),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, (*row, "site"))) for row in rows], _SCHEMA
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(make_documents_table(rows)).repartition(3)
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return docs.select(
        "*", length("text").cast("bigint").alias("n_chars"), *extra_columns
    )


def read_sample_rows(data_dir: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=_SCHEMA.names)
            .to_pydict()
            .values()
        )
    )


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that the schema and extra columns are unchanged and ``n_chars`` matches the text length.

    Return the ``(doc_id, text, source)`` rows.
    """
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert all(row[4:] == ("extra",) * len(CONFLICTING_COLUMNS) for row in rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    return [tuple(row[:3]) for row in rows]


def assert_contiguous_packing(packed_rows: list[Row], capacity: int) -> int:
    """Assert that each sequence's pieces are contiguous and fit within ``capacity``, and return the sequence count."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


def reference_token_ids(
    rows: list[tuple], tokenizer_path: str, eos_id: int
) -> list[tuple]:
    """Tokenize each row's full text and return its document id and binary-encoded token ids."""
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    return [
        (row[0], np.array([*encoding.ids, eos_id], "<u4").tobytes())
        for row, encoding in zip(rows, encodings)
    ]


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return list(zip(*run_sql(sql, data_dir).to_pydict().values()))
