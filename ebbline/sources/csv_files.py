"""Read and write RFC 4180 CSV files with a header: quotes are escaped by doubling and values may span lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ebbline.functions.sql_text import literal, quote
from ebbline.operators.cleaning import infer_types, strict_cast

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so cap the number of rows per exported file.
ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files to a new directory."""
    df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    verbatim: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files, failing if the header does not match ``types`` or a value cannot be cast.

    If ``types`` is omitted, the schema is inferred from all rows. Columns in ``verbatim``, such as keys, are never
    parsed as null. Spark's reader supports only one null token, so fields are read as strings and cast afterwards.
    If no value contains a line break, disable ``multi_line`` so that large files can be split across tasks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )
    if types:
        reader = reader.schema(", ".join(f"{quote(name)} string" for name in types))
    raw_df = reader.csv(path)
    null_tokens_sql = ", ".join(map(literal, null_tokens)) or "NULL"

    def build_null_handling_expr(name: str) -> str:
        column = quote(name)
        return (
            f"coalesce({column}, '')"
            if name in verbatim
            else f"if({column} IN ({null_tokens_sql}), NULL, {column})"
        )

    cleaned_df = raw_df.withColumns(
        {name: expr(build_null_handling_expr(name)) for name in raw_df.columns}
    )
    return strict_cast(cleaned_df, types or infer_types(cleaned_df.drop(*verbatim)))
