"""Column selection, type casting and missing value handling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, expr, lit
from pyspark.sql.types import NumericType, StringType

from ebbline.functions.numbers import (
    NUMBER_PATTERN,
    is_finite_sql,
    parse_double,
    finite_or_null,
)
from ebbline.functions.sql_text import literal, quote

_COLUMN_KINDS = {"string": StringType, "numeric": NumericType}


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*columns)


def select_features(
    df: DataFrame, label: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Select the features in the given order, defaulting to every column except the label."""
    return df.drop(label) if features is None else df.select(*map(quote, features))


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select either the ``string`` or the ``numeric`` columns."""
    if kind not in _COLUMN_KINDS:
        raise ValueError(
            f"Unknown column kind {kind!r}; choose from {sorted(_COLUMN_KINDS)}."
        )
    return df.select(
        *(
            quote(f.name)
            for f in df.schema
            if isinstance(f.dataType, _COLUMN_KINDS[kind])
        )
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double. NaN, infinities and strings that are not plain numbers become null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            c: parse_double(c) if dtypes[c] == "string" else finite_or_null(c)
            for c in columns
        }
    )


def strict_cast(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns, raising an error that names the column if a value cannot be cast, regardless of ANSI mode."""

    def cast_or_raise(name: str, dtype: str) -> Column:
        column_sql = quote(name)
        error_sql = f"raise_error({literal(f'Column {name} cannot be cast to {dtype}, found ')} || {column_sql})"
        return expr(
            f"if({column_sql} IS NULL, NULL, coalesce(try_cast({column_sql} AS {dtype}), {error_sql}))"
        )

    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: cast_or_raise(name, dtype)
            for name, dtype in target_types.items()
            if dtype != dtypes[name]
        }
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) that fits all values of each string column."""
    dtypes = ("bigint", "double", "string")

    def build_type_rank_sql(column: str) -> str:
        is_integer = f"try_cast({column} AS bigint) IS NOT NULL"
        is_number = f"{column} RLIKE r'{NUMBER_PATTERN}'"
        return f"max(CASE WHEN NOT {is_number} THEN 2 WHEN {is_integer} THEN 0 WHEN {is_number} THEN 1 END)"

    type_ranks = df.selectExpr(
        *(build_type_rank_sql(quote(name)) for name in df.columns)
    ).first()
    return {
        name: "string" if rank is None else dtypes[rank]
        for name, rank in zip(df.columns, type_ranks or ())
    }


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the given columns (all columns by default)."""
    dtypes = dict(df.dtypes)
    predicates = [
        (
            is_finite_sql(quote(name))
            if dtypes[name] in ("float", "double")
            else f"{quote(name)} IS NOT NULL"
        )
        for name in (df.columns if columns is None else columns)
    ]
    return df.where(" AND ".join(predicates) or "true")


def compute_column_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the mean of each column's finite values, or ``None`` if it has none."""
    return dict(
        zip(columns, df.agg(*(avg(finite_or_null(name)) for name in columns)).first())
    )


def impute_mean(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Fill missing values with the column's mean in ``fit_on``, by default the table itself."""
    means = compute_column_means(df if fit_on is None else fit_on, columns)
    return df.withColumns(
        {
            name: coalesce(finite_or_null(name), lit(mean))
            for name, mean in means.items()
        }
    )


def impute_expression(df: DataFrame, column: str, fill_expr: Column) -> DataFrame:
    """Fill missing values from the same row. They stay null where the fill is missing too."""
    return df.withColumn(
        column, coalesce(finite_or_null(column), fill_expr)
    ).withColumn(column, finite_or_null(column))


def add_mapped_label(
    df: DataFrame, column: str, mapping: Mapping[str, int], name: str = "label"
) -> DataFrame:
    """Add a label column by exact lookup in ``mapping``. Unmapped values become null."""
    cases = " ".join(
        f"WHEN {literal(value)} THEN {label}" for value, label in mapping.items()
    )
    return df.withColumn(name, expr(f"CASE {quote(column)} {cases} END"))


def add_binary_label(
    df: DataFrame, column: str, positive: str, name: str = "label"
) -> DataFrame:
    """Add a label column that is 1 where the value equals ``positive`` and 0 otherwise, including for nulls."""
    return df.withColumn(name, expr(f"int({quote(column)} <=> {literal(positive)})"))


def preview_table(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, each with the full table's ``n_rows`` and ``n_columns``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .selectExpr(f"{df.count()}L AS n_rows", f"{len(df.columns)} AS n_columns", "*")
    )
