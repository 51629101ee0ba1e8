"""Numeric parsing and cleaning expressions. A value is *missing* if it is null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.functions.sql_text import quote

# An ASCII decimal number with an optional sign, decimal point, exponent and surrounding spaces.
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite_sql(expr: str) -> str:
    """Build a SQL predicate that is true only for finite values. NaN fails because Spark orders it above infinity."""
    return f"abs({expr}) < double('inf')"


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    double_sql = f"double({quote(col_name)})"
    return F.expr(f"if({is_finite_sql(double_sql)}, {double_sql}, NULL)")


def parse_double(col_name: str) -> Column:
    """Parse a string column as double, returning null unless it is a finite decimal number.

    A plain cast would also accept ``12d``, ``0x1p3`` and ``NaN``.
    """
    col_sql = quote(col_name)
    double_sql = f"try_cast({col_sql} AS double)"
    return F.expr(
        f"if({col_sql} RLIKE r'{NUMBER_PATTERN}' AND {is_finite_sql(double_sql)}, {double_sql}, NULL)"
    )


def int_or_null(col_name: str) -> Column:
    """Cast a double column to int, returning null unless it is a whole number that fits in 32 bits."""
    col_sql = quote(col_name)
    return F.expr(f"if({col_sql} = rint({col_sql}), try_cast({col_sql} AS int), NULL)")
