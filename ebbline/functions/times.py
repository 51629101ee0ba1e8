"""Expressions for the timezone-naive timestamps used in the quality log."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ebbline.functions.sql_text import quote

# YYYY-MM-DDTHH:MM:SS, with optional fractional seconds of up to six digits.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_timestamp(col_name: str) -> Column:
    """Parse a string column as ``timestamp_ntz``, returning null for invalid or incomplete timestamps.

    A plain cast would parse a truncated value such as ``2025-01-07T1`` as 01:00.
    """
    col_sql = quote(col_name)
    return expr(
        f"if({col_sql} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({col_sql} AS timestamp_ntz), NULL)"
    )


def epoch_millis(col_name: str) -> Column:
    """Convert a naive timestamp to epoch milliseconds, rounding down. Uses UTC regardless of the session time zone."""
    return expr(f"unix_millis(timestamp(string({quote(col_name)}) || 'Z'))")
