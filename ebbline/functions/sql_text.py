"""Helpers for building safely escaped SQL fragments.

Large expressions are built as SQL strings because parsing once is far cheaper than making a JVM call per operator.
"""

import json
import re
import zlib
from collections.abc import Iterable, Sequence

# Lookups with up to this many values use a CASE expression with one branch per value.
MAX_LINEAR_SEARCH_VALUES = 16

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .,()-]*")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a value as a SQL literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    return f"double('{value!r}')" if isinstance(value, float) else str(value)


def array(elements: Iterable[str], element_type: str) -> str:
    """Build an array of SQL expressions, with a cast so that it is typed even when empty."""
    elements_sql = ", ".join(elements)
    return f"CAST(array({elements_sql}) AS array<{element_type}>)"


def constant(value: list, data_type: str) -> str:
    """Encode a list of any size as a single expression that the optimizer constant-folds."""
    return f"from_json({literal(json.dumps(value))}, '{data_type}')"


def _index_case_sql(expr: str, values: Sequence[str], start: int) -> str:
    return f"CASE {expr} " + " ".join(
        f"WHEN {literal(value)} THEN {i}" for i, value in enumerate(values, start)
    )


def index_of(expr: str, values: Sequence[str]) -> str:
    """Build SQL for the 0-based index of a string expression in distinct ``values``, or null if not found."""
    if 0 < len(values) <= MAX_LINEAR_SEARCH_VALUES:
        return f"{_index_case_sql(expr, values, 0)} END"
    return f"(nullif({position(expr, values)}, 0) - 1)"


def position(expr: str, values: Sequence[str]) -> str:
    """Build SQL for the 1-based position of a string expression in distinct ``values``, or 0 if not found.

    Spark searches arrays and maps linearly, so long lists are bucketed into small maps by CRC32 hash.
    """
    if len(values) <= MAX_LINEAR_SEARCH_VALUES:
        return f"{_index_case_sql(expr, values, 1)} ELSE 0 END" if values else "0"
    buckets = [{} for _ in range(len(values) // 4)]
    for index, value in enumerate(values, start=1):
        buckets[zlib.crc32(value.encode()) % len(buckets)][value] = index
    bucket_sql = f"get({constant(buckets, 'array<map<string, int>>')}, int(crc32(binary({expr})) % {len(buckets)}))"
    return f"coalesce(try_element_at({bucket_sql}, {expr}), 0)"
