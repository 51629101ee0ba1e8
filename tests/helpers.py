"""Test helpers for comparing results, building small tables, and computing brute-force reference metrics."""

import math
import re
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.schema import KEY, TABLES
from ebbline.session import run_concurrently


def make_indexed_df(spark: SparkSession, column: str, values: Iterable) -> DataFrame:
    """Create a DataFrame with a zero-based ``id`` and a single value column."""
    return spark.createDataFrame(list(enumerate(values)), f"id int, {column}")


def write_tables(folder: Path, **tables: list) -> str:
    """Write every table in ``TABLES`` to Parquet. Rows may be tuples or dicts; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return _sort_rows(tuple(row) for row in df.collect())


def collect_column(df: DataFrame, name: str, order_by: str = "id") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def to_indexed_pandas(table: DataFrame | pa.Table, key: str = KEY) -> pd.DataFrame:
    return (
        (table.toArrow() if isinstance(table, DataFrame) else table)
        .to_pandas()
        .set_index(key)
        .sort_index()
    )


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, list | tuple) and isinstance(theirs, list | tuple):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float | int):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def assert_rows(actual: DataFrame | list, expected: list) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(actual)
    )
    assert len(actual_rows) == len(expected)
    for actual_row, expected_row in zip(actual_rows, _sort_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)

    def get_column_types(table: pa.Table) -> list:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_rows(
        *(list(zip(*table.to_pydict().values())) for table in (actual, expected))
    )
    return actual.num_rows


def assert_matches_sql_on(
    spark: SparkSession, query: Callable, sql: str, data_dirs: list[str]
) -> list[int]:
    """Run ``assert_matches_sql`` on several directories concurrently, since small jobs spend most of their time waiting."""

    def check(folder: str) -> int:
        return assert_matches_sql(query(spark, folder), sql, folder)

    return run_concurrently(spark, [partial(check, folder) for folder in data_dirs])


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float((signs.mean() + 1) / 2) if signs.size else None


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record_plans(spark: SparkSession, monkeypatch) -> list[str]:
    """Return a list that accumulates the physical plan of every DataFrame subsequently written or collected."""
    df_class, plans = type(spark.range(0)), []

    def wrap_action(action: Callable) -> Callable:
        return lambda df: plans.append(get_physical_plan(df)) or action(df)

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(wrap_action(df_class.write.fget)))
    return plans


def assert_scalable(plans: Iterable[str]) -> None:
    """Assert that no plan has a Cartesian product, nested loop join or row-at-a-time Python UDF.

    Only partial aggregates may be shuffled to a single partition.
    """
    for plan in plans:
        assert not re.search(
            r"Cartesian|NestedLoop|BatchEvalPython|SinglePartition.*\n(?!.*partial_)",
            plan,
        ), plan
