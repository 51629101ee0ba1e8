"""Read and write Parquet tables at ``<folder>/<name>.parquet``. One job's output directory can be another's input."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial, wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.schema import TABLES
from ebbline.session import run_concurrently, get_shared_dir
from ebbline.sources import files, snapshots

Materializer = Callable[[DataFrame], DataFrame]

_job_scratch: ContextVar[str | None] = ContextVar("job_scratch", default=None)


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return files.exists(
        spark, snapshots.resolve_current_path(spark, table_path(folder, name))
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table. Standard tables use declared schemas to avoid schema inference."""
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(
        snapshots.resolve_current_path(spark, table_path(folder, name))
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def with_copy_id(df: DataFrame) -> DataFrame:
    """Add ``copy_id``, a hash of the file path and row index that distinguishes duplicates in a file-backed table.

    As the final sort key, it spreads heavily duplicated rows across tasks and is deterministic across retries.
    """
    return df.withColumn(
        "copy_id", expr("xxhash64(_metadata.file_path, _metadata.row_index)")
    )


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table with ``df`` and read it back. DataFrames previously read from the table become invalid."""
    return replace_tables(folder, **{name: df})[0]


def replace_tables(folder: str, /, **tables: DataFrame) -> list[DataFrame]:
    """Overwrite several tables concurrently, as in ``replace_table``. None is replaced until all writes succeed."""
    spark = next(iter(tables.values())).sparkSession
    with ExitStack() as stack:
        staging_dirs = {
            name: stack.enter_context(
                snapshots.replacing(spark, table_path(folder, name))
            )
            for name in tables
        }
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, staging_dirs[name])
                for name, df in tables.items()
            ],
        )
    return [
        spark.read.schema(df.schema).parquet(table_path(folder, name))
        for name, df in tables.items()
    ]


def append_table(df: DataFrame, folder: str, name: str) -> None:
    """Append rows to a table, creating it if it does not exist."""
    df.write.mode("append").parquet(
        snapshots.resolve_current_path(df.sparkSession, table_path(folder, name))
    )


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, where it survives executor loss, and read it back.

    Unlike ``checkpoint()``, this executes the plan only once and allows column pruning in later scans.
    """
    path = f"{folder or _job_scratch.get() or get_shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function for intermediate tables, which are deleted on exit."""
    with files.temporary_folder(spark, get_shared_dir(spark)) as folder:
        yield partial(materialize, folder=folder)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that operators materialized in this context. Write any results before exiting."""
    with files.temporary_folder(spark, get_shared_dir(spark)) as folder:
        token = _job_scratch.set(folder)
        try:
            yield
        finally:
            _job_scratch.reset(token)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in ``releasing_scratch``. The job must return a table it has written or a small in-memory result."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with releasing_scratch(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as trials or feature importances."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
