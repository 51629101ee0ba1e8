"""Run a streaming job incrementally over a table, processing the rows added since the last run."""

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from pyspark.sql.streaming import DataStreamWriter

from ebbline.sources import files
from ebbline.sources.tables import read_table, table_path
from ebbline.streaming.sinks import appearing

Job = Callable[[DataFrame], DataStreamWriter]

# Approximate upper limits on micro-batch size.
ROWS_PER_BATCH = 500_000_000
BYTES_PER_TRIGGER = 32 << 30

MIN_FILES_PER_BATCH = 4

# By default, the file source ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def _run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def _list_numbered_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    return sorted(
        files.names(spark, folder, prefix),
        key=lambda name: int(name.removeprefix(prefix)),
    )


def _read_new_rows(
    df: DataFrame,
    current_files: dict[str, list],
    previous_files: dict[str, list],
    inbox_dir: str,
) -> DataFrame:
    """Read rows from new files. Diff against the ingested rows only if an existing file was rewritten or removed."""
    reader = df.sparkSession.read.schema(df.schema)
    if all(
        current_files.get(path) == file_stats
        for path, file_stats in previous_files.items()
    ):
        return (
            reader.parquet(*current_files.keys() - previous_files.keys())
            if previous_files
            else df
        )
    return df.exceptAll(reader.parquet(inbox_dir, recursiveFileLookup=True))


def _stage_batches(
    rows: DataFrame, order: str, path: str, rows_per_delivery: int
) -> None:
    """Write rows in batches, range-partitioned by the numeric column ``order``."""
    row_count = rows.count()
    if row_count <= rows_per_delivery:
        writer, path = rows.write, f"{path}/delivery=0"
    else:
        num_batches = math.ceil(row_count / rows_per_delivery)
        boundaries = rows.approxQuantile(
            order, [i / num_batches for i in range(1, num_batches)], 0.05 / num_batches
        )
        batch_index = size(
            F.filter(lit(boundaries), lambda boundary: col(order) > boundary)
        )
        writer = rows.withColumn("delivery", batch_index).write.partitionBy("delivery")
    writer.option(
        "maxRecordsPerFile",
        math.ceil(min(row_count, rows_per_delivery) / MIN_FILES_PER_BATCH),
    ).parquet(path)


def replay(
    df: DataFrame,
    order: str,
    folder: str,
    job: Job,
    rows_per_delivery: int = ROWS_PER_BATCH,
) -> None:
    """Stream the unprocessed rows of a Parquet table through ``job``, in batches ordered by a numeric column.

    The file source does not guarantee file order, so rows are staged in bounded batches and each batch is
    processed before the next is moved into ``inbox``. An interrupted replay resumes where it stopped.
    """
    spark = df.sparkSession
    inbox_dir = f"{folder}/inbox"
    loads_dir = f"{folder}/staged"
    files.make_folder(spark, inbox_dir)
    writer = job(
        spark.readStream.schema(df.schema).parquet(inbox_dir, recursiveFileLookup=True)
    )

    def process_load(load_name: str) -> None:
        for name in _list_numbered_names(
            spark, f"{loads_dir}/{load_name}", "delivery="
        ):
            files.rename(
                spark,
                f"{loads_dir}/{load_name}/{name}",
                f"{inbox_dir}/{load_name}-{name.removeprefix('delivery=')}",
            )
            _run_available_now(writer)

    load_names = _list_numbered_names(spark, loads_dir, "load-")
    previous_files = {}
    if load_names:
        _run_available_now(writer)
        process_load(load_names[-1])
        previous_files = json.loads(
            files.read_bytes(spark, f"{loads_dir}/{load_names[-1]}/_sources.json")
        )
    current_files = {
        path: files.get_size_and_mtime(spark, path)
        for path in files.list_input_files(df)
    }
    if current_files != previous_files or not load_names:
        with appearing(spark, f"{loads_dir}/load-{len(load_names)}") as staging_dir:
            _stage_batches(
                _read_new_rows(df, current_files, previous_files, inbox_dir),
                order,
                staging_dir,
                rows_per_delivery,
            )
            files.write_bytes(
                spark,
                f"{staging_dir}/_sources.json",
                json.dumps(current_files).encode(),
            )
        process_load(f"load-{len(load_names)}")


def follow(
    spark: SparkSession, input_dir: str, name: str, order: str, folder: str, job: Job
) -> None:
    """Run an order-independent job incrementally, streaming append-only directories in place.

    Single-file tables fall back to ``replay``: they only grow by being rewritten, which the file source would miss.
    """
    df = read_table(spark, input_dir, name)
    path = table_path(input_dir, name)
    if files.names(spark, path) and not files.exists(spark, f"{folder}/inbox"):
        reader = spark.readStream.schema(df.schema).option(
            "maxBytesPerTrigger", BYTES_PER_TRIGGER
        )
        _run_available_now(
            job(reader.option("maxFileAge", _MAX_FILE_AGE).parquet(path))
        )
    else:
        replay(df, order, folder, job)
