"""Record run history by appending new runs to the five tracking tables in a directory."""

import hashlib
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from ebbline.schema import TABLES
from ebbline.session import run_concurrently
from ebbline.sources import files
from ebbline.sources.tables import (
    append_table,
    read_table,
    create_small_table,
    table_exists,
)


def now_millis() -> int:
    return time.time_ns() // 1_000_000


@dataclass
class Run:
    """A finished run, ready to be logged. Parameters and tags are stored as strings."""

    experiment: str
    name: str
    start_time: int
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    tags: Mapping[str, str] = field(default_factory=dict)
    run_uuid: str = field(default_factory=lambda: uuid.uuid4().hex)


def artifact_path(folder: str, run_uuid: str) -> str:
    """Return a run's artifact directory. The ID is URL-encoded because it may come from table data."""
    return f"{folder}/artifacts/run-{quote(run_uuid, safe='')}"


def model_path(folder: str, run_uuid: str) -> str:
    return f"{artifact_path(folder, run_uuid)}/model"


def list_saved_runs(spark: SparkSession, folder: str) -> list[str]:
    """List the IDs of runs that have artifacts under ``folder``."""
    return [
        unquote(name.removeprefix("run-"))
        for name in files.names(spark, f"{folder}/artifacts", "run-")
    ]


def _append(spark: SparkSession, folder: str, name: str, rows: list[tuple]) -> None:
    append_table(create_small_table(spark, rows, TABLES[name]), folder, name)


def _find_experiments(
    spark: SparkSession, folder: str | None, names: Iterable[str]
) -> dict[str, tuple]:
    if not folder or not table_exists(spark, folder, "experiments"):
        return {}
    matched_df = read_table(spark, folder, "experiments").where(
        col("experiment_name").isin(list(names))
    )
    return {
        row.experiment_name: tuple(row)
        for row in matched_df.where("experiment_id IS NOT NULL").collect()
    }


def ensure_experiments(
    spark: SparkSession, folder: str, names: Iterable[str], input_dir: str | None = None
) -> dict[str, int]:
    """Return experiment IDs by name, inserting any missing experiments into the table in ``folder``.

    Missing experiments are copied from ``input_dir`` if they exist there. New IDs are hashes of the name, so
    independently written run histories can be merged later.
    """
    requested_names = set(names)
    experiments = _find_experiments(spark, folder, requested_names)
    if missing_names := sorted(requested_names - experiments.keys()):
        new_ids = {
            name: int(hashlib.sha256(name.encode()).hexdigest()[:15], 16)
            for name in missing_names
        }
        new_rows = {
            name: (new_id, name, f"{folder}/artifacts", "active")
            for name, new_id in new_ids.items()
        }
        new_rows |= _find_experiments(spark, input_dir, missing_names)
        _append(spark, folder, "experiments", list(new_rows.values()))
        experiments |= new_rows
    return {name: row[0] for name, row in experiments.items()}


def log_runs(
    spark: SparkSession, folder: str, runs: Sequence[Run], input_dir: str | None = None
) -> None:
    """Append runs to the tracking tables. The ``runs`` table is written last, so it only lists fully logged runs."""
    experiment_ids = ensure_experiments(
        spark, folder, (run.experiment for run in runs), input_dir
    )
    end_time = now_millis()
    rows_by_table = {"run_params": [], "run_metrics": [], "run_tags": []}
    for run in runs:
        rows_by_table["run_params"] += [
            (run.run_uuid, key, str(value)) for key, value in run.params.items()
        ]
        rows_by_table["run_metrics"] += [
            (run.run_uuid, key, value, 0, end_time)
            for key, value in run.metrics.items()
        ]
        rows_by_table["run_tags"] += [
            (run.run_uuid, *tag) for tag in {"run_name": run.name, **run.tags}.items()
        ]
    run_concurrently(
        spark,
        [
            partial(_append, spark, folder, name, rows)
            for name, rows in rows_by_table.items()
        ],
    )
    run_rows = [
        (
            run.run_uuid,
            experiment_ids[run.experiment],
            "FINISHED",
            run.start_time,
            end_time,
            artifact_path(folder, run.run_uuid),
        )
        for run in runs
    ]
    _append(spark, folder, "runs", run_rows)
