"""Replace directories through staged writes, so readers see only the current contents and no data is deleted.

New data is staged in a sibling ``_versions`` directory, which Spark and Arrow ignore. Once the write completes, one
rename archives the old directory there and a second publishes the new one. A job can therefore overwrite its own
input, and a failed write leaves the existing data intact. If a job crashes between the two renames, the next job
completes the swap. Each directory supports one writer at a time. Old versions are left to the storage retention policy.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ebbline.sources import files

_COMPLETE = "_COMPLETE"


def _split_path(path: str) -> tuple[str, str]:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return parent if separator else ".", name


def _latest_version_path(spark: SparkSession, path: str, ahead: int = 0) -> str:
    versions_dir = "{}/_versions/{}".format(*_split_path(path))
    return f"{versions_dir}/{max(map(int, files.names(spark, versions_dir)), default=0) + ahead}"


def _move_into_place(
    spark: SparkSession, version_dir: str, parent: str, name: str
) -> None:
    """Move the staged directory to its final path, unless a reader or the writer has already done so."""
    if files.exists(spark, f"{version_dir}/new/{name}"):
        files.rename(spark, f"{version_dir}/new/{name}", f"{parent}/{name}")


def _publish(spark: SparkSession, version_dir: str, parent: str) -> None:
    """Move any unpublished directories of a completed version into ``parent``, archiving those they replace."""
    if not files.exists(spark, f"{version_dir}/{_COMPLETE}"):
        return
    for name in set(files.names(spark, f"{version_dir}/new")) - {"_SUCCESS"}:
        if files.exists(spark, f"{parent}/{name}"):
            files.rename(spark, f"{parent}/{name}", f"{version_dir}/replaced/{name}")
        _move_into_place(spark, version_dir, parent, name)


@contextmanager
def _new_version(spark: SparkSession, path: str, parent: str) -> Iterator[str]:
    _publish(spark, _latest_version_path(spark, path), parent)
    version_dir = _latest_version_path(spark, path, ahead=1)
    yield f"{version_dir}/new"
    files.write_bytes(spark, f"{version_dir}/{_COMPLETE}", b"")
    _publish(spark, version_dir, parent)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` for reading, first completing any swap whose second rename is still pending."""
    if not files.exists(spark, path) and files.exists(
        spark, f"{_latest_version_path(spark, path)}/{_COMPLETE}"
    ):
        _move_into_place(spark, _latest_version_path(spark, path), *_split_path(path))
    return path


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` on success."""
    parent, name = _split_path(path)
    with _new_version(spark, path, parent) as staging_dir:
        yield f"{staging_dir}/{name}"


@contextmanager
def replacing_partitions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory whose partitions replace the matching partitions in ``path`` on success."""
    with _new_version(spark, path, path) as staging_dir:
        yield staging_dir
