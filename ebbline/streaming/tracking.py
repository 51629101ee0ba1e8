"""Maintain the model registry and latest run metrics from streams that may contain late or duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ebbline.operators import history, registry
from ebbline.streaming.sinks import BatchFolder, KeyedTable, for_each_batch


def latest_metrics_table(folder: str) -> KeyedTable:
    return KeyedTable(
        folder,
        "latest_run_metrics",
        ["run_uuid", "metric_key"],
        history.METRIC_POINT_ORDER,
    )


def live_registry_table(folder: str) -> KeyedTable:
    return KeyedTable(
        folder, "live_registry", registry.VERSION_KEY, ["changed_at", "change_id"]
    )


def rejections_folder(folder: str) -> BatchFolder:
    return BatchFolder(f"{folder}/rejected_transitions")


def stream_latest_metrics(points: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert the latest data point for each run and metric."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_metrics_table(folder).upsert(history.get_latest_metrics(batch_df))

    return for_each_batch(points, folder, process_batch)


def stream_stage_changes(
    requests: DataFrame, folder: str, versions: DataFrame
) -> DataStreamWriter:
    """Upsert stage transitions into a registry initialized from ``versions``. Quarantine invalid transitions."""
    table = live_registry_table(folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = registry.apply_stage_changes(versions, batch_df)
        table.upsert(
            updated_df.where("change_id IS NOT NULL") if batch_id else updated_df
        )
        rejections_folder(folder).append(
            registry.rejected_transitions(batch_df, versions), batch_id
        )

    return for_each_batch(requests, folder, process_batch)
