"""Validate and score streaming requests."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ebbline.operators.encoding import Encoding
from ebbline.operators.scoring import ModelPanel, NoUsableModel, add_churn_decision
from ebbline.recipes import validate_requests
from ebbline.session import cached
from ebbline.streaming.sinks import BatchFolder, append_all, for_each_batch


def responses_folder(folder: str) -> BatchFolder:
    return BatchFolder(f"{folder}/answers")


def rejections_folder(folder: str) -> BatchFolder:
    return BatchFolder(f"{folder}/rejected_requests")


def stream_answers(
    requests: DataFrame,
    folder: str,
    score: Callable[[DataFrame], DataFrame],
    model_columns: Sequence[str],
) -> DataStreamWriter:
    """Apply ``score`` to valid requests and append the responses. Quarantine invalid requests with their errors."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scored_df = add_churn_decision(score(batch_df.where("is_valid")))
            responses_df = scored_df.select(
                "request_id",
                *model_columns,
                "received_at",
                "probability",
                "prediction",
                "verdict",
            )
            rejected_df = batch_df.where("NOT is_valid").select(
                "request_id", "received_at", "errors"
            )
            append_all(
                {
                    responses_folder(folder): responses_df,
                    rejections_folder(folder): rejected_df,
                },
                batch_id,
            )

    return for_each_batch(validate_requests(requests), folder, process_batch)


def stream_score(
    requests: DataFrame, folder: str, panel: ModelPanel, encoding: Encoding
) -> DataStreamWriter:
    """Score requests through ``stream_answers`` using the stored linear models in ``panel``."""
    if panel.is_empty:
        raise NoUsableModel(
            "No model can be used, so the scoring stream is not started."
        )
    return stream_answers(
        requests,
        folder,
        lambda valid_df: panel.score(valid_df, "request_id", encoding),
        ["model_name"],
    )
