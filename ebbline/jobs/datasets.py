"""Jobs that ingest subscribers and save the encodings and holdout data used by downstream jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbline import recipes
from ebbline.operators.cleaning import preview_table
from ebbline.operators.encoding import Encoding, learn_vocabulary, unseen_columns
from ebbline.schema import CATEGORICAL, KEY, SUBSCRIBER_TYPES
from ebbline.session import new_shared_path
from ebbline.sources import snapshots
from ebbline.sources.csv_files import export_csv, scan_csv
from ebbline.sources.tables import read_table, replace_table, table_path

log = logging.getLogger(__name__)


def load_subscriber_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Load customer CSV files into the ``subscribers`` table, overwriting any previous load.

    ``load_report`` contains the row count, the column count and the first five rows. Disabling ``multi_line``
    lets Spark split large files across tasks, but values must not contain line breaks.
    """
    output_dir = output_dir or new_shared_path(spark, "load")
    csv_df = scan_csv(
        spark, csv_path, SUBSCRIBER_TYPES, verbatim=[KEY], multi_line=multi_line
    )
    subscribers = replace_table(csv_df, output_dir, "subscribers")
    replace_table(preview_table(subscribers, [KEY]), output_dir, "load_report")
    return subscribers


def ingest_subscriber_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export subscribers as CSV files to ``subscribers_csv``, then load them into a validated table."""
    output_dir = output_dir or new_shared_path(spark, "ingest")
    with snapshots.replacing(
        spark, export_path := f"{output_dir}/subscribers_csv"
    ) as staging_dir:
        export_csv(read_table(spark, input_dir, "subscribers"), staging_dir)
    return load_subscriber_csv(spark, export_path, output_dir)


def save_holdout_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the unscaled test split of the complete subscriber records, with its feature names, as ``holdout``.

    The train/test split is 80/20. Returns all complete records with the same encoding. ``in_snapshot`` flags the
    rows read back from the saved snapshot.
    """
    output_dir = output_dir or new_shared_path(spark, "holdout")
    prepared = recipes.prep_unscaled(read_table(spark, input_dir, "subscribers"))
    columns = [
        KEY,
        "label",
        *prepared.encoding.numbers(),
        prepared.encoding.indicators(),
    ]
    with snapshots.replacing(spark, table_path(output_dir, "holdout")) as staging_dir:
        prepared.test.select(*columns).write.parquet(staging_dir)
        prepared.encoding.save(spark, staging_dir)
    holdout = read_table(spark, output_dir, "holdout")
    log.info(
        "Saved %d holdout rows to %s.",
        holdout.count(),
        table_path(output_dir, "holdout"),
    )

    def add_snapshot_flag(df: DataFrame, in_snapshot: bool) -> DataFrame:
        return df.select(KEY, lit(in_snapshot).alias("in_snapshot"), *df.columns[1:])

    return add_snapshot_flag(holdout, True).union(
        add_snapshot_flag(prepared.train.select(*columns), False)
    )


def apply_fitted_encoding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a vocabulary on subscribers, save it to ``encoding``, and use it to encode valid requests.

    Only the saved vocabulary is used, so the feature layout never depends on the requests. ``unseen`` lists the
    columns with out-of-vocabulary values.
    """
    path = f"{output_dir or new_shared_path(spark, 'encoding')}/encoding"
    fitted_vocabulary = learn_vocabulary(
        read_table(spark, input_dir, "subscribers"), CATEGORICAL
    )
    with snapshots.replacing(spark, path) as staging_dir:
        Encoding.of_codes(CATEGORICAL, fitted_vocabulary).save(spark, staging_dir)
    vocabulary = Encoding.load(
        spark, snapshots.resolve_current_path(spark, path)
    ).vocabulary
    valid_requests = recipes.validate_requests(
        read_table(spark, input_dir, "score_requests")
    ).where("is_valid")
    indicators = Encoding.of_indicators(vocabulary, drop_first=True).indicators()
    return valid_requests.select(
        "request_id", indicators, unseen_columns(vocabulary).alias("unseen")
    )
