"""Preprocessing recipes that prepare subscriber data for training and scoring.

Each recipe returns the cleaned, unencoded rows and the encoding fitted to them. A model is saved with its
encoding, so the same transformations are applied during training and scoring.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbline.functions.sql_text import literal
from ebbline.operators.cleaning import (
    coerce_numeric,
    compute_column_means,
    drop_columns,
    drop_missing,
    impute_expression,
    add_binary_label,
    add_mapped_label,
    select_by_type,
)
from ebbline.operators.encoding import Encoding, label_encode, learn_vocabulary
from ebbline.operators.sampling import train_test_split
from ebbline.operators.validation import validate_records
from ebbline.schema import (
    CATEGORICAL,
    CHURNED,
    CONTINUOUS,
    ALLOWED_VALUES,
    FEATURE_TYPES,
    FEATURES,
    KEY,
    LABEL,
    NUMERIC,
    STAYED,
)

# Estimate of a subscriber's charges to date, used to impute missing total charges.
ESTIMATED_TOTAL_CHARGES = "monthly_charges * tenure"

# The 45 input features of stored models, before scaling.
SCORING_ENCODING = Encoding.of_numbers(
    [*CONTINUOUS, "senior_citizen"]
) + Encoding.of_indicators(ALLOWED_VALUES)


class PreparedDataset(NamedTuple):
    rows: DataFrame
    encoding: Encoding

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'")


def with_numeric_charges(subscribers: DataFrame) -> DataFrame:
    """Coerce monthly and total charges to numeric. Missing or invalid values become null."""
    return coerce_numeric(subscribers, ["monthly_charges", "total_charges"])


def with_churn_label(subscribers: DataFrame) -> DataFrame:
    """Add ``label``: 1 for churned subscribers, 0 for retained subscribers, otherwise null."""
    return add_mapped_label(subscribers, LABEL, {CHURNED: 1, STAYED: 0})


def get_labelled_subscribers(subscribers: DataFrame) -> DataFrame:
    return with_churn_label(subscribers).where("label IS NOT NULL")


def get_complete_subscribers(subscribers: DataFrame) -> DataFrame:
    """The subscribers without a missing value, with ``label`` 1 for those who left and else 0."""
    return add_binary_label(
        drop_missing(with_numeric_charges(subscribers), [*FEATURES, LABEL]),
        LABEL,
        CHURNED,
    )


def validate_requests(
    requests: DataFrame, types: Mapping[str, str] = FEATURE_TYPES
) -> DataFrame:
    """Validate scoring requests, replacing the payload with ``is_valid``, ``errors`` and typed feature columns."""
    return validate_records(requests, "payload", types)


def label_encode_subscribers(subscribers: DataFrame) -> DataFrame:
    """Impute total charges with the per-row estimate and label-encode non-key string columns, including churn."""
    imputed_df = impute_expression(
        with_numeric_charges(subscribers),
        "total_charges",
        expr(ESTIMATED_TOTAL_CHARGES),
    )
    return label_encode(
        imputed_df, select_by_type(drop_columns(imputed_df, [KEY]), "string").columns
    )


def prep_ordinal(subscribers: DataFrame) -> PreparedDataset:
    """Prepare the 19 features of ``label_encode_subscribers``, standardising continuous ones over the full table.

    Only labelled rows with no missing inputs are kept and split into training and test sets.
    """
    parsed_df = with_numeric_charges(subscribers)
    ordinal_encoding = Encoding.of_codes(
        FEATURES, learn_vocabulary(parsed_df, CATEGORICAL)
    )
    encoding = ordinal_encoding.filling(
        "total_charges", ESTIMATED_TOTAL_CHARGES
    ).scaled(parsed_df, CONTINUOUS)
    trainable_df = get_labelled_subscribers(parsed_df).where(encoding.has_values())
    return PreparedDataset(train_test_split(trainable_df, KEY), encoding)


def prep_dummy(subscribers: DataFrame, trainable_only: bool = False) -> PreparedDataset:
    """Prepare dummy-encoded features (first category dropped), imputing total charges with the full-table mean.

    Continuous features are standardised using training statistics. With ``trainable_only``, rows missing
    the label or another numeric feature are dropped before the split.
    """
    parsed_df = with_churn_label(with_numeric_charges(subscribers))
    mean = compute_column_means(parsed_df, ["total_charges"])["total_charges"]
    numeric_encoding = Encoding.of_numbers(NUMERIC).filling(
        "total_charges", None if mean is None else literal(mean)
    )
    dummy_encoding = Encoding.of_indicators(
        learn_vocabulary(parsed_df, CATEGORICAL), drop_first=True
    )
    eligible_df = (
        parsed_df.where("label IS NOT NULL").where(numeric_encoding.has_values())
        if trainable_only
        else parsed_df
    )
    split_df = train_test_split(eligible_df, KEY)
    return PreparedDataset(
        split_df,
        numeric_encoding.scaled(split_df.where("split = 'train'"), CONTINUOUS)
        + dummy_encoding,
    )


def prep_unscaled(subscribers: DataFrame) -> PreparedDataset:
    """Split complete subscriber records and prepare unscaled numeric features with a full one-hot encoding."""
    complete_df = get_complete_subscribers(subscribers)
    one_hot_encoding = Encoding.of_indicators(
        learn_vocabulary(complete_df, CATEGORICAL)
    )
    return PreparedDataset(
        train_test_split(complete_df, KEY),
        Encoding.of_numbers(NUMERIC) + one_hot_encoding,
    )


def prep_scaled(subscribers: DataFrame) -> PreparedDataset:
    """Apply ``prep_unscaled`` and standardise all features, including indicators, using training statistics."""
    dataset = prep_unscaled(subscribers)
    return PreparedDataset(dataset.rows, dataset.encoding.scaled(dataset.train))


def prep_scoring(subscribers: DataFrame) -> PreparedDataset:
    """Prepare complete subscriber records for stored models, with continuous features standardised and no split."""
    complete_df = get_complete_subscribers(subscribers)
    return PreparedDataset(
        complete_df, SCORING_ENCODING.scaled(complete_df, CONTINUOUS)
    )
