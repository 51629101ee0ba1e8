"""Validation, imputation and encoding queries for subscribers and scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ebbline import recipes
from ebbline.operators import cleaning, encoding, validation
from ebbline.operators.encoding import Encoding
from ebbline.schema import CATEGORICAL, CONTINUOUS, ALLOWED_VALUES, KEY, LABEL
from ebbline.sources.tables import read_table

# The base columns of the selected feature list.
SELECTED_FEATURES = (
    "tenure",
    "online_security",
    "tech_support",
    "contract",
    "monthly_charges",
    "total_charges",
)


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` subscribers by ID, with the table's row and column counts, to sanity-check a load."""
    return cleaning.preview_table(read_table(spark, data_dir, "subscribers"), [KEY], n)


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into typed features and list the fields that fail schema validation."""
    return recipes.validate_requests(
        read_table(spark, data_dir, "score_requests").drop("received_at")
    )


def check_form_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriber values that violate the entry form's rules: missing, undeclared or negative."""
    subscribers = recipes.with_numeric_charges(
        read_table(spark, data_dir, "subscribers")
    )
    return validation.find_rule_violations(
        subscribers, KEY, {**ALLOWED_VALUES, "senior_citizen": (0, 1)}, CONTINUOUS
    )


def repair_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total charges as parsed, mean-imputed, and imputed as monthly charges times tenure."""
    parsed_df = recipes.with_numeric_charges(read_table(spark, data_dir, "subscribers"))
    output_columns = ("parsed", "mean_filled", "tenure_filled")
    mean_imputed_df = cleaning.impute_mean(
        parsed_df.withColumns(dict.fromkeys(output_columns, col("total_charges"))),
        ["mean_filled"],
    )
    return cleaning.impute_expression(
        mean_imputed_df, "tenure_filled", expr(recipes.ESTIMATED_TOTAL_CHARGES)
    ).select(KEY, *output_columns)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted vocabulary and codes for each categorical column and the label."""
    return encoding.build_category_codes(
        read_table(spark, data_dir, "subscribers"), [*CATEGORICAL, LABEL]
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise tenure, monthly charges and total charges to z-scores."""
    return encoding.standard_scale(
        read_table(spark, data_dir, "subscribers").select(KEY, *CONTINUOUS), CONTINUOUS
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the observed categories, both with and without each column's first category.

    Each array column's metadata lists its indicators' ``names``, in order.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    vocabulary = encoding.learn_vocabulary(subscribers, CATEGORICAL)
    return subscribers.select(
        KEY,
        Encoding.of_indicators(vocabulary).indicators(),
        Encoding.of_indicators(vocabulary, drop_first=True).indicators(
            "indicators_drop_first"
        ),
    )


def interaction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected features with the squares and pairwise products of the continuous ones."""
    features_df = cleaning.select_features(
        read_table(spark, data_dir, "subscribers"), LABEL, [KEY, *SELECTED_FEATURES]
    )
    return encoding.add_interaction_terms(features_df, CONTINUOUS)


def prep_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode string columns, impute total charges and standardise continuous features for all subscribers."""
    return encoding.standard_scale(
        recipes.label_encode_subscribers(read_table(spark, data_dir, "subscribers")),
        CONTINUOUS,
    )


def prep_dummy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, label and dummy-encode all subscribers using the main training job's recipe."""
    prepared_df, feature_encoding = recipes.prep_dummy(
        read_table(spark, data_dir, "subscribers")
    )
    return prepared_df.select(
        KEY,
        "split",
        "label",
        *feature_encoding.numbers(),
        feature_encoding.indicators()
    )


def prep_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complete subscriber records and standardise numeric and one-hot features using training statistics."""
    prepared_df, feature_encoding = recipes.prep_scaled(
        read_table(spark, data_dir, "subscribers")
    )
    n_features = lit(len(feature_encoding.inputs)).alias("n_features")
    return prepared_df.select(
        KEY, "split", "label", n_features, feature_encoding.vector().alias("features")
    )


def prep_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete subscriber records with one named column per stored model input, for use in other tools."""
    complete_df = recipes.get_complete_subscribers(
        read_table(spark, data_dir, "subscribers")
    )
    encoded_df = encoding.one_hot_encode_with_vocabulary(
        encoding.standard_scale(complete_df, CONTINUOUS), ALLOWED_VALUES
    )
    return encoding.align_columns(
        encoded_df, [KEY, "label", *recipes.SCORING_ENCODING.names]
    )


def encode_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid requests as stored model inputs, scaled using subscriber statistics."""
    feature_encoding = recipes.prep_scoring(
        read_table(spark, data_dir, "subscribers")
    ).encoding
    valid_df = validate_score_requests(spark, data_dir).where("is_valid")
    return valid_df.select(
        "request_id", *feature_encoding.numbers(), feature_encoding.indicators()
    )
