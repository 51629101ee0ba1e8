"""Train/test split, cross-validation, resampling, noise injection and class weight queries for subscribers."""

from pyspark.sql import DataFrame, SparkSession

from ebbline import recipes
from ebbline.operators import cleaning, sampling, weights
from ebbline.schema import CHURNED, CONTINUOUS, KEY, LABEL
from ebbline.sources.tables import read_table


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split with exactly 20% of subscribers, rounded up, in the test set."""
    return sampling.train_test_split(
        read_table(spark, data_dir, "subscribers").select(KEY), KEY
    )


def stable_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 20% of subscribers to the test set. A subscriber's assignment never changes."""
    return sampling.stable_split(
        read_table(spark, data_dir, "subscribers").select(KEY), KEY
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign subscribers to five cross-validation folds, stratified by churn label."""
    labelled_df = cleaning.add_binary_label(
        read_table(spark, data_dir, "subscribers"), LABEL, CHURNED
    )
    return sampling.assign_stratified_folds(
        labelled_df.select(KEY, "label"), "label", KEY
    )


def bootstrap_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Draw a reproducible sample of ``n`` subscribers with replacement."""
    output_columns = (
        KEY,
        "tenure",
        "contract",
        "monthly_charges",
        "total_charges",
        LABEL,
    )
    return sampling.bootstrap_sample(
        read_table(spark, data_dir, "subscribers").select(*output_columns), KEY, n
    )


def gaussian_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous features alongside copies with Gaussian noise, for robustness tests."""
    continuous_df = read_table(spark, data_dir, "subscribers").select(KEY, *CONTINUOUS)
    return sampling.add_gaussian_noise(continuous_df, KEY, CONTINUOUS)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balanced and positive-class training weights for each labelled subscriber."""
    labelled_df = recipes.get_labelled_subscribers(
        read_table(spark, data_dir, "subscribers")
    ).select(KEY, "label")
    return weights.with_class_weights(
        labelled_df, "label", weights.BALANCED, weights.POSITIVE
    )
