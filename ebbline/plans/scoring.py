"""Scoring, feature importance and noise robustness queries for stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from ebbline import recipes, serving
from ebbline.operators import cleaning, evaluation, sampling, scoring
from ebbline.schema import CONTINUOUS, FEATURES, KEY
from ebbline.sources.tables import materialize, read_table


def score_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable stored model's probability and predicted class for subscribers with no missing features."""
    subscribers = read_table(spark, data_dir, "subscribers")
    scorable_df = cleaning.drop_missing(
        recipes.with_numeric_charges(subscribers), FEATURES
    )
    panel = serving.build_usable_panel(serving.stored_models(spark, data_dir))
    scored_df = panel.score(
        scorable_df, KEY, recipes.prep_scoring(subscribers).encoding
    )
    return scored_df.select(
        KEY, "run_uuid", "probability", evaluation.predicted_class().alias("prediction")
    )


def decide_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a user-facing class, verdict and churn percentage."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return scoring.add_churn_decision(prediction_log).select(
        "prediction_id", "model_name", "prediction", "verdict", "churn_percent"
    )


def top_model_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each stored model's top ``k`` features by absolute weight."""
    return scoring.get_top_weights(read_table(spark, data_dir, "stored_models"), k)


def noise_robustness(
    spark: SparkSession, data_dir: str, scale: float = 0.1
) -> DataFrame:
    """Compute each stored model's ROC AUC with and without noise on continuous features, and its prediction flip rate."""
    prepared_df, feature_encoding = recipes.prep_scoring(
        read_table(spark, data_dir, "subscribers")
    )
    panel = serving.build_usable_panel(serving.stored_models(spark, data_dir))
    encodings = {
        "clean": feature_encoding,
        "noisy": feature_encoding.reading(
            {name: f"noisy_{name}" for name in CONTINUOUS}
        ),
    }
    scored_df = panel.score_each(
        sampling.add_gaussian_noise(prepared_df, KEY, CONTINUOUS, scale), KEY, encodings
    )
    probabilities_df = materialize(scored_df.select("run_uuid", "label", *encodings))
    unpivoted_df = probabilities_df.unpivot(
        ["run_uuid", "label"], ["clean", "noisy"], "inputs", "probability"
    )
    auc_df = (
        evaluation.roc_auc(unpivoted_df, ["run_uuid", "inputs"])
        .groupBy("run_uuid")
        .agg(
            *(
                expr(
                    f"max(roc_auc) FILTER (WHERE inputs = '{variant}') AS {variant}_auc"
                )
                for variant in ("clean", "noisy")
            )
        )
    )
    is_flipped = (col("clean") > evaluation.THRESHOLD) != (
        col("noisy") > evaluation.THRESHOLD
    )
    flip_rates_df = probabilities_df.groupBy("run_uuid").agg(
        count("*").alias("n_rows"), avg(is_flipped.cast("int")).alias("flip_share")
    )
    return flip_rates_df.join(auc_df, "run_uuid").select(
        "run_uuid", "n_rows", "clean_auc", "noisy_auc", "flip_share"
    )
