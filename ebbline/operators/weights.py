"""Sample weights that offset class imbalance, for labels 0 and 1."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

BALANCED = "balanced"
POSITIVE = "positive"


def compute_class_weights(
    scheme: str | None, num_negatives: int, num_positives: int
) -> tuple[float, float]:
    """Return the weights of the negative and positive classes.

    ``balanced`` gives every class present the same total weight and keeps the overall total at the row count.
    ``positive`` leaves negatives at 1 and scales positives to match the negatives' total weight.
    """
    if scheme is None:
        return 1.0, 1.0
    if scheme == POSITIVE:
        return 1.0, num_negatives / max(num_positives, 1)
    if scheme == BALANCED:
        total_per_class = (num_negatives + num_positives) / (
            2 if num_negatives and num_positives else 1
        )
        return total_per_class / max(num_negatives, 1), total_per_class / max(
            num_positives, 1
        )
    raise ValueError(
        f"Unknown class weighting {scheme!r}; choose {BALANCED!r}, {POSITIVE!r} or None."
    )


def with_class_weights(df: DataFrame, label: str, *schemes: str) -> DataFrame:
    """Add ``<scheme>_weight`` for each scheme, computing the class counts only once."""
    is_negative = col(label) == 0
    is_positive = col(label) == 1
    class_counts = df.agg(count_if(is_negative), count_if(is_positive)).first()
    weights = {
        scheme: compute_class_weights(scheme, *class_counts) for scheme in schemes
    }
    return df.withColumns(
        {
            f"{scheme}_weight": when(is_negative, neg_weight).when(
                is_positive, pos_weight
            )
            for scheme, (neg_weight, pos_weight) in weights.items()
        }
    )


def with_balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``balanced_weight``, computed as ``num_rows / (num_classes * class_size)``."""
    return with_class_weights(df, label, BALANCED)


def positive_weight(df: DataFrame, label: str) -> DataFrame:
    """Add ``positive_weight``: ``num_negatives / num_positives`` for positive rows, 1 for negative rows."""
    return with_class_weights(df, label, POSITIVE)
