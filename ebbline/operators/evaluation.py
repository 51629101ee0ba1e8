"""Binary classification metrics per group.

The input needs a non-null ``label`` (0 or 1) and a non-null ``probability`` of class 1. A probability above
``THRESHOLD`` predicts 1. Precision, recall and F1 are computed for class 1 and are 0 when undefined. ROC AUC is the
fraction of concordant positive-negative pairs, with ties counting as half; it is null if only one class is present.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, struct

from ebbline.functions.sql_text import array, literal
from ebbline.operators.joins import lookup_with_auto_broadcast
from ebbline.operators.ordering import RANGE_COLUMN, GroupOrder, KeyRanges
from ebbline.schema import EVALUATION_METRICS, MONITORED_METRICS
from ebbline.sources.tables import materialize, scratch_tables

THRESHOLD = 0.5
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")

MAX_BROADCAST_THRESHOLDS = 2_000_000

_PREDICTED_CLASS_SQL = f"int(probability > {THRESHOLD})"
_COUNT_COLUMNS = ("positives", "negatives", "tp", "fp")

# Every metric is derived from the four counts and ``lead``, the number of concordant minus discordant
# positive-negative pairs. Pair counts use doubles to avoid integer overflow.
_METRIC_EXPRESSIONS = {
    "n_rows": "positives + negatives",
    "tp": "tp",
    "fp": "fp",
    "fn": "positives - tp",
    "tn": "negatives - fp",
    "accuracy": "try_divide(tp + negatives - fp, positives + negatives)",
    "precision": "zeroifnull(try_divide(tp, tp + fp))",
    "recall": "zeroifnull(try_divide(tp, positives))",
    "f1": "zeroifnull(try_divide(2 * tp, tp + fp + positives))",
    "roc_auc": "try_divide(double(positives) * negatives + lead, 2D * positives * negatives)",
}


def predicted_class() -> Column:
    return expr(_PREDICTED_CLASS_SQL)


def filter_labelled_predictions(log_df: DataFrame) -> DataFrame:
    """Filter a prediction log to rows with a valid outcome and probability, renaming ``actual`` to ``label``."""
    return log_df.where(
        "actual IN (0, 1) AND probability BETWEEN 0 AND 1"
    ).withColumnRenamed("actual", "label")


def _count_by_score(df: DataFrame, by: Sequence[str]) -> DataFrame:
    count_exprs = expr("sum(label) AS positives"), expr("sum(1 - label) AS negatives")
    return df.groupBy(*by, "probability").agg(*count_exprs)


def _to_partial_aggregates(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "*",
        f"positives * {_PREDICTED_CLASS_SQL} AS tp",
        f"negatives * {_PREDICTED_CLASS_SQL} AS fp",
        "0D AS lead",
    )


def _rows_to_partial_aggregates(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return _to_partial_aggregates(
        df.selectExpr(
            *by, "probability", "label AS positives", "1 - label AS negatives"
        )
    )


def _sum_partial_aggregates(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return partials_df.groupBy(*by).agg(
        *(expr(f"sum({name}) AS {name}") for name in (*_COUNT_COLUMNS, "lead"))
    )


def _merge_partial_aggregates(
    partials_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial aggregates per group, adding the pairs that span two of them. Ties on ``order_col`` cancel out."""
    window = Window.partitionBy(*by).orderBy(order_col)
    cumulative_df = partials_df.withColumns(
        {f"{c}_seen": F.sum(c).over(window) for c in ("positives", "negatives")}
    )
    lead_sql = (
        "lead + double(positives) * negatives_seen - double(negatives) * positives_seen"
    )
    return _sum_partial_aggregates(cumulative_df.withColumn("lead", expr(lead_sql)), by)


def _select_metrics(
    totals_df: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    return totals_df.selectExpr(
        *by, *(f"{_METRIC_EXPRESSIONS[name]} AS {name}" for name in metrics)
    )


def evaluate(
    df: DataFrame, by: Sequence[str] = (), ranges: KeyRanges | None = None
) -> DataFrame:
    """Compute row count, confusion counts, accuracy, precision, recall, F1 and exact ROC AUC for groups of any size.

    Rows are counted per distinct probability, then merged within each probability range and finally across ranges.
    If ``df`` is expensive to compute, pass ``ranges`` derived from a cheaper DataFrame with the same probabilities.
    """
    ranges = ranges or KeyRanges.of(df, [*by, "probability"])
    partials_df = _to_partial_aggregates(ranges.assign(_count_by_score(df, by)))
    totals_df = _merge_partial_aggregates(
        _merge_partial_aggregates(partials_df, [*by, RANGE_COLUMN], "probability"),
        by,
        RANGE_COLUMN,
    )
    return _select_metrics(
        totals_df, by, ("n_rows", *CONFUSION_CELLS, *EVALUATION_METRICS)
    )


def evaluate_batches(
    df: DataFrame, by: Sequence[str], with_cells: bool = False
) -> DataFrame:
    """Compute row count, monitored metrics and optional confusion counts for bounded-size groups in one shuffle."""
    metrics = "n_rows", *(CONFUSION_CELLS if with_cells else ()), *MONITORED_METRICS
    return _select_metrics(
        _merge_partial_aggregates(
            _rows_to_partial_aggregates(df, by), by, "probability"
        ),
        by,
        metrics,
    )


def compute_hard_label_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row count and the monitored metrics using the predicted class as the score.

    ROC AUC then equals balanced accuracy: the mean of the true positive rate and the true negative rate.
    """
    lead_sql = "double(tp) * (negatives - fp) - double(fp) * (positives - tp)"
    totals_df = _sum_partial_aggregates(
        _rows_to_partial_aggregates(df, by), by
    ).withColumn("lead", expr(lead_sql))
    return _select_metrics(totals_df, by, ("n_rows", *MONITORED_METRICS))


def compute_classification_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the metrics that do not require a sort: row count, accuracy, precision, recall and F1."""
    return _select_metrics(
        _sum_partial_aggregates(_rows_to_partial_aggregates(df, by), by),
        by,
        ("n_rows", "accuracy", "precision", "recall", "f1"),
    )


def roc_auc(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC per group."""
    return evaluate(df, by).select(*by, "roc_auc")


def roc_auc_from_ranges(
    partials_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Compute exact ROC AUC per group from ``positives``, ``negatives`` and ``lead`` per ascending score range."""
    return _select_metrics(
        _merge_partial_aggregates(
            partials_df.selectExpr("*", "0 AS tp", "0 AS fp"), by, order_col
        ),
        by,
        ["roc_auc"],
    )


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group: ``n_rows`` for each ``actual`` and ``predicted`` class, including zero counts."""
    cells_sql = "0, 0, negatives - fp, 0, 1, fp, 1, 0, positives - tp, 1, 1, tp"
    return _sum_partial_aggregates(_rows_to_partial_aggregates(df, by), by).selectExpr(
        *by, f"stack(4, {cells_sql}) AS (actual, predicted, n_rows)"
    )


def roc_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve: ``point_no``, ``threshold``, ``fpr`` and ``tpr``, with the origin as point 0.

    An intermediate threshold is dropped if the next one has the same true and false positive increments.
    """
    order = GroupOrder(by, [-col("probability")])
    ranges = KeyRanges.of(df, [*by, *order.order_by])
    step = struct("positives", "negatives")
    is_endpoint = expr("tp + fp IN (positives + negatives, tp_total + fp_total)")
    with scratch_tables(df.sparkSession) as materialize_temp:
        counts_df = materialize_temp(ranges.assign(_count_by_score(df, by)))
        points_df = order.running_sums(
            counts_df, {"tp": col("positives"), "fp": col("negatives")}, totals=True
        )
        vertices_df = order.lead(points_df, step, "next_step").where(
            is_endpoint | (step != col("next_step"))
        )
        curve_df = materialize(vertices_df.drop("positives", "negatives", "next_step"))
    point_sql = """named_struct('point_no', point_no, 'threshold', probability,
                            'fpr', try_divide(fp, fp_total), 'tpr', try_divide(tp, tp_total))"""
    origin_sql = """named_struct('point_no', 0L, 'threshold', double(NULL),
                             'fpr', try_divide(0, fp_total), 'tpr', try_divide(0, tp_total))"""
    return order.running_sums(curve_df, {"point_no": lit(1)}).selectExpr(
        *by,
        f"inline(if(point_no = 1, array({origin_sql}, {point_sql}), array({point_sql})))",
    )


def roc_auc_approx(
    df: DataFrame, by: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ROC AUC within ``max_error`` from a small histogram per group.

    Only pairs within a bin that holds multiple distinct probabilities add error, which gives a per-group bound.
    Groups whose bound exceeds ``max_error`` because of clustered probabilities fall back to the exact computation.
    """
    n_bins = int(2 / max_error)
    keyed_df = df.select(struct(*by).alias("_group"), "label", "probability")
    histogram_df = keyed_df.groupBy(
        "_group", floor(col("probability") * n_bins).alias("bin")
    ).agg(
        expr("sum(label) AS positives"),
        expr("sum(1 - label) AS negatives"),
        expr("min(probability) < max(probability) AS mixed"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("_group").orderBy("bin"))
        - col("negatives") / 2
    )
    n_pairs_sql = "double(sum(positives)) * sum(negatives)"
    estimates_df = materialize(
        histogram_df.withColumn("beaten", negatives_below)
        .groupBy("_group")
        .agg(
            expr("sum(positives) AS n_positive"),
            expr("sum(negatives) AS n_negative"),
            expr(f"try_divide(sum(positives * beaten), {n_pairs_sql}) AS roc_auc"),
            expr(
                f"sum(if(mixed, positives / 2 * negatives, 0)) <= {max_error} * {n_pairs_sql} AS is_close"
            ),
        )
    )
    results_df = estimates_df.where("is_close").drop("is_close")
    fallback_df = estimates_df.where("NOT is_close").select("_group")
    if not fallback_df.isEmpty():
        exact_df = evaluate(
            materialize(
                lookup_with_auto_broadcast(keyed_df, fallback_df, ["_group"], "semi")
            ),
            ["_group"],
        )
        results_df = results_df.union(
            exact_df.selectExpr("_group", "tp + fn", "fp + tn", "roc_auc")
        )
    return results_df.select("_group.*", "n_positive", "n_negative", "roc_auc")


def roc_curve_approx(
    df: DataFrame, by: Sequence[str], steps: int = 100, accuracy: int = 2000
) -> DataFrame:
    """Approximate the ROC curve at ``steps + 1`` evenly spaced false positive rates for groups with both classes.

    A quantile sketch of the negatives gives the threshold for each rate, with a rank error of about ``1 / accuracy``.
    The positives above each threshold are counted exactly.
    """
    keyed_df = df.select(
        struct(*by).alias("_group"), "label", (-col("probability")).alias("rank")
    )
    quantiles_sql = array(
        (literal(step / steps + 1e-9) for step in range(steps)), "double"
    )
    thresholds_df = (
        keyed_df.where("label = 0")
        .groupBy("_group")
        .agg(expr(f"percentile_approx(rank, {quantiles_sql}, {accuracy}) AS barriers"))
    )
    tp_increments_df = (
        lookup_with_auto_broadcast(
            keyed_df.where("label = 1"),
            thresholds_df,
            ["_group"],
            max_rows=MAX_BROADCAST_THRESHOLDS // steps,
        )
        .groupBy(
            "_group",
            expr("size(filter(barriers, barrier -> barrier <= rank)) AS first_point"),
        )
        .count()
        .groupBy("_group")
        .agg(
            expr("collect_list(struct(first_point, count)) AS gains"),
            expr("sum(count) AS positives"),
        )
    )
    cumulative_tp_sql = "aggregate(gains, 0L, (tp, gain) -> tp + if(gain.first_point <= point_no, gain.count, 0))"
    return tp_increments_df.withColumn(
        "point_no", expr(f"explode(sequence(0, {steps}))")
    ).selectExpr(
        "_group.*",
        "point_no",
        f"point_no / {steps} AS fpr",
        f"{cumulative_tp_sql} / positives AS tpr",
    )
