"""Scoring records with stored linear models, and turning probabilities into decisions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ebbline.functions.numbers import is_finite_sql
from ebbline.functions.sql_text import array, literal, quote
from ebbline.operators.encoding import Encoding
from ebbline.session import shuffle_partitions
from ebbline.sources.tables import materialize

# User-facing verdict labels.
LIKELY_TO_CHURN = "Likely to Churn"
LIKELY_TO_STAY = "Likely to Stay"
NO_VERDICT = "Error"

MAX_INLINED_MODELS = 1_000


class NoUsableModel(RuntimeError):
    """Raised when no usable model is available for scoring."""


def align_models(stored_models: DataFrame, input_names: Sequence[str]) -> DataFrame:
    """Replace each stored model's ``weights`` with ``coefficients``, one per input, and add a ``problem`` column.

    A model with a missing value or a weight for an unknown input has ``problem`` set and null coefficients.
    """
    names_sql = array(map(literal, input_names), "string")
    is_complete_sql = f"""gives_probability IS NOT NULL AND {is_finite_sql("intercept")}
                AND forall(weights, w -> w.feature IS NOT NULL AND {is_finite_sql("w.weight")})"""
    problem_sql = f"""CASE WHEN ({is_complete_sql}) IS NOT TRUE THEN 'missing value'
                       WHEN size(array_except(weights.feature, {names_sql})) > 0 THEN 'unknown feature' END"""
    coefficient_sql = "aggregate(weights, 0D, (total, w) -> total + if(w.feature = input_name, w.weight, 0))"
    return (
        stored_models.withColumn("problem", expr(problem_sql))
        .withColumn(
            "coefficients",
            expr(
                f"if(problem IS NULL, transform({names_sql}, input_name -> {coefficient_sql}), NULL)"
            ),
        )
        .drop("weights")
    )


def _margin_terms(encoding: Encoding, prefix: str) -> tuple[dict[str, Column], str]:
    """Return the columns to compute once per record, and the SQL that derives each model's margin from them.

    A column's one-hot indicators are reduced to the active index, so each model needs one lookup per column.
    """
    columns = {}
    terms = ["intercept"]
    cases_by_column = {}
    for feature_index, feature in enumerate(encoding.inputs):
        if feature.equals is not None and feature.scale is None:
            cases_by_column.setdefault(feature.column, []).append(
                f"WHEN {literal(feature.equals)} THEN {feature_index}"
            )
        else:
            columns[f"{prefix}_value_{feature_index}"] = expr(feature.sql())
            terms.append(
                f"get(coefficients, {feature_index}) * {prefix}_value_{feature_index}"
            )
    for column_index, (column, cases) in enumerate(cases_by_column.items()):
        columns[f"{prefix}_place_{column_index}"] = expr(
            f"CASE {quote(column)} {' '.join(cases)} ELSE -1 END"
        )
        terms.append(f"coalesce(get(coefficients, {prefix}_place_{column_index}), 0)")
    return columns, " + ".join(terms)


@dataclass(frozen=True)
class ModelPanel:
    """A snapshot of aligned models, each of which scores every record.

    Up to ``MAX_INLINED_MODELS`` are inlined in the query plan, so scoring needs no shuffle. Larger sets use
    a salted join: models are replicated to every bucket, and each record joins one bucket.
    """

    models: DataFrame
    inlined: list[str] | None

    @classmethod
    def of(
        cls, models: DataFrame, max_inlined: int = MAX_INLINED_MODELS
    ) -> "ModelPanel":
        rows = models.selectExpr("to_json(struct(*))").limit(max_inlined + 1).collect()
        if len(rows) > max_inlined:
            return cls(materialize(models), None)
        return cls(models, [row[0] for row in rows])

    @property
    def is_empty(self) -> bool:
        return self.inlined == []

    def _attach(self, records: DataFrame, key: str) -> DataFrame:
        """Cross join batch or streaming records with the models."""
        if self.inlined is not None:
            models = from_json(
                lit(f"[{','.join(self.inlined)}]"), ArrayType(self.models.schema)
            )
            return records.select("*", inline(models))
        num_buckets = shuffle_partitions(records.sparkSession)
        replicated_models = self.models.withColumn(
            "_lane", expr(f"explode(sequence(0L, {num_buckets - 1}))")
        )
        return (
            records.withColumn("_lane", pmod(xxhash64(key), num_buckets))
            .join(replicated_models, "_lane")
            .drop("_lane")
        )

    def score(self, records: DataFrame, key: str, encoding: Encoding) -> DataFrame:
        """Return one row per record and model, with the predicted ``probability``.

        Non-probabilistic models return the predicted class, 0 or 1. Models with a ``problem`` return null.
        """
        return self.score_each(records, key, {"probability": encoding})

    def score_each(
        self, records: DataFrame, key: str, encodings: Mapping[str, Encoding]
    ) -> DataFrame:
        """Score the records as in ``score`` under several encodings, adding a probability column named for each."""
        inputs, margins, probabilities = {}, {}, {}
        for name, encoding in encodings.items():
            columns, margin_sql = _margin_terms(encoding, f"_{name}")
            inputs |= columns
            margins[f"_{name}"] = expr(f"if(problem IS NULL, {margin_sql}, NULL)")
            probabilities[name] = expr(
                f"if(gives_probability, 1 / (1 + exp(-_{name})), double(_{name} > 0))"
            )
        scored_df = (
            self._attach(records.withColumns(inputs), key)
            .withColumns(margins)
            .withColumns(probabilities)
        )
        return scored_df.drop(
            *inputs,
            *margins,
            "gives_probability",
            "intercept",
            "coefficients",
            "problem",
        )


def add_churn_decision(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the user-facing ``prediction``, ``verdict`` and ``churn_percent`` columns from ``probability``.

    Unlike in evaluation, a probability equal to the threshold means churn. A null or a value outside [0, 1]
    is treated as a failed prediction.
    """
    is_valid = col("probability").between(0, 1)
    is_churn = when(is_valid, col("probability") >= threshold)
    return df.withColumns(
        {
            "prediction": is_churn.cast("int"),
            "verdict": when(is_churn, LIKELY_TO_CHURN)
            .when(is_valid, LIKELY_TO_STAY)
            .otherwise(NO_VERDICT),
            "churn_percent": when(is_valid, 100 * col("probability")).otherwise(0.0),
        }
    )


def get_top_weights(stored_models: DataFrame, k: int = 5) -> DataFrame:
    """Return each stored model's top ``k`` features by absolute weight, breaking ties by name."""
    valid_weights_sql = (
        f"filter(weights, w -> w.feature IS NOT NULL AND {is_finite_sql('w.weight')})"
    )
    ranked_sql = f"sort_array(transform({valid_weights_sql}, w -> struct(-abs(w.weight) AS rank, w.feature AS feature)))"
    return stored_models.selectExpr(
        "run_uuid", f"posexplode(slice({ranked_sql}, 1, {k}))"
    ).selectExpr(
        "run_uuid", "pos + 1 AS place", "col.feature", "abs(col.rank) AS importance"
    )
