"""Fitted classifiers: training, scoring, feature importances, saving and loading."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from ebbline.functions.sql_text import constant, literal
from ebbline.learning.binning import Binning
from ebbline.learning.blocks import InputMap, TrainingRows, as_matrix, training_rows
from ebbline.learning.boosting import fit_boosted
from ebbline.learning.forest import fit_forests
from ebbline.learning.logistic import LinearModel, fit_logistic
from ebbline.learning.settings import Boosted, Forest, Logistic, Settings, settings_for
from ebbline.learning.stored_forest import StoredForest, score_stored
from ebbline.learning.trees import NODE_DTYPE, TreeEnsemble
from ebbline.operators.encoding import Encoding
from ebbline.operators.evaluation import predicted_class
from ebbline.session import MAX_CONCURRENT_JOBS, run_concurrently, ship_package
from ebbline.sources import files, snapshots
from ebbline.sources.tables import (
    read_table,
    create_small_table,
    table_exists,
    table_path,
)

Model = LinearModel | TreeEnsemble

_TRAINERS = {Logistic: fit_logistic, Forest: fit_forests, Boosted: fit_boosted}

# Model fields that are saved as tables or derived from the encoding.
_SEPARATELY_STORED_FIELDS = ("inputs", "binning", "nodes", "parts")


def fit_models(rows: TrainingRows, candidates: Sequence[Settings]) -> list[Model]:
    """Fit one model per candidate. Candidates in the same model family share passes over the data."""
    models = {}
    for family, trainer in _TRAINERS.items():
        family_candidates = [
            settings
            for settings in dict.fromkeys(candidates)
            if isinstance(settings, family)
        ]
        if family_candidates:
            models.update(zip(family_candidates, trainer(rows, family_candidates)))
    return [models[settings] for settings in candidates]


def _tree_probability(spark: SparkSession, compact: Column, model: Broadcast) -> Column:
    @arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, len(model.value.binning.edges))
        return pa.array(model.value.predict(matrix), mask=np.isnan(matrix).any(axis=1))

    ship_package(spark)
    return predict(compact)


@dataclass(frozen=True)
class Classifier:
    """A fitted model with the encoding it was trained on, so it can score unencoded rows."""

    settings: Settings
    encoding: Encoding
    model: Model

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (null if a feature is missing) and ``prediction`` columns. Exactly 0.5 predicts 0.

        Scoring is a projection on a batch or streaming DataFrame, and runs entirely in the JVM for linear models.
        Only a stored forest requires a batch DataFrame, because rows are shuffled to its subtrees.
        """
        if isinstance(self.model, LinearModel):
            scored_df = df.withColumn(
                "probability", expr(f"1 / (1 + exp(-({self._margin_sql()})))")
            )
        elif isinstance(self.model, StoredForest):
            scored_df = score_stored(
                df, self.encoding.compact(), {"probability": self.model}
            )
        else:
            broadcast_model = df.sparkSession.sparkContext.broadcast(self.model)
            scored_df = df.withColumn(
                "probability",
                _tree_probability(
                    df.sparkSession, self.encoding.compact(), broadcast_model
                ),
            )
        return scored_df.withColumn("prediction", predicted_class())

    def _margin_sql(self) -> str:
        terms = [literal(self.model.offset)]
        weights = iter(self.model.weights)
        for field in self.encoding.fields:
            field_weights = list(islice(weights, len(field.inputs)))
            weights_by_code = constant([0.0, *field_weights], "array<double>")
            terms.append(
                f"get({weights_by_code}, {field.sql()})"
                if field.values
                else f"{literal(field_weights[0])} * {field.sql()}"
            )
        return " + ".join(terms)

    def importances(self) -> list[tuple[str, float]]:
        """Return feature importances (absolute coefficients or normalized split gain), descending, ties by name."""
        named_importances = zip(self.encoding.names, self.model.importances().tolist())
        return sorted(named_importances, key=lambda entry: (-entry[1], entry[0]))

    def top_features(self, k: int = 5) -> list[str]:
        return [name for name, _ in self.importances()[:k]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as JSON with its tree nodes in Parquet, overwriting any classifier at ``path``."""
        model = self.model
        model_params = {
            field.name: getattr(model, field.name)
            for field in fields(model)
            if field.name not in _SEPARATELY_STORED_FIELDS
        }
        with snapshots.replacing(spark, path) as snapshot_dir:
            if isinstance(model, TreeEnsemble):
                buffer = pa.BufferOutputStream()
                pq.write_table(
                    pa.table({name: model.nodes[name] for name in NODE_DTYPE.names}),
                    buffer,
                    compression="zstd",
                )
                files.write_bytes(
                    spark,
                    f"{snapshot_dir}/nodes.parquet",
                    buffer.getvalue().to_pybytes(),
                )
                model_params["edges"] = [
                    bin_edges.tolist() for bin_edges in model.binning.edges
                ]
            if isinstance(model, StoredForest):
                model.parts.write.parquet(table_path(snapshot_dir, "subtrees"))
            self.encoding.save(spark, snapshot_dir)
            metadata = {
                "family": self.settings.family,
                "settings": asdict(self.settings),
                "model": model_params,
            }
            files.write_bytes(
                spark, f"{snapshot_dir}/model.json", json.dumps(metadata).encode()
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        snapshot_dir = snapshots.resolve_current_path(spark, path)
        metadata = json.loads(files.read_bytes(spark, f"{snapshot_dir}/model.json"))
        encoding = Encoding.load(spark, snapshot_dir)
        settings = settings_for(metadata["family"], **metadata["settings"])
        model_params = metadata["model"]
        if isinstance(settings, Logistic):
            return cls(
                settings, encoding, LinearModel(InputMap.of(encoding), **model_params)
            )
        table = pq.read_table(
            pa.BufferReader(files.read_bytes(spark, f"{snapshot_dir}/nodes.parquet"))
        )
        model_params["nodes"] = np.asarray(
            np.rec.fromarrays(
                [table[name].to_numpy() for name in NODE_DTYPE.names], NODE_DTYPE
            )
        )
        model_params["binning"] = Binning(
            InputMap.of(encoding),
            [np.array(bin_edges) for bin_edges in model_params.pop("edges")],
        )
        if table_exists(spark, snapshot_dir, "subtrees"):
            return cls(
                settings,
                encoding,
                StoredForest(
                    **model_params, parts=read_table(spark, snapshot_dir, "subtrees")
                ),
            )
        return cls(settings, encoding, TreeEnsemble(**model_params))


def fit_classifier(
    rows: TrainingRows, encoding: Encoding, settings: Settings
) -> Classifier:
    """Train a classifier on rows that are already cached."""
    return Classifier(settings, encoding, fit_models(rows, [settings])[0])


def fit_classifiers(
    spark: SparkSession, rows: TrainingRows, settings: Mapping[str, Settings]
) -> dict[str, Classifier]:
    """Train named classifiers on cached rows, concurrently unless a single fit saturates the cluster.

    Tasks queued behind long-running ones move to other executors with their cached rows, which skews all later passes.
    """
    fit_jobs = [
        partial(fit_classifier, rows, rows.encoding, model_settings)
        for model_settings in settings.values()
    ]
    return dict(
        zip(
            settings,
            run_concurrently(
                spark, fit_jobs, 1 if rows.fills_the_cluster() else MAX_CONCURRENT_JOBS
            ),
        )
    )


def train_classifiers(
    df: DataFrame, key: str, encoding: Encoding, settings: Mapping[str, Settings]
) -> dict[str, Classifier]:
    """Train named classifiers on a DataFrame with a ``label`` column."""
    with training_rows(df, key, encoding) as rows:
        return fit_classifiers(df.sparkSession, rows, settings)


def train_classifier(
    df: DataFrame, key: str, encoding: Encoding, settings: Settings
) -> Classifier:
    return train_classifiers(df, key, encoding, {settings.family: settings})[
        settings.family
    ]


def feature_importance(
    spark: SparkSession, classifiers: Mapping[str, Classifier], name: str
) -> DataFrame:
    """Return ``importance`` and rank (``place``) per classifier and ``feature``. ``name`` is the classifier column."""
    rows = [
        (model_name, feature, importance, rank)
        for model_name, classifier in classifiers.items()
        for rank, (feature, importance) in enumerate(classifier.importances(), start=1)
    ]
    return create_small_table(
        spark, rows, f"{name} string, feature string, importance double, place int"
    )
