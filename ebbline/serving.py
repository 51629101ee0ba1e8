"""Model loading for serving: linear models from ``stored_models`` and classifiers saved by training jobs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, expr, lit, when

from ebbline.learning.classifier import Classifier
from ebbline.learning.panel import score_all_models
from ebbline.operators.registry import VERSION_KEY, get_production_versions
from ebbline.operators.scoring import ModelPanel, NoUsableModel, align_models
from ebbline.recipes import SCORING_ENCODING
from ebbline.sources.tables import read_table, replace_table, create_small_table
from ebbline.sources.tracking import model_path, list_saved_runs

log = logging.getLogger(__name__)


def stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored linear models and align them with the 45 scoring features."""
    return align_models(
        read_table(spark, data_dir, "stored_models"), SCORING_ENCODING.names
    )


def build_usable_panel(models: DataFrame) -> ModelPanel:
    return ModelPanel.of(models.where("problem IS NULL"))


def build_production_panel(
    versions: DataFrame, models: DataFrame, output_dir: str
) -> ModelPanel:
    """Build a panel from each model's latest Production version, with no fallback to earlier versions.

    Unusable versions are skipped and written to the ``skipped_models`` table with the reason.
    """
    skip_reason = expr(
        "if(problem IS NULL AND coefficients IS NULL, 'no stored model', problem)"
    )
    production_df = (
        get_production_versions(versions)
        .join(models, "run_uuid", "left")
        .withColumn("problem", skip_reason)
    )
    skipped_df = production_df.where("problem IS NOT NULL").select(
        *VERSION_KEY, "run_uuid", "problem"
    )
    replace_table(skipped_df, output_dir, "skipped_models")
    log.info(
        "Production models that cannot be used are listed in skipped_models under %s.",
        output_dir,
    )
    return build_usable_panel(production_df)


@dataclass(frozen=True)
class Release:
    """Production classifiers and their versions, keyed by model name, plus the names of models that failed to load."""

    classifiers: Mapping[str, Classifier]
    versions: Mapping[str, int]
    broken: list[str]

    @classmethod
    def of(cls, versions_df: DataFrame, folder: str) -> "Release":
        """Load the given versions, one per model, from ``folder``, skipping missing or unloadable artifacts."""
        spark = versions_df.sparkSession
        classifiers = {}
        versions = {}
        failed_models = []
        saved_runs_df = create_small_table(
            spark, zip(list_saved_runs(spark, folder)), "run_uuid string"
        )
        for name, version, run_uuid in (
            versions_df.join(saved_runs_df, "run_uuid", "semi")
            .select(*VERSION_KEY, "run_uuid")
            .collect()
        ):
            try:
                classifiers[name], versions[name] = (
                    Classifier.load(spark, model_path(folder, run_uuid)),
                    version,
                )
            except (
                Py4JJavaError,
                PySparkException,
                ValueError,
                KeyError,
                TypeError,
            ) as error:
                log.warning(
                    "Skipping version %s of model %s, which cannot be loaded: %s",
                    version,
                    name,
                    error,
                )
                failed_models.append(name)
        return cls(classifiers, versions, failed_models)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, output_dir: str) -> "Release":
        """Load each model's latest Production version from the registry in ``folder``.

        Versions that cannot be loaded are written to the ``skipped_models`` table with the reason, with no
        fallback to earlier versions. Raises ``NoUsableModel`` if no model can be loaded.
        """
        production_df = get_production_versions(
            read_table(spark, folder, "model_versions")
        )
        release = cls.of(production_df, folder)
        skip_reason = when(
            col("model_name").isin(release.broken), "cannot be loaded"
        ).otherwise("no saved model")
        is_loaded = col("model_name").isin(list(release.classifiers)).eqNullSafe(True)
        replace_table(
            production_df.where(~is_loaded).withColumn("problem", skip_reason),
            output_dir,
            "skipped_models",
        )
        if not release.classifiers:
            raise NoUsableModel(
                f"No Production model can be loaded; see skipped_models under {output_dir}."
            )
        return release

    def score(self, df: DataFrame) -> DataFrame:
        """Return one row per record and model, with ``model_name``, ``model_version`` and ``probability``."""
        version_map = create_map(
            *(lit(item) for pair in self.versions.items() for item in pair)
        )
        scored_df = score_all_models(df, self.classifiers)
        return scored_df.withColumn(
            "model_version", version_map[col("model_name")].cast("bigint")
        )
