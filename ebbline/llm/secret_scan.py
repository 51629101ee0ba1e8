"""Secret scanning: high-recall regexes find candidates, and a random forest filters out false positives.

Features include a candidate's length, character transitions, dictionary coverage, document path and context words.
The dictionary is built from frequent words in the corpus, so it works for any language that uses the same
alphabet as the keys.
"""

from collections.abc import Set
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ebbline.functions.sql_text import quote
from ebbline.llm.documents import (
    KEY_TYPE,
    document_key,
    split_around_spans,
    apply_annotations,
    text_or_empty,
    with_text,
)
from ebbline.llm.execution import map_batches, workspace
from ebbline.llm.secret_candidates import (
    CANDIDATE_PATTERN,
    DICTIONARY_WORD_LENGTHS,
    find_candidates,
    extract_features,
)
from ebbline.llm.secret_labels import (
    COMMON_WORDS,
    LABELLED_SCHEMA,
    generate_synthetic_findings,
    rule_based_label,
)
from ebbline.llm.vocabulary import (
    count_values,
    get_frequent_words,
    split_lowercase_words,
)
from ebbline.session import cached
from ebbline.sources.tables import Materializer, materialize, create_small_table

DICTIONARY_SIZE = 50_000
MAX_EXAMPLES = 10_000
MASK = "[REDACTED]"

_CONTEXT_COLUMNS = "kind", "value", "before", "after", "path"
_FINDINGS_SCHEMA = f"doc {KEY_TYPE}, start int, end int, {', '.join(f'{name} string' for name in _CONTEXT_COLUMNS)}"
_FEATURES_SCHEMA = "features array<double>"
_EXAMPLES_PER_TASK = 5000


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: Set[str]


def learn_dictionary(docs: DataFrame, size: int = DICTIONARY_SIZE) -> frozenset[str]:
    """Return ``COMMON_WORDS`` plus the most frequent alphabetic words that occur at least twice in the corpus."""
    word_pattern = (
        f"^[a-z]{{{min(DICTIONARY_WORD_LENGTHS)},{max(DICTIONARY_WORD_LENGTHS)}}}$"
    )

    def extract_alphabetic_words(batch: pa.RecordBatch) -> pa.Array:
        words, _ = split_lowercase_words(batch["text"])
        return words.filter(pc.ascii_is_alpha(words))

    with workspace(docs.sparkSession) as materializer:
        counts = count_values(
            docs.select(text_or_empty().alias("text")),
            extract_alphabetic_words,
            "word string",
        )
        frequent_words = get_frequent_words(
            materializer(counts.where(col("word").rlike(word_pattern)).where("n > 1")),
            size,
        )
    return frozenset([*COMMON_WORDS, *frequent_words["word"].to_pylist()])


def _extract_findings(
    docs: DataFrame, path_col: str, dictionary: Set[str]
) -> DataFrame:
    """Extract candidates with context and features, prefiltering texts with Arrow's linear-time regex engine."""
    dictionary_bc = docs.sparkSession.sparkContext.broadcast(dictionary)

    def scan_batch(batch: pa.RecordBatch) -> list:
        rows = [
            (
                row["doc"],
                *candidate,
                row["path"],
                list(
                    map(
                        float,
                        extract_features(
                            *candidate[2:], row["path"], dictionary_bc.value
                        ),
                    )
                ),
            )
            for row in batch.filter(
                pc.match_substring_regex(batch["text"], CANDIDATE_PATTERN)
            ).to_pylist()
            for candidate in find_candidates(row["text"])
        ]
        return [
            [row[column] for row in rows] for column in range(len(_CONTEXT_COLUMNS) + 4)
        ]

    doc_path = coalesce(col(quote(path_col)).cast("string"), lit("")).alias("path")
    texts = docs.select(
        document_key().alias("doc"), doc_path, text_or_empty().alias("text")
    )
    return map_batches(texts, scan_batch, f"{_FINDINGS_SCHEMA}, {_FEATURES_SCHEMA}")


def _sample(
    labelled: DataFrame, max_examples: int, materializer: Materializer
) -> DataFrame:
    """Return a stratified hash sample of about ``max_examples`` distinct findings per class, or all if fewer."""
    examples = materializer(
        labelled.select(*_CONTEXT_COLUMNS, "is_secret")
        .where("is_secret IS NOT NULL")
        .fillna("")
        .distinct()
    )
    n_positive, n_negative = examples.selectExpr(
        "count_if(is_secret)", "count_if(NOT is_secret)"
    ).first()
    class_size = when(col("is_secret"), max(n_positive, 1)).otherwise(
        max(n_negative, 1)
    )
    return examples.where(pmod(xxhash64(*_CONTEXT_COLUMNS), class_size) < max_examples)


def train_secret_filter(
    labelled: DataFrame,
    dictionary: Set[str],
    max_examples: int = MAX_EXAMPLES,
    trees: int = 60,
    seed: int = 0,
) -> SecretFilter:
    """Train a random forest on findings with ``kind``, ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Uses a hash sample of about ``max_examples`` distinct findings per class, or all of them if there are fewer.
    Unlabelled findings are dropped, and other nulls are treated as empty strings. Both classes must be present.
    """
    dictionary_bc = labelled.sparkSession.sparkContext.broadcast(dictionary)

    def featurize_batch(batch: pa.RecordBatch) -> list:
        contexts = zip(*(batch[name].to_pylist() for name in _CONTEXT_COLUMNS))
        return [
            batch["is_secret"],
            [
                list(map(float, extract_features(*context, dictionary_bc.value)))
                for context in contexts
            ],
        ]

    with workspace(labelled.sparkSession) as materializer:
        sample = materializer(_sample(labelled, max_examples, materializer))
        n_examples, n_classes = sample.agg(
            count("*"), count_distinct("is_secret")
        ).first()
        if n_classes < 2:
            raise ValueError(
                "The labelled findings must include both secrets and false positives."
            )
        # Deterministic partitioning and row order make training reproducible.
        n_partitions = -(-n_examples // _EXAMPLES_PER_TASK)
        sorted_sample = (
            sample.repartition(n_partitions, *_CONTEXT_COLUMNS)
            .sortWithinPartitions(*sample.columns)
            .coalesce(n_partitions)
        )
        examples = map_batches(
            sorted_sample, featurize_batch, f"is_secret boolean, {_FEATURES_SCHEMA}"
        )
        train_df = examples.select(
            col("is_secret").cast("double").alias("label"), _feature_vector()
        )
        with cached(train_df):
            forest = RandomForestClassifier(
                numTrees=trees, maxDepth=10, maxBins=64, seed=seed
            ).fit(train_df)
    return SecretFilter(forest, dictionary)


def _feature_vector() -> Column:
    return array_to_vector(col("features")).alias("features")


def _classify_findings(
    docs: DataFrame,
    path_col: str,
    model: SecretFilter | None,
    threshold: float,
    materializer: Materializer,
) -> DataFrame:
    dictionary = model.dictionary if model else learn_dictionary(docs)
    findings = materializer(_extract_findings(docs, path_col, dictionary))
    if model is None:
        synthetic = create_small_table(
            docs.sparkSession,
            generate_synthetic_findings(sorted(dictionary)),
            LABELLED_SCHEMA,
        )
        # Reserve half of the sample limit for synthetic findings so that a large corpus cannot dominate training.
        rule_labelled = _sample(
            findings.select(*_CONTEXT_COLUMNS, rule_based_label().alias("is_secret")),
            MAX_EXAMPLES // 2,
            materializer,
        )
        model = train_secret_filter(rule_labelled.union(synthetic), dictionary)
    predictions = model.forest.transform(
        findings.withColumn("features", _feature_vector())
    )
    probability = vector_to_array("probability")[1]
    prediction_cols = probability.alias("probability"), (
        probability >= threshold
    ).alias("is_secret")
    return predictions.select(
        "doc", "start", "end", *_CONTEXT_COLUMNS, *prediction_cols
    )


def scan_secrets(
    docs: DataFrame,
    path_col: str = "source",
    model: SecretFilter | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each candidate's ``doc_id``, ``start``, ``end``, context, ``probability`` and ``is_secret``.

    Once ``is_secret`` has been reviewed and corrected, the output can be used to train a ``model``. If no model is
    given, one is trained on labels from ``secret_labels``.

    Offsets are in characters. Null and empty texts have no findings, texts are never truncated, and a null path is
    treated as empty. Duplicate rows produce duplicate findings, null ids pass through, other columns are ignored,
    and empty input returns an empty result. The output contains plaintext secrets, so protect it like the corpus.
    """
    with workspace(docs.sparkSession) as materializer:
        predictions = _classify_findings(docs, path_col, model, threshold, materializer)
        return materialize(
            predictions.select(col("doc.id").alias("doc_id"), *predictions.columns[1:])
        )


def redact_secrets(
    docs: DataFrame,
    path_col: str = "source",
    model: SecretFilter | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret confirmed by ``scan_secrets`` with ``MASK``, preserving all rows and columns.

    A secret confirmed in one row is redacted in every row with the same id and text.
    """
    with workspace(docs.sparkSession) as materializer:
        confirmed_secrets = _classify_findings(
            docs, path_col, model, threshold, materializer
        ).where("is_secret")
        spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        annotations = materialize(confirmed_secrets.groupBy("doc").agg(spans))

    def redact_spans(df: DataFrame, annotation: Column) -> DataFrame:
        return with_text(
            df,
            annotation.isNotNull(),
            array_join(split_around_spans(col("text"), annotation.spans), MASK),
        )

    return apply_annotations(docs, annotations, redact_spans)
