"""Score texts with a class-based bigram model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). Both factors use additive smoothing, and each
class reserves one pseudocount for unseen words. Every word in the corpus is counted and assigned a class by exchange
clustering. Frequent words are clustered individually. The others have too few bigrams for that, so they are hashed
into buckets by suffix, which also gives unseen words a class. A "unit" is either a single word or a suffix bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    log10,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from ebbline.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
)
from ebbline.llm.documents import text_or_empty
from ebbline.llm.exchange_clustering import (
    BOUNDARY_ID,
    Tiling,
    bigram_tiles,
    class_type,
    cluster_words,
)
from ebbline.llm.execution import map_batches, workspace
from ebbline.llm.vocabulary import (
    WordFilter,
    count_values,
    count_words,
    get_frequent_words,
    split_lowercase_words,
)
from ebbline.operators.joins import lookup
from ebbline.operators.ordering import add_row_numbers
from ebbline.sources.tables import Materializer, materialize

SMOOTHING = 0.1

_SUFFIX_BYTES = 3
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, words double, classes binary, "
    "rare array<struct<word: string, place: int>>"
)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class ClassSettings:
    """Training settings. Words that occur at least ``min_single_count`` times are clustered individually.

    ``listed_words`` caps the broadcast vocabulary. Counts and classes of all other words are looked up with a join.
    """

    classes: int = 48
    passes: int = 12
    min_single_count: int = 20
    ending_groups: int = 1024
    listed_words: int = 250_000
    tiling: Tiling = Tiling()


@dataclass(frozen=True)
class Units:
    """Assigns unit IDs in order: the boundary token, the suffix buckets, then the first ``singles`` listed words.

    Single-word units missing from the broadcast list get IDs starting at ``count``, stored in a separate table.
    """

    listed: pa.Array
    singles: int
    groups: int

    @property
    def count(self) -> int:
        return 1 + self.singles + self.groups

    def endings(self) -> "Units":
        return Units(pa.array([], pa.string()), 0, self.groups)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit ID and index in ``listed``, defaulting to its suffix bucket and ``len(listed)``."""
        indices = pc.index_in(words, self.listed).fill_null(len(self.listed)).to_numpy()
        (data, offsets), suffix_hash = get_bytes_and_offsets(words), np.zeros(
            len(words), np.uint32
        )
        for i in range(1, _SUFFIX_BYTES + 1):
            suffix_hash = (
                suffix_hash + data[np.maximum(offsets[1:] - i, offsets[:-1])]
            ) * np.uint32(0x9E3779B1)
        bucket = ((suffix_hash >> 12) % self.groups).astype(np.int32)
        return (
            1 + np.where(indices < self.singles, self.groups + indices, bucket),
            indices,
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model. All fields except ``vocabulary`` are bounded in size.

    ``vocabulary`` is a materialized table of each ``word``, its count ``n`` and, for single-word units, ``word_class``.
    """

    vocabulary: DataFrame
    units: Units
    listed_counts: np.ndarray
    class_of_unit: np.ndarray
    transitions: np.ndarray
    distinct_in_class: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.transitions.sum())

    @property
    def texts(self) -> int:
        return int(self.transitions[BOUNDARY_ID].sum())

    def class_terms(self) -> np.ndarray:
        """Return log10(transition probability / smoothed size of the target class) for each pair of classes."""
        class_sizes = self.transitions.sum(axis=1)
        transition_probs = (self.transitions + SMOOTHING) / (
            class_sizes[:, None] + SMOOTHING * len(class_sizes)
        )
        vocab_sizes = self.distinct_in_class + 1
        vocab_sizes[BOUNDARY_ID] = 1
        return np.log10(transition_probs / (class_sizes + SMOOTHING * vocab_sizes))


def _bigrams(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right values of all bigrams, padding both ends of each text with the boundary token."""
    return np.insert(values, offsets[:-1], BOUNDARY_ID), np.insert(
        values, offsets[1:], BOUNDARY_ID
    )


def _count_unit_bigrams(
    texts: DataFrame,
    units: Units,
    unlisted_df: DataFrame,
    tiling: Tiling,
    materializer: Materializer,
) -> tuple[DataFrame, int]:
    """Return the bigram tiles and the unit count. ``unlisted_df`` has the IDs of single-word units not in ``units``.

    Bigrams with a word that may be in ``unlisted_df``, according to a membership filter, get their unit IDs by joins.
    """
    n_unlisted = unlisted_df.count()
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (units, WordFilter.of(unlisted_df, n_unlisted))
    )
    n_units = units.count + n_unlisted

    def encode_bigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        """Return left and right unit IDs and the batch's words. Words that need a join are encoded as ``~index``."""
        (listed_units, unlisted_filter), (words, offsets) = (
            broadcast.value,
            split_lowercase_words(batch["text"]),
        )
        unit_ids, vocab_indices = listed_units.look_up(words)
        if n_unlisted:
            candidates = np.flatnonzero(vocab_indices >= listed_units.singles)
            unresolved = candidates[unlisted_filter.passes(words.take(candidates))]
            unit_ids[unresolved] = ~unresolved
        return np.stack(_bigrams(unit_ids, offsets)), words

    def get_resolved_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        bigrams, _ = encode_bigrams(batch)
        return bigrams.compress((bigrams >= 0).all(axis=0), axis=1)

    def get_unresolved_bigrams(batch: pa.RecordBatch) -> list:
        bigrams, words = encode_bigrams(batch)
        bigrams = bigrams[:, (bigrams < 0).any(axis=0)].astype(np.int64)
        word_columns = []
        for side in bigrams:
            word_columns.append(words.take(pa.array(~side, mask=side >= 0)))
            side[side < 0] = suffix_units.look_up(word_columns[-1].drop_null())[0]
        return [*bigrams, *word_columns]

    suffix_units = units.endings()
    tiles = bigram_tiles(texts, get_resolved_bigrams, n_units, tiling)
    if n_unlisted:
        unresolved_df = map_batches(
            texts,
            get_unresolved_bigrams,
            "left bigint, right bigint, left_word string, right_word string",
        )
        for side in ("left", "right"):
            joined_df = lookup(
                materializer(unresolved_df).withColumnRenamed(f"{side}_word", "word"),
                unlisted_df,
                ["word"],
                "left",
            )
            unresolved_df = joined_df.withColumn(side, coalesce("number", side)).drop(
                "word", "number"
            )
        tiles = tiles.union(
            bigram_tiles(
                unresolved_df,
                lambda batch: [batch["left"], batch["right"]],
                n_units,
                tiling,
            )
        )
    return tiles, n_units


def _index_single_word_units(
    words_df: DataFrame, units: Units, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the ``word`` and unit ID (``number``) of each single-word unit, split into listed and unlisted words."""

    def add_unit_id(batch: pa.RecordBatch) -> list:
        return [*batch.columns, units.look_up(batch["word"])[0].astype(np.int64)]

    indexed_df = materializer(
        map_batches(words_df, add_unit_id, "word string, n bigint, number bigint")
    )
    is_listed = col("number") > units.groups
    unlisted_df = indexed_df.where(~is_listed)
    if not unlisted_df.isEmpty():
        ranked_df = add_row_numbers(
            unlisted_df.withColumn("rarity", -col("n")), [], ["rarity", "word"]
        )
        unlisted_df = materializer(
            ranked_df.withColumn("number", col("row_no") + units.count - 1)
        )
    return indexed_df.where(is_listed).select("word", "number"), unlisted_df.select(
        "word", "number"
    )


def _count_words_per_class(
    vocabulary: DataFrame, units: Units, unit_classes: np.ndarray, classes: int
) -> np.ndarray:
    suffix_units = units.endings()

    def get_word_classes(batch: pa.RecordBatch) -> pa.Array:
        return pc.coalesce(
            batch["word_class"],
            pa.array(unit_classes[suffix_units.look_up(batch["word"])[0]]),
        )

    counts = count_values(
        vocabulary.select("word", "word_class"), get_word_classes, "word_class int"
    )
    return np.bincount(*counts.toArrow().columns, classes)


def train_class_model(
    docs: DataFrame, settings: ClassSettings = ClassSettings()
) -> ClassModel:
    """Train on the full text of every row. Words are split on ASCII whitespace, and only A to Z are lowercased.

    Null text is treated as empty and contributes only an end token. Duplicate rows are counted each time they occur.
    """
    texts = docs.select(text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as materializer:
        word_counts_df = materializer(count_words(texts))
        frequent_words = get_frequent_words(word_counts_df, settings.listed_words)
        words = frequent_words["word"].combine_chunks()
        counts = frequent_words["n"].to_numpy()
        n_singles = int((counts >= settings.min_single_count).sum())
        units = Units(
            words.take(np.arange(n_singles)), n_singles, settings.ending_groups
        )
        is_frequent = col("n") >= settings.min_single_count
        listed_df, unlisted_df = _index_single_word_units(
            word_counts_df.where(is_frequent), units, materializer
        )
        tiles, n_units = _count_unit_bigrams(
            texts, units, unlisted_df, settings.tiling, materializer
        )
        classes, transitions = cluster_words(
            tiles,
            n_units,
            settings.classes,
            settings.passes,
            settings.tiling,
            materializer,
        )
        clustered_df = word_counts_df.where(is_frequent).join(
            listed_df.union(unlisted_df).join(classes, "number"), "word"
        )
        infrequent_df = word_counts_df.where(~is_frequent)
        vocabulary = materialize(
            clustered_df.drop("number").unionByName(
                infrequent_df, allowMissingColumns=True
            )
        )
        unit_classes = (
            classes.where(col("number") < units.count)
            .toArrow()
            .sort_by("number")["word_class"]
            .to_numpy()
        )
    vocab_sizes = _count_words_per_class(
        vocabulary, units, unit_classes, settings.classes
    )
    vocab_sizes[BOUNDARY_ID] = transitions.any()
    return ClassModel(
        vocabulary,
        Units(words, n_singles, units.groups),
        counts,
        unit_classes,
        transitions,
        vocab_sizes,
    )


def _partial_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute each text's partial sums and classes. Unlisted words are treated as unseen and returned in ``rare``."""
    unit_classes = model.class_of_unit.astype(class_type(len(model.transitions)))
    n_end_tokens = model.texts
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.units, model.listed_counts, unit_classes)
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        (units, counts, unit_classes), (words, offsets) = (
            broadcast.value,
            split_lowercase_words(batch["text"]),
        )
        (unit_ids, vocab_indices), row_indices = units.look_up(
            words
        ), offsets_to_run_ids(offsets)
        is_rare = vocab_indices == len(counts)
        rare_offsets = lengths_to_offsets(is_rare)[offsets]
        n_words = np.diff(offsets)
        positions = pa.array(
            np.flatnonzero(is_rare) - offsets[row_indices[is_rare]], pa.int32()
        )
        rare_words = pa.StructArray.from_arrays(
            [words.filter(is_rare), positions], ["word", "place"]
        )
        word_terms = np.log10(np.append(counts, 0) + SMOOTHING)[vocab_indices]
        return [
            batch["doc_id"],
            n_words + 1,
            n_words - np.diff(rare_offsets) + (n_end_tokens > 0),
            np.bincount(row_indices, word_terms, len(batch))
            + np.log10(n_end_tokens + SMOOTHING),
            binary_array(unit_classes[unit_ids], offsets),
            pa.ListArray.from_arrays(rare_offsets, rare_words),
        ]

    return map_batches(
        docs.select("doc_id", text_or_empty().alias("text")),
        score_batch,
        _PARTIAL_SCORES_SCHEMA,
    )


def _with_class_terms(scores_df: DataFrame, class_terms: np.ndarray) -> DataFrame:
    """Add the class terms to each ``score``, after overriding the ``classes`` of unlisted words with ``own``."""

    def add_terms(batch: pa.RecordBatch) -> list:
        data, offsets = get_bytes_and_offsets(batch["classes"])
        classes = data.copy().view(class_type(len(class_terms)))
        offsets = offsets // classes.itemsize
        row_indices = pc.list_parent_indices(batch["own"]).to_numpy()
        positions, overrides = (
            field.to_numpy() for field in batch["own"].flatten().flatten()
        )
        classes[offsets[row_indices] + positions] = overrides
        terms = np.add.reduceat(
            class_terms[_bigrams(classes, offsets)],
            offsets[:-1] + np.arange(len(batch)),
        )
        return [*batch.columns[:4], batch["score"].to_numpy() + terms]

    return map_batches(scores_df, add_terms, _SCORES_SCHEMA)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    Tokens are the words plus one end token, and are known if seen in training. ``score`` is the model's log10
    probability of the full text, and ``base_score`` is the same under a smoothed unigram model. Null text is treated
    as empty. Null IDs and duplicate rows are preserved, other columns are ignored, and empty input gives an empty
    result. A model trained on no rows has no known tokens but still produces finite scores.
    """
    partial_df = materialize(
        _partial_scores(docs, model).withColumn("row", monotonically_increasing_id())
    )
    rare_df = lookup(
        partial_df.select("row", inline("rare")), model.vocabulary, ["word"]
    )
    correction = F.sum(log10(col("n") / SMOOTHING + 1))
    overrides = collect_list(
        when(col("word_class").isNotNull(), struct("place", "word_class"))
    ).alias("own")
    corrections_df = rare_df.groupBy("row").agg(
        F.count("*").alias("n_rare"), correction.alias("rare_words"), overrides
    )
    word_score = col("words") + zeroifnull("rare_words")
    log_normalizer = float(
        np.log10(model.tokens + SMOOTHING * (model.distinct_in_class.sum() + 1))
    )
    scores_df = partial_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        (word_score - col("n_tokens") * log_normalizer).alias("base_score"),
        word_score.alias("score"),
        "classes",
        "own",
    )
    return _with_class_terms(scores_df, model.class_terms()).withColumn(
        "perplexity", expr("pow(10, -score / n_tokens)")
    )
