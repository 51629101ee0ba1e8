"""Document quality rules and host-level filtering, implemented entirely in Spark SQL.

Each host's failure rate is smoothed towards the mean host rate with a beta prior fitted to all hosts. This keeps
a small host from being rejected for one bad page, while a large low-quality host has all of its pages rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    avg,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from ebbline.functions.sql_text import quote
from ebbline.llm.documents import (
    WORD_PATTERN,
    document_key,
    let,
    apply_annotations,
    text_or_empty,
)
from ebbline.operators.joins import lookup_with_auto_broadcast
from ebbline.sources.tables import materialize

WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum and maximum weight of the prior, as an equivalent number of documents.
PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; the first four count towards its host's failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 5
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        return (col("n_words") < self.min_words) | _exceeds_rate(
            "n_repeat_words", self.max_repeat_percent
        )

    def any_failed(self) -> Column:
        too_many_symbols = _exceeds_rate("n_symbols", self.max_symbols_per_100_words)
        return (
            self.base_failed()
            | too_many_symbols
            | _exceeds_rate("n_dup_lines", self.max_dup_lines_per_100_words)
        )


def _exceeds_rate(signal: str, max_per_100_words: int) -> Column:
    return 100 * col(signal) > max_per_100_words * col("n_words")


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    A cheap hash check rules out most texts. For the rest, the n-grams are sorted and compared as strings.
    """
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    hashes = transform(
        starts, lambda start: xxhash64(*(words[start + i] for i in range(WINDOW_WORDS)))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, index - 1)["text"],
                get(sorted_ngrams, index + 1)["text"],
            )

        repeat_starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        return size(
            array_distinct(
                flatten(
                    transform(
                        repeat_starts, lambda i: sequence(i, i + WINDOW_WORDS - 1)
                    )
                )
            )
        )

    exact_count = let(sort_array(transform(starts, build_ngram)), count_covered_words)
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(exact_count)
    )


def text_signals(text: Column) -> Column:
    """Return a struct of ``SIGNALS`` for a non-null text column."""

    def compute_signals(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            _count_duplicates(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
            ),
            _count_repeated_words(words),
        )
        return struct(
            *(value.cast("bigint").alias(name) for name, value in zip(SIGNALS, values))
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_signals)


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to host failure rates (``n_failed`` / ``n_docs``) and return (alpha, beta).

    Uses the method of moments, weighting hosts equally and subtracting the sampling variance.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, mean_inverse_count = host_counts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_docs"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_weight, max_weight = PRIOR_WEIGHTS
    max_variance = mean * (1 - mean)
    between_host_var = variance - max_variance * mean_inverse_count
    weight = (
        max_variance * (1 - mean_inverse_count) / between_host_var - 1
        if between_host_var > 1e-12
        else max_weight
    )
    weight = min(max(weight, min_weight), max_weight)
    return mean * weight, (1 - mean) * weight


def evaluate_hosts(rule_results: DataFrame, max_rate: float) -> DataFrame:
    """Return total and ``rule_failed`` counts, ``host_failure_rate`` and ``host_rejected`` per non-null ``host``."""
    counts = count("*").alias("n_docs"), count_if("rule_failed").alias("n_failed")
    host_counts = materialize(
        rule_results.where("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    alpha, beta = fit_beta_prior(host_counts)
    smoothed_rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": smoothed_rate > max_rate}
    )


def _apply_quality_rules(
    docs: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    signals = inline(array(text_signals(text_or_empty())))
    doc_signals = docs.select(
        document_key().alias("doc"), col(quote(host_col)).alias("host"), signals
    )
    rule_results = materialize(
        doc_signals.withColumns(
            {"base_failed": rules.base_failed(), "rule_failed": rules.any_failed()}
        )
    )
    hosts = evaluate_hosts(rule_results, rules.max_host_failure_rate).drop(
        "n_docs", "n_failed"
    )
    with_hosts = lookup_with_auto_broadcast(
        rule_results, hosts, ["host"], "left"
    ).fillna({"host_rejected": False})
    return with_hosts.withColumn("kept", ~col("base_failed") & ~col("host_rejected"))


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``base_failed``, ``kept``, smoothed host rate and host rejection flag.

    Null text is treated as empty and fails the same way. Rows with a null host are evaluated on their text alone.
    Duplicate rows are counted individually, null ids pass through, and other columns are ignored. Texts are never
    truncated, and empty input returns an empty result.
    """
    columns = (
        *SIGNALS,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )
    return _apply_quality_rules(docs, host_col, rules).select(
        col("doc.id").alias("doc_id"), *columns
    )


def filter_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, preserving all input columns."""
    rejected = _apply_quality_rules(docs, host_col, rules).where("NOT kept")
    rejected_hosts = collect_set(when(~col("base_failed"), col("host"))).alias(
        "on_hosts"
    )
    annotations = materialize(
        rejected.groupBy("doc").agg(
            bool_or("base_failed").alias("everywhere"), rejected_hosts
        )
    )

    def drop_rejected(df: DataFrame, annotation: Column) -> DataFrame:
        return df.where(
            ~(
                annotation.everywhere
                | array_contains(annotation.on_hosts, col(quote(host_col)))
            ).eqNullSafe(True)
        )

    return apply_annotations(docs, annotations, drop_rejected)
