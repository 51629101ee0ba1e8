import re
from collections import Counter

import numpy as np
import pytest

from ebbline.llm import queries
from ebbline.llm.documents import WORD_PATTERN
from ebbline.llm.quality import (
    SIGNALS,
    fit_beta_prior,
    evaluate_documents,
    filter_documents,
)
from ebbline.sources.tables import create_small_table
from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)


def reference_quality_signals(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_signals_match_brute_force_on_edge_case_rows(spark):
    threshold_text = f"a b c d e {make_random_text(1, 40)} a b c d e"
    texts = [
        "a " * 5,
        "a " * 6,
        "a b " * 4,
        threshold_text,
        threshold_text.replace("e ", "e", 1),
    ]
    texts += ["x\nx\r\nx\n\n \n \n#<>|"]
    rows = [
        *enumerate(texts),
        (7, "one two three four five six " * 20_000),
        *make_edge_case_rows(),
    ]
    evaluated_df = evaluate_documents(documents(spark, rows))
    assert_rows(
        evaluated_df.select("doc_id", *SIGNALS, "base_failed"),
        [(row[0], *reference_quality_signals(row[1])) for row in rows],
    )


def test_query_keeps_all_sample_documents_that_pass_quality_rules(spark, small):
    evaluated_df = queries.host_quality(spark, small).select(
        "doc_id", *SIGNALS, "base_failed", "kept"
    )
    assert_rows(
        evaluated_df,
        [
            (
                doc_id,
                *reference_quality_signals(text),
                not reference_quality_signals(text)[-1],
            )
            for doc_id, text, _ in read_sample_rows(small)
        ],
    )


def test_rejects_high_failure_rate_host_only_with_sufficient_sample_size(spark):
    host_stats = {f"good{n}": (20, n % 3) for n in range(30)} | {
        "spam": (60, 54),
        "unlucky": (3, 2),
        None: (40, 38),
    }
    pages = [
        (host, page < num_failed)
        for host, (num_docs, num_failed) in host_stats.items()
        for page in range(num_docs)
    ]
    rows = [
        (n, "too short" if should_fail else make_random_text(n, 12), host)
        for n, (host, should_fail) in enumerate(pages)
    ]
    rows += [
        (-1, make_random_text(-1, 12), "spam"),
        (-1, make_random_text(-1, 12), "good0"),
        (-1, make_random_text(-1, 12), None),
    ]
    docs = documents(spark, rows)
    failure_rates = dict(
        evaluate_documents(docs)
        .select("host", "host_failure_rate")
        .distinct()
        .collect()
    )
    assert (
        failure_rates["good0"]
        < failure_rates["unlucky"]
        < 0.5
        < failure_rates["spam"]
        < 54 / 61
        and failure_rates[None] is None
    )
    expected = [row for row in rows if row[1] != "too short" and row[2] != "spam"]
    assert_rows(assert_columns_preserved(filter_documents(docs), docs), expected)


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    assert fit_beta_prior(
        create_small_table(spark, host_stats, "n_docs long, n_failed long")
    ) == pytest.approx((2, 8), rel=0.1)


def test_handles_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()
