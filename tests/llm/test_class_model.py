import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ebbline.llm import class_model, queries
from ebbline.llm.class_model import ClassSettings, score_documents, train_class_model
from ebbline.llm.exchange_clustering import Tiling, reassign_words, log_likelihood
from ebbline.llm.queries_sql import UNIGRAM_SCORES
from tests.helpers import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, sql_rows

WORD_CLASSES = [
    [f"{category}{n}" for n in range(6)] for category in ("article", "noun", "verb")
]
SMALL_SETTINGS = ClassSettings(
    classes=4, passes=10, min_single_count=2, ending_groups=5, listed_words=20
)


def make_sentences(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (n, " ".join(rng.choice(words) for words in WORD_CLASSES * 4))
        for n in range(count)
    ]


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def get_word_classes(model, words: list[bytes]) -> dict:
    units, _ = model.units.look_up(pa.array(words, pa.binary()).cast(pa.string()))
    vocab_classes = {
        row.word.encode(): row.word_class
        for row in model.vocabulary.where("word_class IS NOT NULL").collect()
    }
    return {
        word: vocab_classes.get(word, unit_class)
        for word, unit_class in zip(words, model.class_of_unit[units].tolist())
    } | {None: 0}


def test_word_reassignment_maximizes_log_likelihood():
    tokens = [0, *np.random.default_rng(0).integers(0, 9, 300).tolist(), 0]
    bigrams = np.zeros((9, 9))
    word_to_class = np.array([0, 1, 2, 3, 1, 2, 3, 1, 2])
    np.add.at(bigrams, (tokens[:-1], tokens[1:]), 1)
    membership = np.eye(4)[word_to_class]
    context_counts = np.stack([bigrams @ membership, bigrams.T @ membership], axis=1)
    for word in range(1, 9):
        candidates = [
            np.eye(4)[np.where(np.arange(9) == word, target, word_to_class)]
            for target in (1, 2, 3)
        ]
        best_class = 1 + np.argmax(
            [
                log_likelihood(candidate.T @ bigrams @ candidate)
                for candidate in candidates
            ]
        )
        assert (
            reassign_words(
                range(word, word + 1),
                word_to_class,
                context_counts,
                dict(enumerate(bigrams.diagonal())),
            )[word]
            == best_class
        )


def test_clustering_recovers_word_classes(spark):
    model = train_class_model(documents(spark, make_sentences(200)), SMALL_SETTINGS)
    learned_classes = [
        set(get_word_classes(model, [word.encode() for word in words]).values()) - {0}
        for words in WORD_CLASSES
    ]
    assert sorted(map(sorted, learned_classes)) == [[1], [2], [3]]
    texts = [(1, "article1 noun2 verb3"), (2, "verb3 noun2 article1")]
    perplexity = dict(
        score_documents(documents(spark, texts), model)
        .select("doc_id", "perplexity")
        .collect()
    )
    assert perplexity[1] < 7 and perplexity[2] > 1000


@pytest.mark.parametrize("listed_words", [250_000, 10])
def test_clusters_every_frequent_word_by_its_own_bigrams(spark, listed_words):
    # All words share a suffix, so only their context distinguishes the groups. Some are too long for the word list.
    word_groups = [
        [f"{prefix * (70 if n < 5 else 1)}{n}ing" for n in range(2500)]
        for prefix in "ab"
    ]
    texts = [
        f"{prev_word} {word} " * 20
        for prev_word, words in zip(("the", "to"), word_groups)
        for word in words
    ]
    settings = ClassSettings(listed_words=listed_words)
    model = train_class_model(documents(spark, list(enumerate(texts))), settings)
    classes_a, classes_b = (
        set(get_word_classes(model, [word.encode() for word in words]).values()) - {0}
        for words in word_groups
    )
    assert classes_a.isdisjoint(classes_b) and model.tokens == 41 * len(texts)


def test_excludes_rare_word_bigrams_from_joins(spark, monkeypatch):
    def lookup_spy(df, *args):
        join_row_counts.append(df.count())
        return original_lookup(df, *args)

    join_row_counts = []
    original_lookup = class_model.lookup
    texts = [*(f"the rarity{n}" for n in range(2000)), "the cat", "the cat"]
    docs = documents(spark, list(enumerate(texts)))
    settings = replace(SMALL_SETTINGS, passes=2)
    baseline_model = train_class_model(docs, settings)
    monkeypatch.setattr(class_model, "lookup", lookup_spy)
    model = train_class_model(docs, replace(settings, listed_words=1))
    assert 4 <= max(join_row_counts) < 200
    np.testing.assert_array_equal(model.transitions, baseline_model.transitions)


@pytest.mark.parametrize(
    "settings",
    [
        SMALL_SETTINGS,
        replace(SMALL_SETTINGS, passes=3, tiling=Tiling(301, 2, broadcast_words=0)),
    ],
)
def test_scores_match_brute_force_on_edge_case_rows(spark, settings):
    train_rows = [*make_sentences(30), *make_edge_case_rows()]
    eval_rows = [*train_rows, (77, "NOUN1 never seen É é")]
    model = train_class_model(documents(spark, train_rows), settings)
    token_counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    word_to_class = get_word_classes(
        model, list({token for row in eval_rows for token in tokenize(row[1])} - {None})
    )
    transitions = Counter(
        pair
        for row in train_rows
        for pair in pairwise(map(word_to_class.get, [None, *tokenize(row[1])]))
    )
    class_counts = Counter(map(word_to_class.get, token_counts.elements()))
    class_vocab_sizes = Counter(map(word_to_class.get, token_counts))

    def compute_expected_scores(text: str | None) -> tuple:
        tokens, score = tokenize(text), 0
        for token, (prev_class, token_class) in zip(
            tokens, pairwise(map(word_to_class.get, [None, *tokens]))
        ):
            score += math.log10(
                (transitions[prev_class, token_class] + 0.1)
                / (class_counts[prev_class] + 0.1 * SMALL_SETTINGS.classes)
            )
            score += (
                math.log10(
                    (token_counts[token] + 0.1)
                    / (
                        class_counts[token_class]
                        + 0.1 * (class_vocab_sizes[token_class] + 1)
                    )
                )
                if token_class
                else 0
            )
        smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
        unigram_score = sum(
            math.log10((token_counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        return (
            len(tokens),
            sum(token in token_counts for token in tokens),
            unigram_score,
            score,
            10 ** (-score / len(tokens)),
        )

    assert_rows(
        score_documents(documents(spark, eval_rows), model),
        [(row[0], *compute_expected_scores(row[1])) for row in eval_rows],
    )


def test_query_baseline_matches_unigram_sql_and_model_outperforms_it_on_held_out_data(
    spark, small
):
    scores = queries.class_model_scores(spark, small).collect()
    assert_rows([row[:6] for row in scores], sql_rows(UNIGRAM_SCORES, small))
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_handles_empty_input(spark):
    model = train_class_model(documents(spark, []), ClassSettings(passes=1))
    assert score_documents(documents(spark, []), model).isEmpty()
    row = score_documents(documents(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and math.isfinite(row.score)
