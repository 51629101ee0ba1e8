"""Tests for secret detection and redaction. All keys, tokens and passwords are random, synthetic test data."""

import random
import re
import string
from itertools import pairwise

import pytest

from ebbline.llm import queries
from ebbline.llm.secret_candidates import (
    FEATURES,
    dictionary_coverage,
    find_candidates,
    extract_features,
)
from ebbline.llm.secret_labels import (
    COMMON_WORDS,
    LABELLED_SCHEMA,
    generate_synthetic_findings,
)
from ebbline.llm.secret_scan import (
    MASK,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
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

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def noise(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_filter(
        create_small_table(
            spark, generate_synthetic_findings(COMMON_WORDS), LABELLED_SCHEMA
        ),
        frozenset(COMMON_WORDS),
    )


def test_extracts_candidate_features():
    (candidate,) = find_candidates(
        "first line\nmy dbPassword = 'tableX42' in commit\nlast line"
    )
    assert candidate[2:] == (
        "assignment",
        "tableX42",
        "my dbPassword = '",
        "' in commit",
    )
    features = dict(
        zip(
            FEATURES,
            extract_features(*candidate[2:], "tests/app.yml", {"table", "tab"}),
            strict=True,
        )
    )
    assert (
        features["length"],
        features["class_changes"],
        features["dictionary_coverage"],
    ) == (8, 2 / 8, 5 / 8)
    assert (
        features["sample_path"]
        and features["credential_words_before"] == features["harmless_words_after"] == 1
    )
    assert (
        dictionary_coverage("", {"table"}) == 0
        and dictionary_coverage("TableTab", {"table", "tab"}) == 1
    )


@pytest.mark.parametrize(
    "line, kind, value",
    [
        # These credentials are synthetic test data.
        ("SPRING_DATASOURCE_PASSWORD={}", "assignment", "x7Kq2mZp"),
        ("POSTGRES_ADMIN_PASSWORD: {} next", "assignment", "x7Kq2m"),
        ("PASSWORD_OF_THE_MAIN_REPORTING_DATABASE={}", "assignment", "x7Kq2mZp"),
        ('password = "{}", user = "somebody"', "assignment", "x7, Kq;2m 'Zp"),
        ('"secret": "{}" next', "assignment", r"x7Kq2m\"Zp\\"),
        ("pwd='{}' next", "assignment", "x7''Kq 2mZp"),
        ("pwd='{}\r\nnext", "assignment", "x7 Kq2mZp"),
        ("AUTH_URL=postgres://app:{}@db.invalid", "url_password", "x7Kq2mZp"),
        (
            'KEY="{}"',
            "private_key",
            f"-----BEGIN PRIVATE KEY-----\n{noise(0, MIXED, 64)}\n-----END PRIVATE KEY-----",
        ),
    ],
)
def test_candidate_captures_full_value(line, kind, value):
    candidates = list(find_candidates(line.format(value)))
    assert (kind, value) in [candidate[2:4] for candidate in candidates]
    assert all(previous[1] <= current[0] for previous, current in pairwise(candidates))


def test_fully_redacts_quoted_values_and_short_values_with_long_keys(spark, model):
    def make_rows(short_value: str, quoted_value: str) -> list[tuple]:
        lines = (
            f"SPRING_DATASOURCE_PASSWORD={short_value}",
            f"POSTGRES_ADMIN_PASSWORD={short_value}",
            f'password="{quoted_value}" next',
        )
        return list(enumerate(lines))

    # These passwords are synthetic test data.
    docs_df = documents(spark, make_rows("x7Kq2mZp4R", "x7K, q2m;Zp4R"))
    assert_rows(
        redact_secrets(docs_df, model=model).select("doc_id", "text"),
        make_rows(MASK, MASK),
    )


def test_accuracy_on_held_out_line_formats(spark, model):
    secret_lines, benign_lines = [], []
    for n in range(40):
        key = noise(n, HEX, 40)
        name = "".join(
            word.title() for word in random.Random(n).sample(COMMON_WORDS, 5)
        )
        secret_lines += [
            f"export SERVICE_TOKEN={key}",
            f"secret: {noise(n, MIXED, 30)}",
            f"use glpat-{noise(n, MIXED, 20)}",
        ]
        benign_lines += [
            f"fixed in revision {key}",
            f"class {name} does it",
            "password = <your-password>",
        ]
    findings = scan_secrets(
        documents(spark, list(enumerate(secret_lines + benign_lines))), model=model
    ).collect()
    assert len(findings) == 240
    assert (
        sum(row.is_secret == (row.doc_id < len(secret_lines)) for row in findings)
        >= 0.97 * 240
    )


def test_random_forest_learns_path_feature_from_labelled_findings(spark):
    def make_path(n: int) -> str:
        return "tests/keys.txt" if n % 2 else "prod.env"

    labelled_rows = [
        ("assignment", noise(n, HEX, 32), "token=", None, make_path(n), n % 2 == 0)
        for n in range(600)
    ]
    labelled_df = create_small_table(
        spark, [*labelled_rows, (None,) * 6], LABELLED_SCHEMA
    )
    model = train_secret_filter(labelled_df, frozenset(), max_examples=100, trees=20)
    docs_df = documents(
        spark,
        [(n, f"token={noise(n, HEX, 32)}", make_path(n)) for n in range(1000, 1040)],
    )
    assert all(
        row.is_secret == (row.doc_id % 2 == 0)
        for row in scan_secrets(docs_df, model=model).collect()
    )
    with pytest.raises(ValueError, match="both"):
        train_secret_filter(labelled_df.where("is_secret"), frozenset())


def test_redaction_masks_only_secrets_in_edge_case_rows(spark, model):
    def make_rows(password: str, token: str) -> list[tuple]:
        secret_text = f'é😀 password={password} and\ntoken = "{token}"'
        long_text = f"{make_random_text(2, 30_000)} {secret_text}"
        return [
            (1, secret_text, "a"),
            (1, secret_text, "a"),
            (None, secret_text, None),
            (2, long_text, "a"),
            *make_edge_case_rows(),
        ]

    docs_df = documents(spark, make_rows(noise(1, HEX, 18), noise(2, HEX, 40)))
    assert_rows(
        assert_columns_preserved(redact_secrets(docs_df, model=model), docs_df),
        make_rows(MASK, MASK),
    )


def test_secret_findings_query_flags_exactly_the_injected_secrets(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    secret_pattern = re.compile(
        r'AKIA[A-Z0-9]{16}|(?i:(?<=password=)[0-9a-f]+|(?<=token = ")[0-9a-f]+)'
    )
    candidate_rows = [
        row for row in read_sample_rows(data_dir) if "AKIA" in row[1] or "=" in row[1]
    ]
    expected = [
        (doc_id, *match.span())
        for doc_id, text, _ in candidate_rows
        for match in secret_pattern.finditer(text)
    ]
    findings = queries.secret_findings(spark, data_dir).collect()
    assert_rows([row[:3] for row in findings if row.is_secret], expected)
    assert len(findings) > len(expected) > 0


def test_scan_secrets_handles_empty_input(spark, model):
    assert scan_secrets(documents(spark, []), model=model).isEmpty()
