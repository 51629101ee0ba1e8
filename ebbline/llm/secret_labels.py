"""Training labels for bootstrapping the secret classifier when no reviewed findings are available.

Labels come from two sources: unambiguous findings in the corpus, and synthetic examples of common secrets and
common false positives. Synthetic values are random and are not real credentials.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count, when

from ebbline.llm.secret_candidates import (
    HARMLESS_WORDS,
    PLACEHOLDER_PATTERN,
    find_candidates,
)

LABELLED_SCHEMA = "kind string, value string, before string, after string, path string, is_secret boolean"

# Published access key formats of widely used services.
PROVIDER_KEY_PATTERN = r"^(A[KS]IA[A-Z0-9]{16}|gh[oprsu]_\w{36}|xox[abprs]-[\w-]{20,}|[sr]k_live_\w{20,}|AIza[\w-]{35})$"

_ALPHABETS = {
    "hex": "0123456789abcdef",
    "digits": string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "base32": string.ascii_uppercase + "234567",
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "strong": string.ascii_letters + string.digits + "!#&?",
}

# In a template, {hex:8-12} expands to 8 to 12 random characters, and {words:20-30} to concatenated dictionary words.
_SECRET_TEMPLATES = (
    "AKIA{upper:16-16}",
    "AKIA{base32:16-16}",
    "ghp_{mixed:36-36}",
    "sk_live_{mixed:24-32}",
    "xoxb-{digits:11-12}-{mixed:24-24}",
    "AIza{mixed:35-35}",
    "password={hex:12-32}",
    "passwd: {strong:8-20}",
    "DB_PASSWORD='{Words:6-12}{digits:2-4}!'",
    'token = "{hex:32-64}"',
    '"api_key": "{mixed:20-48}"',
    "client_secret={base64:32-44}",
    "Authorization: Bearer eyJ{mixed:20-30}.eyJ{mixed:30-80}.{mixed:43-43}",
    "postgres://app:{mixed:8-20}@db.invalid/main",
    "-----BEGIN PRIVATE KEY-----\n{base64:64-64}\n{base64:64-64}\n-----END PRIVATE KEY-----",
)
_NON_SECRET_TEMPLATES = (
    "{words:20-30}",
    "{Words:20-36}",
    "{WORDS:20-28}",
    "{words:5-9}_{words:8-12}_{words:7-12}",
    "/{words:5-9}/{words:6-12}/{words:6-9}-{digits:1-4}",
    "{digits:20-26}",
    "commit {hex:40-40}",
    "sha256: {hex:64-64}",
    "checksum {hex:32-32}",
    "integrity sha512-{base64:60-86}==",
    "{hex:8-8}-{hex:4-4}-4{hex:3-3}-a{hex:3-3}-{hex:12-12}",
    "api_key = your_{words:4-9}_here",
    "password=changeme",
    "token: xxxxxxxxxxxx",
    "secret=${WORDS:8-16}",
    "key: {words:6-12}",
    "AKIA{base32:9-9}EXAMPLE",
)
_NEUTRAL_PATHS = ("", "", "forum", "src/main.py")
_SECRET_PATHS = (
    *_NEUTRAL_PATHS,
    "config/prod.env",
    "deploy/settings.yml",
    "tests/data.txt",
)
_NON_SECRET_PATHS = (
    *_NEUTRAL_PATHS,
    "docs/readme.md",
    "tests/data.txt",
    "config/prod.env",
)
_TEMPLATE_FIELD_RE = re.compile(r"\{(\w+):(\d+)-(\d+)}")
_CASE_CONVERTERS = {"words": str.lower, "Words": str.capitalize, "WORDS": str.upper}

# Base vocabulary for generating examples when the corpus vocabulary is small.
COMMON_WORDS = (
    "account address client config connection create default error file handler index inter list manager message "
    "national number object read request response server service state string table update user value write"
).split()


def rule_based_label() -> Column:
    """Label unambiguous findings as secrets (true) or false positives (false), and all others as null."""
    value, kind = col("value"), col("kind")
    looks_random = (F.length(value) >= 12) & (
        regexp_count(value, lit("[0-9][A-Za-z]")) >= 2
    )
    is_single_word = value.rlike("^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)$")
    follows_harmless_word = col("before").rlike(
        rf"(?i)\b({'|'.join(sorted(HARMLESS_WORDS))})[0-9]*\W*$"
    )
    return (
        when(value.rlike(PLACEHOLDER_PATTERN), False)
        .when(
            value.rlike(PROVIDER_KEY_PATTERN) | (kind != "token") & looks_random, True
        )
        .when((kind == "token") & (is_single_word | follows_harmless_word), False)
    )


def generate_synthetic_findings(
    words: Sequence[str], per_template: int = 60, seed: int = 0
) -> Iterator[tuple]:
    """Generate lines from the templates and ``words``, and yield their candidates as ``LABELLED_SCHEMA`` rows."""
    rng = random.Random(seed)

    def render_field(field: re.Match) -> str:
        style = field[1]
        length = rng.randint(int(field[2]), int(field[3]))
        value = ""
        while len(value) < length:
            value += (
                _CASE_CONVERTERS[style](rng.choice(words))
                if style in _CASE_CONVERTERS
                else rng.choice(_ALPHABETS[style])
            )
        return value

    for templates, paths, is_secret in (
        (_SECRET_TEMPLATES, _SECRET_PATHS, True),
        (_NON_SECRET_TEMPLATES, _NON_SECRET_PATHS, False),
    ):
        for template in templates * per_template:
            line = " ".join(
                [
                    *rng.choices(words, k=3),
                    _TEMPLATE_FIELD_RE.sub(render_field, template),
                    *rng.choices(words, k=3),
                ]
            )
            yield from (
                (*candidate[2:], rng.choice(paths), is_secret)
                for candidate in find_candidates(line)
            )
