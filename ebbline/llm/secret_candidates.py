"""Regex-based detection of candidate secrets, and feature extraction for classifying them."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from itertools import pairwise

CONTEXT_CHARS = 48
NEIGHBOURS = 3
DICTIONARY_WORD_LENGTHS = range(3, 13)

# In each rule, the single matching group captures the value. The patterns work in both Python and Arrow.
_PRIVATE_KEY_PATTERN = (
    r"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})+"
    r"(?:[A-Za-z0-9+/=\s]{0,24}-----END [A-Z ]*PRIVATE KEY-----)?)"
)
_URL_PASSWORD_PATTERN = r"://[^\s:/@]{1,64}:([^\s/@]{4,256})@"
_CREDENTIAL_NAME_PATTERN = (
    r"(?i:passw(?:or)?d|pwd|secret|token|key|credential|auth)[\w-]*"
)
_AUTH_SCHEME_PATTERN = "(?:Bearer |Basic )?"
# A quoted value includes escaped and doubled quotes, and ends at the closing quote or the end of the line.
_QUOTED_VALUE_PATTERN = "|".join(
    rf"{q}{_AUTH_SCHEME_PATTERN}((?:\\\S|[^{q}\r\n])(?:\\\S|{q}{q}|[^{q}\r\n]){{5,}})"
    for q in "\"'"
)
_ASSIGNMENT_PATTERN = rf"[\"']?[ \t]*[:=]+>?[ \t]*(?:{_QUOTED_VALUE_PATTERN}|{_AUTH_SCHEME_PATTERN}([^\s\"',;]{{6,}}))"
_TOKEN_PATTERN = r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{20,})*={0,2})"

# Prefilter that matches any text containing a candidate.
CANDIDATE_PATTERN = "|".join(
    (
        _PRIVATE_KEY_PATTERN,
        _URL_PASSWORD_PATTERN,
        _CREDENTIAL_NAME_PATTERN + _ASSIGNMENT_PATTERN,
        _TOKEN_PATTERN,
    )
)

# Keywords in a candidate's context, path or value that make a live secret more or less likely.
CREDENTIAL_WORDS = set(
    "access api apikey auth authorization bearer credential credentials key passwd password private pwd "
    "secret token".split()
)
HARMLESS_WORDS = set(
    "build checksum commit digest etag fingerprint hash id integrity isbn md order public revision sha "
    "trace uuid".split()
)
NON_PRODUCTION_PATH_WORDS = set(
    "doc docs example examples fixture fixtures lock mock readme sample test tests".split()
)
CONFIG_PATH_WORDS = set(
    "conf config credentials deploy env ini prod properties secrets settings yaml yml".split()
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|changeme|placeholder|redacted|your[_-]|x{5}|\*{3}|^[$<{%\[]"
)

FEATURES = (
    "length",
    "class_changes",
    "repeated_neighbours",
    "entropy",
    "digit_share",
    "upper_share",
    "symbol_share",
    "dictionary_coverage",
    "is_placeholder",
    "is_bare_token",
    "sample_path",
    "config_path",
    "credential_words_before",
    "harmless_words_before",
    "credential_words_after",
    "harmless_words_after",
)

# Keyed by kind, most specific first. Names also match without a value, so a long name is scanned only once.
_DETECTION_RULES = {
    "private_key": re.compile(_PRIVATE_KEY_PATTERN, re.ASCII),
    "url_password": re.compile(_URL_PASSWORD_PATTERN, re.ASCII),
    "assignment": re.compile(
        f"{_CREDENTIAL_NAME_PATTERN}(?:{_ASSIGNMENT_PATTERN})?", re.ASCII
    ),
}
_CREDENTIAL_NAME_RE = re.compile(_CREDENTIAL_NAME_PATTERN, re.ASCII)
_BARE_TOKEN_RE = re.compile(_TOKEN_PATTERN, re.ASCII)
_WORDLIKE_IDENTIFIER_RE = re.compile(
    r"(?:(?:[A-Z]?[a-z]{2,}|[A-Z]{2,})[0-9]*|[_./-])++"
)
_UNMATCHED_SPAN_RE = re.compile(b"\0+")
_PLACEHOLDER_RE = re.compile(PLACEHOLDER_PATTERN)
_IDENTIFIER_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield each rule's value spans in the full text, minus earlier matches, then bare tokens in the remainder.

    A word-like identifier on the left side of an assignment is not reported as a token.
    """
    matched_mask = bytearray(len(text))
    name_ends = set()
    for kind, rule in _DETECTION_RULES.items():
        matches = [match for match in rule.finditer(text) if match.lastindex]
        if kind == "assignment":
            name_ends = {
                _CREDENTIAL_NAME_RE.match(text, match.start()).end()
                for match in matches
            }
        value_spans = (match.span(match.lastindex) for match in matches)
        for start, end in [
            part.span()
            for span in value_spans
            for part in _UNMATCHED_SPAN_RE.finditer(matched_mask, *span)
        ]:
            matched_mask[start:end] = b"\1" * (end - start)
            yield start, end, kind
    for unmatched in _UNMATCHED_SPAN_RE.finditer(matched_mask):
        for token in _BARE_TOKEN_RE.finditer(text, *unmatched.span()):
            name = token[0].rstrip("=")
            if not (
                token.start() + len(name) in name_ends
                and _WORDLIKE_IDENTIFIER_RE.fullmatch(name)
            ):
                yield *token.span(), "token"


def find_candidates(text: str) -> Iterator[tuple[int, int, str, str, str, str]]:
    """Yield non-overlapping candidates as (start, end, kind, value, before, after), with same-line context."""
    for start, end, kind in sorted(_find_candidate_spans(text)):
        before = text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2]
        yield start, end, kind, text[start:end], before, text[
            end : end + CONTEXT_CHARS
        ].partition("\n")[0]


def dictionary_coverage(value: str, dictionary: Set[str]) -> float:
    """Return the fraction of ``value`` covered by dictionary words, using greedy longest-match segmentation."""
    value, pos, covered_chars = value.lower(), 0, 0
    while pos < len(value):
        match_lengths = (
            length
            for length in reversed(DICTIONARY_WORD_LENGTHS)
            if value[pos : pos + length] in dictionary
        )
        length = min(next(match_lengths, 0), len(value) - pos)
        pos, covered_chars = pos + max(length, 1), covered_chars + length
    return covered_chars / max(len(value), 1)


def _classify_character(character: str) -> str:
    return (
        "0"
        if character.isdigit()
        else "A" if character.isupper() else "a" if character.isalpha() else "-"
    )


def _words(text: str) -> list[str]:
    return [part.lower() for part in _IDENTIFIER_PART_RE.findall(text)]


def extract_features(
    kind: str, value: str, before: str, after: str, path: str, dictionary: Set[str]
) -> list[float]:
    """Return a candidate's feature vector, in ``FEATURES`` order."""
    char_classes = [_classify_character(character) for character in value]
    length = max(len(value), 1)
    context_words = _words(before)[-NEIGHBOURS:], _words(after)[:NEIGHBOURS]
    return [
        len(value),
        sum(first != second for first, second in pairwise(char_classes)) / length,
        sum(first == second for first, second in pairwise(value)) / length,
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        *(char_classes.count(char_class) / length for char_class in "0A-"),
        dictionary_coverage(value, dictionary),
        bool(_PLACEHOLDER_RE.search(value)),
        kind == "token",
        *(
            not keywords.isdisjoint(_words(path))
            for keywords in (NON_PRODUCTION_PATH_WORDS, CONFIG_PATH_WORDS)
        ),
        *(
            len(keywords.intersection(words))
            for words in context_words
            for keywords in (CREDENTIAL_WORDS, HARMLESS_WORDS)
        ),
    ]
