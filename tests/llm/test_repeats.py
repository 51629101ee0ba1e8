import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ebbline.llm import queries, repeats
from ebbline.llm.interval_tree import maximal_repeats
from ebbline.llm.repeats import remove_repeats, repeat_groups
from tests.helpers import assert_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
)


def reference_remove_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each row's ID, byte length, repeated spans and remaining bytes by counting every sliding window."""
    texts = [(row[1] or "").encode() for row in rows]
    results = []
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for row, text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                repeat_mask[start : start + window_size] = True
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                row[0],
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return results


def make_overlapping_rows() -> list[tuple]:
    rng = random.Random(0)
    passage = make_random_text(1000, 30)
    base_text = make_random_text(1001, 80)
    texts = [
        f"{make_random_text(n, 15)} {passage} {make_random_text(-n - 100, 15)}"
        for n in range(40)
    ]
    texts += [apply_random_edits(base_text, n, n % 5) for n in range(30)]
    texts += [
        "".join(rng.choices(["ab", "é", "abab", "è"], [9, 1, 9, 1], k=100))
        for _ in range(10)
    ]
    unique_text = make_random_text(1002, 30).replace("é", "e").replace("ß", "s")
    texts += [
        f"<{unique_text[:40]}>",
        f"[{unique_text[:40]}]",
        f"<{unique_text[50:89]}>",
        f"[{unique_text[50:89]}]",
        "z" * 40,
        "y" * 41,
    ]
    return list(
        enumerate(
            [*texts, unique_text[100:120], unique_text[120:140], unique_text[100:140]]
        )
    )


@pytest.mark.parametrize("seed", range(30))
def test_interval_tree_finds_all_occurrences_of_each_maximal_repeat(seed):
    rng = random.Random(seed)
    contexts = {
        tuple(bytes(rng.choices(b"ab", k=rng.randint(0, 5))) for _ in "lr")
        for _ in range(12)
    }
    strings, anchors = zip(
        *((left + b"#" + right, len(left)) for left, right in sorted(contexts))
    )
    copy_counts = rng.choices([1, 1, 2], k=len(strings))
    members_by_substring = defaultdict(list)
    for member, (string, anchor) in enumerate(zip(strings, anchors)):
        for left_len, right_len in itertools.product(
            range(anchor + 1), range(1, len(string) - anchor + 1)
        ):
            members_by_substring[
                left_len, right_len, string[anchor - left_len : anchor + right_len]
            ].append(member)
    max_extents = {
        tuple(members): key[:2] for key, members in sorted(members_by_substring.items())
    }
    repeat_extents = {
        members: extent
        for members, extent in max_extents.items()
        if sum(copy_counts[member] for member in members) > 1
    }
    expected = [
        (*extent, list(members))
        for members, extent in repeat_extents.items()
        if sum(extent) >= 4
    ]
    actual = [
        (*extent, sorted(members))
        for *extent, members in maximal_repeats(strings, anchors, copy_counts, 4)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("max_bucket_segments", [1000, 2])
def test_remove_repeats_matches_brute_force_regardless_of_bucket_size(
    spark, max_bucket_segments
):
    long_text = make_random_text(9004, 30_000)
    rows = [
        *make_overlapping_rows(),
        *make_edge_case_rows(),
        (500, long_text[28_000:70_000]),
    ]
    assert_rows(
        remove_repeats(documents(spark, rows), 40, max_bucket_segments),
        reference_remove_repeats(rows, 40),
    )


def test_repeated_passage_and_enclosing_duplicates_form_separate_groups(spark):
    prefix, passage, suffix = (
        make_random_text(n, 300).encode("ascii", "replace")[:1000].decode()
        for n in range(3)
    )
    rows = [
        (1, prefix + passage + suffix),
        (2, prefix + passage + suffix),
        (3, f"AB{passage}C{passage}"),
        (4, "other"),
    ]
    actual = repeat_groups(documents(spark, rows), 40).collect()
    assert len({row.group for row in actual}) == 2
    passage_rows = [
        (4, 1, 1000, 1000),
        (4, 2, 1000, 1000),
        (4, 3, 2, 1000),
        (4, 3, 1003, 1000),
    ]
    assert_rows(
        [row[1:] for row in actual], [(2, 1, 0, 3000), (2, 2, 0, 3000), *passage_rows]
    )


def test_groups_are_maximal_and_complete_and_cover_removed_spans(spark):
    rows = make_overlapping_rows()
    groups = defaultdict(set)
    covered_offsets = defaultdict(set)
    texts = {doc_id: text.encode() for doc_id, text in rows}
    for group, count, doc_id, start, length in repeat_groups(
        documents(spark, rows), 40
    ).collect():
        groups[group, count, texts[doc_id][start : start + length]].add((doc_id, start))
        covered_offsets[doc_id].update(range(start, start + length))
    for (_, count, substring), occurrences in groups.items():
        matching_texts = {
            doc_id: text for doc_id, text in texts.items() if substring in text
        }
        expected_occurrences = {
            (n, pos)
            for n, text in matching_texts.items()
            for pos in range(len(text))
            if text.startswith(substring, pos)
        }
        assert occurrences == expected_occurrences and count == len(occurrences) > 1
        for offset in (-1, len(substring)):
            extensions = {
                texts[doc_id][start + offset : start + offset + 1]
                for doc_id, start in occurrences
            }
            assert len(extensions) > 1 or b"" in extensions
    window_counts = Counter(
        text[pos : pos + 40] for text in texts.values() for pos in range(len(text) - 39)
    )
    reported_windows = {
        (substring[pos : pos + 40], count)
        for _, count, substring in groups
        for pos in range(len(substring) - 39)
    }
    assert {
        entry for entry in window_counts.items() if entry[1] > 1
    } <= reported_windows
    assert len({substring for _, _, substring in groups}) == len(groups)
    for doc_id, _, spans, _ in reference_remove_repeats(rows, 40):
        assert covered_offsets[doc_id] == {
            pos for span in spans for pos in range(*span)
        }


def test_repeat_extension_joins_only_texts_with_repeats(spark, monkeypatch):
    def count_and_join(requests_df, texts_df):
        join_input_counts.append(texts_df.count())
        return original_join(requests_df, texts_df)

    join_input_counts = []
    original_join = repeats._with_texts
    duplicate_text = random.Random(0).randbytes(300).hex()
    monkeypatch.setattr(repeats, "_with_texts", count_and_join)
    unique_rows = [(n, random.Random(n).randbytes(100).hex()) for n in range(4, 400)]
    actual = repeat_groups(
        documents(
            spark,
            [
                (1, duplicate_text),
                (2, duplicate_text),
                (3, duplicate_text[:400]),
                *unique_rows,
            ],
        ),
        40,
    ).collect()
    assert_rows(
        [row[1:] for row in actual],
        [(2, 1, 0, 600), (2, 2, 0, 600), *((3, n, 0, 400) for n in (1, 2, 3))],
    )
    assert len(join_input_counts) == 3 and max(join_input_counts) < 60


def test_repeat_removal_query_matches_reference_on_sample_data(spark, tiny):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in reference_remove_repeats(
            read_sample_rows(tiny), 400
        )
    ]
    assert_rows(queries.repeat_removal(spark, tiny), expected)


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
