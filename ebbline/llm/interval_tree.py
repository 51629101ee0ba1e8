"""Find maximal repeats among strings that share an anchor, using the LCP interval tree of an enhanced suffix array.

The suffix array holds each string's suffix starting at its anchor. A stack-based scan of the longest common prefix
(LCP) array visits each interval of suffixes that share a prefix (Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Repeat(NamedTuple):
    """A repeat whose members share ``before`` bytes preceding the anchor and ``after`` bytes starting at it."""

    before: int
    after: int
    members: list[int]


def common_prefix(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    return (
        length
        - (
            (
                int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
            ).bit_length()
            + 7
        )
        // 8
    )


def prefix_intervals(
    strings: Sequence[bytes],
    counts: Sequence[int],
    members: Sequence[int],
    min_depth: int,
) -> Iterator[tuple[int, list[int]]]:
    """Yield the depth and members of each LCP interval whose common prefix has at least ``min_depth`` bytes.

    A string that occurs more than once forms an interval by itself, unless it is a prefix of another string.
    """
    order = sorted(members, key=strings.__getitem__)
    lcp = [-1, *(common_prefix(strings[a], strings[b]) for a, b in pairwise(order)), -1]
    stack = [(-1, 0)]
    for rank, member in enumerate(order):
        length, start = len(strings[member]), rank
        if (
            counts[member] > 1
            and length >= min_depth
            and length > max(lcp[rank], lcp[rank + 1])
        ):
            yield length, [member]
        while lcp[rank + 1] < stack[-1][0]:
            depth, start = stack.pop()
            if depth >= min_depth:
                yield depth, order[start : rank + 1]
        if lcp[rank + 1] > stack[-1][0]:
            stack.append((lcp[rank + 1], start))


def _is_diverse(strings: Sequence[bytes], members: list[int], depth: int) -> bool:
    """Return whether the members cannot all be extended by the same byte at this depth."""
    extensions = {strings[member][depth : depth + 1] for member in members}
    return len(extensions) > 1 or b"" in extensions


def maximal_repeats(
    strings: Sequence[bytes],
    anchors: Sequence[int],
    counts: Sequence[int],
    min_length: int,
) -> Iterator[Repeat]:
    """Yield every maximal repeat that spans the anchor and has at least ``min_length`` bytes.

    A repeat is maximal if extending it would lose a member. A left-diverse interval is already maximal. Any other is
    extended left until it branches, and each branch is extended further, so the reversed left contexts form their
    own interval tree. Branches contained in a child interval are handled by that child.
    """
    suffixes = [string[anchor:] for string, anchor in zip(strings, anchors)]
    left_contexts = [string[:anchor][::-1] for string, anchor in zip(strings, anchors)]
    for right_len, interval in prefix_intervals(
        suffixes, counts, range(len(strings)), min_length - max(anchors)
    ):
        candidates = [
            member for member in interval if anchors[member] + right_len >= min_length
        ]
        for left_len, left_diverse in prefix_intervals(
            left_contexts, counts, candidates, min_length - right_len
        ):
            if _is_diverse(suffixes, left_diverse, right_len):
                yield Repeat(left_len, right_len, left_diverse)
