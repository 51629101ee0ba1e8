"""State machines for byte-level BPE: encoding bytes to tokens, and decoding bytes to characters."""

import base64
from functools import lru_cache

Tokens = tuple[int, ...]

# A candidate tokenization of the bytes since the last emitted token: complete tokens plus a prefix of the next.
Reading = tuple[Tokens, bytes]

MAX_TRANSITIONS = 400_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line. The rank is also the token id."""
    fields = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


class MergeTransducer:
    """Single-pass BPE encoder implemented as a finite-state transducer.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is. This defines a nondeterministic
    automaton that guesses token boundaries and validates adjacent pairs. Each state here is the set of remaining
    candidate tokenizations, and a token is emitted once all candidates start with it. The lookahead depends on the
    vocabulary, not on the text. States are built lazily, and the whole cache is cleared when it reaches
    ``max_transitions`` transitions.
    """

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = MAX_TRANSITIONS):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._openings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._is_encoding = lru_cache(maxsize=1 << 16)(self._survives_merging)
        self._numbers: dict[tuple[Reading, ...], int] = {}
        self._states: list[tuple[Reading, ...]] = []
        self._transitions: dict[int, tuple[int, Tokens]] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece of text. A piece that is in the vocabulary maps directly to that token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        state = 0
        tokens = []
        get_transition = self._transitions.get
        for byte in piece:
            state, emitted = get_transition(state << 8 | byte) or self.step(state, byte)
            tokens += emitted
        # A state's first candidate is the one with no partial token.
        tokens += self._states[state][0][0]
        return tokens

    def step(self, state: int, byte: int) -> tuple[int, Tokens]:
        """Build the transition from ``state`` (0 is the initial state) and return the next state and emitted tokens."""
        extended = [
            (tokens, prefix + bytes([byte])) for tokens, prefix in self._states[state]
        ]
        completions = (
            (*tokens, self._ranks[prefix])
            for tokens, prefix in extended
            if prefix in self._ranks
        )
        encoding = next(
            tokens for tokens in completions if self._is_encoding(tokens[-2:])
        )
        candidates = [
            (encoding, b""),
            *(candidate for candidate in extended if candidate[1] in self._openings),
        ]
        n_common = len(encoding)
        for tokens, _ in candidates:
            while tokens[:n_common] != encoding[:n_common]:
                n_common -= 1
        next_candidates = tuple(
            (tokens[n_common:], prefix) for tokens, prefix in candidates
        )
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            return self._number(next_candidates), encoding[:n_common]
        return self._transitions.setdefault(
            state << 8 | byte, (self._number(next_candidates), encoding[:n_common])
        )

    def _survives_merging(self, tokens: Tokens) -> bool:
        """Check whether BPE-merging the bytes of one or two tokens, lowest rank first, reproduces those tokens."""
        expected = [self._spelling[token] for token in tokens]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while True:
            pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
            merges = [
                (self._ranks[pair], index, pair)
                for index, pair in pairs
                if pair in self._ranks
            ]
            if not merges:
                return parts == expected
            _, index, pair = min(merges)
            parts[index : index + 2] = [pair]

    def _number(self, candidates: tuple[Reading, ...]) -> int:
        state_id = self._numbers.setdefault(candidates, len(self._states))
        if state_id == len(self._states):
            self._states.append(candidates)
        return state_id

    def _forget(self) -> None:
        for cache in (self._numbers, self._states, self._transitions):
            cache.clear()
        self._number((((), b""),))


# Well-formed UTF-8 sequences per the Unicode standard: a lead byte range and its continuation byte ranges.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: continuations
    for lead_bytes, continuations in _UTF8_SEQUENCES
    for byte in lead_bytes
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers an incomplete character until its last byte arrives.

    The state is the list of continuation byte ranges still expected. Invalid bytes are replaced with U+FFFD, and
    the output does not depend on how the input is chunked.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        data = self._held + data
        expected_ranges, n_pending = (), 0
        # UTF-8 resynchronizes at every lead byte, so the last few bytes alone determine the state.
        for byte in data[-_MAX_PENDING_BYTES:]:
            if expected_ranges and byte in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
                n_pending = n_pending + 1
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        n_complete = len(data) - n_pending if expected_ranges else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        pending, self._held = self._held, b""
        return "\ufffd" if pending else ""
