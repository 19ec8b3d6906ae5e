"""Byte-pair encoding as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible, that
is, encodes to the same two tokens in isolation (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). This defines a nondeterministic transducer that matches bytes against
vocabulary prefixes and may end a token wherever it is compatible with the previous one. Each
deterministic state is the set of active candidate tokenizations, each with its pending tokens.
The candidates' common prefix is emitted immediately, so the lookahead depends on the vocabulary
and not on the input length.
"""

import math
from itertools import pairwise

Tokens = tuple[int, ...]
# A candidate tokenization: its pending tokens and the bytes read so far of the next token.
Guess = tuple[Tokens, bytes]

# Transition cache limit, about 100 MB. When full, the cache is cleared and rebuilt on demand.
MAX_TRANSITIONS = 300_000

_NO_TOKEN = -1


class Transducer:
    """BPE encoder. ``ranks`` must include every single byte, and lower ranks merge first."""

    def __init__(
        self, ranks: dict[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._spellings = {rank: token_bytes for token_bytes, rank in ranks.items()}
        self._prefixes = {
            token_bytes[:end]: _NO_TOKEN
            for token_bytes in ranks
            for end in range(2, len(token_bytes))
        } | ranks
        self._histories: dict[int, list[tuple[float, bytes, bytes]]] = {}
        # State IDs are multiples of 256, so state + byte is a unique transition key.
        self._transitions: dict[int, tuple[int, Tokens]] = {}
        self._numbers: dict[tuple[Guess, ...], int] = {}
        self._guesses: list[tuple[Guess, ...]] = []
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece of text. A piece found in the vocabulary becomes a single token."""
        exact_match = self._ranks.get(piece)
        if exact_match is not None:
            return [exact_match]
        tokens, pending = self.read(piece)
        tokens += pending
        return tokens

    def read(self, data: bytes) -> tuple[list[int], Tokens]:
        """Return the finalised tokens and the pending tokens to append if the input ends here."""
        state = 0
        tokens = []
        get_transition = self._transitions.get
        for byte in data:
            state, emitted = get_transition(state + byte) or self._determinise(
                state, byte
            )
            if emitted:
                tokens += emitted
        return tokens, self._guesses[state >> 8][-1][0]

    def _determinise(self, state: int, byte: int) -> tuple[int, Tokens]:
        candidates = self._guesses[state >> 8]
        prefixes = self._prefixes
        symbol = byte.to_bytes()
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._number(candidates)
        active, completed = [], None
        for pending, prefix in candidates:
            prefix += symbol
            token = prefixes.get(prefix)
            if token is not None:
                active.append((pending, prefix))
                # Encodings are unique, so exactly one candidate can end a token here. The last is the fallback.
                if (
                    completed is None
                    and token != _NO_TOKEN
                    and (prefix == symbol or self._may_follow(pending, token))
                ):
                    completed = (*pending, token)
        active.append((completed, b""))
        common_prefix = active[0][0]
        for pending, _ in active:
            while pending[: len(common_prefix)] != common_prefix:
                common_prefix = common_prefix[:-1]
        if common_prefix:
            active = [
                (pending[len(common_prefix) :], prefix) for pending, prefix in active
            ]
        transition = self._transitions[state + byte] = (
            self._number(tuple(active)),
            common_prefix,
        )
        return transition

    def _may_follow(self, pending: Tokens, token: int) -> bool:
        """Replay the merges of two adjacent tokens in rank order and check that none crosses their boundary."""
        right = self._histories.get(token) or self._history(token)
        if not right or not pending:
            return bool(right)
        left = self._histories.get(pending[-1]) or self._history(pending[-1])
        left_index = right_index = 0
        while True:
            left_rank, _, last = left[left_index]
            right_rank, first, _ = right[right_index]
            boundary_rank = self._ranks.get(last + first)
            if (
                boundary_rank is not None
                and boundary_rank < left_rank
                and boundary_rank <= right_rank
            ):
                return False
            if right_rank < left_rank:
                right_index += 1
            elif left_rank < math.inf:
                left_index += 1
            else:
                return True

    def _history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return (rank, first part, last part) before each merge of a token, or an empty list if it is unreachable."""
        parts = [byte.to_bytes() for byte in self._spellings[token]]
        history = []
        while len(parts) > 1:
            rank, index = min(
                (self._ranks.get(a + b, math.inf), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        self._histories[token] = [*history, (math.inf, parts[0], parts[0])]
        return self._histories[token]

    def _number(self, candidates: tuple[Guess, ...]) -> int:
        state = self._numbers.setdefault(candidates, len(self._guesses) << 8)
        if state >> 8 == len(self._guesses):
            self._guesses.append(candidates)
        return state

    def _forget(self) -> None:
        for table in (self._transitions, self._numbers, self._guesses):
            table.clear()
        self._number((((), b""),))
