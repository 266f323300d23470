"""Compile a SentencePiece BPE model into a deterministic transducer whose transitions emit token counts.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of
its own text (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). A text's last token is thus
the unique piece that is a suffix of it and can follow the last token of the remaining prefix. To find
that piece, it is enough to track the preceding token and token count for each suffix that can still
be extended into a piece. Piece length is bounded, so the number of such states is finite.

There are too many states to enumerate, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# A suffix of the text, the token before it, and the number of preceding tokens not yet emitted.
Thread = tuple[str, str, int]
# Threads ordered from the longest suffix to the empty one. There are none before a text's first character.
State = tuple[Thread, ...]

START_STATE: State = ()

# End-of-text symbol. Symbols 1 to 4 are out-of-vocabulary characters of that many UTF-8 bytes.
END = 0
_FIRST_CHARACTER = 5

# A transition is packed into one integer: the emitted count in this many low bits, the next state id above them.
_COUNT_BITS = 8
_SLOT_BITS = 22
_SLOT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PieceModel:
    """A BPE vocabulary with a score per piece. Merges that produce higher-scoring pieces are applied first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.scores = dict(scores)

    @classmethod
    def from_file(cls, path: str | Path) -> PieceModel:
        """Load a BPE model with byte fallback that normalizes only spaces. Only the driver needs the file."""
        processor = SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            index
            for index in range(len(processor))
            if not any(check(index) for check in reserved_checks)
        ]
        model = cls(
            {
                processor.id_to_piece(index): processor.get_score(index)
                for index in normal_ids
            }
        )
        probe = " Unbelievably  ﬁne\tTokenizations "
        normalized = SPACE + probe.replace(" ", SPACE)
        if (
            not processor.is_byte(processor.piece_to_id("<0x00>"))
            or processor.normalize(probe) != normalized
            or len(processor.encode(probe))
            != sum(map(model.width, model.merge(normalized)))
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and identity normalization"
            )
        return model

    def width(self, token: str) -> int:
        """Return the number of ids a token encodes to: one, or one per byte if it is out of vocabulary."""
        return 1 if token in self.scores else len(token.encode())

    def merge(self, text: str) -> list[str]:
        """Tokenize a short text with the naive BPE merge algorithm."""
        tokens = list(text)
        while merges := [
            (-self.scores[left + right], index)
            for index, (left, right) in enumerate(pairwise(tokens))
            if left + right in self.scores
        ]:
            _, index = min(merges)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return tokens

    @cached_property
    def transducer(self) -> Transducer:
        """The per-process transducer, which caches compiled transitions across tasks."""
        return Transducer(self)


class Transducer:
    """A finite-state transducer with integer state ids and vectorized transition lookup."""

    def __init__(self, model: PieceModel, capacity: int = 600_000) -> None:
        self._model = model
        self._capacity = capacity
        self._growing = {
            piece[:length] for piece in model.scores for length in range(1, len(piece))
        }
        self._adjacent = {
            left + right for piece in model.scores for left, right in pairwise(piece)
        }
        self._characters = sorted({SPACE, *"".join(model.scores)})
        self._alphabet = _FIRST_CHARACTER + len(self._characters)
        self._symbols = np.repeat(
            np.arange(1, 5, dtype=np.int32),
            np.diff([0, 0x80, 0x800, 0x10000, 0x110000]),
        )
        self._symbols[list(map(ord, self._characters))] = np.arange(
            _FIRST_CHARACTER, self._alphabet
        )
        self._symbols[ord(" ")] = self._symbols[ord(SPACE)]
        self._forget()

    def _forget(self) -> None:
        self.states: list[State] = [START_STATE]
        self._numbers = {START_STATE: 0}
        self._threads: dict[Thread, Thread] = {}
        self._neighbours: dict[tuple[str, str], bool] = {}
        self._transitions: dict[int, int] = {}
        # Direct-mapped cache of the latest transition per hash slot, stored in NumPy arrays for vectorized lookup.
        self._slot_keys = np.full(1 << _SLOT_BITS, -1, np.int64)
        self._slot_transitions = np.zeros(1 << _SLOT_BITS, np.uint32)

    def trim(self) -> None:
        """Clear the caches if more than ``capacity`` transitions are compiled, invalidating existing state ids."""
        if len(self._transitions) > self._capacity:
            self._forget()

    def number(self, state: State) -> int:
        """Return the state's id (its index in :attr:`states`), registering the state if it is new."""
        state_id = self._numbers.get(state)
        if state_id is None:
            state = tuple(self._threads.setdefault(thread, thread) for thread in state)
            state_id = self._numbers[state] = len(self.states)
            self.states.append(state)
        return state_id

    def symbols(self, text: str) -> np.ndarray:
        """Map each character to its input symbol."""
        return self._symbols[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state id and emitted token count for each (state id, symbol) pair."""
        keys = states.astype(np.int64) * self._alphabet + symbols
        slots = (
            keys.view(np.uint64) * _SLOT_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        transitions = self._slot_transitions[slots]
        misses = np.flatnonzero(self._slot_keys[slots] != keys)
        if len(misses):
            transitions[misses] = list(map(self._transition, keys[misses].tolist()))
            updated, first = np.unique(slots[misses], return_index=True)
            self._slot_keys[updated], self._slot_transitions[updated] = (
                keys[misses[first]],
                transitions[misses[first]],
            )
        return transitions >> _COUNT_BITS, transitions.astype(np.uint8)

    def _transition(self, key: int) -> int:
        transition = self._transitions.get(key)
        if transition is None:
            state_id, symbol = divmod(key, self._alphabet)
            next_state, count = self._compile(self.states[state_id], symbol)
            transition = self._transitions[key] = (
                self.number(next_state) << _COUNT_BITS | count
            )
        return transition

    def _compile(self, state: State, symbol: int) -> tuple[State, int]:
        if symbol == END:
            return START_STATE, state[-1][2] if state else 0
        # SentencePiece prepends a space (the dummy prefix) to every non-empty text.
        state = state or self._read((("", "", 0),), SPACE)
        if symbol < _FIRST_CHARACTER:
            return (("", "", 0),), state[-1][2] + symbol
        threads = self._read(state, self._characters[symbol - _FIRST_CHARACTER])
        emitted = min(pending for _, _, pending in threads)
        return (
            tuple(
                (suffix, prev_token, pending - emitted)
                for suffix, prev_token, pending in threads
            ),
            emitted,
        )

    def _read(self, state: State, character: str) -> State:
        _, last_token, count = state[-1]
        if last_token[-1:] + character not in self._adjacent:
            # No piece spans this boundary, so the earlier context can be discarded.
            state = (("", "", count),)
        extended = [
            (suffix + character, prev_token, pending)
            for suffix, prev_token, pending in state
        ]
        last_token, _, count = next(
            thread for thread in extended if self._may_follow(thread[1], thread[0])
        )
        active_threads = (thread for thread in extended if thread[0] in self._growing)
        return (
            *active_threads,
            ("", last_token, count + self._model.width(last_token)),
        )

    def _may_follow(self, prev_token: str, token: str) -> bool:
        if len(token) > 1 and token not in self._model.scores:
            return False
        is_valid = self._neighbours.get((prev_token, token))
        if is_valid is None:
            is_valid = self._neighbours[prev_token, token] = (
                self._model.merge(prev_token + token)[-1] == token
            )
        return is_valid
