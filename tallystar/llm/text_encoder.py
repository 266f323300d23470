"""Apply a file of the ``tokenizers`` library to batches of texts."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallystar.llm.batches import (
    PieceCache,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    split_words,
)


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding. Executors need not see the file."""

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of each text's ids."""
        encoded = list(map(self._ids, texts.to_pylist()))
        return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))


class WordEncoder(TextEncoder):
    """A :class:`TextEncoder` that puts each distinct word through the library only once.

    It suits tokenizers that drop white space, mark the ends of words and part letters from a full stop
    or comma. Any other is refused.
    """

    _WORDS_PER_CALL = 64

    def __init__(self, path: str | Path) -> None:
        super().__init__(path)
        probe = " Two\n\twords,  or three. It's 1,024...  "
        if not np.array_equal(self.encode(pa.array([probe]))[0], self._ids(probe)):
            raise ValueError(f"{path} does not encode each word on its own")

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_words)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.array([(token or "").endswith(suffix) for token in tokens])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Words of letters share calls, and are told apart by their end marks if each has just one."""
        plain = list(filter(str.isalpha, words))
        step = self._WORDS_PER_CALL
        calls = (
            " ".join(plain[first : first + step])
            for first in range(0, len(plain) + 1, step)
        )
        ids = np.concatenate(list(map(self._ids, calls)))
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        encodings = unflatten_bytes(ids, 4 * np.append(0, ends)).to_numpy(
            zero_copy_only=False
        )
        known = dict(zip(plain, encodings)) if len(encodings) == len(plain) else {}
        return [known.get(word) or self._ids(word).tobytes() for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of each text's ids."""
        data, offsets = flatten_bytes(
            self._cache.encode_runs(*split_words(_add_space_before_punctuation(texts)))
        )
        return data.view("<u4"), offsets // 4


def _add_space_before_punctuation(texts: pa.Array) -> pa.Array:
    """Put a space between a lower-case letter and a full stop or comma, which leaves fewer distinct words."""
    data, offsets = flatten_bytes(texts)
    stops = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    stops = stops[(data[stops - 1] >= ord("a")) & (data[stops - 1] <= ord("z"))]
    return unflatten_bytes(
        np.insert(data, stops, ord(" ")), offsets + np.searchsorted(stops, offsets)
    ).view(pa.string())
