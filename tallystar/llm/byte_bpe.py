"""Byte-level BPE encoding and decoding using a token rank file.

Text is pre-tokenized with :data:`SPLIT_PATTERN`, and each match is merged independently using the segment
trees in :mod:`tallystar.llm.pair_tree`, so even very long matches are encoded without splitting. No shuffle
is required, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallystar.llm.batches import (
    Batches,
    PieceCache,
    concat_by_offsets,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    slices,
)
from tallystar.llm.documents import named, sanitized_text
from tallystar.llm.pair_tree import NO_RANK, merge_pairs_vectorized, merge_pairs

# The pre-tokenization pattern that the public 50,000-token vocabularies were trained with.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer matches are merged individually because they would stall the rest of the vectorized batch.
_VECTORIZED_MERGE_MAX_BYTES = 64

_LETTER, _PUNCTUATION, _OTHER, _SPACE, _MAYBE_SPACE = range(5)
_BYTE_CLASS = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASS[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASS[list(string.whitespace.encode())] = _SPACE
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_BYTE_CLASS[[0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE


@cache
def _too_new() -> frozenset[str]:
    """Return the letters and numbers that ``regex`` recognizes but ``tiktoken``'s older Unicode version lacks.

    Rank files follow ``tiktoken``'s pre-tokenization, which treats these characters as symbols.
    """
    alnum_pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alnum_chars = "".join(regex.findall(f"{alnum_pattern}+", all_chars))
    matcher = tiktoken.Encoding(
        "classes", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alnum_chars).difference(
        bytes(matcher.encode_ordinary(alnum_chars)).decode()
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at guaranteed match boundaries so that the regex runs once per distinct chunk.

    A match always starts at the last whitespace character before other text, and at punctuation after a letter.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASS[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] < _SPACE)
    is_boundary[offsets[1:] - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _PUNCTUATION
    )
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


class Vocabulary:
    """BPE vocabulary that maps each token's bytes to its rank, which is also its token ID."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self._too_new = _too_new()

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. Only the driver needs access to it."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_chunks)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )

    @cached_property
    def _merges(self) -> pd.Series:
        """Rank of each mergeable token pair, indexed by the two token IDs packed into one integer."""
        ranks = self.ranks
        return pd.Series(
            {
                ranks[token[:split]] << 32 | ranks[token[split:]]: rank
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            }
            | {-1: NO_RANK}
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.to_numpy()[
            self._merges.index.get_indexer(left << 32 | right)
        ]

    def _matches(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return SPLIT_PATTERN.findall(text)
        masked = "".join("?" if char in self._too_new else char for char in text)
        return [
            text[match.start() : match.end()]
            for match in SPLIT_PATTERN.finditer(masked)
        ]

    def _encode_chunks(self, chunks: list[bytes]) -> np.ndarray:
        matches = [
            match.encode()
            for chunk in chunks
            for match in self._matches(chunk.decode())
        ]
        data, offsets = flatten_bytes(pa.array(matches, pa.binary()))
        lengths = np.diff(offsets)
        use_scalar = (lengths > _VECTORIZED_MERGE_MAX_BYTES) | np.fromiter(
            map(self.ranks.__contains__, matches), bool
        )
        vectorized_mask = np.repeat(~use_scalar, lengths)
        byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        tokens = np.full(len(data), -1, "<i4")
        tokens[vectorized_mask] = merge_pairs_vectorized(
            byte_ids[data[vectorized_mask]],
            lengths_to_offsets(lengths[~use_scalar]),
            self._pair_ranks,
        )
        for index in np.flatnonzero(use_scalar):
            match = matches[index]
            ids = (
                [self.ranks[match]]
                if match in self.ranks
                else merge_pairs(match, self.ranks)
            )
            tokens[offsets[index] :][: len(ids)] = ids
        token_offsets = lengths_to_offsets(tokens >= 0)[
            lengths_to_offsets(list(map(len, chunks)))
        ]
        return unflatten_bytes(tokens[tokens >= 0], 4 * token_offsets).to_numpy(
            zero_copy_only=False
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return a flat array of token IDs with per-text offsets."""
        data, offsets = flatten_bytes(
            self._cache.encode_runs(*_split_into_chunks(texts))
        )
        return data.view("<i4"), offsets // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each offset-delimited sequence of token IDs to bytes, or to null if it has an unknown ID."""
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        cumulative_nulls = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        return pc.if_else(
            np.diff(cumulative_nulls) == 0, concat_by_offsets(tokens, offsets), None
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row without special tokens, returning the ``keep`` columns, ``n_tokens`` and ``ids``.

    If ``verify`` is set, decode all token IDs and fail the job if any result differs from its input text.

    Null or empty text produces no tokens. Duplicate rows and rows with a null ``doc_id`` are encoded as usual.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slices(batches):
            ids, offsets = broadcast_vocab.value.encode(batch["text"])
            if verify and not broadcast_vocab.value.decode(ids, offsets).equals(
                batch["text"].cast(pa.binary())
            ):
                raise ValueError(
                    "token ids do not decode to their text; does the vocabulary use a rank twice?"
                )
            id_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
            yield pa.record_batch(
                {"kept": batch["kept"], "n_tokens": np.diff(offsets), "ids": id_lists}
            )

    input_df = docs.select(struct(*map(named, keep)).alias("kept"), sanitized_text())
    schema = f"{input_df.select('kept').schema.toDDL()}, n_tokens long, ids array<int>"
    return map_batches(input_df, encode_batches, schema).select(
        "kept.*", "n_tokens", "ids"
    )


def decode(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` bytes, which are null if ``ids`` is null or has an unknown ID."""
    broadcast_vocab = encoded_docs.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            id_lists = batch["ids"].fill_null([-1])
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": broadcast_vocab.value.decode(ids, offsets),
                }
            )

    return map_batches(
        encoded_docs.select(col("doc_id").cast("long"), "ids"),
        decode_batches,
        "doc_id long, decoded binary",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, returning ``doc_id``, ``n_tokens``, ``ids``, ``decoded``.

    Here ``ids`` is a binary column of little-endian 32-bit integers, which Spark can hash directly.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in slices(batches):
            ids, offsets = broadcast_vocab.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": unflatten_bytes(ids, 4 * offsets),
                    "decoded": broadcast_vocab.value.decode(ids, offsets),
                }
            )

    input_df = docs.select(col("doc_id").cast("long"), sanitized_text())
    return map_batches(
        input_df,
        round_trip_batches,
        "doc_id long, n_tokens long, ids binary, decoded binary",
    )
