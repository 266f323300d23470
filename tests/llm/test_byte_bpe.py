"""Test byte-level BPE against tiktoken and a naive reference implementation."""

from __future__ import annotations

import random
import tracemalloc
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException

from tallystar.llm.batches import PieceCache
from tallystar.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode, round_trip
from tallystar.llm.pair_tree import merge_pairs
from tallystar.llm.queries import (
    BYTE_BPE_RANKS_FILE,
    bpe_round_trip_digests,
    resolve_tokenizer_path,
)
from tests.compare import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, generate_random_texts


def build_reference_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def encode_to_lists(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))


@pytest.mark.parametrize("file", [BYTE_BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(file):
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(file))
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_random_texts(3000)
    assert encode_to_lists(vocabulary, texts) == build_reference_encoding(
        vocabulary
    ).encode_ordinary_batch(texts)


def test_unicode_splitting_matches_tiktoken(vocabulary):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x40000, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{character}'s 1{character}.\n\n{character}" for character in characters]
    reference = build_reference_encoding(vocabulary)
    assert encode_to_lists(vocabulary, texts) == list(
        map(reference.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_both_tree_implementations_merge_leftmost_lowest_rank_pair(seed):
    rng = random.Random(seed)
    multibyte_tokens = rng.sample(
        [bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)],
        30,
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }

    def naive_encode(piece: bytes) -> list[int]:
        tokens = [bytes([byte]) for byte in piece]
        while pairs := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(tokens))
            if a + b in ranks
        ]:
            _, index = min(pairs)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return [ranks[token] for token in tokens]

    pieces = [bytes(rng.choices(b"ab", k=size)) for size in range(6, 90)]
    expected = list(map(naive_encode, pieces))
    assert [merge_pairs(piece, ranks) for piece in pieces] == expected
    assert (
        encode_to_lists(Vocabulary(ranks), [piece.decode() for piece in pieces])
        == expected
    )


def test_full_cache_evicts_entries_and_still_encodes_all_pieces():
    miss_counts = []
    cache = PieceCache(
        lambda pieces: miss_counts.append(len(pieces))
        or [piece.upper() for piece in pieces],
        capacity=2000,
    )
    pieces = [b"w%d" % number for number in range(100)]
    for _ in range(2):
        assert cache.encode_runs(pa.array(pieces), np.array([0, 100])).to_pylist() == [
            b"".join(pieces).upper()
        ]
    assert miss_counts[0] == 100 and 80 < miss_counts[1] < 100


def test_edge_case_rows_round_trip(documents, vocabulary):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 400_000)]),
        (None, "no id"),
        (4, "a"),
        (4, "a"),
    ]
    reference = build_reference_encoding(vocabulary)
    encoded_df = encode(documents(input_rows), vocabulary, verify=True)
    expected = [
        (doc_id, reference.encode_ordinary(text or "")) for doc_id, text in input_rows
    ]
    assert rows(encoded_df) == sort_rows(
        (doc_id, len(tokens), tokens) for doc_id, tokens in expected
    )
    assert rows(decode(encoded_df, vocabulary)) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in input_rows
    )


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(unhex('61FF62')) AS text")
    assert rows(round_trip(invalid_df, vocabulary), "decoded") == [("a�b".encode(),)]


def test_unknown_ids_decode_to_null(frame, vocabulary):
    encoded_df = frame(
        "doc_id long, ids array<int>",
        enumerate([[64], [], None, [64, 50256], [-5], [None], [10**6]]),
    )
    assert [text for _, text in rows(decode(encoded_df, vocabulary))] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_verified_encoding_raises_on_round_trip_mismatch(documents):
    ambiguous_vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"cd": 256}
    )
    assert rows(encode(documents([(1, "cd")]), ambiguous_vocabulary, verify=True)) == [
        (1, 1, [256])
    ]
    with pytest.raises(PythonException, match="do not decode to their text"):
        encode(
            documents([(1, "cd"), (2, "ab")]), ambiguous_vocabulary, verify=True
        ).collect()


def test_empty_input_returns_no_rows(documents, vocabulary):
    assert rows(decode(encode(documents([]), vocabulary), vocabulary)) == []


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_sample_digests_match_tiktoken(spark, sample_folder, sample_texts, vocabulary):
    expected_ids = build_reference_encoding(vocabulary).encode_ordinary_batch(
        list(sample_texts.values())
    )
    assert rows(bpe_round_trip_digests(spark, sample_folder)) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(sample_texts.items(), expected_ids)
    ]


def test_merging_long_piece_has_bounded_memory_overhead():
    piece = b"ab" * 5000
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"abab": 3}
    tracemalloc.start()
    try:
        assert merge_pairs(piece, ranks) == [3] * 2500
        assert tracemalloc.get_traced_memory()[1] < 40 * len(piece)
    finally:
        tracemalloc.stop()
