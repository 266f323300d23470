"""Tests for the token-counting transducer, using SentencePiece as the reference."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallystar.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    document_token_counts,
    resolve_tokenizer_path,
)
from tallystar.llm.token_counts import count_tokens_per_text, count_tokens, prefix_scan
from tallystar.llm.transducer import SPACE, PieceModel, Transducer
from tests.compare import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, generate_random_texts


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.from_file(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )


@pytest.mark.parametrize(
    ("chunk_length", "capacity"), [(256, 10**6), (7, 10**6), (5, 100)]
)
def test_counts_match_sentencepiece_regardless_of_chunk_boundaries(
    model, library, chunk_length, capacity
):
    rng = random.Random(chunk_length)
    pieces = list(model.scores)
    concatenated_pieces = ["".join(rng.choices(pieces, k=8)) for _ in range(300)]
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + generate_random_texts(1000)
        + concatenated_pieces
    )
    counts = count_tokens_per_text(
        Transducer(model, capacity), pa.array(texts), chunk_length
    )
    assert counts.tolist() == list(map(len, library.encode(texts)))


@pytest.mark.parametrize("seed", range(5))
def test_counts_match_reference_merge_with_tied_and_out_of_order_scores(seed):
    rng = random.Random(seed)
    multichar_pieces = rng.sample(
        [
            "".join(piece)
            for size in range(2, 5)
            for piece in product(f"ab{SPACE}", repeat=size)
        ],
        50,
    )
    model = PieceModel(
        {piece: -rng.randrange(8) for piece in ["a", "b", SPACE, *multichar_pieces]}
    )
    texts = ["".join(rng.choices(f"aab{SPACE}", k=size)) for size in range(1, 120)]
    expected = [len(model.merge(SPACE + text)) for text in texts]
    assert (
        count_tokens_per_text(model.transducer, pa.array(texts), 16).tolist()
        == expected
    )


def test_prefix_scan_matches_sequential_transitions():
    rng = np.random.default_rng(0)
    transitions = rng.integers(4, size=(37, 4))
    counts = rng.integers(100, size=(37, 4))
    state, total = np.arange(4), np.zeros(4, int)
    for chunk, (scan_state, scan_total) in enumerate(
        zip(*prefix_scan(transitions, counts))
    ):
        state, total = transitions[chunk, state], total + counts[chunk, state]
        assert (scan_state.tolist(), scan_total.tolist()) == (
            state.tolist(),
            total.tolist(),
        )


def test_counts_tokens_in_edge_case_rows(documents, model, library):
    data = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 200_000)]),
        (None, "no id"),
        (4, "a"),
        (4, "a"),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in data
    ]
    assert rows(count_tokens(documents(data), model)) == sort_rows(expected)
    assert rows(count_tokens(documents([(1, None)]), model)) == [(1, 0, 0)]
    assert rows(count_tokens(documents([]), model)) == []


def test_sample_counts_match_sentencepiece(spark, sample_folder, sample_texts, library):
    counts = map(len, library.encode(list(sample_texts.values())))
    assert rows(document_token_counts(spark, sample_folder)) == [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in zip(sample_texts.items(), counts)
    ]
