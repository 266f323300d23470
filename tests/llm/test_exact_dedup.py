"""Tests for exact deduplication against a dict-based reference, across trie memory budgets."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tallystar.llm.exact_dedup import (
    MAX_TRIE_BYTES,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tallystar.llm.patricia import ENTRY_BYTES, PatriciaTrie
from tests.compare import sort_rows, rows
from tests.llm.corpus import COLUMNS, generate_prose

LONG_TEXT = generate_prose(1, 400_000)
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "ab",
    "abc",
    "é",
    "é",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + "!",
    *["hot"] * 60,
]
TABLE = [
    *enumerate(TEXTS + [generate_prose(seed % 40, 5) for seed in range(100)]),
    *[(-(2**63), "a"), (2**63 - 1, "a"), (500, "twice"), (500, "twice"), (None, "a")],
]


@pytest.mark.parametrize("budget", [10**9, 12 * ENTRY_BYTES, 1])
def test_each_key_is_either_fully_in_memory_or_fully_spilled(budget):
    rng, trie, spilled, ids_by_key = (
        random.Random(budget),
        PatriciaTrie(),
        [],
        defaultdict(list),
    )
    for doc_id in rng.sample(range(3000), 3000):
        key = bytes(rng.choices(b"ab\0", k=rng.randrange(7)))
        ids_by_key[key].append(doc_id)
        if not trie.insert(key, doc_id):
            spilled.append((key, doc_id, 1))
        while trie.weight > budget and (subtree := trie.spill()):
            spilled += subtree

    in_memory = list(trie)
    assert in_memory and (trie.weight <= budget or len(in_memory) == 1)
    assert {key for key, _, _ in in_memory}.isdisjoint(key for key, _, _ in spilled)
    for key, ids in ids_by_key.items():
        entries = [
            (doc_id, count)
            for entry_key, doc_id, count in in_memory + spilled
            if entry_key == key
        ]
        assert (min(entries)[0], sum(count for _, count in entries)) == (
            min(ids),
            len(ids),
        )


def test_deep_trie_does_not_hit_recursion_limit():
    trie = PatriciaTrie()
    for length in reversed(range(2000)):
        trie.insert(b"x" * length, length)
    assert sorted(trie) == [(b"x" * length, length, 1) for length in range(2000)]


@pytest.mark.parametrize(
    ("keep", "trie_bytes"), [("smallest", MAX_TRIE_BYTES), ("largest", 8 * ENTRY_BYTES)]
)
def test_assigns_canonical_id_regardless_of_trie_budget(documents, keep, trie_bytes):
    ids_by_text = defaultdict(list)
    for doc_id, text in TABLE[:-1]:
        ids_by_text[text or ""].append(doc_id)
    pick_canonical = min if keep == "smallest" else max
    assert rows(mark_exact_duplicates(documents(TABLE), keep, trie_bytes)) == sort_rows(
        (
            doc_id,
            pick_canonical(ids),
            len(ids),
            doc_id == pick_canonical(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_drop_duplicates_keeps_one_row_per_text_and_all_columns(documents):
    deduped_df = drop_exact_duplicates(documents(TABLE), "largest")
    assert tuple(deduped_df.columns) == COLUMNS
    assert rows(deduped_df, "text") == sorted({(text or "",) for _, text in TABLE})


def test_drops_duplicate_whose_id_is_canonical_for_another_text(documents):
    data = [(6, "own"), (6, "shared"), (7, "shared"), (8, None), (8, "")]
    deduped_df = drop_exact_duplicates(documents(data), "largest").fillna("")
    assert rows(deduped_df, "doc_id", "text") == [(6, "own"), (7, "shared"), (8, "")]


def test_empty_input_returns_no_rows(documents):
    assert rows(mark_exact_duplicates(documents([]))) == []
