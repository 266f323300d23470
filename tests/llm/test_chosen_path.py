"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallystar.llm import chosen_path, shingles
from tallystar.llm.chosen_path import (
    ChosenPath,
    drop_near_duplicates,
    find_similar_pairs,
    assign_similarity_classes,
)
from tallystar.llm.queries import near_copy_classes
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import COLUMNS, replace_random_words, generate_prose, words_of


def brute_force_similar_pairs(
    texts: dict[int, str | None], join: ChosenPath
) -> dict[tuple[int, int], float]:
    inverted_index, set_sizes = defaultdict(list), {}
    for doc_id, words in sorted(
        (doc_id, words_of(text)) for doc_id, text in texts.items()
    ):
        shingle_set = {
            tuple(words[start : start + join.width])
            for start in range(max(len(words) - join.width + 1, 1))
        }
        set_sizes[doc_id] = len(shingle_set)
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    similarities = {
        (a, b): count / (set_sizes[a] + set_sizes[b] - count)
        for (a, b), count in overlap_counts.items()
    }
    return {
        pair: jaccard
        for pair, jaccard in similarities.items()
        if jaccard >= join.threshold
    }


def brute_force_clusters(
    texts: dict[int, str | None], join: ChosenPath = ChosenPath()
) -> list[tuple]:
    edges = brute_force_similar_pairs(texts, join)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while cross_cluster_edges := [
        (a, b) for a, b in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in cross_cluster_edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return [(doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in sorted(texts)]


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Build texts covering a dense near-duplicate cluster, a shared passage, a chain, threshold pairs and edge cases."""
    base_text = generate_prose(0, 150)
    shared_passage = generate_prose(1, 40)
    long_text = generate_prose(2, 50_000)
    corpus = [replace_random_words(base_text, seed, seed % 4) for seed in range(60)]
    corpus += [
        f"{shared_passage} {replace_random_words(generate_prose(100 + seed // 2, 60), seed, 1)}"
        for seed in range(160)
    ]
    corpus += [numbered_words(start, start + 100) for start in range(0, 200, 8)]
    corpus += [
        numbered_words(start, start + size)
        for start in range(1000, 9000, 200)
        for size in (104, 84)
    ]
    corpus += [
        numbered_words(10_000, 10_104),
        numbered_words(10_000, 10_083),
        long_text,
        replace_random_words(long_text, 0, 100),
    ]
    corpus += [
        None,
        "",
        " \n",
        "one",
        "one two",
        "one  two\n",
        "One two",
        "two one",
        "a a a a a",
        "a a a a a a",
    ]
    return dict(enumerate(corpus))


@pytest.mark.parametrize(
    "join",
    [
        ChosenPath(),
        ChosenPath(block_sets=12, block_shingles=3000, huge_blocks=2),
        ChosenPath(0.6, 3, recall=0.99999, block_sets=60),
    ],
)
def test_clusters_and_link_counts_match_brute_force_regardless_of_bucket_splits(
    documents, texts, join
):
    assert rows(
        assign_similarity_classes(documents(texts.items()), join)
    ) == brute_force_clusters(texts, join)


def test_representative_pairs_are_unique_with_exact_similarity(documents, texts):
    join = ChosenPath(block_sets=25)
    pairs_df, membership_df = find_similar_pairs(documents(texts.items()), join)
    edges = brute_force_similar_pairs(texts, join)
    representative_by_doc = dict(rows(membership_df))
    assert representative_by_doc == {
        doc_id: min(
            [
                doc_id,
                *(
                    a
                    for (a, b), jaccard in edges.items()
                    if b == doc_id and jaccard == 1
                ),
            ]
        )
        for doc_id in texts
    }
    representative_ids = set(representative_by_doc.values())
    assert_same_rows(
        pairs_df.collect(),
        [
            (*pair, jaccard)
            for pair, jaccard in edges.items()
            if representative_ids.issuperset(pair)
        ],
    )


def test_deduplication_with_wider_core_matches_brute_force(documents, texts):
    deduplicated_df = drop_near_duplicates(
        documents(texts.items()), ChosenPath(block_sets=20, huge_blocks=1)
    )
    assert rows(deduplicated_df, "doc_id") == sorted(
        {(class_id,) for _, class_id, _ in brute_force_clusters(texts)}
    )


def test_large_near_duplicate_cluster_is_compared_only_with_its_consensus(
    documents, monkeypatch
):
    original_map_tiles = chosen_path.map_tiles
    member_counts = []

    def spy_map_tiles(texts, members, *args):
        member_counts.append(members.count())
        return original_map_tiles(texts, members, *args)

    monkeypatch.setattr(chosen_path, "map_tiles", spy_map_tiles)
    docs_df = documents(
        (doc_id, replace_random_words(generate_prose(0, 120), doc_id, 1))
        for doc_id in range(2000)
    )
    clusters_df = assign_similarity_classes(docs_df, ChosenPath(block_sets=50))
    assert set(rows(clusters_df, "class_id", "n_links")) == {(0, 1999)}
    assert member_counts[0] < 2500 and member_counts[1:] == [0]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(documents):
    text_a = generate_prose(1, 200)
    text_b = generate_prose(2, 200)
    input_rows = [
        (5, text_a),
        (5, text_a),
        (6, replace_random_words(text_a, 0, 1)),
        (6, text_b),
        (7, replace_random_words(text_b, 0, 1)),
        (None, text_a),
        (8, "x"),
    ]
    assert rows(assign_similarity_classes(documents(input_rows))) == [
        (5, 5, 2),
        (5, 5, 2),
        (6, 5, 1),
        (6, 5, 2),
        (7, 5, 1),
        (8, 8, 0),
    ]
    deduplicated_df = drop_near_duplicates(documents(input_rows))
    assert tuple(deduplicated_df.columns) == COLUMNS and rows(
        deduplicated_df, "doc_id", "text"
    ) == [(5, text_a), (8, "x")]


def test_empty_input_returns_no_clusters(documents):
    assert rows(assign_similarity_classes(documents([]))) == []


def test_higher_recall_needs_more_runs_and_out_of_range_recall_is_rejected():
    assert (
        ChosenPath(recall=0.8).runs
        == 1
        < ChosenPath(recall=0.99).runs
        < ChosenPath().runs
    )
    with pytest.raises(ValueError, match="out of range"):
        ChosenPath(recall=1)


def test_sketch_match_rate_estimates_jaccard_similarity():
    paired_texts = [
        numbered_words(start, start + size)
        for start in range(0, 60_000, 200)
        for size in (104, 84)
    ]
    signatures, _ = shingles.sketches(
        shingles.build_shingle_sets(pa.array(paired_texts), 5)
    )
    match_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(
        0.8, abs=0.01
    ) and match_rates.std() == pytest.approx(0.05, abs=0.01)


def test_overlap_counts_are_exact_across_matrix_blocks(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 30)
    sets = [
        np.random.default_rng(size).choice(50, size, replace=False)
        for size in (0, 1, 20, 30, 50)
    ]
    counts = shingles.count_pairwise_overlaps(sets)
    assert all(
        counts[a, b] == len(np.intersect1d(sets[a], sets[b]))
        for a, b in combinations(range(5), 2)
    )


def test_sample_clusters_match_brute_force(spark, sample_folder, sample_texts):
    assert rows(near_copy_classes(spark, sample_folder)) == brute_force_clusters(
        sample_texts
    )
