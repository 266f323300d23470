"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tallystar.llm.byte_bpe import Vocabulary, decode
from tallystar.llm.curriculum import plan_mix, build_linear_schedules
from tallystar.llm.queries import BYTE_BPE_RANKS_FILE, resolve_tokenizer_path
from tallystar.session import run_concurrently
from tests.compare import rows
from tests.llm.corpus import COLUMNS, replace_random_words, generate_prose

LONG = generate_prose(1, 60_000)
SHORT = generate_prose(2, 50)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG, "a"),
    (4, SHORT),
    (4, SHORT),
    (None, generate_prose(3, 50)),
]

# Expected output row count per doc_id when each stage runs on EDGE_CASE_ROWS.
EDGE_CASE_RESULTS = {
    "quality_rules": {3: 1, 4: 2, None: 1},
    "exact_dedup": {2: 1, 3: 1, 4: 1},
    "jaccard_join": {1: 1, 3: 1, 4: 1},
    "source_mix": {3: 1, 4: 6},
    "byte_bpe": {1: 1, 2: 1, 3: 1, 4: 2, None: 1},
}


@pytest.fixture(scope="module")
def results(spark, documents) -> dict[tuple[str, bool], tuple]:
    """Return each stage's output columns and doc_id counts for edge-case and empty input."""

    def run_stage(case: tuple[str, bool]) -> tuple:
        result_df = dict(STAGES)[case[0]](
            spark, documents(EDGE_CASE_ROWS if case[1] else []), "unused"
        )
        return tuple(result_df.columns), Counter(
            row.doc_id for row in result_df.collect()
        )

    return run_concurrently(
        spark,
        run_stage,
        [(name, has_rows) for name, _ in STAGES for has_rows in (True, False)],
    )


@pytest.mark.parametrize("name", EDGE_CASE_RESULTS)
def test_stage_handles_edge_cases_and_empty_input(results, name):
    columns = (
        COLUMNS
        if name != STAGES[-1][0]
        else ("doc_id", "source", "sequence", "n_tokens", "ids")
    )
    assert results[name, True] == (columns, EDGE_CASE_RESULTS[name])
    assert results[name, False] == (columns, {})


def test_last_stage_accepts_input_joined_from_multiple_files(spark, sample_folder):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    assert (
        STAGES[-1][1](spark, docs_df.join(labels_df, "doc_id"), "unused").count()
        == labels_df.count()
    )


def test_end_to_end_run_produces_expected_tokens_in_order(spark, documents, tmp_path):
    clean_rows = [
        (doc_id, generate_prose(doc_id, 120), "web" if doc_id % 5 else "books")
        for doc_id in range(10, 50)
    ]
    raw_rows = [
        *clean_rows[:-1],
        (49, f"Home | News | Shop\n{clean_rows[-1][1]}", "web"),
        (1, "Too short.", "web"),
        (2, generate_prose(2, 120).replace(" ", "*** "), "web"),
        (3, f"{clean_rows[0][1]}\nAll rights reserved.", "web"),
        (60, replace_random_words(clean_rows[1][1], 0, 1), "web"),
    ]
    documents(raw_rows).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = run(spark, str(tmp_path))

    plan = plan_mix(
        documents(clean_rows), build_linear_schedules(documents(clean_rows))
    ).collect()
    expected_order = [
        doc_id
        for _, doc_id in sorted(
            (position, row.doc_id) for row in plan for position in row.positions
        )
    ]
    assert [
        doc_id for _, doc_id in rows(encoded_df, "sequence", "doc_id")
    ] == expected_order
    assert len(set(expected_order)) < len(expected_order)
    decoded_texts = dict(
        rows(
            decode(
                encoded_df,
                Vocabulary.from_file(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE)),
            )
        )
    )
    assert decoded_texts == {
        doc_id: text.encode()
        for doc_id, text, _ in clean_rows
        if doc_id in expected_order
    }
