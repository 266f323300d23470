"""Test data mixing: per-source targets, document sampling and training order."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallystar.llm.curriculum import (
    MixConfig,
    sort_in_training_order,
    plan_mix,
    build_linear_schedules,
)
from tallystar.llm.queries import curriculum_plan
from tests.compare import rows
from tests.llm.corpus import COLUMNS, generate_prose, words_of

SCHEDULE_SCHEMA = "source string, weights array<double>"


def make_fixed_length_docs(**documents_per_source: int) -> list[tuple]:
    """Build the given number of ten-word documents for each source."""
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return [
        (doc_id, generate_prose(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(documents):
    sources = ["", "B", "a", "src10", "src2", "ﬁ", "😀", None]
    schedules_df = build_linear_schedules(
        documents(
            (doc_id, "x", source) for doc_id, source in enumerate(reversed(sources * 2))
        )
    )
    assert dict(schedules_df.collect()) == dict(
        zip(sources, [[1, 1], [1, 3], [1, 5]] * 3)
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    documents, frame
):
    docs_df = documents(make_fixed_length_docs(large=84, middle=14, tiny=1, unlisted=1))
    schedules_df = frame(
        SCHEDULE_SCHEMA,
        [("large", [1.0]), ("middle", [2.0]), ("tiny", [3.0]), ("absent", [9.0])],
    )
    totals_df = (
        plan_mix(docs_df, schedules_df)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    # "tiny" is capped at 30 words. Two thirds of the remaining 970 then exceeds the cap for "middle".
    assert rows(totals_df) == [
        ("large", 840, 550, 550),
        ("middle", 140, 420, 420),
        ("tiny", 10, 30, 30),
        ("unlisted", 10, 0, 0),
    ]


def test_source_mix_follows_schedules_throughout_training(documents, frame):
    input_rows = make_fixed_length_docs(early=300, late=300, middle=150)
    weights_by_source = {
        "early": [2.0, 0.0, 0.0],
        "middle": [0.0, 2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
    }
    docs_df = documents(input_rows)
    schedules_df = frame(SCHEDULE_SCHEMA, weights_by_source.items())
    samples = sorted(
        (position, row.doc_id, row.source)
        for row in plan_mix(docs_df, schedules_df).collect()
        for position in row.positions
    )

    time_grid = np.linspace(0, 2, 2001)
    cumulative_weights = {
        source: np.cumsum(np.interp(time_grid, [0, 1, 2], weights))
        for source, weights in weights_by_source.items()
    }
    cumulative_total = sum(cumulative_weights.values())
    for count in range(50, len(samples), 100):
        time_index = np.searchsorted(
            cumulative_total, cumulative_total[-1] * count / len(samples)
        )
        source_counts = Counter(source for _, _, source in samples[:count])
        assert all(
            abs(
                source_counts[source]
                - len(samples)
                * cumulative_weights[source][time_index]
                / cumulative_total[-1]
            )
            <= 2
            for source in weights_by_source
        )
        assert abs(samples[count][0] - 10 * count) <= 20

    ordered_df = sort_in_training_order(docs_df, schedules_df, shards=3)
    assert tuple(ordered_df.columns) == COLUMNS
    assert [(row.doc_id, row.text) for row in ordered_df.collect()] == [
        input_rows[doc_id][:2] for _, doc_id, _ in samples
    ]


def test_plan_for_edge_case_rows_is_independent_of_partitioning(documents):
    input_rows = [
        (1, None, "a"),
        (2, " ", "blank"),
        (3, "x y", None),
        (3, "x y", None),
        (3, "z", None),
        (None, "x", "a"),
    ]
    docs_df = documents([*input_rows, (4, generate_prose(4, 100_000), "a")])
    plan_rows = rows(plan_mix(docs_df, build_linear_schedules(docs_df)))
    assert plan_rows == rows(
        plan_mix(docs_df.repartition(5), build_linear_schedules(docs_df))
    )
    assert [row[:6] for row in plan_rows] == [
        (1, "a", 0, 100_000, 99_990, 0),
        (2, "blank", 0, 0, 0, 0),
        (3, None, 1, 5, 15, 3),
        (3, None, 2, 5, 15, 6),
        (3, None, 2, 5, 15, 6),
        (4, "a", 100_000, 100_000, 99_990, 100_000),
    ]
    counts_by_length = Counter(
        len(row.text)
        for row in sort_in_training_order(
            docs_df, build_linear_schedules(docs_df)
        ).collect()
    )
    assert counts_by_length == {1: 3, 3: 6, len(generate_prose(4, 100_000)): 1}


def test_oversized_budget_is_capped_at_max_epochs(documents, frame):
    plan_df = plan_mix(
        documents(make_fixed_length_docs(only=2)),
        frame(SCHEDULE_SCHEMA, [("only", [1.0])]),
        MixConfig(share=5, max_epochs=2),
    )
    assert rows(plan_df, "target", "taken") == [(40, 20)] * 2


def test_empty_input_returns_empty_plan(documents):
    assert rows(plan_mix(documents([]), build_linear_schedules(documents([])))) == []


@pytest.mark.parametrize(
    "weights", [[1.0, -1.0], [1.0, None], [float("nan"), 1.0], [1.0, 2.0, 3.0]]
)
def test_invalid_schedules_are_rejected(documents, frame, weights):
    with pytest.raises(ValueError, match="all schedules"):
        plan_mix(
            documents(make_fixed_length_docs(a=1, b=1)),
            frame(SCHEDULE_SCHEMA, [("a", [1.0, 1.0]), ("b", weights)]),
        )


def test_sample_source_totals_are_within_half_a_document_of_targets(
    spark, sample_folder, sample_texts
):
    plan_pdf = curriculum_plan(spark, sample_folder).toPandas()
    assert dict(zip(plan_pdf["doc_id"], plan_pdf["size"])) == {
        doc_id: len(words_of(text)) for doc_id, text in sample_texts.items()
    }
    assert (
        plan_pdf["first_position"].dropna().is_monotonic_increasing
        and (plan_pdf["taken"] <= 3 * plan_pdf["size"]).all()
    )
    source_stats = plan_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    weights = np.arange(len(source_stats)) % 3 + 1
    assert source_stats["target"].tolist() == pytest.approx(
        weights / weights.sum() * plan_pdf["size"].sum()
    )
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
