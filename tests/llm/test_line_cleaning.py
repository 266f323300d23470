"""Tests for line-level and document-level quality rules, including accuracy on labelled documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallystar.llm.batches import lengths_to_offsets
from tallystar.llm.line_cleaning import (
    QualityRules,
    clean_documents,
    evaluate_document_quality,
    get_line_reject_reason,
    count_repeated_ngram_words,
)
from tallystar.llm.queries import quality_verdicts
from tests.compare import sort_rows, physical_plan, rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    words_of,
)

# Synthetic web page lines, mapped to their expected reject reason.
EXPECTED_LINE_FAILURES = {
    "A plain sentence.": None,
    'She asked, "Is it $5 & 10%?"\r': None,
    "Yes! No! Why? Well! Go!": None,
    "これは文です。": None,
    "It ended here. [12]": None,
    " \t": None,
    "Read our privacy policy first. " + "It is long and dull. " * 12: None,
    "Home | Products | About | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read more »": "navigation",
    "© 2020 Nobody. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "punctuation",
    "Done. and then six more words trail off": "punctuation",
    "Buy*** now$$$ and%%% win###.": "punctuation",
    "WIN!! NOW!! FREE!! MONEY!!": "punctuation",
}
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def count_words_in_repeated_ngrams(words: list, n: int) -> int:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
    )


def compute_base_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    n_symbols, n_repeat_words = len(
        re.findall("[#*$%&|<>]", text or "")
    ), count_words_in_repeated_ngrams(words, 8)
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_each_line_gets_expected_reject_reason(frame):
    lines_df = frame("line string", [(line,) for line in EXPECTED_LINE_FAILURES])
    assert (
        dict(lines_df.select("line", get_line_reject_reason(col("line"))).collect())
        == EXPECTED_LINE_FAILURES
    )


@pytest.mark.parametrize("window", [1, 2, 5, 8])
def test_repeated_ngrams_are_counted_within_document_boundaries(window):
    rng = random.Random(window)
    texts = (
        [rng.choices(range(2), k=rng.randrange(40)) for _ in range(300)]
        + [[0] * 8] * 2
        + [[0] * 9, []]
    )
    words = np.array([word for text in texts for word in text])
    counts = count_repeated_ngram_words(
        words, lengths_to_offsets(list(map(len, texts))), window
    )
    assert counts.tolist() == [
        count_words_in_repeated_ngrams(text, window) for text in texts
    ]


def test_base_metrics_match_reference_on_edge_cases(documents):
    phrase = " ".join(f"r{i}" for i in range(9))
    boundary_texts = [
        generate_prose(1, 19),
        generate_prose(1, 20),
        *(f"{phrase} {generate_prose(2, size)} {phrase}" for size in (41, 42)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a\n\n \n \na\na\r\nA\na",
        generate_prose(3, 400_000),
    ]
    data = [*enumerate(texts), (None, "no id"), (4, "a")]
    assert rows(evaluate_document_quality(documents(data)), *BASE_COLUMNS) == sort_rows(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in data
    )
    assert rows(evaluate_document_quality(documents([]))) == []


def test_drops_rejected_lines_and_documents_losing_over_half_their_text(documents):
    body = generate_prose(1, 30)
    data = [
        (1, f"{body}\n\n{generate_prose(2, 30)}\n"),
        (2, f"Home\n{body}\nAll rights reserved."),
        (3, f"{body}\n{'x' * len(body)}"),
        (4, f"{body}\n{'x' * (len(body) + 1)}"),
        (5, None),
    ]
    metric_columns = (
        "doc_id",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "kept",
    )
    assert rows(evaluate_document_quality(documents(data)), *metric_columns) == [
        (1, 0, 0, 0, True),
        (2, 1, 1, 0, True),
        (3, 0, 0, 1, True),
        (4, 0, 0, 1, False),
        (5, 0, 0, 0, False),
    ]
    cleaned_df = clean_documents(documents(data))
    assert tuple(cleaned_df.columns) == COLUMNS
    assert rows(cleaned_df) == [
        (doc_id, text, None, None, len(text), *COLLIDING_COLUMNS)
        for doc_id, text in [data[0], (2, body), (3, body)]
    ]
    assert rows(
        clean_documents(documents(data), QualityRules(max_loss=0)), "doc_id"
    ) == [(1,)]


def test_cleaning_evaluates_rules_once_without_shuffle(spark, sample_folder):
    plan = physical_plan(
        clean_documents(spark.read.parquet(f"{sample_folder}/documents.parquet"))
    )
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("lorem ipsum"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    data_dir = sample_dir / "sf0.1"
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    verdicts = quality_verdicts(spark, str(data_dir)).toPandas().merge(labels)
    assert verdicts.query("quality == 0")["kept"].mean() < 0.01
    assert verdicts.query("quality == 1 and not base_failed")["kept"].mean() > 0.999
