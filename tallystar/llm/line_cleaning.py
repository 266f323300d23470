"""Remove low-quality lines, and reject documents that lose too much text or fail a basic quality rule.

Each document is evaluated independently, so no shuffle is needed. The line rules are Spark expressions.
Only repeated n-gram detection runs in Python, on Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    lower,
    regexp_count,
    right,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tallystar.llm.batches import (
    add_package_to_worker_path,
    lengths_to_offsets,
    iter_slices,
    split_words,
)
from tallystar.llm.documents import WORD_PATTERN, sanitized_text

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal and technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "use of cookies",
    "uses cookies",
)

_SYMBOLS = "#*$%&|<>"
_MENU_SEPARATOR_PATTERN = r" [|»›>•·] "
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]」]*+"""

# Number of trailing characters of a line to search for a sentence terminator.
_LINE_SUFFIX_LENGTH = 240


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # Navigation: one of these labels, or three or more delimited items of at most this average length.
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_menu_item_chars: int = 30
    # Boilerplate: a line of at most this length that contains one of these phrases (case-insensitive).
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 240
    # Punctuation: more words than this after the last sentence terminator, or no terminator at all. Also four
    # or more symbols and repeated exclamation or question marks, if they exceed this fraction of the line.
    max_trailing_words: int = 5
    max_symbol_share: float = 0.08
    # A document is rejected if cleaning removes more than this fraction of its non-newline characters,
    max_loss: float = 0.5
    # if it has fewer words than this,
    min_words: int = 20
    # or if more than this percentage of its words are covered by repeated n-grams of this size.
    max_repeat_pct: int = 30
    repeat_window: int = 8


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return (
        "(?:"
        + ("|".join(rf"\Q{phrase.lower()}\E" for phrase in phrases) or "(?!)")
        + ")"
    )


def get_line_reject_reason(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the first matching reason in :data:`LINE_REJECT_REASONS`, or null if the line is valid or has no words."""
    length = F.length(line)
    num_separators = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN))
    is_menu = num_separators + 1 >= greatest(lit(3), length / rules.max_menu_item_chars)
    is_nav_label = line.rlike(
        rf"(?iu)^[\s\p{{Punct}}]*+{_build_phrase_pattern(rules.navigation_labels)}[\s\p{{Punct}}»›…]*+$"
    )
    is_boilerplate = (length <= rules.max_notice_chars) & lower(line).rlike(
        _build_phrase_pattern(rules.boilerplate_phrases)
    )
    has_sentence_end = right(line, lit(_LINE_SUFFIX_LENGTH)).rlike(
        rf"{_SENTENCE_END_PATTERN}(?:\s++\S++){{0,{rules.max_trailing_words}}}\s*+$"
    )
    num_symbols = regexp_count(line, lit(rf"[{_SYMBOLS}!?](?<![^!?][!?])"))
    has_excess_symbols = num_symbols > greatest(lit(3), length * rules.max_symbol_share)
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu | is_nav_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~has_sentence_end | has_excess_symbols, "punctuation")
    )


def count_repeated_ngram_words(
    word_ids: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text.

    ``word_ids`` holds the dictionary-encoded words. The ids of two overlapping n-grams determine the id of
    the n-gram they span, so there are no hash collisions. N-grams that occur only once are not extended.
    """
    doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.arange(len(word_ids))
    ngram_keys = doc_indices << 32 | word_ids
    width = 1
    while True:
        ngram_ids = pd.factorize(ngram_keys)[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if width == ngram_size:
            break
        step = min(width, ngram_size - width)
        id_by_position = np.full(len(word_ids) + step, -1)
        id_by_position[starts] = ngram_ids
        width += step
        can_extend = (id_by_position[starts + step] >= 0) & (
            starts + width <= offsets[doc_indices[starts] + 1]
        )
        starts, ngram_keys = (
            starts[can_extend],
            (ngram_ids << 32 | id_by_position[starts + step])[can_extend],
        )
    newly_covered = np.minimum(np.diff(starts, prepend=-ngram_size), ngram_size)
    return np.bincount(doc_indices[starts], newly_covered, len(offsets) - 1).astype(
        np.int64
    )


def _compute_word_counts(texts: pa.Array, ngram_size: int) -> pa.StructArray:
    words, offsets = split_words(texts)
    counts = {
        "n_words": np.diff(offsets),
        "word_chars": np.diff(
            lengths_to_offsets(pc.utf8_length(words).to_numpy())[offsets]
        ),
        "n_repeat_words": count_repeated_ngram_words(
            words.dictionary_encode().indices.to_numpy(), offsets, ngram_size
        ),
    }
    return pa.record_batch(counts).to_struct_array()


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    add_package_to_worker_path(docs.sparkSession)

    @arrow_udf("n_words long, word_chars long, n_repeat_words long")
    def word_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_word_counts(texts[span], rules.repeat_window)
                for span in iter_slices(texts)
            ]
        )

    lines_df = docs.select(
        passthrough_col.alias("carried"), sanitized_text()
    ).withColumn("lines", split("text", "\n"))
    # Predicate pushdown would inline plain expressions into a filter on ``kept`` and evaluate every text
    # twice. Spark does not inline nondeterministic functions or generator output.
    annotated_df = lines_df.select(
        "*",
        word_counts.asNondeterministic()("text").alias("words"),
        explode(
            array(transform("lines", lambda line: get_line_reject_reason(line, rules)))
        ).alias("faults"),
        F.filter("lines", lambda line: line.rlike(WORD_PATTERN)).alias("worded"),
    )
    valid_lines = zip_with(
        "lines", "faults", lambda line, reason: when(reason.isNull(), line)
    )
    removed_lines = zip_with(
        "lines", "faults", lambda line, reason: when(reason.isNotNull(), line)
    )
    line_chars = F.length("text") - size("lines") + 1
    metrics_df = annotated_df.select(
        "carried",
        "words.n_words",
        "words.word_chars",
        regexp_count("text", lit(f"[{_SYMBOLS}]")).cast("long").alias("n_symbols"),
        (size("worded") - size(array_distinct("worded")))
        .cast("long")
        .alias("n_dup_lines"),
        "words.n_repeat_words",
        *(
            expr(
                f"bigint(size(filter(faults, fault -> fault = '{reason}'))) AS n_{reason}_lines"
            )
            for reason in LINE_REJECT_REASONS
        ),
        zeroifnull(
            try_divide(F.length(concat_ws("", removed_lines)), line_chars)
        ).alias("lost_share"),
        concat_ws("\n", valid_lines).alias("clean_text"),
    )
    base_failed = expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_pct} * n_words"
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_loss),
        }
    )


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``clean_text``, ``kept`` flag and quality metrics.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``
    describe the original text. ``n_<reason>_lines`` and ``lost_share`` describe what was removed.

    A null or empty text has all-zero metrics and fails the minimum word count. Thresholds are inclusive.
    Duplicate rows and rows with a null id are evaluated like any other row.
    """
    return _apply_quality_rules(docs, col("doc_id"), rules).withColumnRenamed(
        "carried", "doc_id"
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`evaluate_document_quality`, with rejected lines removed.

    All columns are preserved. If ``n_chars`` is present, it is recomputed wherever the text has changed.
    """
    row = col("carried")
    columns = {name: row[name] for name in docs.columns} | {"text": col("clean_text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(
            col("lost_share") > 0, F.length("clean_text")
        ).otherwise(row["n_chars"])
    valid_df = _apply_quality_rules(docs, struct("*"), rules).where("kept")
    return valid_df.select(*(column.alias(name) for name, column in columns.items()))
