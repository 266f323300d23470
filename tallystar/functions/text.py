"""String normalization for names and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    get,
    initcap,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

_TRIMMED_TEXT_PATTERN = r"(?sU)\S(?:.*\S)?"
_CASED_LETTER_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_WORD_START_PATTERN = f"(?<!{_CASED_LETTER_PATTERN})(?={_CASED_LETTER_PATTERN})"
_MAYBE_MISCASED_PATTERN = r"\P{ASCII}|\p{Alpha}\p{Upper}|(?<!\p{Alpha})\p{Lower}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Return null if the result is empty.

    ``trim`` would leave tabs, newlines and non-breaking spaces in place.
    """
    return get(regexp_extract_all(text, lit(_TRIMMED_TEXT_PATTERN), 0), 0)


def title_case(text: Column) -> Column:
    """Capitalise each run of cased letters: ``o'dray co-op 4x`` becomes ``O'Dray Co-Op 4X``.

    ``initcap`` alone treats only spaces as word boundaries. Splitting is slow, so it is skipped for
    ASCII text that is already in title case.
    """
    title_cased = array_join(transform(split(text, _WORD_START_PATTERN), initcap), "")
    return when(text.rlike(_MAYBE_MISCASED_PATTERN), title_cased).otherwise(text)


def normalize_label(text: Column, labels: Sequence[str]) -> Column:
    """Replace text with its case-insensitive match in ``labels``. Unmatched text is unchanged."""
    matches = (when(text.rlike(rf"(?iu)\A\Q{label}\E\z"), label) for label in labels)
    return coalesce(*matches, text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
