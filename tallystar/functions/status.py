"""Evaluate values against thresholds to assign a red/amber/green (RAG) status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

# KPI threshold tiers, best first, and the comparison operators they support.
TIERS = ("excellent", "good", "warning", "critical")
COMPARISON_OPERATORS = (">=", "<=", ">", "<", "=")
TIER_TYPES = dict.fromkeys(TIERS, "struct<operator:string,value:double>")


def meets_threshold(value: str, tier: str) -> Column:
    """Return whether column ``value`` meets the ``struct<operator, value>`` threshold in column ``tier``.

    Nulls, unknown operators and NaN return false, even though Spark orders NaN above every number.
    """
    cases = " ".join(
        f"WHEN '{op}' THEN {value} {op} {tier}.value" for op in COMPARISON_OPERATORS
    )
    return expr(
        f"NOT isnan({value}) AND NOT isnan({tier}.value) AND (CASE {tier}.operator {cases} END) IS TRUE"
    )


def rag_status(value: str) -> Column:
    """Return the RAG status of a column, using the :data:`TIERS` columns in the same row.

    INFO if no tier is defined, GREEN if ``excellent`` or ``good`` is met, AMBER if ``warning`` is met
    and RED otherwise, including for a null value.
    """
    return (
        when(coalesce(*TIERS).isNull(), "INFO")
        .when(
            meets_threshold(value, "excellent") | meets_threshold(value, "good"),
            "GREEN",
        )
        .when(meets_threshold(value, "warning"), "AMBER")
        .otherwise("RED")
    )


def color(value: Column, green_min: float, yellow_min: float) -> Column:
    """Return a widget colour: green or yellow at or above the respective minimum, red below, null for null."""
    return (
        when(value >= green_min, "green")
        .when(value >= yellow_min, "yellow")
        .when(value.isNotNull(), "red")
    )
