"""A materialized monthly summary of the fact table, recomputed only for months with changed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallystar.functions.sales import is_cancelled
from tallystar.measures import MONTH, TOTALS
from tallystar.operators.keys import members, with_parent

MEASURES = ("revenue", "orders", "customers")


def _days(calendar: DataFrame) -> DataFrame:
    return members(calendar, "date_key", MONTH).dropna()


def monthly_summary(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate non-cancelled revenue, orders and customers for each month with a line of any status."""
    joined = lines.withColumn("eligible", ~is_cancelled()).join(
        _days(calendar), "date_key"
    )
    return joined.groupBy(*MONTH).agg(
        *(TOTALS[name].over(joined, "eligible").alias(name) for name in MEASURES)
    )


def get_distinct_months(date_keys: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the distinct months of the given date keys."""
    return with_parent(_days(calendar), date_keys, "date_key").select(*MONTH).distinct()


def refresh_months(
    summary: DataFrame, months: DataFrame, lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Recompute the given months from ``lines``, leaving the rest of the summary unchanged.

    The months' date keys, bounded by the size of the calendar, are collected into an ``IN`` list.
    Predicate pushdown then lets the Parquet scan skip data that contains only other dates.
    """
    date_keys = [
        row.date_key
        for row in _days(calendar).join(months, list(MONTH), "left_semi").collect()
    ]
    recomputed = monthly_summary(
        lines.filter(f"date_key IN ({', '.join(map(str, date_keys)) or 'NULL'})"),
        calendar,
    )
    return summary.join(months, list(MONTH), "left_anti").unionByName(recomputed)


def compare_summaries(
    before: DataFrame, after: DataFrame, months: DataFrame
) -> DataFrame:
    """Join two versions of the summary by month and flag the recomputed months."""
    return (
        before.selectExpr(*MONTH, "revenue AS revenue_before")
        .join(
            after.selectExpr(*MONTH, *(f"{name} AS {name}_after" for name in MEASURES)),
            list(MONTH),
            "full",
        )
        .join(months.withColumn("touched", lit(True)), list(MONTH), "left")
        .fillna(0)
        .fillna(False)
    )
