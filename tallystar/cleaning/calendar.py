"""Generate rows for the date dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    format_string,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from tallystar.model import DIM_DATE
from tallystar.operators.keys import without_parent

# Fixed-date annual holidays, in MM-dd format.
HOLIDAYS = ("01-01", "07-04", "12-25")


def build_calendar(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Generate one calendar row per day from ``start_date`` to ``end_date``, inclusive.

    Weeks are ISO weeks while ``year`` is the calendar year, so 2024-12-30 is in week 1 of 2024.
    Fiscal periods are calendar months.
    """
    offsets = spark.range((end_date - start_date).days + 1)
    days = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("full_date")
    )
    day = col("full_date")
    return days.select(
        date_format(day, "yyyyMMdd").cast("bigint").alias("date_key"),
        day,
        date_format(day, "EEEE").alias("day_of_week"),
        dayofmonth(day).alias("day_of_month"),
        weekofyear(day).alias("week_number"),
        month(day).alias("month_number"),
        date_format(day, "MMMM").alias("month_name"),
        format_string("Q%d", quarter(day)).alias("quarter"),
        year(day).alias("year"),
        (weekday(day) >= 5).alias("is_weekend"),
        date_format(day, "MM-dd").isin(list(holidays)).alias("is_holiday"),
        format_string("FY%d-P%02d", year(day), month(day)).alias("fiscal_period"),
    )


def build_missing_calendar_rows(
    calendar: DataFrame,
    start_date: date,
    end_date: date,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Generate the rows missing from a typed calendar between ``start_date`` and ``end_date``, inclusive."""
    expected = build_calendar(calendar.sparkSession, start_date, end_date, holidays)
    return without_parent(expected, calendar, "full_date").select(*DIM_DATE.columns)
