"""Window functions for comparing the rows of a report.

Intended for data already aggregated by period, location or category, where the row count
does not grow with the number of order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag

from tallystar.functions.arithmetic import percent, ratio


def previous(
    measure: str, period_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> Column:
    """Return the measure from the previous available period, skipping gaps."""
    return lag(measure).over(Window.partitionBy(*group_cols).orderBy(*period_cols))


def growth_pct(
    measure: str, period_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> Column:
    """Return the percent change from :func:`previous`, or null for the first period or after a zero."""
    previous_value = previous(measure, period_cols, group_cols)
    return percent(col(measure) - previous_value, previous_value)


def overall_sum(measure: str) -> Column:
    """Return the sum of a measure over all rows."""
    return F.sum(measure).over(Window.partitionBy())


def share_pct(measure: str) -> Column:
    """Return each row's measure as a percentage of :func:`overall_sum`."""
    return percent(col(measure), overall_sum(measure))


def overall_mean(measure: str) -> Column:
    """Return the unweighted mean of a measure over all rows, avoiding the rounding of a decimal ``avg``."""
    return ratio(overall_sum(measure), count(measure).over(Window.partitionBy()))


def ratio_to_peak(measure: str) -> Column:
    """Return each row's measure divided by the maximum over all rows."""
    return ratio(col(measure), F.max(measure).over(Window.partitionBy()))


def last_periods(df: DataFrame, n: int, period_cols: Sequence[str]) -> DataFrame:
    """Return the latest ``n`` rows in chronological order."""
    return df.orderBy(*map(desc, period_cols)).limit(n).orderBy(*period_cols)
