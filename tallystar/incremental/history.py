"""Point-in-time status history (SCD Type 2) for order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from tallystar.operators.runs import build_validity_periods


def build_status_history(typed_lines: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping validity periods for each line's status.

    Records are ordered by ``updated_at``, regardless of arrival order. On a tie, the record
    that arrived last is kept.
    """
    history = build_validity_periods(
        typed_lines, "sales_key", "updated_at", "order_status"
    )
    return history.withColumn("is_current", isnull("valid_to"))


def compute_daily_backlog(history: DataFrame) -> DataFrame:
    """Count the entries, exits and end-of-day lines for each status and day.

    A status has a row only for days with an entry or exit. Each period emits just a start and
    an end event, so the cost does not depend on its length.
    """
    events = history.selectExpr(
        "order_status",
        "stack(2, date(valid_from), 1, date(valid_to), -1) AS (day, step)",
    )
    daily_counts = (
        events.dropna(subset="day")
        .groupBy(col("day").alias("status_date"), "order_status")
        .agg(
            expr("count_if(step > 0) AS entered"), expr("count_if(step < 0) AS exited")
        )
    )
    running_window = Window.partitionBy("order_status").orderBy("status_date")
    return daily_counts.withColumn(
        "closing_lines", F.sum(col("entered") - col("exited")).over(running_window)
    )
