"""Forecast monthly revenue per macro region.

The forecast is top-down. Seasonality and growth are estimated from the company total, which is far
less noisy than any regional series, and the result is allocated by each region's recent revenue share.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    months_between,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tallystar.measures import (
    aggregate,
    get_eligible_lines,
    with_attributes,
    with_month_start,
)
from tallystar.model import TOTAL_TYPE, Star

# Half-lives, in months, of the exponential decay weights for seasonality and growth, and for regional share.
SEASON_HALF_LIFE = 36
SHARE_HALF_LIFE = 12


def _forecast_company_total(history: DataFrame, horizon: int) -> DataFrame:
    """Forecast total revenue (``expected``) for each origin and month offset (``ahead``).

    The forecast is a weighted mean of the same calendar month in all earlier years, each compounded
    by the annual growth rate, with recent years weighted most. A calendar month missing from the
    history falls back to the mean of all months.
    """
    origin_window = Window.partitionBy("origin")
    prior_year_total = F.sum("total").over(
        origin_window.orderBy("age").rangeBetween(12, 12)
    )
    is_comparable = expr("total > 0 AND year_before > 0")
    weight = when(is_comparable, col("weight"))
    weighted_current, weighted_prior = (
        F.sum(weight * col(name)).over(origin_window)
        for name in ("total", "year_before")
    )
    monthly_totals = (
        history.groupBy("origin", "age")
        .agg(F.sum("revenue").alias("total"))
        .withColumns(
            {
                "year_before": prior_year_total,
                "weight": F.pow(0.5, col("age") / SEASON_HALF_LIFE),
            }
        )
        .withColumn(
            "growth", coalesce(try_divide(weighted_current, weighted_prior), lit(1.0))
        )
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon - 1))))
    )
    same_month_filter = "FILTER (WHERE (age + ahead) % 12 = 0)"
    projected_total = f"try_divide(sum(weight * total * pow(growth, (age + ahead) / 12)) {same_month_filter}, sum(weight) {same_month_filter})"
    # Compounding growth over centuries (e.g. from a mistyped year) can overflow.
    forecast_expr = f"greatest(if({projected_total} < double('inf'), {projected_total}, avg(total)), 0) AS expected"
    return monthly_totals.groupBy("origin", "ahead").agg(expr(forecast_expr))


def forecast_revenue(
    star: Star, origins: Sequence[date], horizon: int = 6
) -> DataFrame:
    """Forecast ``horizon`` months from each origin (a month start date), using only earlier order lines.

    Only regions with sales before the first origin are included. Months before the last origin
    also report actual revenue, so the earlier origins serve as a backtest.
    """
    lines = with_attributes(
        with_month_start(get_eligible_lines(star), star), star, ["region"]
    )
    actuals = aggregate(
        lines.dropna(subset="region"), ["region", "month_start"], ["revenue"]
    )
    history = (
        actuals.withColumn("origin", explode(lit(list(origins))))
        .withColumn("age", months_between("origin", "month_start").cast("int"))
        .filter("age >= 1")
        .withColumn(
            "staleness", col("age") - F.min("age").over(Window.partitionBy("origin"))
        )
    )
    weight = greatest(
        F.sum(col("revenue") * F.pow(0.5, col("staleness") / SHARE_HALF_LIFE)), lit(0.0)
    )
    shares = (
        history.groupBy("origin", "region")
        .agg(weight.alias("weight"), F.min("month_start").alias("first_month"))
        .withColumn(
            "share",
            try_divide("weight", F.sum("weight").over(Window.partitionBy("origin"))),
        )
        .filter(col("first_month") < min(origins))
    )
    return (
        shares.join(_forecast_company_total(history, horizon), "origin")
        .withColumn("month_start", add_months("origin", "ahead"))
        .join(actuals, ["region", "month_start"], "left")
        .select(
            "region",
            "month_start",
            when(col("month_start") < max(origins), zeroifnull("revenue"))
            .cast(TOTAL_TYPE)
            .alias("actual_revenue"),
            zeroifnull(col("share") * col("expected")).alias("forecast_revenue"),
        )
    )
