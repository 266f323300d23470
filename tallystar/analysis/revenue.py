"""Running revenue totals, price-volume analysis and discount impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from tallystar.cleaning.dimensions import PRICE_COLUMNS
from tallystar.functions.arithmetic import sum_line_amount, money_sum
from tallystar.functions.sales import discount_impact
from tallystar.measures import (
    aggregate,
    get_eligible_lines,
    compute_totals_by,
    with_attributes,
)
from tallystar.model import TOTAL_TYPE, Star
from tallystar.operators.keys import lookup, members

TRAILING_DAYS = 28


def daily_revenue_to_date(star: Star) -> DataFrame:
    """Return revenue per location for every calendar date, with running and trailing totals.

    Dates without sales are zero-filled from the date dimension. Windows run over one row per date
    for each location, so their size does not depend on the number of order lines.
    """
    daily_sales = compute_totals_by(
        star, ["region_key", "full_date"], ["revenue"]
    ).dropna()
    dates = (
        members(star["dim_date"], "date_key", ["full_date"])
        .agg(collect_set("full_date"))
        .scalar()
    )
    region_dates = daily_sales.select("region_key").distinct().withColumn("days", dates)
    dense_sales = region_dates.select(
        "region_key", explode("days").alias("full_date")
    ).join(daily_sales, ["region_key", "full_date"], "left")

    def sum_period_to_date(unit: str) -> Column:
        period_window = Window.partitionBy(
            "region_key", trunc("full_date", unit)
        ).orderBy("full_date")
        return F.sum("revenue").over(period_window).cast(TOTAL_TYPE)

    trailing_window = (
        Window.partitionBy("region_key")
        .orderBy(unix_date("full_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    trailing_column = f"trailing_{TRAILING_DAYS}_days"
    return (
        dense_sales.fillna(0, subset="revenue")
        .withColumn(
            trailing_column, F.sum("revenue").over(trailing_window).cast(TOTAL_TYPE)
        )
        .select(
            "region_key",
            "full_date",
            "revenue",
            sum_period_to_date("month").alias("month_to_date"),
            sum_period_to_date("year").alias("year_to_date"),
            trailing_column,
        )
    )


def price_volume_bridge(star: Star) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and assortment effects.

    Products sold in both years contribute the volume effect (at prior-year price) and the price effect
    (at current-year volume). The change for all other products is the assortment effect.
    """
    lines = with_attributes(get_eligible_lines(star), star, ["year"]).dropna(
        subset=["year", "product_key"]
    )
    yearly_totals = aggregate(lines, ["product_key", "year"], ["revenue", "quantity"])
    stacked_years = yearly_totals.selectExpr(
        "product_key",
        "revenue",
        "quantity",
        "stack(2, year, true, year + 1, false) AS (year, is_current)",
    )
    product_yoy = stacked_years.groupBy("product_key", "year").agg(
        expr("max(revenue) FILTER (WHERE is_current) AS r1"),
        expr("max(quantity) FILTER (WHERE is_current) AS q1"),
        expr("max(revenue) FILTER (WHERE NOT is_current) AS r0"),
        expr("max(quantity) FILTER (WHERE NOT is_current) AS q0"),
    )
    revenue_change = expr("nvl(r1, 0) - nvl(r0, 0)")
    sold_in_both_years = expr("(q0 > 0 AND q1 > 0) IS TRUE")

    def sum_effect(formula: str) -> Column:
        return zeroifnull(F.sum(when(sold_in_both_years, expr(formula))))

    return (
        with_attributes(product_yoy, star, ["category"])
        .groupBy("category", "year")
        .agg(
            money_sum(revenue_change).alias("revenue_change"),
            sum_effect("double((q1 - q0) * r0) / q0").alias("volume_effect"),
            sum_effect("double(r1 * q0 - q1 * r0) / q0").alias("price_effect"),
            money_sum(when(~sold_in_both_years, revenue_change)).alias(
                "assortment_effect"
            ),
            expr("count(r0) > 0 AND count(r1) > 0 AS in_both_years"),
        )
        .filter("in_both_years")
        .drop("in_both_years")
    )


def discount_impact_by_band(star: Star) -> DataFrame:
    """Return the cost of discounts and the number of loss-making lines per margin band and channel."""
    partial_totals = (
        get_eligible_lines(star)
        .groupBy("product_key", "channel")
        .agg(
            count("*").alias("line_count"),
            count_if(col("gross_margin") < 0).alias("loss_lines"),
            sum_line_amount("sales_amount").alias("revenue"),
            F.sum(discount_impact()).alias("discount_impact"),
        )
    )
    return (
        lookup(
            partial_totals,
            star["dim_product"].dropna(subset=PRICE_COLUMNS),
            "product_key",
            ["margin_band"],
        )
        .groupBy("margin_band", "channel")
        .agg(
            *(F.sum(name).alias(name) for name in ("line_count", "loss_lines")),
            *(money_sum(name).alias(name) for name in ("revenue", "discount_impact")),
        )
    )
