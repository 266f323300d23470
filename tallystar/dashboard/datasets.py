"""Datasets for the dashboard's charts, maps and tables. All aggregates cover revenue-eligible lines only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallystar.dashboard.drill import drill
from tallystar.dashboard.tiles import COLOR_THRESHOLDS
from tallystar.functions.arithmetic import percent
from tallystar.functions.sales import is_cancelled
from tallystar.functions.status import color
from tallystar.measures import (
    MONTH,
    get_eligible_lines,
    with_unfiltered_comparisons,
    measure_column,
    query_measures,
    compute_monthly_totals,
    compute_totals_by,
    with_attributes,
)
from tallystar.model import DIM_PRODUCT, DIM_REGION, TOTAL_TYPE, Star
from tallystar.operators.ranking import descending_order, top_n, with_position
from tallystar.operators.series import overall_mean, growth_pct, previous, share_pct

WIDE_LINE_COLUMNS = (
    "sales_key",
    "order_id",
    "channel",
    "quantity",
    "sales_amount",
    "gross_margin",
)
WIDE_LABEL_COLUMNS = (
    *MONTH,
    "category",
    "product_name",
    "region",
    "country",
    "full_name",
    "segment",
    "customer_name",
)


def monthly_chart_series(star: Star) -> DataFrame:
    """Return monthly revenue with its overall average, target attainment, margin and growth."""
    return with_unfiltered_comparisons(
        star, _build_monthly_series, MONTH, ["growth_pct"]
    )


def _build_monthly_series(star: Star) -> DataFrame:
    return compute_monthly_totals(star, ["revenue", "target", "gross_margin"]).select(
        *MONTH,
        "revenue",
        overall_mean("revenue").alias("average_revenue"),
        measure_column("target_attainment_pct"),
        measure_column("gross_margin_pct"),
        growth_pct("revenue", MONTH).alias("growth_pct"),
    )


def revenue_by_category(star: Star) -> DataFrame:
    """Return revenue per product category, ranked in descending order."""
    ranked = with_position(
        compute_totals_by(star, ["category"], ["revenue"]),
        descending_order("revenue", "category"),
    )
    return ranked.select("position", "category", "revenue")


def revenue_by_country(star: Star) -> DataFrame:
    """Return revenue per country. Amounts are in a single currency and are not converted."""
    return compute_totals_by(star, ["country"], ["revenue"])


def revenue_by_segment(star: Star) -> DataFrame:
    """Return revenue per customer segment with its percentage of the total."""
    return compute_totals_by(star, ["segment"], ["revenue"]).withColumn(
        "share_pct", share_pct("revenue")
    )


def revenue_yoy_variance(star: Star) -> DataFrame:
    """Return yearly revenue and its variance from the previous year with sales, for a waterfall chart."""
    return with_unfiltered_comparisons(
        star,
        _build_yearly_variance,
        ["year"],
        ["previous_revenue", "variance", "variance_pct"],
    )


def _build_yearly_variance(star: Star) -> DataFrame:
    return (
        compute_totals_by(star, ["year"], ["revenue"])
        .dropna(subset="year")
        .withColumn("previous_revenue", previous("revenue", ["year"]))
        .withColumn(
            "variance", (col("revenue") - col("previous_revenue")).cast(TOTAL_TYPE)
        )
        .withColumn("variance_pct", percent(col("variance"), col("previous_revenue")))
    )


def revenue_by_channel_month(star: Star) -> DataFrame:
    """Return revenue per month and channel."""
    return compute_monthly_totals(star, ["revenue"], ["channel"])


def region_kpi_table(star: Star, location_sums: Star | None = None) -> DataFrame:
    """Return revenue versus target, margin and orders per macro region, with a total row and status colours.

    ``location_sums`` can supply the same lines pre-aggregated by ``region_key``, which saves a scan.
    """
    measures = [
        "revenue",
        "target",
        "gross_margin_pct",
        "target_attainment_pct",
        "orders",
    ]
    nodes = drill(
        star,
        DIM_REGION,
        measures,
        depth=1,
        summed_lines=get_eligible_lines(location_sums or star),
    )
    is_total = col("level") == 0
    ranked = with_position(nodes, [is_total, *descending_order("revenue", "region")])
    return ranked.select(
        is_total.alias("is_total"),
        "region",
        when(~is_total, col("position")).alias("position"),
        *measures,
        color(
            col("target_attainment_pct"), *COLOR_THRESHOLDS["target_attainment_pct"]
        ).alias("color"),
    )


def top_product_names(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` product names by revenue. Products that share a name are aggregated together."""
    product_revenue = compute_totals_by(star, ["product_name"], ["revenue"]).dropna(
        subset="product_name"
    )
    return top_n(
        product_revenue, n, descending_order("revenue", "product_name")
    ).select("position", "product_name", "revenue")


def product_revenue_vs_margin(star: Star) -> DataFrame:
    """Return revenue, margin and order count per product name."""
    return query_measures(
        star, ["product_name"], ["revenue", "gross_margin_pct", "orders"]
    )


def revenue_category_tree(star: Star) -> DataFrame:
    """Return revenue by category and sub-category, with subtotals and each node's share of its parent."""
    level = col("level")
    sibling_window = Window.partitionBy(level, when(level == 2, col("category")))
    parent_share = percent(col("revenue"), F.sum("revenue").over(sibling_window))
    return drill(star, DIM_PRODUCT, ["revenue"], depth=2).withColumn(
        "parent_share_pct", when(level > 0, parent_share)
    )


def denormalize_sales(
    star: Star,
    columns: Sequence[str] = WIDE_LINE_COLUMNS,
    attributes: Sequence[str] = WIDE_LABEL_COLUMNS,
) -> DataFrame:
    """Join dimension attributes to every order line, including cancelled and orphaned lines."""
    enriched_lines = with_attributes(star["fact_sales"], star, attributes)
    return enriched_lines.select(
        *columns, (~is_cancelled()).alias("is_revenue_eligible"), *attributes
    )
