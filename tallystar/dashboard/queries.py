"""Dashboard queries that run against the tables in a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystar import measures
from tallystar.cleaning.star import reporting_star
from tallystar.dashboard import datasets, filters, tiles
from tallystar.dashboard.drill import drill
from tallystar.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_REGION,
)

# The twelve measures available in the dashboard.
DEFAULT_DASHBOARD_MEASURES = (
    "revenue",
    "gross_margin",
    "gross_margin_pct",
    "cogs",
    "orders",
    "avg_order_value",
    "target_attainment_pct",
    "avg_discount_pct",
    "revenue_per_rep",
    "customers",
    "quantity",
    "revenue_growth_pct",
)

DEFAULT_SELECTION = filters.Selection(
    last_months=12,
    regions=("Northern Reach", "Amber Coast"),
    segments=("Enterprise", "SMB"),
)


def measure_query(
    spark: SparkSession,
    data_dir: str,
    group_cols: Sequence[str] = ("category", "segment", "channel", *measures.MONTH),
    measure_names: Sequence[str] = DEFAULT_DASHBOARD_MEASURES,
) -> DataFrame:
    """Compute measures grouped by attributes. Defaults to all twelve by category, segment, channel and month."""
    return measures.query_measures(
        reporting_star(spark, data_dir), group_cols, measure_names
    )


def drill_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from year to quarter, month and day."""
    return drill(
        reporting_star(spark, data_dir),
        DIM_DATE,
        ["revenue", "orders", "customers", "avg_order_value"],
    )


def drill_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from category to sub-category, brand and product name."""
    measure_names = ["revenue", "quantity", "orders", "gross_margin_pct"]
    return drill(reporting_star(spark, data_dir), DIM_PRODUCT, measure_names)


def drill_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from segment to industry and customer name."""
    return drill(
        reporting_star(spark, data_dir),
        DIM_CUSTOMER,
        ["revenue", "orders", "customers"],
    )


def drill_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from macro region to country, sub-region and city."""
    measure_names = ["revenue", "target", "customers", "target_attainment_pct"]
    return drill(reporting_star(spark, data_dir), DIM_REGION, measure_names)


def drill_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from department to job title and rep name."""
    return drill(
        reporting_star(spark, data_dir),
        DIM_EMPLOYEE,
        ["revenue", "orders", "reps", "revenue_per_rep"],
    )


def filtered_overview(
    spark: SparkSession, data_dir: str, selection: filters.Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return summary measures for each global filter and for all filters combined."""
    return filters.filtered_overview(reporting_star(spark, data_dir), selection)


def executive_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four executive KPI tiles for the last twelve months."""
    return tiles.executive_tiles(reporting_star(spark, data_dir))


def monthly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series for the revenue, growth and margin charts."""
    return datasets.monthly_chart_series(reporting_star(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product category for the bar chart."""
    return datasets.revenue_by_category(reporting_star(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country for the two maps."""
    return datasets.revenue_by_country(reporting_star(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share per customer segment."""
    return datasets.revenue_by_segment(reporting_star(spark, data_dir))


def revenue_yoy_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue variance for the waterfall chart."""
    return datasets.revenue_yoy_variance(reporting_star(spark, data_dir))


def revenue_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per month and channel for the stacked bar chart."""
    return datasets.revenue_by_channel_month(reporting_star(spark, data_dir))


def region_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per macro region for the table and bullet chart."""
    return datasets.region_kpi_table(reporting_star(spark, data_dir))


def top_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by revenue for the bar chart."""
    return datasets.top_product_names(reporting_star(spark, data_dir))


def product_revenue_vs_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and margin per product name for the scatter chart."""
    return datasets.product_revenue_vs_margin(reporting_star(spark, data_dir))


def revenue_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category and sub-category for the treemap."""
    return datasets.revenue_category_tree(reporting_star(spark, data_dir))


def wide_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table for self-service analysis."""
    return datasets.denormalize_sales(reporting_star(spark, data_dir))
