"""KPI and report queries over the tables in a landing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystar.cleaning.star import reporting_star
from tallystar.kpis import monitoring, operations, reports
from tallystar.kpis.catalog import CATALOG, Kpi
from tallystar.kpis.scorecard import build_scorecard
from tallystar.sources.feeds import read_feed


def kpi_scorecard(
    spark: SparkSession, data_dir: str, catalog: Sequence[Kpi] = CATALOG
) -> DataFrame:
    """Return the catalog's KPIs, each with its red/amber/green (RAG) status."""
    return build_scorecard(reporting_star(spark, data_dir), catalog)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, margin, cost, orders, customers, discount and growth by month."""
    return reports.monthly_trend(reporting_star(spark, data_dir))


def recent_months_vs_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each of the latest 12 months with sales to the previous month and the all-time peak."""
    return reports.recent_months_vs_peak(reporting_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue."""
    return reports.top_products(reporting_star(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue."""
    return reports.top_customers(reporting_star(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, revenue share, margin and target attainment by location."""
    return reports.regional_performance(reporting_star(spark, data_dir))


def rag_status_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each location's KPIs against its own thresholds."""
    thresholds = read_feed(spark, data_dir, "kpi_thresholds")
    return monitoring.compute_status_by_location(
        reporting_star(spark, data_dir), thresholds
    )


def monthly_kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a location's margin, attainment or discount changed status."""
    return monitoring.detect_status_changes(reporting_star(spark, data_dir))


def customer_acquisition_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new customers per month as a percentage of the cumulative customer count."""
    return operations.compute_acquisition_rate(
        reporting_star(spark, data_dir)["dim_customer"]
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost of goods sold divided by average inventory value, per year."""
    snapshots = read_feed(spark, data_dir, "inventory_snapshots")
    return operations.inventory_turnover(reporting_star(spark, data_dir), snapshots)


def revenue_per_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per employee for each department."""
    return operations.revenue_per_headcount(reporting_star(spark, data_dir))
