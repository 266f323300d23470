"""Query entry points that run each analysis on the tables in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.analysis import customers, products, revenue, sketches, staff
from tallystar.cleaning.star import reporting_star
from tallystar.sources.feeds import read_landed_star, read_feed
from tallystar.sources.publication import publish
from tallystar.sources.storage import create_scratch_folder


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per country and year."""
    return products.rank_top_products_per_market(reporting_star(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share."""
    return products.classify_products_abc(reporting_star(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently ordered together, for cross-selling."""
    return products.compute_pair_affinity(reporting_star(spark, data_dir))


def daily_revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per location with month-to-date, year-to-date and trailing 28-day totals."""
    return revenue.daily_revenue_to_date(reporting_star(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and assortment effects."""
    return revenue.price_volume_bridge(reporting_star(spark, data_dir))


def discount_impact_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of discounts per margin band and channel."""
    return revenue.discount_impact_by_band(reporting_star(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(reporting_star(spark, data_dir))


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with the size and revenue of its group of linked accounts."""
    return customers.group_linked_accounts(read_landed_star(spark, data_dir))


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales rep's annual performance and rank within their department."""
    return staff.rep_leaderboard(reporting_star(spark, data_dir))


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of the reporting hierarchy."""
    return staff.management_chain(read_feed(spark, data_dir, "dim_employee"))


def team_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue for each employee and their direct and indirect reports."""
    return staff.team_revenue(read_landed_star(spark, data_dir))


def approx_drill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts over a cube of year, category and channel."""
    return sketches.estimate_cube_counts(reporting_star(spark, data_dir))


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a customer sketch per channel and month, and estimate rolling distinct counts from them."""
    sketch_tables = {
        "customer_sketches": sketches.build_monthly_customer_sketches(
            reporting_star(spark, data_dir)
        )
    }
    published = publish(
        spark, output_dir or create_scratch_folder(spark, "sketches"), sketch_tables
    )
    return sketches.estimate_rolling_customers(published["customer_sketches"])


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per channel."""
    return sketches.estimate_order_value_percentiles(reporting_star(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, products, reps and locations appear in at least 1% of order lines."""
    return sketches.find_frequent_keys(reporting_star(spark, data_dir))
