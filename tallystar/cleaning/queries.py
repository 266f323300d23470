"""Query entry points that run each cleaning step on the feeds in a landing directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from tallystar.cleaning import (
    calendar,
    dimensions,
    formats,
    pricing,
    records,
    sales,
    totals,
)
from tallystar.cleaning.star import clean_star, get_dimension_keys
from tallystar.model import SOURCE_ROW
from tallystar.session import log_observation_async
from tallystar.sources.feeds import read_raw_star, read_feed


def clean_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed date dimension, deduplicated by date key. An unparseable date raises an error."""
    return dimensions.clean_calendar(read_feed(spark, data_dir, "dim_date"))


def clean_dim_product(
    spark: SparkSession, data_dir: str, dropped: Observation | None = None
) -> DataFrame:
    """Return the typed product dimension with margin bands.

    Products missing either price are dropped; their count is logged and recorded in ``dropped``.
    """
    dropped = dropped or Observation()
    products = dimensions.clean_products(
        read_feed(spark, data_dir, "dim_product"), dropped
    )
    log_observation_async(dropped, "products dropped")
    return products


def clean_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed customer dimension with normalized names and segments."""
    return dimensions.clean_customers(read_feed(spark, data_dir, "dim_customer"))


def clean_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed employee dimension with trimmed names."""
    return dimensions.clean_employees(read_feed(spark, data_dir, "dim_employee"))


def clean_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region dimension with trimmed labels."""
    return dimensions.clean_regions(read_feed(spark, data_dir, "dim_region"))


def clean_fact_sales(
    spark: SparkSession, data_dir: str, dropped: Observation | None = None
) -> DataFrame:
    """Return the valid order lines. Rejected row counts by reason are logged and recorded in ``dropped``."""
    raw = read_raw_star(spark, data_dir)
    dropped = dropped or Observation()
    lines = sales.clean_lines(raw["fact_sales"], get_dimension_keys(raw), dropped)
    log_observation_async(dropped, "order lines dropped")
    return lines


def parse_mixed_dates(
    spark: SparkSession, data_dir: str, date_formats: formats.DateFormats | None = None
) -> DataFrame:
    """Parse all dates and timestamps in the raw feeds using per-column formats (ISO and day-first by default)."""
    feeds = ("dim_date", "dim_product", "dim_customer", "dim_employee", "sales_extract")
    date_formats = date_formats or dict.fromkeys(
        formats.TEMPORAL_TYPES, formats.COMMON_DATE_FORMATS
    )
    return formats.match_date_formats(
        {name: read_feed(spark, data_dir, name) for name in feeds}, date_formats
    )


def rejected_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines rejected during cleaning, with the rejection reason."""
    raw = read_raw_star(spark, data_dir)
    return sales.get_rejected_lines(raw["fact_sales"], get_dimension_keys(raw))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the order line load."""
    return totals.load_summary(clean_star(read_raw_star(spark, data_dir)))


def raw_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals over the raw order lines for reconciliation with the source system."""
    return totals.compute_control_totals(read_feed(spark, data_dir, "sales_extract"))


def parse_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incremental customer CSV batches into columns, flagging malformed records."""
    return records.parse_customer_records(
        read_feed(spark, data_dir, "customer_csv_records")
    )


def extend_calendar(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2021, 1, 1),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Generate the rows missing from the date dimension between ``start_date`` and ``end_date``, inclusive."""
    return calendar.build_missing_calendar_rows(
        dimensions.conform_calendar(read_feed(spark, data_dir, "dim_date")),
        start_date,
        end_date,
    )


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, revenue, cost, margin and target for unpriced order lines."""
    products = dimensions.clean_products(read_feed(spark, data_dir, "dim_product"))
    priced = pricing.price_lines(read_feed(spark, data_dir, "unpriced_lines"), products)
    return priced.select(
        SOURCE_ROW, "order_id", "line_number", "product_key", *pricing.PRICED_COLUMNS
    )
