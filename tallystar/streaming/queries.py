"""Queries that replay the landing zone's sales extract through a streaming job and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.cleaning.star import get_dimension_keys
from tallystar.model import SOURCE_ROW
from tallystar.sources.feeds import read_raw_star, read_feed
from tallystar.sources.publication import current_release
from tallystar.sources.storage import create_scratch_folder
from tallystar.streaming import attainment, bookings, cleaning, fulfilment
from tallystar.streaming.arrivals import DEFAULT_DELIVERY_COUNT, replay


def stream_clean_sales(
    spark: SparkSession, data_dir: str, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Return the main columns of the order lines appended by the streaming cleaning job."""
    star = get_dimension_keys(read_raw_star(spark, data_dir))
    output_dir = create_scratch_folder(spark, "clean-lines")
    replay(
        star["fact_sales"],
        lambda stream_df: cleaning.append_clean_lines(stream_df, star, output_dir),
        num_deliveries,
    )
    return cleaning.appended_lines(spark, output_dir).select(
        SOURCE_ROW,
        "sales_key",
        "order_id",
        "quantity",
        "sales_amount",
        "cogs",
        "updated_at",
        "gross_margin_pct",
        "is_revenue_eligible",
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Return counts of orphan rows, missing measures and invalid statuses per received date, with an alert flag."""
    star = get_dimension_keys(read_raw_star(spark, data_dir))
    output_dir = create_scratch_folder(spark, "quality")
    extract_df = star["fact_sales"]
    replay(
        extract_df,
        lambda stream_df: cleaning.monitor_quality(stream_df, star, output_dir),
        num_deliveries,
        cleaning.QUALITY_COLUMNS,
    )
    return current_release(spark, output_dir)[cleaning.QUALITY_TABLE]


def stream_daily_bookings(
    spark: SparkSession, data_dir: str, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Return event counts and amounts per day and order status, with late events counted separately."""
    extract_df = read_feed(spark, data_dir, "sales_extract")
    output_dir = create_scratch_folder(spark, "bookings")
    replay(
        extract_df,
        lambda stream_df: bookings.track_bookings(stream_df, output_dir),
        num_deliveries,
        bookings.COLUMNS,
    )
    return current_release(spark, output_dir)[bookings.TABLE]


def stream_live_attainment(
    spark: SparkSession, data_dir: str, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Return revenue, attainment and status per location, based on the latest version of each line."""
    extract_df = read_feed(spark, data_dir, "sales_extract")
    output_dir = create_scratch_folder(spark, "attainment")
    replay(
        extract_df,
        lambda stream_df: attainment.track_attainment(stream_df, output_dir),
        num_deliveries,
        attainment.COLUMNS,
    )
    return current_release(spark, output_dir)[attainment.TABLE]


def stream_order_fulfilment(
    spark: SparkSession, data_dir: str, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Return the open time, close time and outcome of each order."""
    extract_df = read_feed(spark, data_dir, "sales_extract")
    output_dir = create_scratch_folder(spark, "fulfilment")
    replay(
        extract_df,
        lambda stream_df: fulfilment.track_fulfilment(stream_df, output_dir),
        num_deliveries,
        fulfilment.COLUMNS,
    )
    return fulfilment.current_outcomes(spark, output_dir)
