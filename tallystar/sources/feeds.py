"""Readers for the landing zone, which has one ``<feed>.parquet`` file or directory per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.status import TIER_TYPES
from tallystar.model import (
    AMOUNT_TYPE,
    DIMENSIONS,
    FACT_SALES,
    FRACTION_TYPE,
    SOURCE_ROW,
    TABLES,
    LazyTables,
    SchemaError,
    Star,
)
from tallystar.sources.storage import exists, read_parquet

FEED_TYPES = {
    **{dimension.name: dimension.raw_types for dimension in DIMENSIONS},
    "fact_sales": FACT_SALES.types,
    "sales_extract": {SOURCE_ROW: "bigint", "received_at": "timestamp_ntz"}
    | FACT_SALES.raw_types,
    "customer_csv_records": {
        SOURCE_ROW: "bigint",
        "file_name": "string",
        "record_text": "string",
    },
    "unpriced_lines": {
        SOURCE_ROW: "bigint",
        "order_id": "string",
        "line_number": "int",
        "product_key": "bigint",
        "quantity": "int",
        "discount_pct": FRACTION_TYPE,
        "target_factor": "decimal(5,4)",
    },
    "inventory_snapshots": {
        SOURCE_ROW: "bigint",
        "date_key": "bigint",
        "product_key": "bigint",
        "inventory_value": AMOUNT_TYPE,
    },
    "kpi_thresholds": {SOURCE_ROW: "bigint", "region_key": "bigint", "kpi_id": "string"}
    | TIER_TYPES,
}


def feed_path(spark: SparkSession, landing_dir: str, name: str) -> str:
    """Return the path of a feed, raising :class:`SchemaError` if it does not exist."""
    path = f"{landing_dir}/{name}.parquet"
    if not exists(spark, path):
        raise SchemaError(f"table {name} is missing: nothing at {path}")
    return path


def read_feed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read a feed with its declared schema, raising :class:`SchemaError` if a column is missing."""
    df = read_parquet(
        spark, name, feed_path(spark, landing_dir, name), FEED_TYPES[name]
    )
    return TABLES[name].partitioned(df) if name in TABLES else df


def read_landed_star(spark: SparkSession, landing_dir: str) -> Star:
    """Read the five raw dimensions and the stored, already typed fact table."""
    return LazyTables(TABLES, lambda name: read_feed(spark, landing_dir, name))


def read_raw_star(spark: SparkSession, landing_dir: str) -> Star:
    """Read the five raw dimensions, with the raw sales extract as the fact table."""
    return LazyTables(
        TABLES,
        lambda name: read_feed(
            spark, landing_dir, "sales_extract" if name == "fact_sales" else name
        ),
    )


def read_star_with_inferred_schema(spark: SparkSession, landing_dir: str) -> Star:
    """Read the same tables as :func:`read_landed_star`, inferring their schemas from the files."""
    return LazyTables(
        TABLES, lambda name: spark.read.parquet(feed_path(spark, landing_dir, name))
    )
