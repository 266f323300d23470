"""Queries that run data quality checks on the tables in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.cleaning.star import clean_dimensions, get_dimension_keys, reporting_star
from tallystar.kpis.reports import build_kpi_reports
from tallystar.plans.transform import transform
from tallystar.quality import audits, repairs
from tallystar.quality.acceptance import acceptance
from tallystar.quality.conformance import check_schema_conformance
from tallystar.quality.suites import validate
from tallystar.sources.feeds import (
    read_landed_star,
    read_raw_star,
    read_feed,
    read_star_with_inferred_schema,
)
from tallystar.sources.storage import create_scratch_folder
from tallystar.sources.zones import read_processed


def validate_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 60 quality gate checks on the cleaned dimensions and stored order lines."""
    return validate(clean_dimensions(read_landed_star(spark, data_dir)))


def dq_suite_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate checks on the date dimension."""
    return validate(clean_dimensions(read_landed_star(spark, data_dir)), ["dim_date"])


def dq_suite_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate checks on the product dimension."""
    return validate(
        clean_dimensions(read_landed_star(spark, data_dir)), ["dim_product"]
    )


def dq_suite_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate checks on the customer, employee and region dimensions."""
    master_tables = ["dim_customer", "dim_employee", "dim_region"]
    return validate(clean_dimensions(read_landed_star(spark, data_dir)), master_tables)


def dq_suite_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate checks on the stored order lines."""
    return validate(
        get_dimension_keys(read_landed_star(spark, data_dir)), ["fact_sales"]
    )


def dq_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that business IDs have the expected prefix and date keys have eight characters."""
    return audits.check_id_formats(read_landed_star(spark, data_dir))


def dq_strict_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the range and allowed-value checks that treat nulls as violations."""
    return audits.check_strict_ranges(
        clean_dimensions(read_landed_star(spark, data_dir))
    )


def dq_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each critical order line column has a null rate below 1%."""
    return audits.check_null_rates(read_landed_star(spark, data_dir))


def dq_reconcile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that stored margin and revenue match their formulas on over 99% of order lines."""
    return audits.reconcile_amounts(read_landed_star(spark, data_dir))


def dq_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every column of the six uncleaned tables against the declared schema."""
    return check_schema_conformance(read_star_with_inferred_schema(spark, data_dir))


def dq_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting order-level values or duplicate line numbers."""
    return repairs.find_inconsistent_orders(read_feed(spark, data_dir, "fact_sales"))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys missing from the cleaned dimensions, with the affected line count and revenue."""
    return repairs.find_missing_dimension_keys(
        get_dimension_keys(read_landed_star(spark, data_dir))
    )


def dq_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each table and report whether their rows differ."""
    return repairs.repeated_keys(read_landed_star(spark, data_dir))


def dq_premature_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for order lines dated before the product launch, customer acquisition or sales rep hire date."""
    return audits.check_premature_sales(reporting_star(spark, data_dir))


def acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 12 acceptance checks on the stored order lines and their KPI reports."""
    star = reporting_star(spark, data_dir)
    return acceptance(star, build_kpi_reports(star, without=["top_customers"]))


def audit_processed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the raw order lines and run the 26 data tests on the stored output tables."""
    processed_dir = output_dir or create_scratch_folder(spark, "processed")
    transform(
        spark, read_raw_star(spark, data_dir), processed_dir, strict_calendar=False
    )
    return audits.audit(read_processed(spark, processed_dir))
