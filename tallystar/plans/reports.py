"""KPI job: write the scorecard and its four reports as CSV."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallystar.kpis.catalog import CATALOG, Kpi
from tallystar.kpis.reports import build_kpi_reports
from tallystar.model import TOTAL_TYPE, LazyTables, Star
from tallystar.session import run_concurrently
from tallystar.sources.csv import read_csv, write_csv
from tallystar.sources.storage import exists, move, new_archive_path

# DDL schema of each report file.
REPORT_SCHEMAS = {
    "kpi_results": (
        "kpi_id string, kpi_name string, category string, value double, unit string, rag_status string,"
        " formula string, calculated_at timestamp_ntz"
    ),
    "kpi_monthly_trend": (
        f"year int, month_number int, month_name string, quarter string, revenue {TOTAL_TYPE}, gross_margin {TOTAL_TYPE},"
        f" cogs {TOTAL_TYPE}, orders bigint, customers bigint, avg_discount double, gross_margin_pct double,"
        " avg_discount_pct double, revenue_growth_mom double"
    ),
    "top_products": (
        f"position int, product_key bigint, revenue {TOTAL_TYPE}, gross_margin {TOTAL_TYPE}, orders bigint,"
        " quantity bigint, product_name string, category string, gross_margin_pct double"
    ),
    "top_customers": (
        f"position int, customer_key bigint, revenue {TOTAL_TYPE}, orders bigint, customer_name string,"
        " segment string, avg_order_value double"
    ),
    "regional_performance": (
        f"position int, region_key bigint, revenue {TOTAL_TYPE}, gross_margin {TOTAL_TYPE}, orders bigint,"
        f" customers bigint, target {TOTAL_TYPE}, region string, country string, revenue_share_pct double,"
        " gross_margin_pct double, target_attainment_pct double"
    ),
}


def read_reports(spark: SparkSession, reports_dir: str) -> Mapping[str, DataFrame]:
    """Lazily read the reports in ``reports_dir``, keyed by name."""
    return LazyTables(
        REPORT_SCHEMAS,
        lambda name: read_csv(spark, f"{reports_dir}/{name}.csv", REPORT_SCHEMAS[name]),
    )


def write_reports(
    spark: SparkSession,
    star: Star,
    reports_dir: str,
    catalog: Sequence[Kpi] = CATALOG,
    calculated_at: datetime | None = None,
) -> Mapping[str, DataFrame]:
    """Overwrite the five reports and return them as read back from their files.

    Reports have one row per KPI, month, rank or location, so each is written as a single file sorted by
    those leading columns. All five are staged first, and all previous reports move to ``_archive``
    before any new one is moved into place, so an interruption never leaves a mix of two runs.
    """
    reports = build_kpi_reports(star, catalog)
    timestamp = lit((calculated_at or datetime.now()).isoformat()).cast("timestamp_ntz")
    archive_dir = new_archive_path(reports_dir)

    def stage_report(name: str) -> None:
        df = (
            reports[name].withColumn("calculated_at", timestamp)
            if name == "kpi_results"
            else reports[name]
        )
        write_csv(
            df.repartition(1).sortWithinPartitions(*df.columns),
            f"{archive_dir}/{name}.new",
        )

    run_concurrently(spark, stage_report, reports)
    for name in reports:
        if exists(spark, f"{reports_dir}/{name}.csv"):
            move(spark, f"{reports_dir}/{name}.csv", f"{archive_dir}/{name}.csv")
    for name in reports:
        move(spark, f"{archive_dir}/{name}.new", f"{reports_dir}/{name}.csv")
    return read_reports(spark, reports_dir)
