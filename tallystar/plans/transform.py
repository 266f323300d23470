"""Transform job: build the processed star schema from the six raw tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import count

from tallystar.cleaning.dimensions import require_parseable_dates
from tallystar.cleaning.formats import DateFormats, normalize_dates
from tallystar.cleaning.sales import clean_lines
from tallystar.cleaning.star import clean_dimensions
from tallystar.cleaning.totals import load_summary
from tallystar.model import DIM_DATE, DIMENSIONS, FACT_SALES, TABLES, Star
from tallystar.session import run_concurrently
from tallystar.sources.zones import read_processed, write_processed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLoadStats:
    """Row counts for one table load. ``rows_dropped`` includes ``orphan_rows``."""

    table_name: str
    rows_read: int
    rows_written: int
    rows_dropped: int
    orphan_rows: int


def transform(
    spark: SparkSession,
    raw: Star,
    processed_dir: str,
    file_format: str = "parquet",
    date_formats: DateFormats | None = None,
    strict_calendar: bool = True,
) -> dict[str, TableLoadStats]:
    """Clean the dimensions, then clean the order lines against them, overwriting all six tables.

    ``date_formats`` lists the date and timestamp formats accepted per column in addition to ISO. A missing
    table fails the job before anything is written. So does an unparseable calendar date, unless
    ``strict_calendar`` is False, in which case it becomes null.
    """
    tables = run_concurrently(
        spark, normalize_dates(raw, date_formats or {}).__getitem__, TABLES
    )
    calendar_df = tables[DIM_DATE.name]
    calendar_row_count = (
        require_parseable_dates(calendar_df) if strict_calendar else calendar_df
    ).count()
    processed = read_processed(spark, processed_dir, file_format)

    def collect_load_stats(
        name: str, rows_read: int, orphan_rows: int = 0
    ) -> TableLoadStats:
        rows_written = processed[name].count()
        stats = TableLoadStats(
            name, rows_read, rows_written, rows_read - rows_written, orphan_rows
        )
        log.log(logging.WARNING if stats.rows_dropped else logging.INFO, "%s", stats)
        return stats

    def load_dimension(name: str) -> TableLoadStats:
        metrics = Observation()
        observed_df = tables[name].observe(metrics, count("*").alias("rows_read"))
        write_processed(
            clean_dimensions({name: observed_df})[name],
            processed_dir,
            name,
            file_format,
        )
        # The calendar is observed upstream of a shuffle, where a retried task would double-count rows.
        return collect_load_stats(
            name,
            calendar_row_count if name == DIM_DATE.name else metrics.get["rows_read"],
        )

    dim_stats = run_concurrently(
        spark, load_dimension, (dimension.name for dimension in DIMENSIONS)
    )

    fact_name = FACT_SALES.name
    fact_metrics = Observation()
    write_processed(
        clean_lines(tables[fact_name], processed, fact_metrics),
        processed_dir,
        fact_name,
        file_format,
    )
    return dim_stats | {
        fact_name: collect_load_stats(
            fact_name, fact_metrics.get["rows_read"], fact_metrics.get["orphan_rows"]
        )
    }


def log_summary_metrics(processed: Star) -> None:
    """Log the row count, revenue, mean margin, distinct counts and date range of the processed tables."""
    metrics = load_summary(processed).first().asDict()
    log.info(
        "closing figures: %s",
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
