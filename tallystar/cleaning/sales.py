"""Clean raw order lines. All functions support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, greatest, isnull, when

from tallystar.cleaning.dimensions import cast_to_declared_types
from tallystar.functions.arithmetic import line_percent
from tallystar.functions.sales import discount_impact, is_cancelled
from tallystar.functions.text import concat_matching_names
from tallystar.model import AMOUNT_TYPE, DIMENSIONS, FACT_SALES, SOURCE_ROW, Star
from tallystar.operators.keys import flag_orphans

CRITICAL_MEASURES = ("quantity", "sales_amount", "cogs")
ORPHAN = "orphan"
NULL_MEASURE = "null_measure"

VERSION_ORDER_COLUMNS = ("updated_at", SOURCE_ROW)
"""Sort order for versions of an order line: update time, with ingestion order as the tiebreaker."""


def cast_line_columns(raw: DataFrame) -> DataFrame:
    """Parse the seven numeric columns and two timestamp columns; unparseable values become null."""
    return cast_to_declared_types(raw, FACT_SALES)


def flag_invalid_lines(raw: DataFrame, dimensions: Star) -> DataFrame:
    """Cast all raw lines and add a rejection ``reason`` (null if valid) and the ``bad_columns``."""
    lines = flag_orphans(
        cast_line_columns(raw),
        {dimension.key: dimensions[dimension.name] for dimension in DIMENSIONS},
    )
    orphan_flags = {
        dimension.key: col(f"orphan.{dimension.key}") for dimension in DIMENSIONS
    }
    null_flags = {measure: isnull(measure) for measure in CRITICAL_MEASURES}
    reason = when(greatest(*orphan_flags.values()), ORPHAN).when(
        greatest(*null_flags.values()), NULL_MEASURE
    )
    return lines.withColumns(
        {
            "reason": reason,
            "bad_columns": concat_matching_names(orphan_flags | null_flags),
        }
    ).drop("orphan")


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Add margin and attainment percentages, discount impact and the revenue eligibility flag."""
    return lines.withColumns(
        {
            "gross_margin_pct": line_percent("gross_margin", "sales_amount"),
            "target_attainment_pct": line_percent("sales_amount", "target_amount"),
            "discount_impact": discount_impact().try_cast(AMOUNT_TYPE),
            "is_revenue_eligible": ~is_cancelled(),
        }
    )


def clean_lines(
    raw: DataFrame, dimensions: Star, dropped: Observation | str = "dropped_lines"
) -> DataFrame:
    """Return typed lines with all five foreign keys in the cleaned dimensions and no null critical measures.

    ``dropped`` collects the ``rows_read``, ``orphan_rows`` and ``null_measure_rows`` metrics in the
    same pass. It is an ``Observation``, or a name under which Spark reports the metrics to its
    query listeners and in streaming query progress.
    """
    reason = col("reason")
    flagged = flag_invalid_lines(raw, dimensions).observe(
        dropped,
        count("*").alias("rows_read"),
        count_if(reason == ORPHAN).alias("orphan_rows"),
        count_if(reason == NULL_MEASURE).alias("null_measure_rows"),
    )
    return with_line_measures(flagged.filter(reason.isNull())).select(
        *FACT_SALES.processed_types
    )


def get_rejected_lines(raw: DataFrame, dimensions: Star) -> DataFrame:
    """Return exactly the lines that :func:`clean_lines` drops, with the columns that failed validation."""
    rejected = flag_invalid_lines(raw, dimensions).filter(col("reason").isNotNull())
    return rejected.select(SOURCE_ROW, "sales_key", "order_id", "reason", "bad_columns")
