"""Remediation reports that list the specific keys and orders that data owners need to fix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count, expr, least, lit

from tallystar.functions.arithmetic import sum_line_amount
from tallystar.functions.sales import is_cancelled
from tallystar.functions.text import concat_matching_names
from tallystar.model import DIMENSIONS, FACT_SALES, TABLES, Star, Table
from tallystar.operators.keys import find_orphan_keys, union_all
from tallystar.session import run_concurrently
from tallystar.sources.storage import materialize_for_join

ORDER_LEVEL_COLUMNS = (
    "date_key",
    "customer_key",
    "region_key",
    "employee_key",
    "order_status",
    "channel",
)


def find_missing_dimension_keys(cleaned_star: Star) -> DataFrame:
    """Return each orphan foreign key in the order lines, with the eligible revenue affected.

    Use this to investigate a failed foreign key check. Null keys are grouped into one row per column.
    """
    lines_df = cleaned_star["fact_sales"].withColumn("eligible", ~is_cancelled())
    references = [
        (dimension.key, cleaned_star[dimension.name]) for dimension in DIMENSIONS
    ]
    return find_orphan_keys(
        lines_df,
        references,
        sum_line_amount("sales_amount", "eligible").alias("revenue"),
    ).select(
        lit([key for key, _ in references])[col("slot")].alias("column_name"),
        col("key").alias("key_value"),
        col("row_count").alias("line_count"),
        "revenue",
    )


def repeated_keys(star: Star) -> DataFrame:
    """Return each table's duplicate keys, including null, with their distinct row count as ``variants``.

    One variant means exact duplicates, so any copy can be kept; more than one needs manual resolution.
    Duplicates are detected from the key column alone, and only the matching rows are compared in full.
    """

    def find_duplicate_keys(table: Table) -> DataFrame:
        df = star[table.name]
        key_counts_df = df.groupBy(col(table.key).alias("key_value")).agg(
            count("*").alias("row_count")
        )
        duplicate_keys_df = materialize_for_join(
            key_counts_df.filter("row_count > 1"), "repeated-keys"
        )
        variants_df = (
            df.select(*table.columns)
            .join(duplicate_keys_df, expr(f"{table.key} <=> key_value"))
            .distinct()
        )
        variants_by_key = variants_df.groupBy(
            lit(table.name).alias("table_name"), "key_value", "row_count"
        )
        return variants_by_key.agg(count("*").alias("variants"))

    return union_all(
        run_concurrently(
            star["fact_sales"].sparkSession, find_duplicate_keys, TABLES.values()
        ).values()
    )


def _has_conflicting_values(column: str) -> Column:
    """Return whether a group has multiple distinct values in ``column``, counting null as a value."""
    return expr(
        f"min({column}) <> max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1"
    )


def find_inconsistent_orders(lines_df: DataFrame) -> DataFrame:
    """Return orders with conflicting :data:`ORDER_LEVEL_COLUMNS` values or duplicate line numbers.

    The main aggregation uses a fixed-size buffer per order, so it needs no sort and handles orders of
    any size: known categorical values are encoded as integers, and line numbers 0 to 63 as a bitmask.
    A fallback aggregation handles the rare lines with other values or line numbers.
    """
    lines_df = lines_df.dropna(subset="order_id")
    categorical_fields = [field for field in FACT_SALES.fields if field.values]
    category_codes = {
        field.name: array_position(lit(list(field.values)), col(field.name))
        for field in categorical_fields
    }
    fits_bitmask = "(line_number BETWEEN 0 AND 63) IS TRUE"
    order_stats_df = (
        lines_df.withColumns(category_codes)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            expr(
                f"bit_count(bit_or(if({fits_bitmask}, shiftleft(1L, line_number), 0))) AS numbers"
            ),
            *(
                _has_conflicting_values(column).alias(column)
                for column in ORDER_LEVEL_COLUMNS
            ),
        )
    )
    fallback_stats_df = (
        lines_df.filter(~expr(fits_bitmask) | (least(*category_codes.values()) == 0))
        .groupBy("order_id")
        .agg(
            expr(
                f"count(DISTINCT if({fits_bitmask}, NULL, struct(line_number))) AS rare_numbers"
            ),
            *(
                _has_conflicting_values(column).alias(f"rare_{column}")
                for column in category_codes
            ),
        )
    )
    conflict_flags = {
        name: expr(f"{name} OR rare_{name}" if name in category_codes else name)
        for name in ORDER_LEVEL_COLUMNS
    }
    orders_df = order_stats_df.join(fallback_stats_df, "order_id", "left").select(
        "order_id",
        "line_count",
        concat_matching_names(conflict_flags).alias("conflicting_columns"),
        expr("line_count - numbers - nvl(rare_numbers, 0) AS repeated_lines"),
    )
    return orders_df.filter("conflicting_columns <> '' OR repeated_lines > 0")
