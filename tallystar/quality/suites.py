"""The 60 quality gate checks run on a star schema before publishing, and their result summary."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from tallystar.model import DIMENSIONS, ORDER_STATUSES, QUARTERS, SEGMENTS, TABLES, Star
from tallystar.quality.checks import (
    ERROR,
    REPORT_COLUMNS,
    WARNING,
    Check,
    evaluate_checks,
    foreign_key,
    holds,
    in_range,
    known_values,
    not_null,
    one_of,
    unique_key,
)

# Not-null, key, range and allowed-value checks, grouped by table.
GATE_CHECKS = (
    *not_null("dim_date", "date_key", "full_date", "year", "month_number"),
    unique_key("dim_date", "date_key"),
    in_range("dim_date", "month_number", 1, 12),
    in_range("dim_date", "day_of_month", 1, 31),
    in_range("dim_date", "year", 2000, 2030),
    known_values("dim_date", "quarter", QUARTERS, "valid_quarter_values"),
    *not_null(
        "dim_product",
        "product_key",
        "product_id",
        "product_name",
        "category",
        "unit_cost",
        "list_price",
    ),
    unique_key("dim_product", "product_key"),
    in_range("dim_product", "unit_cost", 0),
    in_range("dim_product", "list_price", 0),
    holds("dim_product", "list_price", "list_price >= unit_cost", severity=WARNING),
    *not_null(
        "dim_customer", "customer_key", "customer_id", "customer_name", "segment"
    ),
    unique_key("dim_customer", "customer_key"),
    one_of(
        "dim_customer", "segment", SEGMENTS, "valid_segment_values", severity=WARNING
    ),
    *not_null("dim_employee", "employee_key", "employee_id", "full_name", "department"),
    unique_key("dim_employee", "employee_key"),
    *not_null("dim_region", "region_key", "country", "region", "city", "currency"),
    unique_key("dim_region", "region_key"),
    *not_null(
        "fact_sales",
        "sales_key",
        "order_id",
        *(dimension.key for dimension in DIMENSIONS),
    ),
    *not_null("fact_sales", "quantity", "unit_price", "sales_amount", "cogs"),
    unique_key("fact_sales", "sales_key"),
    *(
        foreign_key("fact_sales", dimension.key, dimension.name)
        for dimension in DIMENSIONS
    ),
    in_range("fact_sales", "quantity", 1),
    in_range("fact_sales", "unit_price", 0.01),
    in_range("fact_sales", "discount_pct", 0, 1.0),
    in_range("fact_sales", "sales_amount", 0),
    in_range("fact_sales", "cogs", 0),
    holds(
        "fact_sales", "gross_margin", "gross_margin <= sales_amount", severity=WARNING
    ),
    one_of("fact_sales", "order_status", ORDER_STATUSES, "valid_order_status"),
)


def validate(
    cleaned_star: Star,
    tables: Collection[str] = tuple(TABLES),
    checks: Sequence[Check] = GATE_CHECKS,
) -> DataFrame:
    """Run the checks for the given tables of a cleaned star schema, returning one row per check."""
    return evaluate_checks(
        cleaned_star, [check for check in checks if check.table in tables]
    ).select(*REPORT_COLUMNS)


def verdict(results_df: DataFrame) -> DataFrame:
    """Summarize check results in a single row. Only failed checks with ERROR severity block a table."""
    is_blocking = f"NOT passed AND severity = '{ERROR}'"
    return results_df.selectExpr(
        "count(*) AS total_checks",
        "count_if(passed) AS passed_checks",
        f"count_if({is_blocking}) AS error_checks",
        f"count_if(NOT passed AND severity = '{WARNING}') AS warning_checks",
        f"array_join(array_sort(collect_set(table_name) FILTER (WHERE {is_blocking})), ',') AS blocking_tables",
    )
