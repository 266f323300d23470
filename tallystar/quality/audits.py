"""Non-blocking audits that run outside the quality gate and report issues to data owners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expr,
    lit,
    posexplode,
    try_divide,
)

from tallystar.functions.literals import create_literal_df
from tallystar.measures import with_attributes
from tallystar.model import (
    CHANNELS,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    SEGMENTS,
    TABLES,
    Star,
    require_columns,
)
from tallystar.operators.keys import members, union_all
from tallystar.quality.checks import (
    RowRule,
    evaluate_checks,
    holds,
    implies,
    in_range,
    not_null,
    one_of,
)
from tallystar.sources.storage import materialize_and_count, materialize_for_join

# Expected business ID prefixes and date key length.
ID_FORMAT_CHECKS = (
    holds(
        "dim_date", "date_key", "length(CAST(date_key AS string)) = 8", nulls_fail=True
    ),
    holds("dim_product", "product_id", "startswith(product_id, 'PRD-')"),
    holds("dim_customer", "customer_id", "startswith(customer_id, 'CUST-')"),
    holds("dim_employee", "employee_id", "startswith(employee_id, 'EMP-')"),
)

# Unlike the quality gate's range checks, these treat nulls as violations.
STRICT_RANGE_CHECKS = (
    in_range("dim_date", "month_number", 1, 12, nulls_fail=True),
    in_range("dim_date", "day_of_month", 1, 31, nulls_fail=True),
    holds("dim_product", "unit_cost", "unit_cost > 0", nulls_fail=True),
    holds("dim_product", "list_price", "list_price > 0", nulls_fail=True),
    holds("fact_sales", "quantity", "quantity > 0", nulls_fail=True),
    in_range("fact_sales", "sales_amount", 0, nulls_fail=True),
    in_range("fact_sales", "cogs", 0, nulls_fail=True),
    in_range("fact_sales", "discount_pct", 0, 1, nulls_fail=True),
    one_of("fact_sales", "channel", CHANNELS, "valid_channel"),
)

CRITICAL_COLUMNS = (
    "sales_key",
    "order_id",
    "date_key",
    "product_key",
    "customer_key",
    "region_key",
    "employee_key",
    "sales_amount",
    "quantity",
)

# SQL expression for the expected value of each stored amount.
AMOUNT_FORMULAS = {
    "gross_margin": "sales_amount - cogs",
    "sales_amount": "quantity * unit_price * (1 - discount_pct)",
}

# A product, customer or sales rep should have no sales before its start date.
START_DATE_COLUMNS = {
    "launch_date": DIM_PRODUCT,
    "acquisition_date": DIM_CUSTOMER,
    "hire_date": DIM_EMPLOYEE,
}

# Exclusive thresholds: an upper bound on a critical column's null rate, a lower bound on the amount match rate.
NULL_RATE_THRESHOLD = 0.01
MATCH_RATE_THRESHOLD = 0.99

_AUDIT_RESULT_COLUMNS = (
    "table_name",
    "column_name",
    "rows_checked",
    "row_count",
    "passed",
)


def check_id_formats(star: Star) -> DataFrame:
    """Run :data:`ID_FORMAT_CHECKS`. Null business IDs pass because the quality gate already reports them."""
    return evaluate_checks(star, ID_FORMAT_CHECKS).select(*_AUDIT_RESULT_COLUMNS)


def check_strict_ranges(cleaned_star: Star) -> DataFrame:
    """Run :data:`STRICT_RANGE_CHECKS`."""
    return evaluate_checks(cleaned_star, STRICT_RANGE_CHECKS).select(
        *_AUDIT_RESULT_COLUMNS
    )


def check_null_rates(
    star: Star,
    columns: Sequence[str] = CRITICAL_COLUMNS,
    threshold: float = NULL_RATE_THRESHOLD,
) -> DataFrame:
    """Check that the null rate of each given order line column is below ``threshold``."""
    null_rate = try_divide("row_count", "rows_checked")
    return evaluate_checks(star, not_null("fact_sales", *columns)).select(
        "column_name",
        col("row_count").alias("null_rows"),
        null_rate.alias("null_rate"),
        (null_rate < threshold).eqNullSafe(True).alias("passed"),
    )


def _amount_checks(tolerance: float = 1.0) -> list[RowRule]:
    return [
        holds(
            "fact_sales",
            column,
            f"abs({column} - ({formula})) < {tolerance}",
            nulls_fail=True,
        )
        for column, formula in AMOUNT_FORMULAS.items()
    ]


def reconcile_amounts(
    star: Star, tolerance: float = 1.0, required_rate: float = MATCH_RATE_THRESHOLD
) -> DataFrame:
    """Report how often each stored amount is within ``tolerance`` of its formula. Nulls count as mismatches."""
    match_rate = try_divide(col("rows_checked") - col("row_count"), "rows_checked")
    return evaluate_checks(star, _amount_checks(tolerance)).select(
        "column_name",
        "rows_checked",
        col("row_count").alias("mismatched_rows"),
        match_rate.alias("match_rate"),
        (match_rate > required_rate).eqNullSafe(True).alias("passed"),
    )


def audit(processed_star: Star) -> DataFrame:
    """Run all 26 data tests on the stored processed tables, scanning each table once.

    Raises :class:`~tallystar.model.SchemaError` if a table or column is missing.
    """
    for table in TABLES.values():
        expected_columns = (field.name for field in (*table.fields, *table.derived))
        require_columns(
            table.name, processed_star[table.name].columns, expected_columns
        )
    flag_column = "is_revenue_eligible"
    # Maps each test name to its checks and the SQL pass condition applied to each check result.
    tests = {
        "dq_id_format": (ID_FORMAT_CHECKS, "passed"),
        "dq_strict_range": (STRICT_RANGE_CHECKS, "passed"),
        "dq_null_rate": (
            not_null("fact_sales", *CRITICAL_COLUMNS),
            f"row_count < {NULL_RATE_THRESHOLD} * rows_checked",
        ),
        "dq_reconcile_amounts": (
            _amount_checks(),
            f"rows_checked - row_count > {MATCH_RATE_THRESHOLD} * rows_checked",
        ),
        "valid_segment": (
            [one_of("dim_customer", "segment", SEGMENTS, "valid_segment")],
            "passed",
        ),
        "cancelled_eligible": (
            [
                implies(
                    "fact_sales",
                    flag_column,
                    "order_status = 'Cancelled'",
                    f"{flag_column} IS NOT TRUE",
                    "cancelled_eligible",
                )
            ],
            "passed",
        ),
    }
    outcome_exprs = [
        f"struct('{name}' AS name, {condition} AS passed)"
        for name, (checks, condition) in tests.items()
        for _ in checks
    ]
    results_df = evaluate_checks(
        processed_star, [check for checks, _ in tests.values() for check in checks]
    )
    outcomes_df = results_df.withColumn(
        "test", expr(f"array({', '.join(outcome_exprs)})[position]")
    )
    return outcomes_df.selectExpr(
        "test.name AS test_name", *_AUDIT_RESULT_COLUMNS[:-1], "test.passed"
    )


def check_premature_sales(star: Star) -> DataFrame:
    """Count order lines dated before each of the :data:`START_DATE_COLUMNS`, skipping those missing either date.

    ``least_days`` is the minimum number of days from start date to sale. If it is negative, either
    the order line or the start date is wrong, which distorts cohorts and acquisition rates.

    Sales are aggregated to a count and first sale date per key before joining to the dimensions.
    The order lines are rescanned only if some keys have premature sales.
    """
    dimensions = START_DATE_COLUMNS.values()
    join_keys = ["slot", "key"]
    dated_lines_df = with_attributes(star["fact_sales"], star, ["full_date"]).dropna(
        subset="full_date"
    )
    sales_df = dated_lines_df.select(
        "full_date",
        posexplode(array(*(table.key for table in dimensions))).alias(*join_keys),
    )
    start_dates_df = union_all(
        members(star[table.name], table.key, [start_column])
        .toDF("key", "start")
        .withColumn("slot", lit(index))
        for index, (start_column, table) in enumerate(START_DATE_COLUMNS.items())
    )
    key_stats_df = sales_df.groupBy(*join_keys).agg(
        count("*").alias("rows_checked"), F.min("full_date").alias("first_sale")
    )
    key_stats_df = key_stats_df.join(start_dates_df.dropna(), join_keys).withColumn(
        "least_days", datediff("first_sale", "start")
    )
    key_stats_df, premature_key_count = materialize_and_count(
        key_stats_df, "first-sales", "least_days < 0"
    )

    default_rows = (
        {"slot": index, "column_name": start_column, "row_count": 0}
        for index, start_column in enumerate(START_DATE_COLUMNS)
    )
    column_types = {"slot": "int", "column_name": "string", "row_count": "bigint"}
    partial_dfs = [
        key_stats_df,
        create_literal_df(dated_lines_df.sparkSession, default_rows, column_types),
    ]
    if premature_key_count:
        premature_keys_df = materialize_for_join(
            key_stats_df.filter("least_days < 0").select(*join_keys, "start"),
            "premature-keys",
        )
        partial_dfs.append(
            sales_df.join(premature_keys_df, join_keys)
            .filter("full_date < start")
            .selectExpr("slot", "1L AS row_count")
        )
    agg_exprs = (
        "max(column_name) AS column_name",
        "nvl(sum(rows_checked), 0) AS rows_checked",
        "sum(row_count) AS row_count",
        "min(least_days) AS least_days",
        "sum(row_count) = 0 AS passed",
    )
    return (
        union_all(partial_dfs).groupBy("slot").agg(*map(expr, agg_exprs)).drop("slot")
    )
