"""KPIs that need data beyond the order lines: customers, inventory and employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, month, year

from tallystar.functions.arithmetic import money_sum, percent, ratio
from tallystar.measures import (
    MONTH,
    aggregate,
    get_eligible_lines,
    compute_totals_by,
    with_attributes,
)
from tallystar.model import SOURCE_ROW, Star
from tallystar.operators.keys import members


def compute_acquisition_rate(customers: DataFrame) -> DataFrame:
    """Compute each month's new customers as a percentage of the cumulative total at month end."""
    acquired = members(customers, "customer_key", ["acquisition_date"]).dropna()
    monthly = acquired.groupBy(
        year("acquisition_date").alias("year"),
        month("acquisition_date").alias("month_number"),
    ).agg(count("*").alias("new_customers"))
    return monthly.withColumn(
        "total_customers", F.sum("new_customers").over(Window.orderBy(*MONTH))
    ).withColumn(
        "acquisition_rate_pct", percent(col("new_customers"), col("total_customers"))
    )


def inventory_turnover(star: Star, snapshots: DataFrame) -> DataFrame:
    """Compute each year's cost of goods sold divided by its average inventory value.

    Snapshots are deduplicated by product and day, keeping the last source row.
    """
    deduplicated = (
        snapshots.dropna(subset=["date_key", "product_key", "inventory_value"])
        .groupBy("date_key", "product_key")
        .agg(max_by("inventory_value", SOURCE_ROW).alias("stock"))
    )
    daily = deduplicated.groupBy("date_key").agg(money_sum("stock").alias("stock"))
    yearly = (
        with_attributes(daily, star, ["year"])
        .dropna(subset="year")
        .groupBy("year")
        .agg(count("*").alias("snapshots"), money_sum("stock").alias("stock"))
    )
    stock = col("stock")
    snapshot_count = col("snapshots")
    return (
        yearly.join(compute_totals_by(star, ["year"], ["cogs"]), "year", "left")
        .fillna(0, subset="cogs")
        .select(
            "year",
            "snapshots",
            ratio(stock, snapshot_count).alias("average_inventory"),
            "cogs",
            ratio(col("cogs") * snapshot_count.cast("int"), stock).alias("turnover"),
        )
    )


def revenue_per_headcount(star: Star) -> DataFrame:
    """Compute each department's revenue per active employee and per employee with sales."""
    employees = members(
        star["dim_employee"], "employee_key", ["department", "is_active"]
    )
    sales = aggregate(get_eligible_lines(star), ["employee_key"], ["revenue"])
    departments = (
        employees.join(sales, "employee_key", "left")
        .groupBy("department")
        .agg(
            count_if("is_active").alias("headcount"),
            count("revenue").alias("selling_reps"),
            money_sum("revenue").alias("revenue"),
        )
    )
    revenue = col("revenue")
    return departments.withColumns(
        {
            "revenue_per_head": ratio(revenue, col("headcount")),
            "revenue_per_rep": ratio(revenue, col("selling_reps")),
        }
    )
