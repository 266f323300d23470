"""Approximate aggregations. Tasks shuffle bounded-size sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tallystar.functions.arithmetic import sum_line_amount, money_sum, ratio
from tallystar.measures import (
    aggregate,
    get_eligible_lines,
    enrich_lines,
    with_month_start,
)
from tallystar.model import Star

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14

# The rank error of a percentile is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 10_000

# Counters per potential heavy hitter. Keeps the count error below 10% of the frequency threshold.
COUNTERS_PER_FREQUENT_KEY = 40

FREQUENT_KEY_COLUMNS = ("customer_key", "product_key", "employee_key", "region_key")


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch of a column. Values are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K)


def _estimate_hll_union(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_cube_counts(
    star: Star, by: Sequence[str] = ("year", "category", "channel")
) -> DataFrame:
    """Compute exact revenue and approximate distinct order and customer counts over a cube of ``by``.

    Sketches are built once at the finest grain and merged for subtotals. ``grouping_mask`` has a bit
    set for each rolled-up attribute, with the last attribute in the least significant bit.
    """
    lines, _ = enrich_lines(get_eligible_lines(star), star, by)
    base_aggregates = lines.groupBy(*by).agg(
        sum_line_amount("sales_amount").alias("revenue"),
        _build_hll_sketch("order_id").alias("orders"),
        _build_hll_sketch("customer_key").alias("customers"),
    )
    cube = base_aggregates.cube(*by).agg(
        grouping_id().cast("int").alias("grouping_mask"),
        money_sum("revenue").alias("revenue"),
        _estimate_hll_union("orders").alias("orders"),
        _estimate_hll_union("customers").alias("customers"),
    )
    return cube.select("grouping_mask", *by, "revenue", "orders", "customers")


def build_monthly_customer_sketches(star: Star) -> DataFrame:
    """Build a summary table for storage, with a line count and customer HLL sketch per channel and month."""
    lines = with_month_start(get_eligible_lines(star), star)
    return lines.groupBy("channel", "month_start").agg(
        count("*").alias("line_count"),
        _build_hll_sketch("customer_key").alias("customers"),
    )


def estimate_rolling_customers(
    monthly_sketches: DataFrame, months: int = 12
) -> DataFrame:
    """Estimate monthly and rolling distinct customer counts using only the monthly sketches."""
    is_current_month = col("ahead") == 0
    return (
        monthly_sketches.withColumn("ahead", explode(sequence(lit(0), lit(months - 1))))
        .groupBy("channel", add_months("month_start", "ahead").alias("month_start"))
        .agg(
            F.sum(when(is_current_month, col("line_count"))).alias("line_count"),
            _estimate_hll_union(when(is_current_month, col("customers"))).alias(
                "month_customers"
            ),
            _estimate_hll_union("customers").alias("trailing_customers"),
        )
        .dropna(subset="line_count")
    )


def estimate_order_value_percentiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return the exact order count and mean order value per channel, with approximate percentiles."""
    orders = aggregate(
        get_eligible_lines(star).dropna(subset="order_id"),
        ["channel", "order_id"],
        ["revenue"],
    )
    channel_stats = orders.groupBy("channel").agg(
        count("*").alias("orders"),
        ratio(money_sum("revenue"), count("*")).alias("avg_order_value"),
        percentile_approx(
            "revenue", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
        ).alias("values"),
    )
    percentile_columns = (
        col("values")[index].alias(f"p{p}") for index, p in enumerate(percentiles)
    )
    return channel_stats.select(
        "channel", "orders", "avg_order_value", *percentile_columns
    )


def find_frequent_keys(
    star: Star, columns: Sequence[str] = FREQUENT_KEY_COLUMNS, support: float = 0.01
) -> DataFrame:
    """Find the heavy hitters in each key column in a single pass.

    ``support`` is the target minimum fraction of lines. The threshold is set 25% below it so that,
    despite sketch error, no value meeting ``support`` is missed and none below half of it is returned.
    """
    threshold = 0.75 * support
    top_k = round(2 / support)
    num_counters = round(COUNTERS_PER_FREQUENT_KEY / support)
    top_k_exprs = (
        f"approx_top_k({column}, {top_k}, {num_counters})" for column in columns
    )
    summary = get_eligible_lines(star).agg(
        count("*").alias("total_lines"),
        map_from_arrays(lit(list(columns)), array(*map(expr, top_k_exprs))).alias(
            "tops"
        ),
    )
    return (
        summary.selectExpr("total_lines", "explode(tops) AS (column_name, top)")
        .selectExpr(
            "column_name", "inline(top) AS (key_value, estimated_lines)", "total_lines"
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_lines") >= threshold * col("total_lines"))
        )
    )
