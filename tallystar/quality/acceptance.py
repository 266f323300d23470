"""Post-refresh acceptance checks on data volume and KPI plausibility."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, expr, inline

from tallystar.functions.sales import is_cancelled
from tallystar.measures import is_eligible
from tallystar.model import TOTAL_TYPE, Star
from tallystar.operators.keys import union_all

# Each bound is appended to its metric name to form a SQL predicate.
ACCEPTANCE_BOUNDS = {
    "fact_rows": ">= 1000",
    "calendar_rows": "> 0",
    "cancelled_eligible": "= 0",
    "kpi_rows": "= 10",
    "revenue": "> 0",
    "gross_margin_pct": "BETWEEN 0 AND 100",
    "avg_order_value": "> 0",
    "target_attainment": "> 0",
    "discount_rate": "BETWEEN 0 AND 100",
    "trend_rows": ">= 12",
    "top_product_rows": "> 0",
    "region_share_total": "BETWEEN 99 AND 101",
}

_OBSERVED_KPIS = {
    "revenue": "KPI-001",
    "gross_margin_pct": "KPI-002",
    "avg_order_value": "KPI-004",
    "target_attainment": "KPI-005",
    "discount_rate": "KPI-007",
}


def check_bounds(metrics_df: DataFrame, bounds: Mapping[str, str]) -> DataFrame:
    """Check a single-row DataFrame against ``bounds``, returning one row per metric. Null metrics fail."""
    result_exprs = (
        f"struct('{name}' AS check_name, double({name}) AS observed, ({name} {bound}) IS TRUE AS passed)"
        for name, bound in bounds.items()
    )
    return metrics_df.select(inline(array(*map(expr, result_exprs))))


def acceptance(star: Star, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Check a star schema and its KPI reports against :data:`ACCEPTANCE_BOUNDS`."""
    kpi_exprs = (
        f"max(value) FILTER (WHERE kpi_id = '{kpi_id}') AS {name}"
        for name, kpi_id in _OBSERVED_KPIS.items()
    )
    lines_df = star["fact_sales"]
    is_cancelled_but_eligible = is_cancelled() & is_eligible(lines_df)
    table_metrics_df = union_all(
        [
            lines_df.agg(
                count("*").alias("fact_rows"),
                count_if(is_cancelled_but_eligible).alias("cancelled_eligible"),
            ),
            star["dim_date"].selectExpr(
                "count(DISTINCT struct(date_key)) AS calendar_rows"
            ),
            reports["kpi_results"].selectExpr("count(*) AS kpi_rows", *kpi_exprs),
            reports["kpi_monthly_trend"].selectExpr("count(*) AS trend_rows"),
            reports["top_products"].selectExpr("count(*) AS top_product_rows"),
            reports["regional_performance"].selectExpr(
                f"nvl(sum(CAST(revenue_share_pct AS {TOTAL_TYPE})), 0) AS region_share_total"
            ),
        ]
    )
    metrics_df = table_metrics_df.selectExpr(
        *(f"max({name}) AS {name}" for name in ACCEPTANCE_BOUNDS)
    )
    return check_bounds(metrics_df, ACCEPTANCE_BOUNDS)
