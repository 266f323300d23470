"""KPI scorecard: evaluate every catalog KPI over all eligible order lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, max_by, struct, when

from tallystar.functions.arithmetic import money_sum
from tallystar.kpis.catalog import CATALOG, Kpi, evaluate_kpis, get_input_columns
from tallystar.measures import (
    MONTH,
    TOTALS,
    aggregate,
    get_eligible_lines,
    compute_totals_by,
)
from tallystar.model import Star
from tallystar.operators.keys import union_all
from tallystar.operators.series import previous

TOP_PRODUCTS = 10
DECIMAL_PLACES = 4

_ADDITIVE_MEASURES = (
    "revenue",
    "gross_margin",
    "target",
    "discount_sum",
    "discount_lines",
)


def _compute_totals_and_latest_change(star: Star) -> DataFrame:
    """Compute grand totals and the revenue change between the last two months with sales in one pass."""
    month = struct(*MONTH)
    has_date = col("year").isNotNull() & col("month_number").isNotNull()
    monthly_totals = (
        compute_totals_by(star, MONTH, _ADDITIVE_MEASURES)
        .withColumn("dated", has_date)
        .withColumn("prior", previous("revenue", MONTH, ["dated"]))
    )
    return monthly_totals.agg(
        *(TOTALS[name].over_parts(name) for name in _ADDITIVE_MEASURES),
        max_by(col("revenue") - col("prior"), when(has_date, month)).alias(
            "last_month_change"
        ),
        max_by("prior", when(has_date, month)).alias("prior_month_revenue"),
    )


def get_revenue_per_key(
    star: Star, key: str, stored: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return eligible revenue per non-null ``key`` value, reusing the aggregate in ``stored`` if present."""
    if stored and key in stored:
        return stored[key]
    return aggregate(get_eligible_lines(star).dropna(subset=key), [key], ["revenue"])


def compute_scorecard_totals(
    star: Star,
    input_columns: Sequence[str],
    stored: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return a single row with the requested inputs to the KPI formulas.

    Each distinct count runs as a separate two-column scan, unless ``stored`` already has revenue
    grouped by that column. In a single aggregation, Spark would expand every row once per distinct
    count and shuffle all the sum columns with it.
    """

    def compute_total(name: str) -> DataFrame:
        if stored and TOTALS[name].column in stored:
            return stored[TOTALS[name].column].agg(count("*").alias(name))
        return aggregate(get_eligible_lines(star), [], [name])

    aggregates = [_compute_totals_and_latest_change(star)]
    aggregates += [
        compute_total(name)
        for name in input_columns
        if name in TOTALS and name not in _ADDITIVE_MEASURES
    ]
    if "product_revenue" in input_columns:
        products = get_revenue_per_key(star, "product_key", stored)
        top_products = products.orderBy(desc("revenue")).limit(TOP_PRODUCTS)
        aggregates.append(products.agg(money_sum("revenue").alias("product_revenue")))
        aggregates.append(
            top_products.agg(money_sum("revenue").alias("top_product_revenue"))
        )
    combined = union_all(aggregates)
    return combined.selectExpr(*(f"max({name}) AS {name}" for name in combined.columns))


def build_scorecard(
    star: Star,
    catalog: Sequence[Kpi] = CATALOG,
    stored: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per KPI with its value and status, skipping entries that define no computation."""
    computable_kpis = [kpi for kpi in catalog if kpi.computation]
    totals = compute_scorecard_totals(star, get_input_columns(computable_kpis), stored)
    columns = (
        "kpi_id",
        "kpi_name",
        "category",
        "value",
        "unit",
        "rag_status",
        "formula",
    )
    return evaluate_kpis(totals, computable_kpis, DECIMAL_PLACES).select(*columns)
