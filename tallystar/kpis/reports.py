"""Management reports delivered with the scorecard. All cover eligible order lines only."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from tallystar.kpis.catalog import CATALOG, Kpi
from tallystar.kpis.scorecard import get_revenue_per_key, build_scorecard
from tallystar.measures import (
    MONTH,
    Ratio,
    aggregate,
    get_eligible_lines,
    with_unfiltered_comparisons,
    measure_column,
    compute_monthly_totals,
    revenue_by_keys,
    compute_totals_by,
    with_attributes,
)
from tallystar.model import DIM_CUSTOMER, DIM_PRODUCT, LazyTables, Star, Table
from tallystar.operators.keys import lookup, with_parent
from tallystar.operators.ranking import descending_order, with_position
from tallystar.operators.series import (
    growth_pct,
    last_periods,
    overall_sum,
    ratio_to_peak,
)

TOP_N = 20

_MONTH_LABEL_COLUMNS = [*MONTH, "month_name", "quarter"]


def monthly_trend(star: Star) -> DataFrame:
    """Return revenue, margin, cost, orders, customers, discount and growth for each month with sales."""
    return with_unfiltered_comparisons(
        star, _build_monthly_report, _MONTH_LABEL_COLUMNS, ["revenue_growth_mom"]
    ).orderBy(*_MONTH_LABEL_COLUMNS)


def _build_monthly_report(star: Star) -> DataFrame:
    measures = [
        "revenue",
        "gross_margin",
        "cogs",
        "orders",
        "customers",
        "avg_discount",
    ]
    monthly_totals = compute_totals_by(star, _MONTH_LABEL_COLUMNS, measures).dropna(
        subset=_MONTH_LABEL_COLUMNS
    )
    return monthly_totals.select(
        *_MONTH_LABEL_COLUMNS,
        *map(measure_column, measures),
        measure_column("gross_margin_pct", places=2),
        measure_column("avg_discount_pct", places=2),
        growth_pct("revenue", _MONTH_LABEL_COLUMNS).alias("revenue_growth_mom"),
    )


def recent_months_vs_peak(star: Star, months: int = 12) -> DataFrame:
    """Return the latest months with sales. Growth and peak are computed over the full series."""
    series = compute_monthly_totals(star, ["revenue"]).withColumns(
        {
            "growth_pct": growth_pct("revenue", MONTH),
            "ratio_to_peak": ratio_to_peak("revenue"),
        }
    )
    return last_periods(series, months, MONTH)


def _get_top_n_by_revenue(
    star: Star,
    dimension: Table,
    revenue_per_key: DataFrame,
    n: int,
    measures: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return the top ``n`` keys by revenue, with their rank, measures and dimension attributes.

    The keys are selected from ``revenue_per_key`` alone, so distinct order counts and attribute
    cleaning only need to run for those keys.
    """
    key = dimension.key
    sort_order = descending_order("revenue", dimension.key)
    top_keys = revenue_per_key.orderBy(*sort_order).limit(n)
    totals = aggregate(
        with_parent(get_eligible_lines(star), top_keys, key), [key], measures
    )
    return with_position(
        lookup(
            totals, with_parent(star[dimension.name], top_keys, key), key, attributes
        ),
        sort_order,
    )


def top_products(
    star: Star, n: int = TOP_N, stored: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the top ``n`` products by revenue. Unknown products are included with null attributes."""
    measures = ["revenue", "gross_margin", "orders", "quantity"]
    attributes = ["product_name", "category"]
    return _get_top_n_by_revenue(
        star,
        DIM_PRODUCT,
        get_revenue_per_key(star, "product_key", stored),
        n,
        measures,
        attributes,
    ).select(
        "position",
        "product_key",
        *measures,
        *attributes,
        measure_column("gross_margin_pct", places=2),
    )


def top_customers(
    star: Star, n: int = TOP_N, stored: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the top ``n`` customers by revenue. Unknown customers are included with null attributes."""
    measures = ["revenue", "orders"]
    attributes = ["customer_name", "segment"]
    return _get_top_n_by_revenue(
        star,
        DIM_CUSTOMER,
        get_revenue_per_key(star, "customer_key", stored),
        n,
        measures,
        attributes,
    ).select(
        "position",
        "customer_key",
        *measures,
        *attributes,
        measure_column("avg_order_value", places=2),
    )


def regional_performance(star: Star) -> DataFrame:
    """Return revenue, share, margin, orders, customers and attainment by location, ranked by revenue."""
    measures = ["revenue", "gross_margin", "orders", "customers", "target"]
    attributes = ["region", "country"]
    totals = aggregate(
        get_eligible_lines(star).dropna(subset="region_key"), ["region_key"], measures
    )
    ranked = with_position(
        with_attributes(totals, star, attributes),
        descending_order("revenue", "region_key"),
    )
    return ranked.withColumn("all_revenue", overall_sum("revenue")).select(
        "position",
        "region_key",
        *measures,
        *attributes,
        Ratio("revenue", "all_revenue", 100).value(places=2).alias("revenue_share_pct"),
        measure_column("gross_margin_pct", places=2),
        measure_column("target_attainment_pct", places=2),
    )


def build_kpi_reports(
    star: Star, catalog: Sequence[Kpi] = CATALOG, without: Collection[str] = ()
) -> Mapping[str, DataFrame]:
    """Build the scorecard and its four reports, keyed by output name.

    The scorecard and both top-N reports share one materialized aggregation over products, customers
    and sales reps. Nothing is precomputed for the reports listed in ``without``.
    """
    ranking_keys = (
        ["product_key"]
        if "top_customers" in without
        else ["product_key", "customer_key"]
    )
    stored = revenue_by_keys(
        star, ranking_keys, counted=["customer_key", "employee_key"]
    )
    builders = {
        "kpi_results": lambda: build_scorecard(star, catalog, stored),
        "kpi_monthly_trend": lambda: monthly_trend(star),
        "top_products": lambda: top_products(star, stored=stored),
        "top_customers": lambda: top_customers(star, stored=stored),
        "regional_performance": lambda: regional_performance(star),
    }
    return LazyTables(
        (name for name in builders if name not in without),
        lambda name: builders[name](),
    )
