"""Dashboard refresh job: publish all widget datasets from one snapshot of the star schema."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tallystar.dashboard import datasets, tiles
from tallystar.dashboard.filters import Selection, get_latest_sales_date, filter_star
from tallystar.functions.arithmetic import sum_line_amount
from tallystar.measures import get_eligible_lines
from tallystar.model import FACT_SALES, LazyTables, Star
from tallystar.session import run_concurrently
from tallystar.sources.publication import Release, publish
from tallystar.sources.storage import materialize


def _preaggregate_star(
    star: Star, grain: Sequence[str], amount_cols: Sequence[str]
) -> Star:
    """Replace the fact table with materialized sums of its eligible lines, for datasets that need no finer grain."""
    totals_df = (
        get_eligible_lines(star)
        .groupBy(*grain)
        .agg(*(sum_line_amount(name).alias(name) for name in amount_cols))
    )
    return ChainMap(
        {
            FACT_SALES.name: materialize(totals_df, "sums").withColumn(
                "is_revenue_eligible", lit(True)
            )
        },
        star,
    )


def publish_dashboard(
    spark: SparkSession, star: Star, root: str, selection: Selection = Selection()
) -> Release:
    """Build all datasets from the filtered order lines and publish them as a single release.

    Growth and comparison metrics respect the region and segment filters but also read data from before
    the date range. Periods end on the range's last day or, if unset, on the latest sales date across
    all regions and segments.
    """
    as_of = (
        None
        if selection == Selection()
        else selection.last_day or get_latest_sales_date(star)
    )
    period = (
        replace(selection.period, last_day=as_of)
        if selection.last_months
        else selection.period
    )
    audience_star = filter_star(star, selection.audience)
    filtered_star = filter_star(audience_star, period)
    agg_specs = {
        "daily": (
            audience_star,
            ("date_key", "channel", "region_key"),
            ("sales_amount", "gross_margin", "target_amount"),
        ),
        "product": (filtered_star, ("product_key",), ("sales_amount",)),
    }
    daily_history, by_product = run_concurrently(
        spark, lambda name: _preaggregate_star(*agg_specs[name]), agg_specs
    ).values()
    by_day = filter_star(daily_history, period)
    builders = {
        "executive_tiles": lambda: tiles.executive_tiles(
            audience_star, period=period, as_of=as_of, daily_sums=daily_history
        ),
        "monthly_chart_series": lambda: datasets.monthly_chart_series(by_day),
        "revenue_by_category": lambda: datasets.revenue_by_category(by_product),
        "revenue_by_country": lambda: datasets.revenue_by_country(by_day),
        "revenue_by_segment": lambda: datasets.revenue_by_segment(filtered_star),
        "revenue_yoy_variance": lambda: datasets.revenue_yoy_variance(by_day),
        "revenue_by_channel_month": lambda: datasets.revenue_by_channel_month(by_day),
        "region_kpi_table": lambda: datasets.region_kpi_table(
            filtered_star, location_sums=by_day
        ),
        "top_product_names": lambda: datasets.top_product_names(by_product),
        "product_revenue_vs_margin": lambda: datasets.product_revenue_vs_margin(
            filtered_star
        ),
        "revenue_category_tree": lambda: datasets.revenue_category_tree(by_product),
    }
    return publish(spark, root, LazyTables(builders, lambda name: builders[name]()))
