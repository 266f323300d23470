"""The dashboard's four executive KPI tiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tallystar.dashboard.filters import Selection, filter_by_date_key_range
from tallystar.functions.literals import create_literal_df
from tallystar.functions.status import color
from tallystar.measures import (
    roll_up_totals,
    aggregate,
    get_eligible_lines,
    measure_column,
    with_attributes,
)
from tallystar.model import Star
from tallystar.operators.keys import flag_matches, union_all
from tallystar.sources.storage import materialize

# Minimum values for green and yellow status, respectively.
COLOR_THRESHOLDS = {
    "revenue": (10_000_000, 7_000_000),
    "gross_margin_pct": (40, 25),
    "target_attainment_pct": (100, 80),
}

# Maps each tile's measure to the (period, measure) it is compared with.
TILES = {
    "revenue": ("prior", "revenue"),
    "gross_margin_pct": ("year_before", "gross_margin_pct"),
    "target_attainment_pct": ("unfiltered", "target"),
    "avg_order_value": ("prior", "avg_order_value"),
}


def executive_tiles(
    star: Star,
    months: int = 12,
    period: Selection = Selection(),
    as_of: date | None = None,
    daily_sums: Star | None = None,
) -> DataFrame:
    """Compute each tile's value, comparison value and status colour over the trailing ``months``.

    The current period ends at ``as_of``, or at the latest sale by default. ``prior`` is the
    preceding period of equal length, and ``year_before`` is the same months a year earlier. The
    date filter in ``period`` applies to the current values but not to the comparisons.

    The latest sales date and all amounts come from daily aggregates, so only lines in the current
    and prior periods are rescanned, to count distinct orders. ``daily_sums`` can supply
    precomputed daily aggregates.
    """
    lines = get_eligible_lines(star)
    measures = [*TILES, "target"]
    totals_by_date_key = aggregate(
        get_eligible_lines(daily_sums or star),
        ["date_key"],
        ["revenue", "gross_margin", "target"],
    )
    daily_totals = materialize(
        with_attributes(totals_by_date_key, star, ["full_date"]).dropna(), "daily-sums"
    ).coalesce(1)
    end_date = lit(as_of or daily_totals.agg(F.max("full_date")).first()[0]).cast(
        "date"
    )
    date_col = col("full_date")
    month_offsets = {"current": 0, "unfiltered": 0, "prior": months, "year_before": 12}
    period_labels = (
        when(
            (date_col > add_months(end_date, -offset - months))
            & (date_col <= add_months(end_date, -offset)),
            name,
        )
        for name, offset in month_offsets.items()
    )
    daily_totals = daily_totals.withColumn(
        "period", explode(array_compact(array(*period_labels)))
    )
    if (selected_dates := period.chosen_keys(star).get("date")) is not None:
        daily_totals = flag_matches(
            daily_totals, selected_dates, "date_key", "is_chosen"
        ).filter("is_chosen OR period <> 'current'")
    recent_dates = daily_totals.filter("period IN ('current', 'prior')").select(
        "date_key", "period"
    )

    partial_aggs = [
        daily_totals,
        aggregate(
            filter_by_date_key_range(lines, recent_dates).join(
                recent_dates, "date_key"
            ),
            ["period"],
            ["orders"],
        ),
        create_literal_df(
            lines.sparkSession,
            ({"period": name} for name in month_offsets),
            {"period": "string"},
        ),
    ]
    period_measures = roll_up_totals(
        union_all(partial_aggs), ["period"], measures
    ).select("period", *map(measure_column, measures))

    def get_period_value(period_name: str, measure: str) -> Column:
        return F.max(when(col("period") == period_name, col(measure))).cast("double")

    def build_tile_struct(name: str) -> Column:
        value = get_period_value("current", name)
        status_color = (
            color(value, *COLOR_THRESHOLDS[name])
            if name in COLOR_THRESHOLDS
            else lit(None).cast("string")
        )
        return struct(
            lit(name).alias("tile"),
            value.alias("value"),
            get_period_value(*TILES[name]).alias("comparison_value"),
            status_color.alias("color"),
        )

    tiles = period_measures.agg(
        array(*map(build_tile_struct, TILES)).alias("tiles")
    ).select(inline("tiles"))
    return tiles.select(
        "tile", end_date.alias("as_of"), "value", "comparison_value", "color"
    )
