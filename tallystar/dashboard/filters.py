"""The dashboard's three global filters: date range, macro regions and customer segments."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, inline, lit, struct

from tallystar.measures import (
    ALL_DATES_SALES,
    TOTALS,
    get_eligible_lines,
    with_attributes,
)
from tallystar.model import DIM_CUSTOMER, DIM_DATE, DIM_REGION, Star
from tallystar.operators.keys import members, with_parent
from tallystar.operators.packing import flag_integer_matches, only_listed

# Maps each filter name to its dimension and the attribute it filters on.
FILTERS = {
    "date": (DIM_DATE, "full_date"),
    "region": (DIM_REGION, "region"),
    "segment": (DIM_CUSTOMER, "segment"),
}


def get_latest_sales_date(star: Star) -> date | None:
    """Return the latest date with an eligible line. Periods end on it, so they never depend on the system clock."""
    sales_dates = with_attributes(
        get_eligible_lines(star).select("date_key").distinct(), star, ["full_date"]
    )
    return sales_dates.agg(F.max("full_date")).first()[0]


@dataclass(frozen=True)
class Selection:
    """Filter values selected by a dashboard user. Empty fields apply no filter.

    ``first_day`` and ``last_day`` are inclusive. ``last_months`` keeps that many calendar months
    up to ``last_day``, or up to the latest sale if ``last_day`` is not set.
    """

    first_day: date | None = None
    last_day: date | None = None
    last_months: int | None = None
    regions: Sequence[str] = ()
    segments: Sequence[str] = ()

    @property
    def audience(self) -> Selection:
        """A copy with only the region and segment filters."""
        return Selection(regions=self.regions, segments=self.segments)

    @property
    def period(self) -> Selection:
        """A copy with only the date range filter."""
        return replace(self, regions=(), segments=())

    def chosen_keys(self, star: Star) -> dict[str, DataFrame]:
        """Return the dimension keys that match each active filter, by filter name."""
        date_col, predicates = col("full_date"), []
        if self.first_day is not None:
            predicates.append(("date", date_col >= self.first_day))
        if self.last_day is not None:
            predicates.append(("date", date_col <= self.last_day))
        if self.last_months is not None:
            end_date = lit(self.last_day or get_latest_sales_date(star)).cast("date")
            predicates.append(
                ("date", date_col > add_months(end_date, -self.last_months))
            )
        if self.regions:
            predicates.append(("region", col("region").isin(*self.regions)))
        if self.segments:
            predicates.append(("segment", col("segment").isin(*self.segments)))

        keys_by_filter: dict[str, DataFrame] = {}
        for name, predicate in predicates:
            if name not in keys_by_filter:
                dimension, attribute = FILTERS[name]
                keys_by_filter[name] = members(
                    star[dimension.name], dimension.key, [attribute]
                )
            keys_by_filter[name] = keys_by_filter[name].filter(predicate)
        return keys_by_filter


def filter_by_date_key_range(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the lines between the minimum and maximum ``date_key`` in ``dates``.

    Unlike a join, this predicate is pushed down to the Parquet scan, which skips data outside the range.
    """
    return lines.filter(
        col("date_key").between(
            *dates.agg(F.min("date_key"), F.max("date_key")).first()
        )
    )


def filter_lines(
    star: Star, selection: Selection, include_cancelled: bool = False
) -> DataFrame:
    """Return the lines that match every filter, as input for a drill-down."""
    lines = star["fact_sales"] if include_cancelled else get_eligible_lines(star)
    for name, keys in selection.chosen_keys(star).items():
        dimension, _ = FILTERS[name]
        filter_by_keys = only_listed if dimension.grows else with_parent
        lines = filter_by_keys(
            filter_by_date_key_range(lines, keys) if name == "date" else lines,
            keys,
            dimension.key,
        )
    return lines


def filter_star(star: Star, selection: Selection) -> Star:
    """Return the star schema with a filtered fact table, as input for any measure query, report or dataset.

    The lines are also kept without the date filter, so growth can be computed for the first selected month.
    """
    tables = {"fact_sales": filter_lines(star, selection, include_cancelled=True)}
    if ALL_DATES_SALES in star or selection.period != Selection():
        all_dates_star = ChainMap(
            {"fact_sales": star.get(ALL_DATES_SALES, star["fact_sales"])}, star
        )
        tables[ALL_DATES_SALES] = filter_lines(
            all_dates_star, selection.audience, include_cancelled=True
        )
    return ChainMap(tables, star)


def filtered_overview(
    star: Star,
    selection: Selection,
    totals: Sequence[str] = ("line_count", "revenue", "orders", "customers"),
) -> DataFrame:
    """Compute totals with no filter, with each filter alone and with all three, in a single pass."""
    lines, keys_by_filter = get_eligible_lines(star), selection.chosen_keys(star)
    conditions = {"none": "true"} | dict.fromkeys(FILTERS, "true")
    for name, keys in keys_by_filter.items():
        dimension, conditions[name] = FILTERS[name][0], f"passes_{name}"
        if dimension.grows:
            lines = flag_integer_matches(lines, keys, dimension.key, conditions[name])
        else:
            lines = lines.join(
                keys.select(dimension.key, lit(True).alias(conditions[name])),
                dimension.key,
                "left",
            )
    conditions["all"] = " AND ".join(conditions.values())

    def build_totals_struct(name: str) -> Column:
        agg_exprs = (
            TOTALS[total].over(lines, conditions[name]).alias(total) for total in totals
        )
        return struct(lit(name).alias("filter_name"), *agg_exprs)

    return lines.agg(array(*map(build_totals_struct, conditions)).alias("rows")).select(
        inline("rows")
    )
