"""Sales measure definitions and the queries that aggregate them by any attributes.

A measure is either a :class:`Total`, aggregated from order lines, or a :class:`Ratio` of two
totals. Reports specify the measures and attributes they need, and only the dimensions that hold
those attributes are joined.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    isnull,
    monotonically_increasing_id,
    posexplode,
    struct,
    trunc,
    xxhash64,
)

from tallystar.functions.arithmetic import sum_line_amount, ratio, rounded_ratio
from tallystar.functions.sales import is_cancelled
from tallystar.model import (
    AMOUNT_TYPE,
    DIM_DATE,
    DIMENSIONS,
    TOTAL_TYPE,
    LazyTables,
    Star,
    Table,
)
from tallystar.operators.keys import lookup, members
from tallystar.operators.packing import pack_attributes
from tallystar.operators.series import growth_pct
from tallystar.session import run_concurrently
from tallystar.sources.storage import fits_broadcast, materialize

MONTH = ("year", "month_number")

ALL_DATES_SALES = "sales_of_all_dates"
"""Key under which a date-filtered star keeps the order lines of all dates, used as the baseline for growth."""


@dataclass(frozen=True)
class Total:
    """An aggregate of one order line column. Ignores nulls and evaluates to 0 for empty input."""

    function: str
    column: str
    type: str = "bigint"
    distinct: bool = False

    def over(self, lines_df: DataFrame, condition: str = "true") -> Column:
        """Build the aggregate expression for the rows of ``lines_df`` that match a SQL condition."""
        if (
            self.function == "sum"
            and lines_df.schema[self.column].dataType.simpleString() == AMOUNT_TYPE
        ):
            return sum_line_amount(self.column, condition)
        argument = f"DISTINCT {self.column}" if self.distinct else self.column
        return self._typed(f"{self.function}({argument}) FILTER (WHERE {condition})")

    def over_parts(self, name: str) -> Column:
        """Sum the partial aggregates in column ``name``, which must not overlap."""
        return self._typed(f"sum({name})").alias(name)

    def _typed(self, agg_sql: str) -> Column:
        return expr(f"CAST(coalesce({agg_sql}, 0) AS {self.type})")


@dataclass(frozen=True)
class Ratio:
    """The ratio of two totals, scaled by ``factor``. Null when the denominator is zero."""

    numerator: str
    denominator: str
    factor: int = 1

    def value(self, places: int | None = None) -> Column:
        """Return the ratio, rounded half-even to ``places`` decimals if given."""
        if places is None:
            return ratio(F.col(self.numerator), F.col(self.denominator), self.factor)
        return rounded_ratio(self.numerator, self.denominator, self.factor, places)


TOTALS = {
    "revenue": Total("sum", "sales_amount", TOTAL_TYPE),
    "gross_margin": Total("sum", "gross_margin", TOTAL_TYPE),
    "cogs": Total("sum", "cogs", TOTAL_TYPE),
    "target": Total("sum", "target_amount", TOTAL_TYPE),
    "quantity": Total("sum", "quantity"),
    "discount_sum": Total("sum", "discount_pct", TOTAL_TYPE),
    "discount_lines": Total("count", "discount_pct"),
    "line_count": Total("count", "*"),
    "orders": Total("count", "order_id", distinct=True),
    "customers": Total("count", "customer_key", distinct=True),
    "products": Total("count", "product_key", distinct=True),
    "reps": Total("count", "employee_key", distinct=True),
}

RATIOS = {
    "gross_margin_pct": Ratio("gross_margin", "revenue", 100),
    "avg_order_value": Ratio("revenue", "orders"),
    "target_attainment_pct": Ratio("revenue", "target", 100),
    "avg_discount": Ratio("discount_sum", "discount_lines"),
    "avg_discount_pct": Ratio("discount_sum", "discount_lines", 100),
    "revenue_per_rep": Ratio("revenue", "reps"),
}

GROWTH_MEASURE = "revenue_growth_pct"
"""Percentage change in revenue from the most recent earlier month with the same non-date attributes."""


def is_eligible(lines_df: DataFrame) -> Column:
    """Return whether an order line counts as revenue, using the stored flag if present and the status otherwise."""
    return (
        F.col("is_revenue_eligible")
        if "is_revenue_eligible" in lines_df.columns
        else ~is_cancelled()
    )


def get_eligible_lines(star: Star) -> DataFrame:
    """Return the order lines that count as revenue."""
    lines_df = star["fact_sales"]
    return lines_df.filter(is_eligible(lines_df))


def get_required_totals(measures: Iterable[str]) -> list[str]:
    """Return the deduplicated names of the totals needed to compute ``measures``."""
    totals: list[str] = []
    for name in measures:
        if name in RATIOS:
            totals += RATIOS[name].numerator, RATIOS[name].denominator
        elif name in TOTALS:
            totals.append(name)
        elif name == GROWTH_MEASURE:
            totals.append("revenue")
        else:
            raise ValueError(
                f"unknown measure {name!r}; choose from {', '.join([*TOTALS, *RATIOS, GROWTH_MEASURE])}"
            )
    return list(dict.fromkeys(totals))


def measure_column(name: str, places: int | None = None) -> Column:
    """Return a measure's column expression for a DataFrame that already has its required totals."""
    return RATIOS[name].value(places).alias(name) if name in RATIOS else F.col(name)


def _missing_attributes_by_dimension(
    df: DataFrame, attributes: Iterable[str]
) -> dict[Table, list[str]]:
    """Group the attributes missing from ``df`` by the dimension that provides them."""
    missing_by_dim: dict[Table, list[str]] = {}
    for attribute in attributes:
        if attribute in df.columns:
            continue
        dimension = next(
            (table for table in DIMENSIONS if attribute in table.processed_types), None
        )
        if dimension is None:
            raise ValueError(f"no table has the attribute {attribute!r}")
        missing_by_dim.setdefault(dimension, []).append(attribute)
    return missing_by_dim


def with_attributes(df: DataFrame, star: Star, attributes: Iterable[str]) -> DataFrame:
    """Left join dimension attributes onto ``df``. They are null for unmatched keys.

    Fixed-size dimensions are joined last so that their attributes are not carried through a shuffle.
    """
    missing_by_dim = _missing_attributes_by_dimension(df, attributes)
    for dimension in sorted(missing_by_dim, key=lambda table: not table.grows):
        df = lookup(df, star[dimension.name], dimension.key, missing_by_dim[dimension])
    return df


def enrich_lines(
    lines_df: DataFrame, star: Star, attributes: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Apply :func:`with_attributes` to unaggregated order lines, also returning whether that requires a shuffle.

    A dimension too large to broadcast is bit-packed first, which avoids the shuffle if the result can be broadcast.
    """
    large_dims = {
        dimension.name: (star[dimension.name], dimension.key, columns)
        for dimension, columns in _missing_attributes_by_dimension(
            lines_df, attributes
        ).items()
        if dimension.grows
        and not fits_broadcast(star[dimension.name].select(dimension.key, *columns))
    }
    packed_dims = run_concurrently(
        lines_df.sparkSession,
        lambda name: pack_attributes(*large_dims[name]),
        large_dims,
    )
    shuffle_cols = [
        col
        for name, (_, _, columns) in large_dims.items()
        if not packed_dims[name]
        for col in columns
    ]
    lines_df = with_attributes(lines_df, star, shuffle_cols)
    for packed_dim in filter(None, packed_dims.values()):
        lines_df = packed_dim.label(lines_df)
    return with_attributes(lines_df, star, attributes), bool(shuffle_cols)


def with_month_start(df: DataFrame, star: Star) -> DataFrame:
    """Add a ``month_start`` column, dropping rows that have no date in the date dimension."""
    dates_df = members(star["dim_date"], "date_key", ["full_date"]).dropna()
    return df.join(
        dates_df.select("date_key", trunc("full_date", "month").alias("month_start")),
        "date_key",
    )


def aggregate(
    df: DataFrame, group_cols: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Compute the totals required by ``measures``, grouped by columns already on the order lines."""
    return df.groupBy(*group_cols).agg(
        *(TOTALS[name].over(df).alias(name) for name in get_required_totals(measures))
    )


def roll_up_totals(
    df: DataFrame, group_cols: Sequence[str | Column], measures: Iterable[str]
) -> DataFrame:
    """Roll up the output of :func:`aggregate` to a coarser grain. The partial aggregates must not overlap."""
    return df.groupBy(*group_cols).agg(
        *(TOTALS[name].over_parts(name) for name in get_required_totals(measures))
    )


def _hash_group_keys(group_cols: Sequence[str]) -> Column:
    """Hash the grouping columns together with their null flags, because Spark's hash skips nulls."""
    return xxhash64(*group_cols, *map(isnull, group_cols))


def _aggregate_distinct_separately(
    df: DataFrame, group_cols: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Like :func:`aggregate`, but compute the distinct counts in a separate pass.

    Spark expands every row once per distinct count. To keep those copies narrow, they omit the summed columns
    and replace the grouping columns with a group ID if the groups can be broadcast. Otherwise they use a hash
    of the grouping columns, provided it has no collisions.
    """
    distinct_counts = [name for name in totals if TOTALS[name].distinct]
    sums_df = aggregate(
        df,
        group_cols,
        ["line_count", *(name for name in totals if name not in distinct_counts)],
    )
    key_exprs = {"_labels": struct(*group_cols), "_hash": _hash_group_keys(group_cols)}
    groups_df = materialize(
        sums_df.withColumns(key_exprs | {"_number": monotonically_increasing_id()}),
        "groups",
    )
    lines_df = df.withColumns(key_exprs)
    group_ids_df = groups_df.select("_labels", "_number")
    if fits_broadcast(group_ids_df):
        lines_df = lines_df.join(group_ids_df, "_labels")
        group_key = "_number"
    else:
        group_key = (
            "_hash"
            if groups_df.groupBy("_hash").count().filter("count > 1").isEmpty()
            else "_labels"
        )
    return groups_df.join(
        aggregate(lines_df, [group_key], distinct_counts), group_key
    ).select(*group_cols, *totals)


def compute_totals_by(
    star: Star,
    group_cols: Sequence[str],
    measures: Sequence[str],
    lines_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the totals required by ``measures`` per group, over ``lines_df`` or all eligible order lines.

    Nulls are grouped like any other value. Additive totals are pre-aggregated to one row per
    dimension key, which shrinks the join input and avoids skew.
    """
    lines_df = get_eligible_lines(star) if lines_df is None else lines_df
    missing_by_dim = _missing_attributes_by_dimension(lines_df, group_cols)
    growing_dims = [dimension for dimension in missing_by_dim if dimension.grows]
    totals = get_required_totals(measures)
    num_distinct_counts = sum(TOTALS[name].distinct for name in totals)
    if growing_dims and num_distinct_counts > 1:
        columns = dict.fromkeys(
            [
                *group_cols,
                *(TOTALS[name].column for name in totals if name != "line_count"),
            ]
        )
        enriched_df, needs_shuffle = enrich_lines(lines_df, star, group_cols)
        if needs_shuffle:
            # Materialize so the shuffle for the dimension joins runs once instead of once per pass.
            enriched_df = materialize(enriched_df.select(*columns), "labelled-lines")
        return _aggregate_distinct_separately(enriched_df, group_cols, totals)
    if not missing_by_dim or len(growing_dims) > 1 or num_distinct_counts:
        return aggregate(
            enrich_lines(lines_df, star, group_cols)[0], group_cols, measures
        )
    deferred_dim = (growing_dims or list(missing_by_dim))[0]
    other_attributes = [
        attribute
        for attribute in group_cols
        if attribute not in missing_by_dim[deferred_dim]
    ]
    grain = list(dict.fromkeys([*other_attributes, deferred_dim.key]))
    partial_totals_df = aggregate(
        with_attributes(lines_df, star, other_attributes), grain, measures
    )
    return roll_up_totals(
        with_attributes(partial_totals_df, star, group_cols), group_cols, measures
    )


def revenue_by_keys(
    star: Star, ranked: Sequence[str], counted: Sequence[str] = ()
) -> Mapping[str, DataFrame]:
    """Map each key column to its distinct non-null values in the eligible order lines.

    Results for ``ranked`` columns include revenue. All results are materialized in one pass on first access.
    """
    keys = list(dict.fromkeys([*ranked, *counted]))
    exploded_df = get_eligible_lines(star).select(
        "sales_amount", posexplode(array(*keys)).alias("slot", "key")
    )
    revenue = (
        TOTALS["revenue"].over(exploded_df, f"slot < {len(ranked)}").alias("revenue")
    )
    revenue_df = exploded_df.dropna(subset="key").groupBy("slot", "key").agg(revenue)
    cache = LazyTables(["sums"], lambda name: materialize(revenue_df, name))

    def get_key_values(key: str) -> DataFrame:
        values_df = (
            cache["sums"]
            .filter(F.col("slot") == keys.index(key))
            .selectExpr(f"key AS {key}", "revenue")
        )
        return values_df if key in ranked else values_df.drop("revenue")

    return LazyTables(keys, get_key_values)


def with_unfiltered_comparisons(
    star: Star,
    report_fn: Callable[[Star], DataFrame],
    keys: Sequence[str],
    comparison_cols: Sequence[str],
) -> DataFrame:
    """Build a report, computing its period-over-period ``comparison_cols`` without the date filter."""
    df = report_fn(star)
    if ALL_DATES_SALES not in star:
        return df
    join_key = struct(*keys).alias("_key")
    unfiltered_df = report_fn(
        ChainMap({"fact_sales": star[ALL_DATES_SALES]}, star)
    ).select(join_key, *comparison_cols)
    return (
        df.drop(*comparison_cols)
        .select("*", join_key)
        .join(unfiltered_df, "_key")
        .select(*df.columns)
    )


def compute_monthly_totals(
    star: Star, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`compute_totals_by` per calendar month, excluding lines with no month in the date dimension."""
    return compute_totals_by(star, [*MONTH, *group_cols], measures).dropna(
        subset=list(MONTH)
    )


def query_measures(
    star: Star,
    group_cols: Sequence[str],
    measures: Sequence[str],
    *,
    include_cancelled: bool = False,
) -> DataFrame:
    """Compute ``measures`` grouped by any attributes of the order lines or their dimensions.

    Grouping by year and month excludes lines where either is null. In a date-filtered star,
    growth still takes the months before the filtered range into account.
    """
    is_monthly = set(MONTH) <= set(group_cols)
    if GROWTH_MEASURE in measures:
        finer_date_cols = set(group_cols) & set(DIM_DATE.columns) - {
            *MONTH,
            "month_name",
            "quarter",
            "fiscal_period",
        }
        if not is_monthly or finer_date_cols:
            raise ValueError(
                f"{GROWTH_MEASURE} needs year and month_number, and no finer date attribute"
            )

    def compute_totals(tables: Star) -> DataFrame:
        required_measures = measures if tables is star else ["revenue"]
        df = compute_totals_by(
            tables,
            group_cols,
            required_measures,
            tables["fact_sales"] if include_cancelled else None,
        )
        return df.dropna(subset=list(MONTH)) if is_monthly else df

    def compute_growth(tables: Star) -> DataFrame:
        series_cols = [
            attribute for attribute in group_cols if attribute not in DIM_DATE.columns
        ]
        period_cols = [
            *MONTH,
            *(
                attribute
                for attribute in group_cols
                if attribute not in (*MONTH, *series_cols)
            ),
        ]
        return compute_totals(tables).withColumn(
            GROWTH_MEASURE, growth_pct("revenue", period_cols, series_cols)
        )

    result_df = (
        with_unfiltered_comparisons(star, compute_growth, group_cols, [GROWTH_MEASURE])
        if GROWTH_MEASURE in measures
        else compute_totals(star)
    )
    return result_df.select(*group_cols, *map(measure_column, measures))
