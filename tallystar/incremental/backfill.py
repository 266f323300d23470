"""Backfill the headline KPIs as of each daily refresh, without replaying the merges.

Each line is added at the refresh that loads it and retracted at the refresh that replaces it. The daily
KPIs are running totals of these deltas, so the cost scales with the number of lines rather than with
lines times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, row_number, struct, when

from tallystar.cleaning.sales import VERSION_ORDER_COLUMNS, flag_invalid_lines
from tallystar.functions.sales import is_cancelled
from tallystar.measures import RATIOS, TOTALS, roll_up_totals, aggregate
from tallystar.model import Star
from tallystar.operators.keys import last_per_key, split_by_parent, union_all
from tallystar.sources.storage import materialize

REFRESH_HOUR = 6

_KEY, _DAY = "sales_key", "refresh_date"
_LINE_COLUMNS = (
    "order_id",
    "customer_key",
    "order_status",
    "sales_amount",
    "gross_margin",
    "target_amount",
)
_ADDITIVE_MEASURES = ("line_count", "revenue", "gross_margin", "target")
_DISTINCT_MEASURES = ("orders", "customers")
_RATIO_MEASURES = ("gross_margin_pct", "target_attainment_pct", "avg_order_value")


def _build_changelog(
    stored: DataFrame, versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the added and the retracted lines by refresh date. Stored lines are added with a null date."""
    daily = materialize(
        last_per_key(versions, [_KEY, _DAY], VERSION_ORDER_COLUMNS), "daily-versions"
    )
    matched = materialize(
        split_by_parent(stored.select(_KEY, "updated_at", *_LINE_COLUMNS), daily, _KEY)[
            0
        ],
        "stored-versions",
    )
    # Each key has at most one row per day here, which bounds the window partition size.
    key_window = Window.partitionBy(_KEY).orderBy(_DAY)
    upserts = (
        daily.join(
            matched.groupBy(_KEY).agg(F.max("updated_at").alias("stored_at")),
            _KEY,
            "left",
        )
        .filter("stored_at IS NULL OR updated_at > stored_at")
        .withColumn(
            "is_newest",
            struct(*VERSION_ORDER_COLUMNS)
            == F.max(struct(*VERSION_ORDER_COLUMNS)).over(key_window),
        )
        .filter("is_newest")
        .withColumns(
            {
                "until": lead(_DAY).over(key_window),
                "is_first": row_number().over(key_window) == 1,
            }
        )
    )
    upserts = materialize(upserts, "winners")
    replaced = matched.join(upserts.filter("is_first").select(_KEY, _DAY), _KEY).select(
        _DAY, *_LINE_COLUMNS
    )
    superseded = upserts.dropna(subset="until").select(
        col("until").alias(_DAY), *_LINE_COLUMNS
    )
    return union_all(
        [upserts.select(_DAY, *_LINE_COLUMNS), stored.select(*_LINE_COLUMNS)]
    ), replaced.unionByName(superseded)


def _compute_distinct_count_deltas(signed_lines: DataFrame, measure: str) -> DataFrame:
    """Compute the daily deltas of a distinct count. A value is counted while at least one line has it."""
    column = TOTALS[measure].column
    daily = (
        signed_lines.dropna(subset=column)
        .groupBy(column, _DAY)
        .agg(F.sum("sign").alias("moved"))
    )
    running_count = F.sum("moved").over(Window.partitionBy(column).orderBy(_DAY))
    return daily.select(
        _DAY,
        (
            (running_count > 0).cast("int") - (running_count > col("moved")).cast("int")
        ).alias(measure),
    )


def compute_daily_kpis(
    stored: DataFrame, extract: DataFrame, dimensions: Star, hour: int = REFRESH_HOUR
) -> DataFrame:
    """Return one row of KPIs for each day whose refresh, at ``hour`` o'clock, picks up new extract rows.

    Each day's KPIs cover the stored lines merged with all rows received up to that refresh.
    Ratios are 0 unless their denominator is positive.
    """
    first_refresh = expr(
        f"date_add(date(received_at - INTERVAL {hour:d} HOURS - INTERVAL 1 MICROSECOND), 1)"
    )
    incoming = extract.withColumn(_DAY, first_refresh)
    valid_lines = (
        flag_invalid_lines(incoming, dimensions)
        .filter("reason IS NULL")
        .dropna(subset=[_KEY, "updated_at"])
    )
    changelog = _build_changelog(
        stored, valid_lines.select(_KEY, _DAY, *VERSION_ORDER_COLUMNS, *_LINE_COLUMNS)
    )
    additions, retractions = (lines.filter(~is_cancelled()) for lines in changelog)

    signed_lines = additions.withColumn("sign", lit(1)).unionByName(
        retractions.withColumn("sign", lit(-1))
    )
    deltas = [
        incoming.select(_DAY).distinct(),
        aggregate(additions, [_DAY], _ADDITIVE_MEASURES),
        aggregate(retractions, [_DAY], _ADDITIVE_MEASURES).withColumns(
            {name: -col(name) for name in _ADDITIVE_MEASURES}
        ),
        *(
            _compute_distinct_count_deltas(signed_lines, name)
            for name in _DISTINCT_MEASURES
        ),
    ]
    measures = (*_ADDITIVE_MEASURES, *_DISTINCT_MEASURES)
    running_window = Window.orderBy(_DAY)
    running_totals = roll_up_totals(union_all(deltas), [_DAY], measures).withColumns(
        {
            name: F.sum(name).over(running_window).cast(TOTALS[name].type)
            for name in measures
        }
    )
    ratios = (
        when(col(RATIOS[name].denominator) > 0, RATIOS[name].value())
        .otherwise(0.0)
        .alias(name)
        for name in _RATIO_MEASURES
    )
    return running_totals.dropna(subset=_DAY).select(
        _DAY, "line_count", "revenue", *_DISTINCT_MEASURES, *ratios
    )
