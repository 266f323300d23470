"""Detect statistical outliers among order lines that pass validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnotnull, when

from tallystar.cleaning.pricing import DISCOUNT_PRICE_FACTOR
from tallystar.functions.text import concat_matching_names
from tallystar.measures import with_attributes
from tallystar.model import FACT_SALES, Star
from tallystar.operators.keys import with_group_totals
from tallystar.quality.checks import RowRule
from tallystar.quality.suites import GATE_CHECKS
from tallystar.session import run_concurrently
from tallystar.sources.storage import materialize, materialize_for_join

# Signals to score, transformed so that their variance does not depend on magnitude.
SIGNALS = {
    "price": f"ln(double(unit_price) / (1 - double(discount_pct) * {DISCOUNT_PRICE_FACTOR}))",
    "quantity": "log1p(quantity)",
    "discount": "double(discount_pct)",
}

# Minimum standard deviation per signal: 2% of price, 10% of quantity and two percentage points of
# discount. Without this floor, a one-cent change to an otherwise constant price would be flagged.
MIN_SPREAD = {"price": 0.02, "quantity": 0.1, "discount": 0.02}

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_LINE_COLUMNS = (
    "sales_key",
    "order_id",
    "line_number",
    "product_key",
    "customer_key",
    "quantity",
    "unit_price",
    "discount_pct",
    "sales_amount",
)


def _compute_moments(lines: DataFrame, key: str, signals: Iterable[str]) -> DataFrame:
    """Compute the count, mean, variance, min and max of the given signals per key."""
    agg_funcs = ("count", "avg", "variance", "min", "max")
    return lines.groupBy(key).agg(
        *(
            F.expr(f"{agg_func}(x_{name}) AS {agg_func}_{name}")
            for name in signals
            for agg_func in agg_funcs
        )
    )


def _with_expected_values(
    moments: DataFrame, peer_columns: Sequence[str], baselines: Mapping[str, str]
) -> DataFrame:
    """Add each key's expected value (``usual_<signal>``) and standard deviation (``spread_<signal>``).

    The expected value is a trimmed mean that excludes the key's min and max, so an outlier neither
    masks itself nor causes normal rows to be flagged. Keys with too few rows fall back to the SQL
    expression in ``baselines`` plus the median offset of their peer group. Keys are weighted equally
    within a peer group, so a hot key cannot dominate the group's statistics.
    """
    peer_agg_exprs, expected_exprs = [], []
    for signal, baseline in baselines.items():
        # Rounding bounds the number of distinct values that the exact percentile has to buffer.
        peer_agg_exprs += [
            f"percentile(round(avg_{signal} - {baseline}, 2), array(0.25, 0.5, 0.75)) AS offsets_{signal}",
            f"greatest(avg(variance_{signal}), {MIN_SPREAD[signal] ** 2}D) AS scatter_{signal}",
        ]
        trimmed_count = f"nullif(greatest(count_{signal} - 2, 0), 0)"
        trimmed_mean = f"(avg_{signal} * count_{signal} - min_{signal} - max_{signal}) / {trimmed_count}"
        between_key_variance = (
            f"pow((offsets_{signal}[2] - offsets_{signal}[0]) / {_IQR_PER_STDDEV}, 2)"
        )
        expected_exprs += [
            f"nvl({trimmed_mean}, {baseline} + offsets_{signal}[1]) AS usual_{signal}",
            f"sqrt(scatter_{signal} + nvl(scatter_{signal} / {trimmed_count}, {between_key_variance})) AS spread_{signal}",
        ]
    return with_group_totals(
        materialize(moments, "moments"), peer_columns, *map(F.expr, peer_agg_exprs)
    ).selectExpr("*", *expected_exprs)


def _deviation(signal: str, prefix: str, threshold: float) -> Column:
    """Return the z-score of ``<prefix>_<signal>``, or null if its magnitude is at most ``threshold``."""
    z_score = F.expr(f"({prefix}_{signal} - usual_{signal}) / spread_{signal}")
    return when(F.abs(z_score) > threshold, z_score)


def detect_outlier_lines(star: Star, threshold: float = 3.5) -> DataFrame:
    """Return lines that pass the quality gate's row rules but have an absolute z-score above ``threshold``.

    The price before discount is compared with the product's other sales and its list price.
    Quantity and discount are compared with the customer's other purchases and with its segment.
    ``reasons`` lists the flagged signals, ``<signal>_deviation`` holds the z-score of each, and
    ``score`` is the largest absolute z-score.

    A key can only have an outlier if its min or max is one. The lines are joined to just those
    keys, which can still be broadcast when the full dimensions are far too large.
    """
    rules = [
        check
        for check in GATE_CHECKS
        if check.table == FACT_SALES.name and isinstance(check, RowRule)
    ]
    violates_any_rule = reduce(or_, (rule.offended() for rule in rules))
    lines = (
        star[FACT_SALES.name]
        .filter(~violates_any_rule.eqNullSafe(True))
        .selectExpr(
            *_LINE_COLUMNS,
            *(f"{expr} AS x_{signal}" for signal, expr in SIGNALS.items()),
        )
    )

    product_stats = with_attributes(
        _compute_moments(lines, "product_key", ["price"]),
        star,
        ["category", "list_price"],
    )
    product_stats = product_stats.withColumn(
        "is_listed", F.expr("(list_price > 0) IS TRUE")
    )
    customer_stats = with_attributes(
        _compute_moments(lines, "customer_key", ["quantity", "discount"]),
        star,
        ["segment"],
    )
    comparisons = {
        "product_key": (
            product_stats,
            ["category", "is_listed"],
            {"price": "nvl(ln(list_price), 0)"},
        ),
        "customer_key": (
            customer_stats,
            ["segment"],
            {"quantity": "0", "discount": "0"},
        ),
    }

    def find_outlier_keys(key: str) -> DataFrame:
        moments, peer_columns, baselines = comparisons[key]
        extreme_deviations = (
            _deviation(signal, prefix, threshold)
            for signal in baselines
            for prefix in ("min", "max")
        )
        expected_values = _with_expected_values(
            moments, peer_columns, baselines
        ).filter(coalesce(*extreme_deviations).isNotNull())
        columns = (
            f"{prefix}_{signal}"
            for signal in baselines
            for prefix in ("usual", "spread")
        )
        return materialize_for_join(expected_values.select(key, *columns), "suspects")

    enriched_lines = lines
    for key, expected_values in run_concurrently(
        lines.sparkSession, find_outlier_keys, comparisons
    ).items():
        enriched_lines = enriched_lines.join(expected_values, key, "left")
    deviation_columns = {signal: f"{signal}_deviation" for signal in SIGNALS}
    return (
        enriched_lines.select(
            *_LINE_COLUMNS,
            *(
                _deviation(signal, "x", threshold).alias(name)
                for signal, name in deviation_columns.items()
            ),
        )
        .withColumn("score", greatest(*map(F.abs, deviation_columns.values())))
        .dropna(subset="score")
        .withColumn(
            "reasons",
            concat_matching_names(
                {signal: isnotnull(name) for signal, name in deviation_columns.items()}
            ),
        )
    )
