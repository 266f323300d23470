"""Business rules for a single order line or product."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, expr

# Margin bands keyed by inclusive upper bound, as a percentage of the list price.
MARGIN_BANDS = {
    20: "Low (<20%)",
    40: "Medium (20-40%)",
    60: "High (40-60%)",
    100: "Premium (>60%)",
}


def is_cancelled() -> Column:
    """Return whether the status is exactly ``Cancelled``. A null or misspelt status still counts as revenue."""
    return col("order_status").eqNullSafe("Cancelled")


def discount_impact() -> Column:
    """Return a line's discount amount, rounded half-even to cents."""
    return bround(col("quantity") * col("unit_price") * col("discount_pct"), 2)


def margin_band() -> Column:
    """Return a product's margin band, or null if the price is not positive or the margin is outside the bands.

    The comparison is cross-multiplied, so rounding cannot move a boundary value into the wrong band.
    """
    margin = "(list_price - unit_cost) * 100"
    cases = " ".join(
        f"WHEN {margin} <= list_price * {bound} THEN '{label}'"
        for bound, label in MARGIN_BANDS.items()
    )
    return expr(f"CASE WHEN list_price <= 0 OR {margin} <= 0 THEN NULL {cases} END")
