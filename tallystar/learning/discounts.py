"""Estimate the sensitivity of quantity sold to discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.measures import get_eligible_lines, with_attributes
from tallystar.model import Star

# Sufficient statistics for a least-squares fit. Each can be rolled up with its own aggregate function.
_MOMENTS = (
    ("n", "sum", "1"),
    ("sum_xx", "sum", "x * x"),
    ("sum_xy", "sum", "x * y"),
    ("sum_yy", "sum", "y * y"),
    *(
        (f"{agg_func}_{axis}", agg_func, axis)
        for axis in ("x", "y")
        for agg_func in ("sum", "min", "max")
    ),
)


def discount_response(star: Star) -> DataFrame:
    """Fit a least-squares regression of log quantity on discount for each category.

    A slope of 2 means that ten percentage points of discount are associated with about 22% more
    units per order line. The coefficients are null unless the discount varies, and ``r_squared``
    is null unless the quantity varies too.

    The statistics are pre-aggregated by product to avoid joining order lines to the product dimension.
    """
    lines = get_eligible_lines(star).filter(
        "quantity > 0 AND discount_pct BETWEEN 0 AND 1"
    )
    points = lines.selectExpr(
        "product_key", "double(discount_pct) AS x", "ln(quantity) AS y"
    )
    product_stats = points.groupBy("product_key").agg(
        *(expr(f"{agg_func}({term}) AS {name}") for name, agg_func, term in _MOMENTS)
    )
    category_stats = (
        with_attributes(product_stats, star, ["category"])
        .groupBy("category")
        .agg(*(expr(f"{agg_func}({name}) AS {name}") for name, agg_func, _ in _MOMENTS))
    )
    return category_stats.selectExpr(
        "*",
        "if(min_x < max_x, sum_xx - sum_x * sum_x / n, NULL) AS scatter_x",
        "if(min_y < max_y, sum_yy - sum_y * sum_y / n, NULL) AS scatter_y",
        "if(min_y < max_y, sum_xy - sum_x * sum_y / n, 0) AS scatter_xy",
    ).selectExpr(
        "category",
        "n AS line_count",
        "(sum_y - sum_x * try_divide(scatter_xy, scatter_x)) / n AS intercept",
        "try_divide(scatter_xy, scatter_x) AS slope",
        "try_divide(scatter_xy * scatter_xy, scatter_x * scatter_y) AS r_squared",
    )
