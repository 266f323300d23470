"""Apply the cleaning steps to all tables of a star schema. Tables are evaluated lazily."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.cleaning import dimensions
from tallystar.cleaning.sales import clean_lines
from tallystar.model import LazyTables, Star
from tallystar.sources.feeds import read_landed_star

_CONFORM_STEPS = {
    "dim_date": dimensions.conform_calendar,
    "dim_product": dimensions.conform_products,
    "dim_customer": dimensions.clean_customers,
    "dim_employee": dimensions.clean_employees,
    "dim_region": dimensions.clean_regions,
}


def _apply_steps(
    star: Star, steps: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> Star:
    return LazyTables(
        star, lambda name: steps[name](star[name]) if name in steps else star[name]
    )


def conform_dimensions(star: Star) -> Star:
    """Cast and standardize the dimensions without dropping rows, so no sale loses its dimension attributes."""
    return _apply_steps(star, _CONFORM_STEPS)


def clean_dimensions(star: Star) -> Star:
    """Clean the dimensions and leave the fact table unchanged. Unparseable dates become null."""
    cleaning_overrides = {
        "dim_date": partial(dimensions.clean_calendar, strict=False),
        "dim_product": dimensions.clean_products,
    }
    return _apply_steps(star, _CONFORM_STEPS | cleaning_overrides)


def get_dimension_keys(star: Star) -> Star:
    """Return tables with the same keys as :func:`clean_dimensions`, for jobs that only need the keys.

    Only the product dimension loses keys during cleaning.
    """
    return _apply_steps(star, {"dim_product": dimensions.clean_products})


def clean_star(raw_star: Star) -> Star:
    """Clean the dimensions, then the order lines against them. Sales of dropped products are dropped too."""
    return _apply_steps(
        clean_dimensions(raw_star),
        {"fact_sales": partial(clean_lines, dimensions=get_dimension_keys(raw_star))},
    )


def reporting_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the stored order lines from a landing folder, along with conformed dimensions."""
    return conform_dimensions(read_landed_star(spark, data_dir))
