"""Clean the five dimension tables.

*Conforming* casts and standardizes columns without dropping rows; reports use it for their labels.
*Cleaning* also drops rows that must not be loaded downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    count_if,
    format_string,
    isnull,
)

from tallystar.functions.parsing import is_unparseable, parse_as
from tallystar.functions.sales import margin_band
from tallystar.functions.text import normalize_label, strip, title_case
from tallystar.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_REGION,
    SEGMENTS,
    Table,
)
from tallystar.operators.keys import first_per_key

PRICE_COLUMNS = ["unit_cost", "list_price"]


def cast_to_declared_types(raw: DataFrame, table: Table) -> DataFrame:
    """Parse columns ingested as strings into the types declared in the table schema."""
    text_fields = [field for field in table.fields if field.arrives_as_text]
    return raw.withColumns(
        {field.name: parse_as(field.name, field.type) for field in text_fields}
    )


def conform_calendar(raw: DataFrame) -> DataFrame:
    """Cast the date and the two flags to their declared types."""
    return cast_to_declared_types(raw, DIM_DATE)


def conform_products(raw: DataFrame) -> DataFrame:
    """Cast the prices, flag and launch date to their declared types, and add the margin band."""
    return cast_to_declared_types(raw, DIM_PRODUCT).withColumn(
        "margin_band", margin_band()
    )


def require_parseable_dates(raw: DataFrame) -> DataFrame:
    """Return the raw calendar with an assertion that fails the job on an unparseable ``full_date``.

    The assertion is applied as a filter, so it runs even when the date column is not selected.
    """
    error_message = format_string(
        "dim_date has an unreadable full_date: '%s'", "full_date"
    )
    return raw.filter(
        assert_true(~is_unparseable("full_date", "date"), error_message).isNull()
    )


def clean_calendar(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Deduplicate by date key, keeping the first row, and cast columns to their declared types.

    Every report depends on the calendar, so an unparseable date in any row raises an error. With
    ``strict=False`` it becomes null and is left for the data quality checks to report.
    """
    calendar = require_parseable_dates(raw) if strict else raw
    return conform_calendar(first_per_key(calendar, [DIM_DATE.key]))


def clean_products(
    raw: DataFrame, dropped: Observation | str | None = None
) -> DataFrame:
    """Conform products and drop those with a null unit cost or list price.

    ``dropped`` collects the ``rows_read`` and ``unpriced_rows`` metrics in the same pass. It is
    an ``Observation``, or a name under which Spark reports the metrics to its query listeners.
    """
    products = conform_products(raw)
    is_unpriced = isnull("unit_cost") | isnull("list_price")
    if dropped is not None:
        metrics = count("*").alias("rows_read"), count_if(is_unpriced).alias(
            "unpriced_rows"
        )
        products = products.observe(dropped, *metrics)
    return products.filter(~is_unpriced)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Cast customer columns, trim and title-case names, and normalize segment labels."""
    return cast_to_declared_types(raw, DIM_CUSTOMER).withColumns(
        {
            "customer_name": title_case(strip(col("customer_name"))),
            "segment": normalize_label(col("segment"), SEGMENTS),
        }
    )


def clean_employees(raw: DataFrame) -> DataFrame:
    """Cast employee columns and trim whitespace from names."""
    return cast_to_declared_types(raw, DIM_EMPLOYEE).withColumn(
        "full_name", strip(col("full_name"))
    )


def clean_regions(raw: DataFrame) -> DataFrame:
    """Trim whitespace from the four region hierarchy columns."""
    return raw.withColumns(
        {column: strip(col(column)) for column in DIM_REGION.hierarchy}
    )
