"""Price order lines from the product catalog."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallystar.cleaning.dimensions import PRICE_COLUMNS
from tallystar.model import AMOUNT_TYPE, PRICE_TYPE
from tallystar.operators.keys import members

PRICED_COLUMNS = ("unit_price", "sales_amount", "cogs", "gross_margin", "target_amount")

# Fraction of a line's discount that is already included in its unit price.
DISCOUNT_PRICE_FACTOR = Decimal("0.5")


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join order lines to the cleaned product catalog and add :data:`PRICED_COLUMNS`.

    ``lines`` must contain ``quantity``, ``discount_pct`` and ``target_factor``. Each amount is computed
    exactly, then rounded half away from zero to cents before the next step uses it. Overflow yields null.
    """
    quantity = col("quantity")
    discount = col("discount_pct")
    sales = col("sales_amount")
    return (
        lines.join(members(products, "product_key", PRICE_COLUMNS), "product_key")
        .withColumn(
            "unit_price",
            (col("list_price") * (1 - discount * DISCOUNT_PRICE_FACTOR)).try_cast(
                PRICE_TYPE
            ),
        )
        .withColumn(
            "sales_amount",
            (quantity * col("unit_price") * (1 - discount)).try_cast(AMOUNT_TYPE),
        )
        .withColumn("cogs", (quantity * col("unit_cost")).try_cast(AMOUNT_TYPE))
        .withColumn("gross_margin", (sales - col("cogs")).try_cast(AMOUNT_TYPE))
        .withColumn(
            "target_amount", (sales * col("target_factor")).try_cast(AMOUNT_TYPE)
        )
        .drop(*PRICE_COLUMNS)
    )
