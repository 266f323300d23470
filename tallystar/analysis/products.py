"""Product rankings by market, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, when

from tallystar.functions.arithmetic import percent
from tallystar.measures import (
    roll_up_totals,
    aggregate,
    get_eligible_lines,
    with_attributes,
)
from tallystar.model import Star
from tallystar.operators.baskets import find_frequent_pairs
from tallystar.operators.ranking import (
    descending_order,
    running_totals,
    top_n_per_group,
)
from tallystar.sources.storage import materialize


def rank_top_products_per_market(star: Star, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by revenue per country and year, with their market share."""
    market_keys = ["country", "year"]
    lines = with_attributes(get_eligible_lines(star), star, market_keys).dropna(
        subset=[*market_keys, "product_key"]
    )
    products = aggregate(lines, [*market_keys, "product_key"], ["revenue"])
    markets = roll_up_totals(products, market_keys, ["revenue"]).withColumnRenamed(
        "revenue", "market_revenue"
    )
    top_n = top_n_per_group(
        products, n, market_keys, descending_order("revenue", "product_key")
    ).join(markets, market_keys)
    return with_attributes(top_n, star, ["product_name"]).select(
        *market_keys,
        "position",
        "product_key",
        "product_name",
        "revenue",
        percent(col("revenue"), col("market_revenue")).alias("market_share_pct"),
    )


def classify_products_abc(
    star: Star, a_share: int = 80, b_share: int = 95
) -> DataFrame:
    """Return the rank, cumulative revenue share and ABC class of each product with positive revenue.

    A product is in class A if higher-ranked products account for less than ``a_share`` percent of
    revenue, in B if they account for less than ``b_share``, and in C otherwise.
    """
    lines = get_eligible_lines(star).dropna(subset="product_key")
    products = aggregate(lines, ["product_key"], ["revenue"]).filter("revenue > 0")
    ranked = running_totals(
        products,
        descending_order("revenue", "product_key"),
        {"position": lit(1), "reached": col("revenue")},
    )
    scaled_prior = (col("reached") - col("revenue")) * 100
    total = col("reached_overall")
    return ranked.select(
        "product_key",
        "position",
        "revenue",
        percent(col("reached"), total).alias("cumulative_share_pct"),
        when(scaled_prior < total * a_share, "A")
        .when(scaled_prior < total * b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_pair_affinity(star: Star, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least ``min_orders`` orders."""
    basket_items = (
        get_eligible_lines(star)
        .selectExpr("order_id AS basket", "product_key AS item")
        .dropna()
        .distinct()
    )
    basket_items = materialize(basket_items, "baskets")
    item_counts = basket_items.groupBy("item").count()
    total_orders = basket_items.agg(count_distinct("basket")).scalar()
    confidence = col("pair_orders") / col("orders_a")
    return (
        find_frequent_pairs(basket_items, min_orders)
        .toDF("product_a", "product_b", "pair_orders")
        .join(item_counts.toDF("product_a", "orders_a"), "product_a")
        .join(item_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            confidence.alias("confidence"),
            (confidence * total_orders / col("orders_b")).alias("lift"),
        )
    )
