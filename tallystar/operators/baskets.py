"""Compute exact item co-occurrence counts while limiting pair explosion in large baskets.

Two techniques bound the work without losing any pairs:

* Prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). Two items
  that share ``n`` baskets still share one after each item's ``n - 1`` largest are excluded. Candidate
  pairs are generated from the remaining baskets only, then looked up in the excluded ones.
* Tiling. The remaining items of a large basket are split into blocks, and each pair of blocks is a
  separate group, so no task holds more than two blocks of one basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
)

from tallystar.operators.ranking import descending_order, top_n_per_group
from tallystar.sources.storage import materialize, materialize_and_count

BLOCK_SIZE = 256


def _count_pairs_by_tile(items_df: DataFrame) -> DataFrame:
    """Count item pairs in ``(basket, item, blocks)`` rows, one tile (pair of blocks) at a time."""
    tiles_df = (
        items_df.selectExpr(
            "*",
            "pmod(hash(item), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .groupBy(
            "basket",
            "blocks",
            least("own", "other").alias("low"),
            greatest("own", "other").alias("high"),
        )
        .agg(collect_list("item").alias("items"))
    )
    return (
        tiles_df.withColumn("item_a", explode("items"))
        .withColumn("item_b", explode("items"))
        .filter(
            "item_a < item_b AND (low = high OR pmod(hash(item_a), blocks) <> pmod(hash(item_b), blocks))"
        )
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("baskets"))
    )


def find_frequent_pairs(
    items_df: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``(item_a, item_b, baskets)`` for item pairs that share at least ``min_baskets`` baskets.

    ``items_df`` must contain distinct, non-null ``(basket, item)`` rows. In each pair, ``item_a < item_b``.
    """
    sizes_df = items_df.groupBy("basket").agg(count("*").alias("size"))
    large_baskets_df, large_count = materialize_and_count(
        sizes_df.filter(col("size") > block_size), "large-baskets"
    )
    is_frequent = col("baskets") >= min_baskets
    if not large_count:
        return _count_pairs_by_tile(items_df.withColumn("blocks", lit(1))).filter(
            is_frequent
        )

    large_basket_items_df = items_df.join(large_baskets_df, "basket")
    excluded_df = top_n_per_group(
        large_basket_items_df,
        min_baskets - 1,
        ["item"],
        descending_order("size", "basket"),
    )
    excluded_df = materialize(excluded_df.select("basket", "item"), "vacated-baskets")

    remaining_df = large_basket_items_df.join(
        excluded_df, ["basket", "item"], "left_anti"
    )
    block_counts_df = remaining_df.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    candidates_df = _count_pairs_by_tile(
        items_df.join(large_baskets_df, "basket", "left_anti")
        .withColumn("blocks", lit(1))
        .unionByName(remaining_df.join(block_counts_df, "basket").drop("size"))
    )

    symmetric_df = candidates_df.selectExpr(
        "item_a",
        "item_b",
        "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)",
    )
    extra_counts_df = (
        symmetric_df.join(excluded_df, "item")
        .join(
            large_basket_items_df.selectExpr("basket", "item AS partner"),
            ["basket", "partner"],
            "left_semi",
        )
        .groupBy("item_a", "item_b")
        .agg(count_distinct("basket").alias("baskets"))
    )
    pairs_df = (
        candidates_df.unionByName(extra_counts_df)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return pairs_df.filter(is_frequent)
