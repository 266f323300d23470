"""Next-product recommendations for each customer.

The model is a set of association rules: "customers who first buy A also first buy B around the same
time". Rules are mined from neighbours in each customer's sequence of first purchases, so the cost
scales with the number of purchases rather than the number of product pairs in a history.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, count, lead, lit, xxhash64

from tallystar.measures import get_eligible_lines
from tallystar.model import Star
from tallystar.operators.keys import with_group_totals, without_parent
from tallystar.operators.ranking import (
    descending_order,
    running_totals,
    top_n_per_group,
)
from tallystar.operators.skew import HOT_KEY_ROWS, split_hot
from tallystar.sources.storage import materialize, materialize_for_join

_CUSTOMER_PRODUCT_KEYS = ["customer_key", "product_key"]


@dataclass(frozen=True)
class AssociationRuleParams:
    """Hyperparameters for association rule mining."""

    # Lookahead window: each first purchase is paired with this many of the customer's subsequent ones.
    reach: int = 3
    # Minimum co-occurrence count for a rule, and minimum share of its product's co-occurrences. A
    # product thus has at most 1 / min_confidence rules, which bounds the candidates per purchase.
    min_support: int = 2
    min_confidence: float = 0.02
    # Added to the confidence denominator to down-weight rules for rarely purchased products.
    smoothing: int = 5


def _neighbours(purchases: DataFrame, lookahead: int, slice_length: int) -> DataFrame:
    """Return a ``(one, other)`` product pair, lower key first, for each co-occurrence within ``lookahead``.

    Long purchase histories are split into chronological slices. Each slice also includes the next
    ``lookahead`` rows, so the pairs match those of the unsplit history.
    """
    sort_order = [
        col("first_bought"),
        xxhash64(*_CUSTOMER_PRODUCT_KEYS),
        col("product_key"),
    ]
    regular_rows, hot_key_rows = split_hot(
        purchases.select(*_CUSTOMER_PRODUCT_KEYS, "first_bought"),
        "customer_key",
        slice_length,
    )
    sliced = regular_rows.selectExpr("*", "0L AS own_slice", "0L AS slice")
    if hot_key_rows is not None:
        overlapping_slices = running_totals(
            hot_key_rows, sort_order, {"place": lit(1)}, ["customer_key"]
        ).selectExpr(
            *regular_rows.columns,
            f"place DIV {slice_length} AS own_slice",
            f"explode(sequence(greatest(place - {lookahead}, 0) DIV {slice_length}, place DIV {slice_length})) AS slice",
        )
        sliced = sliced.unionByName(overlapping_slices)
    slice_window = Window.partitionBy("customer_key", "slice").orderBy(*sort_order)
    next_products = array(
        *(
            lead("product_key", offset).over(slice_window)
            for offset in range(1, lookahead + 1)
        )
    )
    return (
        sliced.withColumn("following", next_products)
        .filter("slice = own_slice")
        .selectExpr("product_key", "explode(following) AS neighbour")
        .dropna()
        .selectExpr(
            "least(product_key, neighbour) AS one",
            "greatest(product_key, neighbour) AS other",
        )
    )


def mine_association_rules(
    purchases: DataFrame,
    settings: AssociationRuleParams = AssociationRuleParams(),
    slice_length: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Mine ``(product_key, offer, confidence)`` rules from each customer's products and ``first_bought`` times.

    ``slice_length`` limits how much of a purchase history one task sorts and does not affect the result.
    """
    pairs = (
        _neighbours(purchases, settings.reach, slice_length)
        .groupBy("one", "other")
        .agg(count("*").alias("support"))
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, one, other, other, one) AS (product_key, offer)", "support"
    )
    return (
        with_group_totals(
            directed_pairs, ["product_key"], F.sum("support").alias("sightings")
        )
        .filter(col("support") >= settings.min_support)
        .selectExpr(
            "product_key",
            "offer",
            f"support / (sightings + {settings.smoothing:d}) AS confidence",
        )
        .filter(col("confidence") >= settings.min_confidence)
    )


def _get_unpurchased_best_sellers(
    purchases: DataFrame, excluded_customers: DataFrame, n: int
) -> DataFrame:
    """Return at least the top ``n`` unpurchased best sellers per customer not in ``excluded_customers``.

    Candidates start at the first ``n`` gaps in the best-seller ranks a customer has purchased, which
    avoids a cross join with the full ranking. Scores are negative, so they sort below any rule-based score.
    """
    buyer_counts = purchases.groupBy("product_key").agg(count("*").alias("buyers"))
    ranks = running_totals(
        buyer_counts, descending_order("buyers", "product_key"), {"rank": lit(1)}
    )
    ranks = materialize(ranks.select("product_key", "rank"), "best-sellers")
    purchased_ranks = (
        without_parent(purchases, excluded_customers, "customer_key")
        .join(ranks, "product_key")
        .select("customer_key", "rank")
    )

    def exclude_purchased(candidates: DataFrame) -> DataFrame:
        return candidates.distinct().join(
            purchased_ranks, ["customer_key", "rank"], "left_anti"
        )

    gap_starts = exclude_purchased(
        purchased_ranks.selectExpr(
            "customer_key", "explode(array(1, rank + 1)) AS rank"
        )
    )
    first_gap_starts = top_n_per_group(gap_starts, n, ["customer_key"], [asc("rank")])
    candidate_ranks = exclude_purchased(
        first_gap_starts.selectExpr(
            "customer_key", f"explode(sequence(rank, rank + {n - 1})) AS rank"
        )
    )
    return candidate_ranks.join(ranks, "rank").selectExpr(
        *_CUSTOMER_PRODUCT_KEYS, "double(-rank) AS score"
    )


def recommend(
    star: Star,
    cutoff: date,
    n: int = 5,
    settings: AssociationRuleParams = AssociationRuleParams(),
) -> DataFrame:
    """Recommend the top ``n`` products that each customer had not purchased before ``cutoff``.

    A product's score is the sum of the confidences of the rules linking the customer's purchases to
    it, weighted by purchase count. Any remaining slots fall back to best sellers.
    """
    lines = (
        get_eligible_lines(star)
        .filter(col("created_at") < cutoff)
        .dropna(subset=_CUSTOMER_PRODUCT_KEYS)
    )
    purchases = lines.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
        count("*").alias("purchases"), F.min("created_at").alias("first_bought")
    )
    purchases = materialize(purchases, "owned")

    def select_top_n(candidates: DataFrame) -> DataFrame:
        return top_n_per_group(
            candidates, n, ["customer_key"], descending_order("score", "product_key")
        )

    # Sum as integer millionths so that floating-point summation order cannot affect tie-breaking.
    score = F.sum(col("purchases") * (col("confidence") * 1e6).cast("bigint")) / 1e6
    scored = (
        purchases.join(
            materialize_for_join(mine_association_rules(purchases, settings), "rules"),
            "product_key",
        )
        .groupBy("customer_key", col("offer").alias("product_key"))
        .agg(score.alias("score"))
    )
    rule_candidates = materialize(
        select_top_n(scored.join(purchases, _CUSTOMER_PRODUCT_KEYS, "left_anti")),
        "offers",
    )
    fallback_candidates = _get_unpurchased_best_sellers(
        purchases, rule_candidates.filter(col("position") == n), n
    )
    candidates = (
        rule_candidates.drop("position")
        .unionByName(fallback_candidates)
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(F.max("score").alias("score"))
    )
    return select_top_n(candidates).select(
        "customer_key", "position", "product_key", "score"
    )
