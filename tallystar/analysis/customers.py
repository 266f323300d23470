"""Customer cohort retention and account entity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    lower,
    months_between,
    posexplode,
)

from tallystar.functions.arithmetic import money_sum, percent
from tallystar.functions.text import strip
from tallystar.measures import aggregate, get_eligible_lines, with_month_start
from tallystar.model import Star
from tallystar.operators.graph import components
from tallystar.operators.keys import members, with_group_totals

IDENTIFYING_COLUMNS = ("customer_name", "email")


def compute_cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Lines are pre-aggregated to one row per customer and month before the window that assigns cohorts.
    """
    lines = with_month_start(
        get_eligible_lines(star).dropna(subset="customer_key"), star
    )
    monthly_activity = aggregate(
        lines, ["customer_key", "month_start"], ["revenue"]
    ).withColumn(
        "cohort_month", F.min("month_start").over(Window.partitionBy("customer_key"))
    )
    months_since = (
        months_between("month_start", "cohort_month").cast("int").alias("months_since")
    )
    cohort_totals = monthly_activity.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_totals.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
        "revenue",
    )


def group_linked_accounts(
    star: Star, match_columns: Sequence[str] = IDENTIFYING_COLUMNS
) -> DataFrame:
    """Group accounts into connected components linked by a matching name or email.

    Matching ignores case and surrounding whitespace. Each account is linked only to the lowest key
    with the same value, so a value shared by n accounts produces n edges instead of n squared.
    """
    accounts = members(star["dim_customer"], "customer_key", match_columns)
    match_values = array(*(lower(strip(col(column))) for column in match_columns))
    identifiers = accounts.select(
        "customer_key", posexplode(match_values).alias("kind", "value")
    ).dropna()
    edges = with_group_totals(
        identifiers, ["kind", "value"], F.min("customer_key").alias("lowest")
    )
    component_ids = components(edges.select("customer_key", "lowest")).toDF(
        "customer_key", "group_key"
    )
    grouped = (
        accounts.select("customer_key")
        .join(component_ids, "customer_key", "left")
        .join(
            aggregate(get_eligible_lines(star), ["customer_key"], ["revenue"]),
            "customer_key",
            "left",
        )
        .withColumn("group_key", coalesce("group_key", "customer_key"))
    )
    agg_exprs = count("*").alias("group_size"), money_sum("revenue").alias(
        "group_revenue"
    )
    return with_group_totals(grouped, ["group_key"], *agg_exprs).select(
        "customer_key", "group_key", "group_size", "group_revenue"
    )
