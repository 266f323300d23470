"""Risk models for order cancellation and customer churn."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    isnotnull,
    lit,
    when,
)

from tallystar.functions.arithmetic import sum_line_amount
from tallystar.functions.literals import create_literal_df
from tallystar.functions.sales import is_cancelled
from tallystar.measures import get_eligible_lines, with_attributes
from tallystar.model import CHANNELS, SEGMENTS, Star
from tallystar.sources.storage import materialize

RIDGE_PENALTY = 1e-3

# Coefficients are rounded to this precision because their last digits depend on task completion order.
_DECIMAL_PLACES = 5


def _one_hot_encode(column: str, categories: Sequence[str]) -> list[str]:
    return [f"{column} <=> '{category}'" for category in categories]


def _clipped_log1p(value: str) -> str:
    """Return a SQL expression for ``log1p(value)``, with negative inputs clipped to 0."""
    return f"log1p(greatest({value}, 0))"


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression of a boolean label on SQL expressions and return a probability column.

    Training uses all rows, and each optimizer iteration is distributed. Null features are imputed
    as 0. One pseudo-observation per class keeps the fit well defined when a class has no rows.
    """
    feature_columns = [expr(f"nvl(double({feature}), 0)") for feature in features]
    features_df = materialize(
        df.select(
            array(*feature_columns).alias("x"), expr(f"double({label}) AS label")
        ),
        "examples",
    )
    pseudo_observations = (
        {"x": [0] * len(features), "label": outcome} for outcome in (0, 1)
    )
    training_df = features_df.unionByName(
        create_literal_df(
            df.sparkSession, pseudo_observations, dict(features_df.dtypes)
        )
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY).fit(
        training_df.withColumn("features", array_to_vector(col("x")))
    )
    intercept, *weights = (
        round(float(weight), _DECIMAL_PLACES)
        for weight in (model.intercept, *model.coefficients.toArray())
    )
    logit = sum(
        (column * weight for column, weight in zip(feature_columns, weights)),
        lit(intercept),
    )
    return 1 / (1 + exp(-logit))


def cancellation_risk(star: Star, cutoff: date) -> DataFrame:
    """Predict cancellation risk for orders entered on or after ``cutoff``, training on earlier orders.

    Features are limited to those known at order entry: channel, discount, value, line count and
    customer segment. An order is labelled cancelled if all its lines are cancelled.
    """
    channel_flags = {
        f"via_{index}": condition
        for index, condition in enumerate(_one_hot_encode("channel", CHANNELS))
    }
    orders = (
        star["fact_sales"]
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min("created_at").alias("entered_at"),
            bool_and(is_cancelled()).alias("is_cancelled"),
            sum_line_amount("sales_amount").alias("order_value"),
            count("*").alias("line_count"),
            F.min("customer_key").alias("customer_key"),
            expr(
                "avg(discount_pct) FILTER (WHERE discount_pct BETWEEN 0 AND 1) AS discount"
            ),
            *(
                expr(f"bool_or({condition}) AS {name}")
                for name, condition in channel_flags.items()
            ),
        )
    )
    orders = materialize(with_attributes(orders, star, ["segment"]), "orders")
    features = [
        *channel_flags,
        *_one_hot_encode("segment", SEGMENTS),
        "discount",
        *map(_clipped_log1p, ("order_value", "line_count")),
    ]
    is_before_cutoff = col("entered_at") < cutoff
    risk = fit_logistic_regression(
        orders.filter(is_before_cutoff), features, "is_cancelled"
    )
    return orders.filter(~is_before_cutoff).select(
        "order_id", "order_value", "is_cancelled", risk.alias("risk")
    )


def _build_churn_features(star: Star, cutoff: Column, months: int) -> DataFrame:
    """Build customer features from purchases before ``cutoff``, with a churn label for the next ``months`` months."""
    created_date = col("created_at").cast("date")
    is_before_cutoff = created_date < cutoff
    orders = (
        get_eligible_lines(star)
        .filter(isnotnull("customer_key") & (created_date < add_months(cutoff, months)))
        .groupBy("customer_key", "order_id")
        .agg(
            F.min(when(is_before_cutoff, created_date)).alias("first_day"),
            F.max(when(is_before_cutoff, created_date)).alias("last_day"),
            bool_and(is_before_cutoff).alias("is_over"),
        )
    )
    last_day = col("last_day")
    has_order_id = isnotnull("order_id")
    customers = orders.groupBy("customer_key").agg(
        count_if(has_order_id & last_day.isNotNull()).alias("past_orders"),
        count_if(has_order_id & (last_day >= add_months(cutoff, -months))).alias(
            "recent_orders"
        ),
        datediff(cutoff, F.max(last_day)).alias("idle_days"),
        datediff(cutoff, F.min("first_day")).alias("tenure_days"),
        bool_and("is_over").alias("churned"),
    )
    return with_attributes(customers.dropna(subset="idle_days"), star, ["segment"])


def predict_churn_risk(star: Star, cutoff: date, months: int = 6) -> DataFrame:
    """Predict the probability that an existing customer makes no purchase for ``months`` months from ``cutoff``.

    The model is trained on a snapshot taken ``months`` months earlier, so no data from ``cutoff``
    onward leaks into the predictions. ``churned`` holds the observed outcome.
    """
    features = [
        *_one_hot_encode("segment", SEGMENTS),
        *map(_clipped_log1p, ("past_orders", "recent_orders", "tenure_days")),
        "idle_days / 30",
    ]
    training_df = _build_churn_features(star, add_months(lit(cutoff), -months), months)
    risk = fit_logistic_regression(training_df, features, "churned").alias("risk")
    return _build_churn_features(star, lit(cutoff), months).select(
        "customer_key", "past_orders", "churned", risk
    )
