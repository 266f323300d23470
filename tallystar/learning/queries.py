"""Queries that train and apply each model on the tables in a landing directory.

``cutoff`` splits the data into a training period and a later holdout period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallystar.cleaning.star import reporting_star
from tallystar.learning import (
    clusters,
    discounts,
    forecast,
    outliers,
    recommendations,
    risk,
)
from tallystar.learning.recommendations import AssociationRuleParams

CUTOFF = date(2023, 7, 1)
FORECAST_ORIGINS = (CUTOFF, date(2024, 1, 1))


def forecast_monthly_revenue(
    spark: SparkSession, data_dir: str, origins: Sequence[date] = FORECAST_ORIGINS
) -> DataFrame:
    """Forecast six months of revenue per macro region, with a backtest on the preceding six months."""
    return forecast.forecast_revenue(reporting_star(spark, data_dir), origins)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each order entered on or after ``cutoff``."""
    return risk.cancellation_risk(reporting_star(spark, data_dir), cutoff)


def customer_churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of churn, defined as no purchases for six months."""
    return risk.predict_churn_risk(reporting_star(spark, data_dir), cutoff)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into four clusters by purchasing behaviour."""
    return clusters.customer_clusters(reporting_star(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quantity per order line varies with discount for each product category."""
    return discounts.discount_response(reporting_star(spark, data_dir))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: AssociationRuleParams = AssociationRuleParams(),
) -> DataFrame:
    """Return the top five product recommendations for each customer."""
    return recommendations.recommend(
        reporting_star(spark, data_dir), cutoff, settings=settings
    )


def unusual_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order lines whose price, quantity or discount is an outlier."""
    return outliers.detect_outlier_lines(reporting_star(spark, data_dir))
