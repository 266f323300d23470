"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tallystar.measures import TOTALS, get_eligible_lines
from tallystar.model import Star
from tallystar.sources.storage import materialize

RFM_FEATURES = ("recency_days", "orders", "revenue")


def customer_traits(star: Star) -> DataFrame:
    """Compute RFM features per customer, with recency relative to the latest purchase by any customer."""
    lines = get_eligible_lines(star).dropna(subset=["customer_key", "created_at"])
    totals = (TOTALS[name].over(lines).alias(name) for name in ("orders", "revenue"))
    customers = lines.groupBy("customer_key").agg(
        F.max("created_at").cast("date").alias("last_day"), *totals
    )
    customers = materialize(customers, "customer-traits")
    recency = datediff(lit(customers.agg(F.max("last_day")).first()[0]), "last_day")
    return customers.select(
        "customer_key", recency.alias("recency_days"), "orders", "revenue"
    )


def customer_clusters(star: Star, num_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Return :func:`customer_traits` with a k-means ``cluster`` column.

    Features are log-transformed and standardized so that a few very large customers do not
    form their own clusters.
    """
    customers = customer_traits(star)
    log_features = [
        log1p(greatest(col(feature).cast("double"), lit(0.0)))
        for feature in RFM_FEATURES
    ]
    moments = customers.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    )
    count, means, stddevs = moments.first()
    if count == 0:
        return customers.withColumn("cluster", lit(0))
    scaled_features = (
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # The default solver fails if there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="cluster",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
