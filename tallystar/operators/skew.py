"""Handle data skew by isolating hot keys, so that all other keys can use a cheaper plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallystar.operators.keys import with_parent, without_parent
from tallystar.sources.storage import materialize_and_count

# Approximate row count at which a key is considered too large for a single task.
HOT_KEY_ROWS = 50_000

# Expected sample count for a key at the threshold. A key with twice the rows is almost never missed.
_HOT_KEY_SAMPLE_HITS = 50


def split_hot(
    rows: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular-key rows and hot-key rows. The latter is None if no key is hot.

    Keys must not be null. Sampling is only used to detect hot keys. The key list is materialized, so
    every row appears in exactly one of the two outputs, together with all other rows of its key.
    """
    fraction = min(_HOT_KEY_SAMPLE_HITS / hot_rows, 1.0)
    sample_counts_df = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_sightings"))
    )
    hot_keys_df, hot_key_count = materialize_and_count(
        sample_counts_df.filter(col("_sightings") >= hot_rows * fraction), "hot-keys"
    )
    return (
        (without_parent(rows, hot_keys_df, key), with_parent(rows, hot_keys_df, key))
        if hot_key_count
        else (rows, None)
    )
