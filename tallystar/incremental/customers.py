"""Upsert incoming account records into the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tallystar.cleaning.dimensions import clean_customers
from tallystar.incremental.sales import INSERTED, UNCHANGED, UPDATED
from tallystar.model import DIM_CUSTOMER
from tallystar.operators.keys import last_per_key

_KEY, *_ATTRIBUTES = DIM_CUSTOMER.columns


def count_invalid_records(parsed: DataFrame) -> DataFrame:
    """Return one row with the counts of ``malformed`` and ``keyless`` records that a merge skips."""
    return parsed.selectExpr(
        "count_if(is_malformed) AS malformed",
        f"count_if(NOT is_malformed AND {_KEY} IS NULL) AS keyless",
    )


def merge_customers(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed records into a dimension with unique keys and tag each row with its ``action``.

    The last record per key is cleaned and overwrites every column, even with nulls. No rows are deleted.
    """
    changes = clean_customers(last_per_key(parsed.dropna(subset=_KEY), [_KEY]))
    old, new = col("old"), col("new")
    joined = stored.select(_KEY, struct(*_ATTRIBUTES).alias("old")).join(
        changes.select(_KEY, struct(*_ATTRIBUTES).alias("new")), _KEY, "full"
    )
    action = when(old.isNull(), INSERTED).when(new != old, UPDATED).otherwise(UNCHANGED)
    return joined.withColumn("merged", coalesce(new, old)).select(
        _KEY, "merged.*", action.alias("action")
    )
