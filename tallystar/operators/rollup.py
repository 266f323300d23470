"""Hierarchical rollups and subtotals.

A node is identified by ``level``, the number of leading hierarchy columns in use, and by those
columns; the rest are null. ``level`` distinguishes a subtotal from a member whose label is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    lag,
    lit,
    row_number,
    sequence,
    when,
)


def compute_subtotals(
    df: DataFrame, hierarchy: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the aggregates for every non-empty node of the hierarchy."""
    level = (len(hierarchy) - bit_count(grouping_id())).alias("level")
    return df.rollup(*hierarchy).agg(level, *aggregates)


def distinct_subtotals(
    visits: DataFrame, hierarchy: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the exact distinct count of ``value`` for every node of a hierarchy of any size.

    Each row is shuffled once per level, by node and value, so skew in either cannot overload a task.
    """
    return compute_subtotals(visits, hierarchy, count_distinct(value).alias(name))


def distinct_subtotals_in_one_sort(
    visits: DataFrame, hierarchy: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute :func:`distinct_subtotals` while shuffling each row only once.

    Once a value's rows are sorted by the hierarchy, each row is the value's first occurrence in
    exactly the nodes below the point where its path diverges from the previous row's. Counting
    these first occurrences reduces the distinct count to a sum.

    One task sorts all rows of a value, so their number must be bounded, for example by the
    calendar or by handling hot keys separately.
    """
    # IDs share a common prefix, so sorting by their hash first avoids most string comparisons.
    path_window = Window.partitionBy("_hash", value).orderBy(*hierarchy)
    first_new_level = when(row_number().over(path_window) == 1, 0)
    for depth, col_name in enumerate(hierarchy, start=1):
        first_new_level = first_new_level.when(
            ~col(col_name).eqNullSafe(lag(col_name).over(path_window)), depth
        )
    first_occurrences_df = (
        visits.filter(col(value).isNotNull())
        .withColumn("_hash", F.hash(value))
        .withColumn("_new_from", first_new_level)
        .groupBy(*hierarchy, "_new_from")
        .agg(count("*").alias(name))
        .withColumn("level", explode(sequence("_new_from", lit(len(hierarchy)))))
    )
    label_cols = [
        when(col("level") >= depth, col(col_name)).alias(col_name)
        for depth, col_name in enumerate(hierarchy, start=1)
    ]
    return first_occurrences_df.groupBy(*label_cols, "level").agg(
        F.sum(name).alias(name)
    )
