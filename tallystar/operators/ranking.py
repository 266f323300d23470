"""Top-N selection, ranking and running totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallystar.sources.storage import materialize


def descending_order(measure: str, tie_breaker: str) -> list[Column]:
    """Return sort columns for ``measure`` descending, then ``tie_breaker`` ascending with nulls last."""
    return [desc(measure), asc_nulls_last(tie_breaker)]


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``position`` column. Uses a single partition, so the input must be small."""
    return df.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits at most ``n`` rows."""
    return with_position(df.orderBy(*order_by).limit(n), order_by)


def top_n_per_group(
    df: DataFrame, n: int, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the :func:`top_n` rows of each group. Spark also applies the limit before the shuffle."""
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals over groups of any size.

    For each entry of ``amounts``, adds ``<name>`` (the cumulative sum including the current row) and
    ``<name>_overall`` (the group total). ``order_by`` must leave no ties within a group.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned,
    each partition is summed independently, and only the partition totals are combined. The partitions
    are materialized first, because a retried range shuffle could choose different boundaries.
    """
    keyed_df = df.withColumn("_group", struct(*group_cols) if group_cols else lit(0))
    partitioned_df = keyed_df.repartitionByRange("_group", *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "slices")

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        materialized_df.groupBy("_group", "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_group",
            "_slice",
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized_df.join(offsets_df, ["_group", "_slice"])
        .withColumns(
            {
                name: col(name) + F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .drop("_group", "_slice")
    )


def with_rank(
    df: DataFrame, measure: str, group_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank rows by descending measure within groups of any size. Ties share a rank.

    Rows are counted per value first, so a large tie collapses to one row while ranks are computed.
    """
    tie_counts_df = df.groupBy(*group_cols, measure).agg(count("*").alias("_tied"))
    cumulative_df = running_totals(
        tie_counts_df, [desc(measure)], {"_reached": col("_tied")}, group_cols
    )
    join_key = struct(*group_cols, measure).alias("_tie")
    ranks_df = cumulative_df.select(
        join_key, (col("_reached") - col("_tied") + 1).alias(rank_col)
    )
    return df.select("*", join_key).join(ranks_df, "_tie").drop("_tie")
