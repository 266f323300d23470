"""Deduplication by key, and dimension joins that never fan out.

No join here uses a broadcast hint on a dimension. Spark broadcasts it if it is under the session
threshold and otherwise uses a shuffle join, where adaptive query execution (AQE) splits skewed
partitions. AQE can only do that if both sides come directly from a shuffle, which is not true of a
side still partitioned by its own aggregation. The aggregations below therefore return the key as
an aggregated value and drop the grouping column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    max_by,
    min_by,
    posexplode,
    struct,
)

from tallystar.model import SOURCE_ROW
from tallystar.sources.storage import fits_broadcast, materialize

# Number of consecutive keys per block in the :func:`split_by_parent` prefilter.
_KEYS_PER_BLOCK = 128


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], row_selector: Column
) -> DataFrame:
    return rows.groupBy(*keys).agg(row_selector.alias("_row")).select("_row.*")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (SOURCE_ROW,)
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``. Nulls group together and sort first.

    Each task aggregates its own rows before the shuffle, so a hot key shuffles only one row per task.
    """
    return _deduplicate_by_key(rows, keys, min_by(struct("*"), struct(*order)))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (SOURCE_ROW,)
) -> DataFrame:
    """Like :func:`first_per_key`, but keep the last row by ``order``."""
    return _deduplicate_by_key(rows, keys, max_by(struct("*"), struct(*order)))


def members(dimension: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each non-null dimension key with the ``columns`` from its first source row."""
    non_null_df = dimension.filter(col(key).isNotNull()).select(
        SOURCE_ROW, key, *columns
    )
    return first_per_key(non_null_df, [key]).drop(SOURCE_ROW)


def lookup(
    rows: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Left join a dimension's ``columns`` onto ``rows``. They are null for null or unmatched keys."""
    return rows.join(members(dimension, key, columns), key, "left")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window but without moving a whole group to one task."""
    group_key = struct(*keys)
    totals_df = (
        rows.groupBy(*keys).agg(*aggregates).withColumn("_group", group_key).drop(*keys)
    )
    return rows.withColumn("_group", group_key).join(totals_df, "_group").drop("_group")


def with_parent(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``parent``."""
    return rows.join(parent.select(key), key, "left_semi")


def without_parent(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or missing from ``parent``."""
    return rows.join(parent.select(key), key, "left_anti")


def split_by_parent(
    rows: DataFrame, parent: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(matched, unmatched)`` on integer keys that are densely clustered in ``parent``.

    If the parent keys are too large to broadcast, their block IDs may still fit. Rows outside
    those blocks are then known to be unmatched and skip the shuffle.
    """
    if not fits_broadcast(parent.select(key)):
        block_id = expr(f"{key} DIV {_KEYS_PER_BLOCK}")
        blocks_df = materialize(
            parent.select(block_id.alias("_block")).distinct(), "key-blocks"
        )
        if fits_broadcast(blocks_df):
            candidates_df, pruned_df = (
                rows.join(blocks_df, block_id == col("_block"), how)
                for how in ("left_semi", "left_anti")
            )
            return with_parent(candidates_df, parent, key), pruned_df.unionByName(
                without_parent(candidates_df, parent, key)
            )
    return with_parent(rows, parent, key), without_parent(rows, parent, key)


def flag_matches(rows: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column that is true where the key exists in ``parent``."""
    keys_df = parent.groupBy(key).agg(F.min(key).alias(flag)).select(flag)
    return rows.join(keys_df, expr(f"{key} = {flag}"), "left").withColumn(
        flag, expr(f"{flag} IS NOT NULL")
    )


def find_orphan_keys(
    rows: DataFrame, parents: Sequence[tuple[str, DataFrame]], *aggregates: Column
) -> DataFrame:
    """Return each foreign ``key`` value that is null or missing from its parent, with its ``row_count``.

    ``parents`` pairs foreign key columns with the tables they reference, and ``slot`` is an index into it.
    Rows are counted per key in one pass before the join, so a hot key is reduced to a single row.
    """
    key_counts_df = (
        rows.select(
            "*", posexplode(array(*(key for key, _ in parents))).alias("_slot", "_key")
        )
        .groupBy(expr("_slot AS slot"), expr("_key AS key"))
        .agg(count("*").alias("row_count"), *aggregates)
    )
    parent_keys_df = union_all(
        df.selectExpr(f"{i} AS slot", f"{key} AS key")
        for i, (key, df) in enumerate(parents)
    )
    return key_counts_df.join(parent_keys_df, ["slot", "key"], "left_anti")


def flag_orphans(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add an ``orphan`` struct that flags each foreign key that is null or missing from its parent.

    Joining a parent that is too large to broadcast would shuffle the full rows, once per parent.
    Orphan keys for those parents are therefore computed first, from the key columns alone. Clean data
    has few orphans, so they are broadcast instead of the parents unless they are also too large.
    """
    large_parent_keys = (
        []
        if rows.isStreaming
        else [key for key in parents if not fits_broadcast(parents[key].select(key))]
    )
    orphans_df = (
        materialize(
            find_orphan_keys(rows, [(key, parents[key]) for key in large_parent_keys]),
            "orphans",
        )
        if large_parent_keys
        else None
    )
    flagged_df, flag_exprs = rows, []
    for key, parent in parents.items():
        if key in large_parent_keys:
            lookup_df = orphans_df.filter(
                f"slot = {large_parent_keys.index(key)}"
            ).selectExpr(f"key AS {key}")
            flag_exprs.append(f"{key} IS NULL OR _listed_{key} AS {key}")
        else:
            lookup_df = parent
            flag_exprs.append(f"NOT _listed_{key} AS {key}")
        flagged_df = flag_matches(flagged_df, lookup_df, key, f"_listed_{key}")
    return flagged_df.selectExpr(
        "*", f"struct({', '.join(flag_exprs)}) AS orphan"
    ).drop(*(f"_listed_{k}" for k in parents))
