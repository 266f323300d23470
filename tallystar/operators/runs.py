"""Collapse timestamped observations into validity periods, one per run of equal values (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    max_by,
    row_number,
    zeroifnull,
)

from tallystar.model import SOURCE_ROW
from tallystar.operators.keys import last_per_key
from tallystar.operators.skew import HOT_KEY_ROWS, split_hot


def _runs(
    df: DataFrame, group_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Find the runs of equal values within each group using a single sort."""
    window = Window.partitionBy(*group_cols).orderBy(time_col, SOURCE_ROW)
    changed = lag(time_col).over(window).isNull() | ~col(value_col).eqNullSafe(
        lag(value_col).over(window)
    )
    return (
        df.withColumn(
            "_overruled", col(time_col).eqNullSafe(lead(time_col).over(window))
        )
        .filter("NOT _overruled")
        .withColumn("_changed", changed)
        .filter("_changed")
        .select(
            *group_cols,
            row_number().over(window).alias("version"),
            value_col,
            col(time_col).alias("valid_from"),
            lead(time_col).over(window).alias("valid_to"),
        )
    )


def _find_runs_by_day(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Compute :func:`_runs` for each key without a window over all of its observations.

    Runs are found within each day. One summary row per key and day is then enough to merge the
    runs that cross midnight and to assign version numbers.
    """
    deduped_df = last_per_key(df, [key, time_col]).withColumn(
        "_day", col(time_col).cast("date")
    )
    daily_runs_df = _runs(deduped_df, [key, "_day"], time_col, value_col)
    day_window = Window.partitionBy(key, "_day")
    daily_summary_df = daily_runs_df.withColumns(
        {
            "_runs": count("*").over(day_window),
            "_last": max_by(value_col, "version").over(day_window),
        }
    ).filter("version = 1")

    key_window = Window.partitionBy(key).orderBy("_day")
    preceding_days = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_days = (
        Window.partitionBy(key)
        .orderBy(desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = lag("_day").over(key_window).isNotNull() & col(
        value_col
    ).eqNullSafe(lag("_last").over(key_window))
    continued_runs = col("_continues").cast("int")
    day_boundaries_df = daily_summary_df.withColumn("_continues", continues_run).select(
        key,
        "_day",
        "_continues",
        (
            zeroifnull(F.sum(col("_runs") - continued_runs).over(preceding_days))
            - continued_runs
        ).alias("_offset"),
        F.min(expr("if(_continues, valid_to, valid_from)"))
        .over(following_days)
        .alias("_later_change"),
    )
    return (
        daily_runs_df.join(day_boundaries_df, [key, "_day"])
        .filter("version > 1 OR NOT _continues")
        .selectExpr(
            key,
            "int(_offset + version) AS version",
            value_col,
            "valid_from",
            "nvl(valid_to, _later_change) AS valid_to",
        )
    )


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, value_col: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return one row per key and run of equal values, with ``version``, the value, ``valid_from`` and ``valid_to``.

    Rows with a null key or timestamp are dropped, and duplicates on both are resolved in favor of
    the last to arrive. Values are compared null-safely, and each key's last period is open-ended.
    """
    keyed_df = df.select(SOURCE_ROW, key, time_col, value_col).filter(isnotnull(key))
    regular_df, hot_df = split_hot(keyed_df, key, hot_rows)
    runs_df = _runs(regular_df.dropna(subset=time_col), [key], time_col, value_col)
    return (
        runs_df
        if hot_df is None
        else runs_df.unionByName(
            _find_runs_by_day(hot_df.dropna(subset=time_col), key, time_col, value_col)
        )
    )
