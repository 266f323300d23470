"""Tag raw rows that must not be published with a quarantine reason.

Reasons are derived from the quality gate's checks, so rows without a reason pass the gate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tallystar.cleaning.dimensions import PRICE_COLUMNS
from tallystar.cleaning.sales import (
    VERSION_ORDER_COLUMNS,
    flag_invalid_lines,
    cast_line_columns,
)
from tallystar.cleaning.star import conform_dimensions, get_dimension_keys
from tallystar.model import DIM_DATE, DIM_PRODUCT, FACT_SALES, SOURCE_ROW, Star, Table
from tallystar.operators.keys import (
    first_per_key,
    flag_orphans,
    last_per_key,
    without_parent,
)
from tallystar.operators.packing import flag_integer_matches
from tallystar.quality.checks import ERROR, ForeignKey, RowRule
from tallystar.quality.suites import GATE_CHECKS
from tallystar.sources.storage import materialize, materialize_for_join

DUPLICATE_KEY = "repeated_key"
SUPERSEDED = "superseded"
MISSING_UPDATE_TIME = "no_time_of_change"
UNPRICED = "unpriced"


def kept(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have no quarantine reason."""
    return validated_df.filter(isnull("reason"))


def withheld(validated_df: DataFrame, table: str) -> DataFrame:
    """Return the table name, source row number and reason for each quarantined row."""
    return validated_df.filter(isnotnull("reason")).select(
        lit(table).alias("table_name"), SOURCE_ROW, "reason"
    )


def _quarantine_rows(df: DataFrame, *reasons: Column) -> DataFrame:
    """Assign the first non-null reason to each row that is not already quarantined."""
    return df.withColumn("reason", coalesce("reason", *reasons))


def _quarantine_duplicates(
    df: DataFrame,
    key: str,
    deduplicate: Callable[..., DataFrame],
    order_by: Sequence[str],
    reason: str,
) -> DataFrame:
    """Keep one valid row per key and quarantine its duplicates.

    Duplicates are found using only the key and ordering columns, and only their row numbers are joined back.
    """
    candidates_df = kept(df).select(key, *order_by)
    duplicates_df = materialize(
        without_parent(
            candidates_df.select(SOURCE_ROW),
            deduplicate(candidates_df, [key], order_by),
            SOURCE_ROW,
        ),
        reason,
    )
    return _quarantine_rows(
        flag_integer_matches(df, duplicates_df, SOURCE_ROW, "_lost"),
        when(col("_lost"), reason),
    ).drop("_lost")


def _quarantine_violations(
    df: DataFrame, table: Table, parent_tables: Star
) -> DataFrame:
    """Quarantine rows that fail a blocking check, using the check name as the reason."""
    checks = [
        check
        for check in GATE_CHECKS
        if check.table == table.name and check.severity == ERROR
    ]
    references = {
        check.column: parent_tables[check.parent]
        for check in checks
        if isinstance(check, ForeignKey)
    }
    reasons = (
        when(
            (
                check.offended()
                if isinstance(check, RowRule)
                else col(f"orphan.{check.column}")
            ),
            check.name,
        )
        for check in checks
        if isinstance(check, (RowRule, ForeignKey))
    )
    return _quarantine_rows(flag_orphans(df, references), *reasons).drop("orphan")


def validate_dimension(raw_star: Star, dimension: Table) -> DataFrame:
    """Conform a raw dimension and return all rows, with a ``reason`` on those that cannot be published.

    Reasons are assigned in order of precedence: cleaning rules, check violations, then duplicate
    keys. Deduplication keeps the first remaining row per key.
    """

    def flag_duplicates(df: DataFrame) -> DataFrame:
        return _quarantine_duplicates(
            df, dimension.key, first_per_key, [SOURCE_ROW], DUPLICATE_KEY
        )

    df = conform_dimensions(raw_star)[dimension.name].withColumn(
        "reason", lit(None).cast("string")
    )
    if dimension is DIM_DATE:
        return _quarantine_violations(flag_duplicates(df), dimension, {})
    if dimension is DIM_PRODUCT:
        df = _quarantine_rows(
            df, *(when(isnull(column), UNPRICED) for column in PRICE_COLUMNS)
        )
    return flag_duplicates(_quarantine_violations(df, dimension, {}))


def validate_lines(raw_star: Star, valid_dimensions: Star) -> DataFrame:
    """Cast raw order lines and return them all, with a ``reason`` on those that cannot be published.

    Reasons are assigned in order of precedence: cleaning rules, superseded versions, then check
    violations. An invalid latest version therefore quarantines the line rather than restoring an older one.
    Foreign keys are checked against ``valid_dimensions``, the dimensions as they will be published.
    """
    flagged_df = flag_invalid_lines(
        raw_star["fact_sales"], get_dimension_keys(raw_star)
    ).withColumn("dropped_as", col("reason"))
    validated_df = _quarantine_violations(
        flagged_df.drop("bad_columns"), FACT_SALES, valid_dimensions
    )
    materialized_df = materialize(validated_df, "screened").withColumnsRenamed(
        {"reason": "offence", "dropped_as": "reason"}
    )
    flagged_versions_df = _quarantine_duplicates(
        materialized_df, FACT_SALES.key, last_per_key, VERSION_ORDER_COLUMNS, SUPERSEDED
    )
    return _quarantine_rows(flagged_versions_df, col("offence")).drop("offence")


def validate_changes(batch_df: DataFrame, published_star: Star) -> DataFrame:
    """Cast a batch of raw order lines and return them all, with a ``reason`` on those that must not be merged."""
    typed_df = cast_line_columns(batch_df).withColumn(
        "reason", when(isnull("updated_at"), MISSING_UPDATE_TIME)
    )
    return _quarantine_violations(typed_df, FACT_SALES, published_star)


def filter_valid_lines(lines_df: DataFrame, valid_dimensions: Star) -> DataFrame:
    """Return the typed order lines that pass all blocking checks and have a unique key."""
    duplicate_keys_df = (
        lines_df.groupBy(FACT_SALES.key).count().filter("count > 1").drop("count")
    )
    validated_df = _quarantine_violations(
        lines_df.withColumn("reason", lit(None).cast("string")),
        FACT_SALES,
        valid_dimensions,
    )
    return without_parent(
        kept(validated_df),
        materialize_for_join(duplicate_keys_df, "repeated-keys"),
        FACT_SALES.key,
    ).drop("reason")
