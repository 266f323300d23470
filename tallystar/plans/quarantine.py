"""Refresh job that quarantines rows that would fail the quality gate and publishes the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.cleaning.sales import with_line_measures
from tallystar.model import DIMENSIONS, FACT_SALES, TABLES, Star
from tallystar.operators.keys import union_all
from tallystar.plans.gate import publish_if_valid
from tallystar.quality.quarantine import (
    validate_dimension,
    validate_lines,
    kept,
    withheld,
)
from tallystar.session import run_concurrently
from tallystar.sources.publication import Release
from tallystar.sources.storage import materialize

QUARANTINE = "quarantine"


class GateClosed(RuntimeError):
    """Raised when a blocking check still fails after invalid rows have been quarantined."""


def validate_dimensions(spark: SparkSession, raw: Star) -> dict[str, DataFrame]:
    """Conform and materialize the five raw dimensions, flagging invalid rows with a ``reason``."""

    def validate_and_materialize(name: str) -> DataFrame:
        return materialize(validate_dimension(raw, TABLES[name]), name)

    return run_concurrently(
        spark, validate_and_materialize, (dimension.name for dimension in DIMENSIONS)
    )


def publish_valid_rows(spark: SparkSession, valid_tables: Star, root: str) -> Release:
    """Publish tables whose invalid rows have been removed, raising if they still fail the quality gate."""
    candidate_tables = {
        name: df.select(*TABLES[name].processed_types) if name in TABLES else df
        for name, df in valid_tables.items()
    }
    gate_result, release = publish_if_valid(spark, candidate_tables, root)
    if release is None:
        raise GateClosed(
            f"{gate_result.error_checks} checks still fail in {gate_result.blocking_tables}"
        )
    return release


def publish_with_quarantine(spark: SparkSession, raw: Star, root: str) -> Release:
    """Publish the valid rows of the six tables, plus a ``quarantine`` table listing the invalid rows.

    Every raw row ends up in exactly one of the two. Both are part of the same release, so an
    interruption or rerun cannot lose or duplicate rows.
    """
    flagged_tables = validate_dimensions(spark, raw)
    valid_tables = {name: kept(df) for name, df in flagged_tables.items()}
    flagged_tables[FACT_SALES.name] = materialize(
        validate_lines(raw, valid_tables), FACT_SALES.name
    )
    valid_tables[FACT_SALES.name] = with_line_measures(
        kept(flagged_tables[FACT_SALES.name])
    )
    valid_tables[QUARANTINE] = union_all(
        withheld(df, name) for name, df in flagged_tables.items()
    )
    return publish_valid_rows(spark, valid_tables, root)
