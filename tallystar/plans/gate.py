"""Data quality gate: validate tables and publish them only if they pass."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallystar.model import TABLES, Star, require_columns
from tallystar.quality.checks import ERROR, Check
from tallystar.quality.suites import GATE_CHECKS, validate, verdict
from tallystar.sources.publication import Release, publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateResult:
    """Summary of a quality gate run. ``results`` reads the persisted result of every check."""

    results: DataFrame
    total_checks: int
    passed_checks: int
    error_checks: int
    warning_checks: int
    blocking_tables: str


def run_quality_gate(
    spark: SparkSession,
    tables: Star,
    checks_dir: str,
    checks: Sequence[Check] = GATE_CHECKS,
) -> GateResult:
    """Run the checks on cleaned tables, log failures and write the results to a new directory.

    Raises if a checked star schema table is missing a declared column, even if no check reads it.
    """
    for name in sorted({check.table for check in checks} & TABLES.keys()):
        require_columns(name, tables[name].columns, TABLES[name].columns)
    path = f"{checks_dir}/run={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    validation_df = validate(tables, {check.table for check in checks}, checks)
    validation_df.repartition(1).write.parquet(path)
    results_df = spark.read.schema(validation_df.schema).parquet(path).coalesce(1)
    for failure in results_df.filter("NOT passed").collect():
        level = logging.ERROR if failure.severity == ERROR else logging.WARNING
        log.log(
            level, "%s: %s: %s", failure.table_name, failure.check_name, failure.message
        )
    return GateResult(results_df, **verdict(results_df).first().asDict())


def publish_if_valid(
    spark: SparkSession, tables: Star, root: str, checks: Sequence[Check] = GATE_CHECKS
) -> tuple[GateResult, Release | None]:
    """Publish ``tables`` as a single release, unless a check of severity ERROR fails.

    The check results are written to ``<root>/checks`` either way. A blocked or interrupted run
    leaves the current release unchanged.
    """
    gate_result = run_quality_gate(spark, tables, f"{root}/checks", checks)
    return gate_result, (
        None if gate_result.error_checks else publish(spark, root, tables)
    )
