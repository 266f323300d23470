"""Full refresh job: transform, validate, compute KPIs and test, stopping at the first failure."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from tallystar.kpis.catalog import CATALOG, Kpi
from tallystar.model import FACT_SALES, SchemaError, Star
from tallystar.plans.gate import run_quality_gate
from tallystar.plans.reports import read_reports, write_reports
from tallystar.plans.transform import log_summary_metrics, transform
from tallystar.quality.acceptance import acceptance
from tallystar.sources.storage import (
    append_journal_entry,
    fingerprint,
    read_latest_journal_entry,
)
from tallystar.sources.zones import read_processed

log = logging.getLogger(__name__)

OK, FAILED, SKIPPED = "ok", "failed", "skipped"

# Matches Spark's error messages for a job that was cancelled externally.
_CANCELLED_JOB_PATTERN = re.compile(
    r"SPARK_JOB_CANCELLED|Job \d+ cancelled|stopped SparkContext|SparkContext has been shutdown"
)


@dataclass(frozen=True)
class StageResult:
    """Result of a pipeline stage. The counts are None if it was skipped or raised an ``error``."""

    status: str
    items: int | None = None
    problems: int | None = None
    error: str | None = None


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], StageResult]],
    journal: str,
    resume: bool = True,
    inputs: int | None = None,
) -> dict[str, StageResult]:
    """Run stages in order until one fails, checkpointing the results to the journal after each.

    If the last run in the journal was interrupted or cancelled and the ``inputs`` fingerprint is
    unchanged, that run resumes from its first unfinished stage. Otherwise a new run starts.
    """
    last_entry = read_latest_journal_entry(spark, journal) or {
        "number": 0,
        "outcomes": {},
    }
    should_resume = (
        resume
        and len(last_entry["outcomes"]) < len(stages)
        and last_entry.get("inputs") == inputs
    )
    results = (
        {name: StageResult(**fields) for name, fields in last_entry["outcomes"].items()}
        if should_resume
        else {}
    )
    entry_number = last_entry["number"]
    if not should_resume:
        # The first stage overwrites the previous run's output, so that run must no longer be resumable.
        entry_number += 1
        append_journal_entry(
            spark, journal, {"number": entry_number, "inputs": inputs, "outcomes": {}}
        )
    for name, stage in stages.items():
        if name in results:
            continue
        try:
            results[name] = stage()
        except Exception as error:
            if _CANCELLED_JOB_PATTERN.search(str(error)):
                raise
            log.exception("stage %s ended in an error", name)
            results[name] = StageResult(FAILED, error=str(error))
        if results[name].status == FAILED:
            results = {
                stage_name: results.get(stage_name, StageResult(SKIPPED))
                for stage_name in stages
            }
        entry_number += 1
        serialized_results = {
            stage_name: asdict(result) for stage_name, result in results.items()
        }
        append_journal_entry(
            spark,
            journal,
            {"number": entry_number, "inputs": inputs, "outcomes": serialized_results},
        )
    return results


def refresh(
    spark: SparkSession,
    raw: Star,
    work_dir: str,
    catalog: Sequence[Kpi] = CATALOG,
    resume: bool = True,
) -> dict[str, StageResult]:
    """Run all four stages on the raw tables, or resume an interrupted run in ``work_dir``.

    Writes ``processed``, ``checks``, ``reports`` and ``journal`` directories under ``work_dir``. Each stage
    reads the output of earlier stages. An interrupted run is resumed only if the raw files are unchanged.
    """
    processed_dir = f"{work_dir}/processed"
    reports_dir = f"{work_dir}/reports"
    processed = read_processed(spark, processed_dir)

    def run_transform_stage() -> StageResult:
        fact_stats = transform(spark, raw, processed_dir)[FACT_SALES.name]
        log_summary_metrics(processed)
        return StageResult(OK, fact_stats.rows_written, fact_stats.rows_dropped)

    def run_validation_stage() -> StageResult:
        gate_result = run_quality_gate(spark, processed, f"{work_dir}/checks")
        return StageResult(
            FAILED if gate_result.error_checks else OK,
            gate_result.total_checks,
            gate_result.error_checks,
        )

    def run_kpi_stage() -> StageResult:
        reports = write_reports(spark, processed, reports_dir, catalog)
        return StageResult(OK, sum(report.count() for report in reports.values()), 0)

    def run_test_stage() -> StageResult:
        results = acceptance(processed, read_reports(spark, reports_dir)).collect()
        failures = [result for result in results if not result.passed]
        for failure in failures:
            log.error(
                "acceptance test %s failed on %s", failure.check_name, failure.observed
            )
        return StageResult(FAILED if failures else OK, len(results), len(failures))

    stages = {
        "transform": run_transform_stage,
        "validate": run_validation_stage,
        "kpis": run_kpi_stage,
        "tests": run_test_stage,
    }
    try:
        input_fingerprint = fingerprint(spark, raw.values())
    except SchemaError:
        # The transform stage will raise the same error and be recorded as failed.
        input_fingerprint = None
    return run_stages(
        spark,
        stages,
        f"{work_dir}/journal",
        resume and input_fingerprint is not None,
        input_fingerprint,
    )
