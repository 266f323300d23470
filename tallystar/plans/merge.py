"""Daily incremental job: upsert a batch of order lines into the published star schema, subject to the quality gate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallystar.cleaning.sales import clean_lines, with_line_measures
from tallystar.incremental.sales import MergeResult, merge_lines
from tallystar.model import FACT_SALES, SOURCE_ROW, Star
from tallystar.plans.gate import GateResult, run_quality_gate
from tallystar.plans.quarantine import validate_dimensions, publish_valid_rows
from tallystar.quality.quarantine import (
    validate_changes,
    kept,
    filter_valid_lines,
    withheld,
)
from tallystar.sources.publication import DraftRelease, Release
from tallystar.sources.storage import materialize

QUARANTINED_CHANGES = "withheld_changes"


@dataclass(frozen=True)
class GatedMergeResult:
    """Results of a merge and its quality gate run. ``release`` is None if the gate blocked publishing."""

    merge: MergeResult
    verdict: GateResult
    release: Release | None


def publish_first_release(
    spark: SparkSession, landed_tables: Star, root: str
) -> Release:
    """Publish the initial release from the valid rows of raw dimensions and stored, typed order lines."""
    valid_tables = {
        name: kept(df) for name, df in validate_dimensions(spark, landed_tables).items()
    }
    lines_df = materialize(
        filter_valid_lines(landed_tables[FACT_SALES.name], valid_tables),
        FACT_SALES.name,
    )
    valid_tables[FACT_SALES.name] = with_line_measures(lines_df).withColumn(
        SOURCE_ROW, lit(None).cast("bigint")
    )
    return publish_valid_rows(spark, valid_tables, root)


def merge_if_valid(
    base: Release, batch_df: DataFrame, quarantine: bool = False
) -> GatedMergeResult:
    """Upsert raw order lines into a release, and publish the result unless a check of severity ERROR fails.

    By default, the lines are cleaned, and a single line that fails such a check blocks the whole merge.
    With ``quarantine``, invalid lines overwrite nothing and go to the new release's ``withheld_changes``.
    A blocked or interrupted run leaves ``base`` as the current release.
    """
    draft = DraftRelease(base)
    if quarantine:
        validated_df = materialize(validate_changes(batch_df, base), "delivery")
        draft.write(QUARANTINED_CHANGES, withheld(validated_df, FACT_SALES.name))
        changes_df = with_line_measures(kept(validated_df))
    else:
        changes_df = clean_lines(batch_df, base)
    merge_result = merge_lines(draft, changes_df)
    gate_result = run_quality_gate(base.spark, draft.preview(), f"{base.root}/checks")
    return GatedMergeResult(
        merge_result, gate_result, None if gate_result.error_checks else draft.commit()
    )
