"""Control totals, summary metrics and reconciliation checks for a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    struct,
    when,
    zeroifnull,
)

from tallystar.cleaning.sales import (
    NULL_MEASURE,
    ORPHAN,
    flag_invalid_lines,
    cast_line_columns,
)
from tallystar.functions.arithmetic import ratio
from tallystar.functions.literals import create_literal_df
from tallystar.measures import TOTALS, roll_up_totals, aggregate
from tallystar.model import TOTAL_TYPE, Star
from tallystar.operators.keys import union_all
from tallystar.operators.rollup import distinct_subtotals, compute_subtotals

# Maps a load stage to the stages whose totals must sum to its own.
RECONCILIATION_RULES = {
    "raw": (ORPHAN, NULL_MEASURE, "written"),
    "written": ("cancelled", "eligible"),
}


class LoadImbalance(RuntimeError):
    """Raised when raw lines or their revenue are not accounted for as either rejected or written."""


def compute_control_totals(raw_lines: DataFrame) -> DataFrame:
    """Compute row count, revenue and distinct orders before cleaning, per received date and overall.

    The grand total row has a null date and is present even if the input is empty.
    """
    group_cols = ["received_date"]
    additive_totals = ["line_count", "revenue"]
    lines = cast_line_columns(raw_lines).withColumn(
        "received_date", col("received_at").cast("date")
    )
    partial_aggs = [
        compute_subtotals(
            aggregate(lines, group_cols, additive_totals),
            group_cols,
            *(TOTALS[name].over_parts(name) for name in additive_totals),
        ),
        distinct_subtotals(lines, group_cols, "order_id", "orders"),
        create_literal_df(
            raw_lines.sparkSession, [{"received_date": None}], {"received_date": "date"}
        ),
    ]
    return roll_up_totals(
        union_all(partial_aggs), group_cols, [*additive_totals, "orders"]
    ).withColumnRenamed("line_count", "row_count")


def load_summary(cleaned_star: Star) -> DataFrame:
    """Return a single row of summary metrics for a cleaned star schema.

    Revenue and average line margin cover eligible lines only. Distinct counts cover all
    lines, including cancelled ones.
    """
    lines = cleaned_star["fact_sales"]
    eligible_col = "is_revenue_eligible"
    margin = when(col(eligible_col), col("gross_margin_pct").cast(TOTAL_TYPE))
    date_range = cleaned_star["dim_date"].agg(
        struct(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
    metrics = lines.agg(
        TOTALS["line_count"].over(lines).alias("total_rows"),
        TOTALS["line_count"].over(lines, eligible_col).alias("eligible_rows"),
        TOTALS["revenue"].over(lines, eligible_col).alias("revenue"),
        ratio(F.sum(margin).cast(TOTAL_TYPE), count(margin)).alias(
            "avg_gross_margin_pct"
        ),
        *(
            TOTALS[name].over(lines).alias(name)
            for name in ("orders", "customers", "products")
        ),
    )
    return metrics.withColumn("span", date_range.scalar()).select(
        *metrics.columns, "span.*"
    )


def summarize_load_stages(raw_lines: DataFrame, processed_star: Star) -> DataFrame:
    """Compute line count, revenue and distinct counts for the six stages in :data:`RECONCILIATION_RULES`.

    Empty stages are included. The written, cancelled and eligible stages are computed from the
    stored fact table and also report the average line margin.
    """
    distinct_totals = ("orders", "customers", "products")
    additive_totals = ("line_count", "revenue")
    columns = ["sales_amount", *(TOTALS[name].column for name in distinct_totals)]
    eligibility_expr = "CASE is_revenue_eligible WHEN true THEN 'eligible' WHEN false THEN 'cancelled' END"
    source_lines = flag_invalid_lines(raw_lines, processed_star).selectExpr(
        *columns, "array('raw', reason) AS stages"
    )
    written_lines = processed_star["fact_sales"].selectExpr(
        *columns,
        f"array('written', {eligibility_expr}) AS stages",
        f"CAST(gross_margin_pct AS {TOTAL_TYPE}) AS margin",
    )
    lines = union_all([source_lines, written_lines]).withColumn(
        "stage", explode(array_compact("stages"))
    )
    metrics = lines.groupBy("stage").agg(
        *(
            TOTALS[name].over(lines).alias(name)
            for name in (*additive_totals, *distinct_totals)
        ),
        ratio(F.sum("margin").cast(TOTAL_TYPE), count("margin")).alias(
            "avg_gross_margin_pct"
        ),
    )
    stage_rows = (
        {"stage": stage}
        for stage in (
            "raw",
            *RECONCILIATION_RULES["raw"],
            *RECONCILIATION_RULES["written"],
        )
    )
    stage_totals = create_literal_df(
        lines.sparkSession, stage_rows, {"stage": "string"}
    ).join(metrics, "stage", "left")
    return stage_totals.withColumns(
        {
            name: zeroifnull(name).cast(TOTALS[name].type)
            for name in (*additive_totals, *distinct_totals)
        }
    )


def require_reconciled_totals(stage_totals: DataFrame) -> None:
    """Raise :class:`LoadImbalance` unless line counts and revenue from :func:`summarize_load_stages` reconcile."""
    totals_by_stage = {row.stage: row for row in stage_totals.collect()}
    for stage, substages in RECONCILIATION_RULES.items():
        for measure in ("line_count", "revenue"):
            if difference := totals_by_stage[stage][measure] - sum(
                totals_by_stage[substage][measure] for substage in substages
            ):
                raise LoadImbalance(
                    f"{measure} of {stage} differs by {difference} from that of {', '.join(substages)}"
                )
