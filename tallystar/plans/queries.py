"""Batch job entry points. Each reads a landing directory and returns a summary of its output.

Without an ``output_dir``, a job is a dry run: it writes to a new temporary directory that is
removed when the application ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tallystar.cleaning.star import clean_dimensions, reporting_star
from tallystar.cleaning.totals import summarize_load_stages, require_reconciled_totals
from tallystar.dashboard.filters import Selection
from tallystar.dashboard.queries import DEFAULT_SELECTION
from tallystar.functions.literals import create_literal_df
from tallystar.functions.sales import is_cancelled
from tallystar.incremental.sales import INSERTED, UPDATED
from tallystar.kpis.catalog import CATALOG, Kpi
from tallystar.kpis.scorecard import build_scorecard
from tallystar.measures import aggregate
from tallystar.model import TABLES, TOTAL_TYPE
from tallystar.operators.keys import lookup, union_all
from tallystar.plans.dashboard import publish_dashboard
from tallystar.plans.export import export_csv, write_fact_by_month
from tallystar.plans.gate import publish_if_valid
from tallystar.plans.merge import (
    QUARANTINED_CHANGES,
    merge_if_valid,
    publish_first_release,
)
from tallystar.plans.quarantine import QUARANTINE, GateClosed, publish_with_quarantine
from tallystar.plans.refresh import refresh
from tallystar.plans.reports import write_reports
from tallystar.plans.transform import log_summary_metrics, transform
from tallystar.quality.suites import verdict
from tallystar.sources.feeds import read_landed_star, read_raw_star, read_feed
from tallystar.sources.publication import current_release
from tallystar.sources.storage import materialize, create_scratch_folder
from tallystar.sources.zones import read_processed, read_raw, write_raw

_LOAD_TYPES = {"table_name": "string"} | dict.fromkeys(
    ("rows_read", "rows_written", "rows_dropped", "orphan_rows"), "bigint"
)
_STAGE_TYPES = {
    "stage_number": "int",
    "stage": "string",
    "status": "string",
    "items": "bigint",
    "problems": "bigint",
}

# Each row's contribution to total revenue, for outputs that cannot simply sum a revenue column.
_REVENUE_EXPRESSIONS = {
    "kpi_results": "if(kpi_id = 'KPI-001', value, 0)",
    "executive_tiles": "NULL",
    "region_kpi_table": "if(is_total, 0, revenue)",
    "revenue_category_tree": "if(level = 2, revenue, 0)",
}

# Key columns and prior-period comparison columns of each dashboard dataset.
_DATASET_KEYS = {
    "executive_tiles": ("tile",),
    "monthly_chart_series": ("year", "month_number"),
    "revenue_by_category": ("category",),
    "revenue_by_country": ("country",),
    "revenue_by_segment": ("segment",),
    "revenue_yoy_variance": ("year",),
    "revenue_by_channel_month": ("year", "month_number", "channel"),
    "region_kpi_table": ("is_total", "region"),
    "top_product_names": ("product_name",),
    "product_revenue_vs_margin": ("product_name",),
    "revenue_category_tree": ("level", "category", "sub_category"),
}
_COMPARISON_COLUMNS = {
    "executive_tiles": "comparison_value",
    "monthly_chart_series": "growth_pct",
    "revenue_yoy_variance": "variance_pct",
}


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()


def _compute_control_totals(
    spark: SparkSession, outputs: Mapping[str, DataFrame], name_col: str
) -> DataFrame:
    """Return the row count and total revenue of each output for reconciliation."""
    revenue_dfs = [
        df.selectExpr(
            f"'{name}' AS {name_col}",
            "1 AS row",
            f"CAST({_REVENUE_EXPRESSIONS.get(name, 'revenue')} AS {TOTAL_TYPE}) AS part",
        )
        for name, df in outputs.items()
    ]
    names_df = create_literal_df(
        spark, ({name_col: name} for name in outputs), {name_col: "string"}
    )
    agg_exprs = (
        "count(row) AS row_count",
        f"CAST(if(count(row) = 0, 0, sum(part)) AS {TOTAL_TYPE}) AS revenue",
    )
    return (
        union_all([*revenue_dfs, names_df]).groupBy(name_col).agg(*map(expr, agg_exprs))
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the feeds as raw CSV, transform them into the star schema and return load statistics per table."""
    root = output_dir or create_scratch_folder(spark, "star")
    write_raw(spark, read_raw_star(spark, data_dir), f"{root}/raw")
    load_stats = transform(
        spark,
        read_raw(spark, f"{root}/raw", null_words=(), multi_line=TABLES),
        f"{root}/processed",
    )
    return create_literal_df(spark, map(asdict, load_stats.values()), _LOAD_TYPES)


def reconcile_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the raw lines and reconcile each as dropped, cancelled or eligible. Return one row per stage."""
    raw = read_raw_star(spark, data_dir)
    processed_dir = output_dir or create_scratch_folder(spark, "processed")
    transform(spark, raw, processed_dir, strict_calendar=False)
    processed = read_processed(spark, processed_dir)
    log_summary_metrics(processed)
    stages_df = materialize(
        summarize_load_stages(raw["fact_sales"], processed), "stages"
    )
    require_reconciled_totals(stages_df)
    return stages_df


def publish_after_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored lines and cleaned dimensions if they pass the quality gate. Return a one-row summary."""
    candidate_tables = clean_dimensions(read_landed_star(spark, data_dir))
    gate_result, release = publish_if_valid(
        spark, candidate_tables, output_dir or create_scratch_folder(spark, "published")
    )
    line_count = 0 if release is None else release["fact_sales"].count()
    return verdict(gate_result.results).withColumns(
        {
            "published": lit(release is not None),
            "published_lines": lit(line_count).cast("bigint"),
        }
    )


def write_kpi_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog: Sequence[Kpi] = CATALOG,
) -> DataFrame:
    """Write the five KPI reports as CSV and return control totals computed from each written file."""
    reports_dir = output_dir or create_scratch_folder(spark, "reports")
    reports = write_reports(
        spark, reporting_star(spark, data_dir), reports_dir, catalog
    )
    return _compute_control_totals(spark, reports, "report_name")


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the transform, validation, KPI and test stages on the raw data. Return one row per stage."""
    stage_results = refresh(
        spark,
        read_raw_star(spark, data_dir),
        output_dir or create_scratch_folder(spark, "refresh"),
    )
    stage_rows = (
        {"stage_number": number, "stage": stage, **asdict(result)}
        for number, (stage, result) in enumerate(stage_results.items(), start=1)
    )
    return create_literal_df(spark, stage_rows, _STAGE_TYPES)


def refresh_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and report on the raw rows that pass the quality gate. Return the scorecard with line counts."""
    root = output_dir or create_scratch_folder(spark, "quarantine")
    release = publish_with_quarantine(
        spark, read_raw_star(spark, data_dir), f"{root}/published"
    )
    return write_reports(spark, release, f"{root}/reports")["kpi_results"].select(
        "kpi_id",
        "value",
        "rag_status",
        _row_count(release["fact_sales"]).alias("published_lines"),
        _row_count(release[QUARANTINE].filter("table_name = 'fact_sales'")).alias(
            "withheld_lines"
        ),
    )


def merge_after_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid incoming lines into the current release. Return the KPIs before and after, with line counts.

    If no release exists yet, the valid rows of the landed tables are published first.
    """
    root = output_dir or create_scratch_folder(spark, "merge")
    base_release = current_release(spark, f"{root}/published")
    if not base_release.number:
        base_release = publish_first_release(
            spark, read_landed_star(spark, data_dir), base_release.root
        )
    result = merge_if_valid(
        base_release, read_feed(spark, data_dir, "sales_extract"), quarantine=True
    )
    if result.release is None:
        raise GateClosed(
            f"{result.verdict.error_checks} checks fail in {result.verdict.blocking_tables}"
        )
    updated_kpis_df = write_reports(spark, result.release, f"{root}/reports")[
        "kpi_results"
    ]
    lines_by_status = {
        **{
            action: result.merge.accepted.filter(col("action") == action)
            for action in (INSERTED, UPDATED)
        },
        "withheld": result.release[QUARANTINED_CHANGES],
        "published": result.release["fact_sales"],
    }
    count_cols = (
        _row_count(df).alias(f"{status}_lines")
        for status, df in lines_by_status.items()
    )
    comparison_df = (
        build_scorecard(base_release)
        .selectExpr("kpi_id", "value AS previous_value")
        .join(updated_kpis_df, "kpi_id")
    )
    return comparison_df.select(
        "kpi_id", "previous_value", "value", "rag_status", *count_cols
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eleven dashboard datasets and return control totals computed from each written dataset."""
    root = output_dir or create_scratch_folder(spark, "dashboard")
    return _compute_control_totals(
        spark,
        publish_dashboard(spark, reporting_star(spark, data_dir), root),
        "dataset",
    )


def dashboard_for_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Publish the dashboard with global filters applied. Return each written row's keys, value and comparison."""
    root = output_dir or create_scratch_folder(spark, "dashboard")
    release = publish_dashboard(spark, reporting_star(spark, data_dir), root, selection)
    combined_df = union_all(
        release[name].selectExpr(
            f"'{name}' AS dataset",
            *(
                f"string({key}) AS key_{number}"
                for number, key in enumerate(keys, start=1)
            ),
            f"double({'value' if name == 'executive_tiles' else 'revenue'}) AS value",
            f"double({_COMPARISON_COLUMNS.get(name, 'NULL')}) AS comparison",
        )
        for name, keys in _DATASET_KEYS.items()
    )
    return combined_df.select(
        "dataset", "key_1", "key_2", "key_3", "value", "comparison"
    )


def export_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export order lines and products as CSV, then read them back and return each line with its product name."""
    tables = {
        "fact_sales": read_feed(spark, data_dir, "fact_sales").withColumn(
            "is_revenue_eligible", ~is_cancelled()
        ),
        "dim_product": read_feed(spark, data_dir, "dim_product"),
    }
    lines_df, products_df = export_csv(
        spark, tables, output_dir or create_scratch_folder(spark, "export")
    ).values()
    return lookup(lines_df, products_df, "product_key", ["product_name"]).select(
        *lines_df.columns, "product_name"
    )


def write_partitioned_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order lines partitioned by month and return monthly totals computed from the written table."""
    fact_df = write_fact_by_month(
        spark,
        read_landed_star(spark, data_dir),
        output_dir or create_scratch_folder(spark, "by-month"),
    )
    monthly_df = aggregate(
        fact_df, ["year_month"], ["line_count", "revenue", "products", "customers"]
    )
    return monthly_df.withColumnRenamed("line_count", "row_count")
