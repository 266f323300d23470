"""Incremental jobs that read from a landing folder.

Jobs publish their tables as releases under ``output_dir``. The first run bootstraps from the
table stored in the landing folder, and later runs continue from the previous release.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallystar.cleaning.dimensions import clean_customers
from tallystar.cleaning.records import parse_customer_records
from tallystar.cleaning.sales import cast_line_columns
from tallystar.cleaning.star import clean_star, get_dimension_keys
from tallystar.incremental import summary
from tallystar.incremental.backfill import compute_daily_kpis
from tallystar.incremental.customers import merge_customers, count_invalid_records
from tallystar.incremental.history import compute_daily_backlog, build_status_history
from tallystar.incremental.sales import merge_lines
from tallystar.model import DIM_CUSTOMER, FACT_SALES
from tallystar.operators.keys import members
from tallystar.sources.feeds import feed_path, read_raw_star, read_feed
from tallystar.sources.publication import (
    DraftRelease,
    Release,
    current_release,
    publish,
)
from tallystar.sources.storage import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def _ensure_release_has_fact(spark: SparkSession, data_dir: str, root: str) -> Release:
    """Return the current release. If it has no fact table, register the stored one without copying it."""
    release = current_release(spark, root)
    if FACT_SALES.name in release:
        return release
    draft = DraftRelease(release)
    schema = dict(read_feed(spark, data_dir, FACT_SALES.name).dtypes)
    draft.define(FACT_SALES.name, schema, [feed_path(spark, data_dir, FACT_SALES.name)])
    return draft.commit()


def upsert_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming lines into the fact table and return it with each row's merge action."""
    draft = DraftRelease(
        _ensure_release_has_fact(
            spark, data_dir, output_dir or create_scratch_folder(spark, "fact")
        )
    )
    result = merge_lines(
        draft, clean_star(read_raw_star(spark, data_dir))[FACT_SALES.name]
    )
    draft.commit()
    return result.with_actions()


def refresh_changed_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming lines, recompute the affected summary months and return a before/after comparison.

    The fact table and summary are committed in one release, so a failure cannot leave them inconsistent.
    """
    root = output_dir or create_scratch_folder(spark, "summary")
    name = "monthly_summary"
    calendar = read_feed(spark, data_dir, "dim_date")
    before = _ensure_release_has_fact(spark, data_dir, root)
    if name not in before:
        before = publish(
            spark,
            root,
            {name: summary.monthly_summary(before[FACT_SALES.name], calendar)},
        )

    draft = DraftRelease(before)
    result = merge_lines(
        draft, clean_star(read_raw_star(spark, data_dir))[FACT_SALES.name]
    )
    months = draft.write(
        "restated_months",
        summary.get_distinct_months(result.touched_date_keys, calendar),
    )
    after = draft.write(
        name,
        summary.refresh_months(before[name], months, result.with_actions(), calendar),
    )
    draft.commit()
    return summary.compare_summaries(before[name], after, months)


def backfill_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the headline KPIs as of each daily refresh, using the lines received by then."""
    raw = read_raw_star(spark, data_dir)
    return compute_daily_kpis(
        read_feed(spark, data_dir, FACT_SALES.name),
        raw[FACT_SALES.name],
        get_dimension_keys(raw),
    )


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert CSV account records into the customer dimension and return it with each row's merge action."""
    root = output_dir or create_scratch_folder(spark, "customers")
    name = DIM_CUSTOMER.name
    stored = current_release(spark, root).get(name)
    if stored is None:
        key, *attributes = DIM_CUSTOMER.columns
        stored = clean_customers(
            members(read_feed(spark, data_dir, name), key, attributes)
        )
    parsed = materialize(
        parse_customer_records(read_feed(spark, data_dir, "customer_csv_records")),
        "records",
    )
    skipped = count_invalid_records(parsed).first()
    level = logging.WARNING if any(skipped) else logging.INFO
    log.log(level, "account records skipped: %d malformed, %d without a key", *skipped)
    return publish(spark, root, {name: merge_customers(stored, parsed)})[name]


def line_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order line's status history from its versions in the sales extract."""
    return build_status_history(
        cast_line_columns(read_feed(spark, data_dir, "sales_extract"))
    )


def status_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries, exits and end-of-day lines for each status and day."""
    return compute_daily_backlog(line_status_history(spark, data_dir))
