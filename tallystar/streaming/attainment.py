"""Streaming revenue and target attainment per location, with retractions for corrected lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallystar.cleaning.sales import VERSION_ORDER_COLUMNS, cast_line_columns
from tallystar.functions.sales import is_cancelled
from tallystar.kpis.catalog import with_attainment
from tallystar.measures import aggregate
from tallystar.operators.keys import last_per_key
from tallystar.sources.publication import DraftRelease
from tallystar.sources.ranges import KeyRanges
from tallystar.streaming.sinks import (
    KEYS_PER_RANGE,
    add_to_stored_totals,
    publish_each_batch,
    append_batch_and_read_history,
)

TABLE = "live_attainment"
COLUMNS = (
    "sales_key",
    *VERSION_ORDER_COLUMNS,
    "region_key",
    "order_status",
    "sales_amount",
    "target_amount",
)

_TOTALS = ("line_count", "revenue", "target")


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return last_per_key(versions_df, ["sales_key"], VERSION_ORDER_COLUMNS)


def _compute_contributions(versions_df: DataFrame) -> DataFrame:
    """Aggregate non-cancelled lines into totals per location. Expects one version per line."""
    return aggregate(versions_df.filter(~is_cancelled()), ["region_key"], _TOTALS)


def _apply_batch(batch: DataFrame, draft: DraftRelease, ranges: KeyRanges) -> None:
    incoming_df, history_df = append_batch_and_read_history(
        draft, "line_versions", _get_latest_versions(batch), "sales_key", ranges
    )
    previous_df = _get_latest_versions(history_df)
    retractions_df = _compute_contributions(previous_df).withColumns(
        {name: -col(name) for name in _TOTALS}
    )
    additions_df = _compute_contributions(
        _get_latest_versions(previous_df.unionByName(incoming_df))
    )
    totals_df = add_to_stored_totals(
        draft, TABLE, ["region_key"], additions_df.unionByName(retractions_df)
    )
    draft.write(TABLE, with_attainment(totals_df.filter("line_count > 0")))


def track_attainment(
    arrivals: DataFrame, folder: str, keys_per_range: int = KEYS_PER_RANGE
) -> DataStreamWriter:
    """Incrementally maintain totals per location over the latest version of each order line.

    Version history is persisted in a table. Each batch retracts the previous contributions of only
    the lines it contains and adds their current ones. This also handles location changes,
    cancellations and out-of-order versions.
    """
    versions_df = (
        cast_line_columns(arrivals)
        .select(*COLUMNS)
        .dropna(subset=["sales_key", "updated_at"])
    )
    return publish_each_batch(
        versions_df,
        folder,
        partial(_apply_batch, ranges=KeyRanges("sales_key", keys_per_range)),
    )
