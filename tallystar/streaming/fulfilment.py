"""Track each order from opening to delivery or cancellation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from tallystar.cleaning.sales import cast_line_columns
from tallystar.operators.keys import first_per_key, last_per_key, union_all
from tallystar.sources.publication import DraftRelease, current_release
from tallystar.sources.ranges import KeyRanges
from tallystar.streaming.sinks import (
    BATCH_ID,
    KEYS_PER_RANGE,
    append_batch,
    read_appended_batches,
    publish_each_batch,
    append_batch_and_read_history,
)

COLUMNS = ("order_id", "order_status", "updated_at")

OPEN_STATUS = "Open"
TERMINAL_STATUSES = ("Cancelled", "Delivered")
PENDING = "Pending"

_OUTCOMES_TABLE = "order_outcomes"
_OUTCOME_SCHEMA = "order_id string, opened_at timestamp_ntz, closed_at timestamp_ntz, outcome string, seconds_to_close bigint"

# Order IDs are strings, so range partitioning uses their numeric part.
_ORDER_NUMBER_SQL = "bigint(regexp_substr(order_id, '[0-9]{1,18}'))"


def order_outcomes(milestones_df: DataFrame) -> DataFrame:
    """Return each opened order with its first terminal status, if any, at or after its earliest open event.

    If a cancellation and a delivery have the same timestamp, the cancellation takes precedence.
    """
    status = col("order_status")
    event_time = col("updated_at")
    open_events_df = milestones_df.filter(status == OPEN_STATUS).select(
        "order_id", event_time.alias("opened_at")
    )
    first_open_df = first_per_key(open_events_df, ["order_id"], ["opened_at"])
    terminal_events_df = (
        milestones_df.filter(status.isin(*TERMINAL_STATUSES))
        .join(first_open_df, "order_id")
        .filter(event_time >= col("opened_at"))
    )
    return (
        union_all(
            [
                first_open_df,
                terminal_events_df.withColumn("closing", struct(event_time, status)),
            ]
        )
        .groupBy("order_id", "opened_at")
        .agg(F.min("closing").alias("closing"))
        .selectExpr(
            "order_id",
            "opened_at",
            "closing.updated_at AS closed_at",
            f"nvl(closing.order_status, '{PENDING}') AS outcome",
            "CAST(closing.updated_at - opened_at AS bigint) AS seconds_to_close",
        )
    )


def _apply_batch(batch: DataFrame, draft: DraftRelease, ranges: KeyRanges) -> None:
    incoming_df, history_df = append_batch_and_read_history(
        draft, "order_milestones", batch.distinct(), "order_id", ranges
    )
    append_batch(
        draft, _OUTCOMES_TABLE, order_outcomes(incoming_df.unionByName(history_df))
    )


def track_fulfilment(
    arrivals: DataFrame, folder: str, keys_per_range: int = KEYS_PER_RANGE
) -> DataStreamWriter:
    """Incrementally maintain :func:`order_outcomes` from status changes that may arrive out of order.

    A late open event can make an earlier terminal event valid, so all distinct milestones are stored as table
    rows rather than an array per order. Each batch recomputes and appends only the orders it affects.
    """
    milestones_df = (
        cast_line_columns(arrivals)
        .select(*COLUMNS)
        .dropna()
        .filter(col("order_status").isin(OPEN_STATUS, *TERMINAL_STATUSES))
    )
    return publish_each_batch(
        milestones_df,
        folder,
        partial(_apply_batch, ranges=KeyRanges(_ORDER_NUMBER_SQL, keys_per_range)),
    )


def current_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's outcome as of the last batch committed by :func:`track_fulfilment`."""
    outcomes_df = read_appended_batches(
        current_release(spark, folder), _OUTCOMES_TABLE, _OUTCOME_SCHEMA
    )
    return last_per_key(outcomes_df, ["order_id"], [BATCH_ID]).drop(BATCH_ID)
