"""Streaming daily counts and amounts of order line events by order status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from tallystar.cleaning.sales import cast_line_columns
from tallystar.functions.arithmetic import money_sum
from tallystar.model import SOURCE_ROW
from tallystar.session import ROCKSDB_STATE_CONFIG, set_defaults
from tallystar.sources.publication import DraftRelease
from tallystar.streaming.sinks import add_to_stored_totals, publish_each_batch

TABLE = "daily_bookings"
EVENT_COLUMNS = ("sales_key", "updated_at", "order_status", "sales_amount")
COLUMNS = (*EVENT_COLUMNS, SOURCE_ROW, "received_at")

# Salt buckets: the first deduplication pass spreads an event's duplicates over up to this many tasks.
_NUM_BUCKETS = 256


def _apply_batch(batch: DataFrame, draft: DraftRelease) -> None:
    group_keys = ["event_date", "order_status"]
    deltas_df = batch.groupBy(*group_keys).agg(
        count_if("is_booked").alias("event_count"),
        money_sum(when(col("is_booked"), col("sales_amount"))).alias("amount"),
        (count_if(~col("is_booked")) - count_if("is_booked")).alias("late_events"),
    )
    draft.write(
        TABLE, add_to_stored_totals(draft, TABLE, group_keys, deltas_df).repartition(1)
    )


def track_bookings(
    arrivals: DataFrame, folder: str, grace_hours: int = 168
) -> DataStreamWriter:
    """Count each distinct event once: as booked if any copy arrived within the grace period, otherwise as late.

    Every record emits a "seen" row, and on-time records also emit a "booked" row. Spark's state store
    deduplicates both, so results do not depend on processing time and a batch processes only its own
    events. There is no watermark, because duplicates must be detected however late they arrive. State is
    therefore unbounded, and is kept on disk in RocksDB unless the session configures another store.
    """
    set_defaults(arrivals.sparkSession, ROCKSDB_STATE_CONFIG)
    events_df = (
        cast_line_columns(arrivals)
        .dropna(subset=["sales_key", "updated_at"])
        .selectExpr(
            *EVENT_COLUMNS,
            f"received_at <= updated_at + INTERVAL {grace_hours:d} HOURS AS on_time",
            f"pmod(hash({SOURCE_ROW}), {_NUM_BUCKETS}) AS lane",
        )
        .dropDuplicates()
        .selectExpr(
            *EVENT_COLUMNS,
            "explode(if(on_time, array(false, true), array(false))) AS is_booked",
        )
        .dropDuplicates()
    )
    return publish_each_batch(
        events_df.withColumn("event_date", col("updated_at").cast("date")),
        folder,
        _apply_batch,
    )
