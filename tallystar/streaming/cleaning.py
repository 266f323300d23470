"""Clean incoming order lines and monitor their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, isnull
from pyspark.sql.streaming import DataStreamWriter

from tallystar.cleaning.sales import (
    CRITICAL_MEASURES,
    ORPHAN,
    clean_lines,
    flag_invalid_lines,
)
from tallystar.model import DIMENSIONS, FACT_SALES, ORDER_STATUSES, Star, to_ddl
from tallystar.sources.publication import DraftRelease
from tallystar.streaming.sinks import add_to_stored_totals, publish_each_batch

QUALITY_TABLE = "daily_quality"
QUALITY_COLUMNS = (
    "received_at",
    *(dimension.key for dimension in DIMENSIONS),
    *CRITICAL_MEASURES,
    "order_status",
)


def append_clean_lines(
    arrivals: DataFrame, dimensions: Star, folder: str
) -> DataStreamWriter:
    """Append the lines that pass cleaning to a Parquet table. The job is stateless."""
    writer = clean_lines(arrivals, dimensions).writeStream.format("parquet")
    return writer.options(
        path=f"{folder}/{FACT_SALES.name}.parquet",
        checkpointLocation=f"{folder}/checkpoint",
    )


def appended_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines that :func:`append_clean_lines` has committed so far."""
    return spark.read.schema(to_ddl(FACT_SALES.processed_types)).parquet(
        f"{folder}/{FACT_SALES.name}.parquet"
    )


def daily_quality(raw_lines_df: DataFrame, dimensions: Star) -> DataFrame:
    """Count total rows and rows failing each data quality check, per received date."""
    is_valid_status = col("order_status").isin(*ORDER_STATUSES).eqNullSafe(True)
    return (
        flag_invalid_lines(raw_lines_df, dimensions)
        .groupBy(col("received_at").cast("date").alias("received_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("reason") == ORPHAN).alias("orphan_rows"),
            count_if(isnull("sales_amount")).alias("missing_amount_rows"),
            count_if(isnull("quantity")).alias("missing_quantity_rows"),
            count_if(~is_valid_status).alias("bad_status_rows"),
        )
    )


def monitor_quality(
    arrivals: DataFrame, dimensions: Star, folder: str, alert_pct: int = 1
) -> DataStreamWriter:
    """Maintain :func:`daily_quality` metrics, flagging days where a measure's null rate reaches ``alert_pct``.

    The joins run inside each micro-batch, where adaptive query execution can handle skewed keys. It is
    not available upstream of a streaming aggregation.
    """

    def apply_batch(batch: DataFrame, draft: DraftRelease) -> None:
        metrics_df = add_to_stored_totals(
            draft, QUALITY_TABLE, ["received_date"], daily_quality(batch, dimensions)
        )
        max_null_count = greatest("missing_amount_rows", "missing_quantity_rows")
        draft.write(
            QUALITY_TABLE,
            metrics_df.withColumn(
                "alert", max_null_count * 100 >= col("row_count") * alert_pct
            ),
        )

    return publish_each_batch(arrivals, folder, apply_batch)
