"""Stream raw order lines live from an input directory, or replay them from a stored extract."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tallystar.model import to_ddl
from tallystar.sources.feeds import FEED_TYPES
from tallystar.sources.storage import exists, make_folder, move, create_scratch_folder

DEFAULT_DELIVERY_COUNT = 3

# By default Spark ignores files over a week older than the newest one, which would skip late-arriving files.
_MAX_FILE_AGE = "36500d"


def read_arrivals(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw order lines from Parquet files in ``input_dir`` and its subdirectories, oldest file first."""
    reader = spark.readStream.schema(to_ddl(FEED_TYPES["sales_extract"])).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir, recursiveFileLookup=True)


def split_into_deliveries(
    extract_df: DataFrame, output_dir: str, num_deliveries: int
) -> list[str]:
    """Write an extract as partitions of roughly equal size and return their paths in arrival order."""
    epoch_seconds = expr(
        "CAST(received_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS bigint)"
    )
    probabilities = [index / num_deliveries for index in range(1, num_deliveries)]
    boundaries = extract_df.select(epoch_seconds.alias("seconds")).approxQuantile(
        "seconds", probabilities, 0.01
    )
    if not boundaries:
        extract_df.write.parquet(output_dir)
        return [output_dir]
    delivery_index = sum(
        (epoch_seconds > boundary).cast("int") for boundary in boundaries
    )
    extract_df.withColumn("delivery", delivery_index).write.partitionBy(
        "delivery"
    ).parquet(output_dir)
    paths = (f"{output_dir}/delivery={index}" for index in range(num_deliveries))
    return [path for path in paths if exists(extract_df.sparkSession, path)]


def replay(
    extract_df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
    columns: Sequence[str] = (),
) -> None:
    """Replay a stored extract through a new streaming query, one delivery at a time.

    Pass the ``columns`` that the query reads to avoid copying unused columns into the deliveries.
    """
    spark = extract_df.sparkSession
    if columns:
        extract_df = extract_df.select(*dict.fromkeys(["received_at", *columns]))
    scratch_dir = create_scratch_folder(spark, "replay")
    input_dir = f"{scratch_dir}/inbox"
    staged_paths = split_into_deliveries(
        extract_df, f"{scratch_dir}/waiting", num_deliveries
    )
    make_folder(spark, input_dir)
    query = build_writer(read_arrivals(spark, input_dir)).start()
    try:
        for index, staged_path in enumerate(staged_paths):
            move(spark, staged_path, f"{input_dir}/{index}")
            query.processAllAvailable()
    finally:
        query.stop()
