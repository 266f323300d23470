"""Read and write the raw and processed zones, which store each table as ``<table>.csv`` or ``.parquet``."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystar.model import TABLES, LazyTables, SchemaError, Star
from tallystar.session import run_concurrently
from tallystar.sources.csv import NULL_MARKERS, read_csv_by_name, write_csv
from tallystar.sources.storage import exists, read_parquet, replacing

FORMATS = ("parquet", "csv")


def _table_path(spark: SparkSession, folder: str, name: str, file_format: str) -> str:
    path = f"{folder}/{name}.{file_format}"
    if not exists(spark, path):
        raise SchemaError(f"table {name} is missing: nothing at {path}")
    return path


def write_raw(spark: SparkSession, raw_star: Star, folder: str) -> None:
    """Write the six raw tables as CSV. Nothing is written if any table is missing."""
    tables = {
        name: raw_star[name].select(*table.raw_types) for name, table in TABLES.items()
    }
    run_concurrently(
        spark, lambda name: write_csv(tables[name], f"{folder}/{name}.csv"), tables
    )


def read_raw(
    spark: SparkSession,
    folder: str,
    null_words: Sequence[str] = NULL_MARKERS,
    multi_line: Collection[str] = (),
) -> Star:
    """Read the six raw CSV tables with their declared schemas. Each may be a file or a directory.

    Only tables listed in ``multi_line`` may contain quoted line breaks. Their files cannot be split across tasks.
    """

    def read_table(name: str) -> DataFrame:
        path = _table_path(spark, folder, name, "csv")
        return read_csv_by_name(
            spark, path, TABLES[name].raw_types, null_words, name in multi_line
        )

    return LazyTables(TABLES, read_table)


def write_processed(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> None:
    """Overwrite a cleaned table in the processed zone."""
    path = f"{folder}/{name}.{file_format}"
    if file_format == "csv":
        write_csv(df, path)
    else:
        with replacing(df.sparkSession, path) as output_path:
            df.write.save(output_path, format=file_format)


def read_processed(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> Star:
    """Read the cleaned tables with their declared schemas. A missing column raises :class:`SchemaError`."""

    def read_table(name: str) -> DataFrame:
        path = _table_path(spark, folder, name, file_format)
        types = TABLES[name].processed_types
        if file_format == "csv":
            return read_csv_by_name(spark, path, types, multi_line=True)
        return read_parquet(spark, name, path, types)

    return LazyTables(TABLES, lambda name: TABLES[name].partitioned(read_table(name)))
