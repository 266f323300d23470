"""Export tables as CSV for BI tools, or as Parquet partitioned by month for fast selective reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from tallystar.measures import MONTH, with_attributes
from tallystar.model import FACT_SALES, Star, to_ddl
from tallystar.session import run_concurrently
from tallystar.sources.csv import read_csv, write_csv
from tallystar.sources.storage import replacing

FILE_SORT_ORDER = ("year_month", "date_key", "product_key", "customer_key")

# The sort order leaves wide min/max ranges for product and customer keys, so each row group gets
# Bloom filters for them. Locations have low cardinality, so Parquet dictionary filtering is enough.
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#product_key": "true",
    "parquet.bloom.filter.enabled#customer_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def export_csv(
    spark: SparkSession, tables: Star, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite each table's CSV directory and return the tables read back from CSV.

    All values round-trip unchanged, except that empty strings are read as null.
    """

    def export_table(name: str) -> DataFrame:
        path = f"{output_dir}/{name}.csv"
        write_csv(tables[name], path)
        return read_csv(
            spark, path, to_ddl(dict(tables[name].dtypes)), keep_empty_text=False
        )

    return run_concurrently(spark, export_table, tables)


def write_fact_by_month(spark: SparkSession, star: Star, output_dir: str) -> DataFrame:
    """Overwrite a copy of the fact table partitioned by ``year_month`` and read it back.

    Rows are range-partitioned by :data:`FILE_SORT_ORDER`, so a large month is split into many files,
    each covering few days and products. The input partition ID is the last range key, which also
    splits large groups of identical rows. Lines with a null month get their own partition.
    """
    fact_df = star[FACT_SALES.name]
    path = f"{output_dir}/sales_by_month.parquet"
    sorted_df = (
        with_attributes(fact_df.withColumn("_task", spark_partition_id()), star, MONTH)
        .withColumn("year_month", expr("year * 100L + month_number"))
        .repartitionByRange(*FILE_SORT_ORDER, "_task")
        .sortWithinPartitions(*FILE_SORT_ORDER)
        .select(*fact_df.columns, "year_month")
    )
    with replacing(spark, path) as target_path:
        sorted_df.write.options(**BLOOM_FILTER_OPTIONS).parquet(
            target_path, partitionBy="year_month"
        )
    return spark.read.schema(sorted_df.schema).parquet(path)
