"""Tests for table I/O: CSV files, releases and the shared scratch directory."""

from __future__ import annotations

import csv
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tallystar.model import DIM_REGION, SchemaError
from tallystar.operators.keys import flag_orphans
from tallystar.sources.csv import MalformedCsvError, read_csv, write_csv
from tallystar.sources.feeds import read_feed
from tallystar.sources.publication import (
    DraftRelease,
    current_release,
    list_expired_paths,
    publish,
)
from tallystar.sources.storage import (
    CHECKPOINT_DIR,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from tallystar.sources.zones import FORMATS, read_processed, read_raw, write_processed
from tests.compare import rows

# Synthetic strings that naive CSV handling would corrupt.
CSV_EDGE_CASE_VALUES = [
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "a\rb",
    " pad\t",
    "back\\",
    '\\"',
    "#1",
    "NA",
    "霧",
    "",
    None,
]


def test_csv_round_trips_and_is_readable_by_stdlib_parser(spark, frame, tmp_path):
    schema = "label string, id int, amount decimal(14,2), at timestamp_ntz"
    records = [
        (text, n, Decimal("-0.10"), datetime(2023, 3, 12, 2, 30, 0, 123456))
        for n, text in enumerate(CSV_EDGE_CASE_VALUES)
    ]
    write_csv(frame(schema, records).coalesce(1), str(tmp_path))

    assert read_csv(spark, str(tmp_path), schema).orderBy("id").collect() == records
    with next(tmp_path.glob("*.csv")).open(encoding="utf-8", newline="") as file:
        assert [record["label"] for record in csv.DictReader(file)] == [
            text or "" for text in CSV_EDGE_CASE_VALUES
        ]


def test_raw_csv_is_read_by_column_name_and_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "dim_region.csv").write_text(
        'city,note,region_key,country,region,sub_region,currency\n"Port, Old",x,7,NA,North,,QXX\nHill,y,3,B,N/A,S,QXX\n'
    )
    regions_df = read_raw(spark, str(tmp_path))["dim_region"]
    assert dict(regions_df.dtypes) == DIM_REGION.raw_types
    assert rows(regions_df) == [
        (1, 7, None, "North", None, "Port, Old", "QXX"),
        (2, 3, "B", None, "S", "Hill", "QXX"),
    ]


def test_schema_error_reports_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "dim_region.csv").write_text("region_key,country,region,city\n")
    raw_tables = read_raw(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="sub_region, currency"):
        raw_tables["dim_region"]
    with pytest.raises(SchemaError, match="dim_date is missing"):
        raw_tables["dim_date"]
    with pytest.raises(SchemaError, match="fact_sales is missing"):
        read_feed(spark, str(tmp_path), "fact_sales")


def write_regions_file(raw_dir, records: list[str]) -> str:
    (raw_dir / "dim_region.csv").write_text(
        "\n".join([",".join(DIM_REGION.columns), *records, ""])
    )
    return str(raw_dir)


# Synthetic, deliberately malformed CSV records.
@pytest.mark.parametrize("multi_line", [(), ("dim_region",)])
@pytest.mark.parametrize(
    "broken",
    [
        '9,"open,b,c,d,e',
        '9,a,b,c,d,"open',
        "9,a,b,c,d,e,extra",
        "9,short",
        '8,a,b,c,d,"x\n9,a,b,c,d,"y',
    ],
)
def test_malformed_record_fails_fast_and_reports_file_name(
    spark, tmp_path, broken, multi_line
):
    raw_dir = write_regions_file(tmp_path, ["1,a,b,c,d,e", broken, "2,a,b,c,d,e"])
    with pytest.raises(MalformedCsvError, match="dim_region.csv"):
        read_raw(spark, raw_dir, multi_line=multi_line)["dim_region"]


def test_quoted_line_breaks_require_multi_line_option(spark, tmp_path):
    raw_dir = write_regions_file(
        tmp_path, ['1,a,b,c,"two\nlines",e', "", "2,a,b,c,d,e"]
    )
    with pytest.raises(MalformedCsvError, match="multi-line"):
        read_raw(spark, raw_dir)["dim_region"]
    assert rows(
        read_raw(spark, raw_dir, multi_line=["dim_region"])["dim_region"], "city"
    ) == [("d",), ("two\nlines",)]


def test_large_file_is_split_into_partitions_and_preserves_row_order(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "4KB"})
    regions_df = read_raw(
        spark,
        write_regions_file(
            tmp_path, [f'{key},a,b,"c, c",5" d,e' for key in range(2000)]
        ),
    )["dim_region"]
    assert regions_df.rdd.getNumPartitions() > 10
    assert [key for _, key in rows(regions_df, "source_row", "region_key")] == list(
        range(2000)
    )


def test_parses_padded_and_float_formatted_keys(spark, tmp_path):
    keys = {
        "1.0": 1,
        " 2": 2,
        "30.00 ": 30,
        "9007199254740993.0": 9007199254740993,
        "2.5": None,
        "NA": None,
        "": None,
    }
    regions_df = read_raw(
        spark, write_regions_file(tmp_path, [f"{key},a,b,c,d,e" for key in keys])
    )["dim_region"]
    assert [key for _, key in rows(regions_df, "source_row", "region_key")] == list(
        keys.values()
    )


def test_missing_parquet_columns_raise_instead_of_reading_as_null(
    spark, sound_dir, tmp_path
):
    sales_df = read_feed(spark, sound_dir, "fact_sales").drop(
        "gross_margin", "target_amount"
    )
    sales_df.write.parquet(str(tmp_path / "fact_sales.parquet"))
    with pytest.raises(
        SchemaError,
        match="fact_sales lacks declared columns: gross_margin, target_amount",
    ):
        read_feed(spark, str(tmp_path), "fact_sales")
    with pytest.raises(SchemaError, match="gross_margin, target_amount"):
        read_processed(spark, str(tmp_path))["fact_sales"]


def test_partition_column_is_not_reported_as_missing(spark, sound_dir, tmp_path):
    regions_df = read_feed(spark, sound_dir, "dim_region")
    regions_df.write.parquet(
        str(tmp_path / "dim_region.parquet"), partitionBy="country"
    )
    assert rows(
        read_feed(spark, str(tmp_path), "dim_region"), *regions_df.columns
    ) == rows(regions_df)


def test_only_paths_unreferenced_by_retained_releases_expire(spark, tmp_path):
    root = str(tmp_path)
    first_release = publish(spark, root, {"a": spark.range(1), "b": spark.range(1)})
    publish(spark, root, {"a": spark.range(2)})
    assert list_expired_paths(spark, root, keep=2) == []
    assert list_expired_paths(spark, root, keep=1) == [
        *first_release.parts["a"]["paths"],
        f"{root}/releases/{1:012d}.json",
    ]


def test_publish_is_atomic_across_tables(spark, tmp_path):
    root = str(tmp_path)

    def get_row_counts() -> dict[str, int]:
        return {name: df.count() for name, df in current_release(spark, root).items()}

    first_release = publish(spark, root, {"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(SparkRuntimeException, match="stopped"):
        publish(
            spark,
            root,
            {
                "a": spark.range(5),
                "b": spark.range(1).filter("raise_error('stopped') IS NULL"),
            },
        )
    assert get_row_counts() == {"a": 1, "b": 2}

    publish(spark, root, {"a": spark.range(3)})
    assert get_row_counts() == {"a": 3, "b": 2}
    assert first_release["a"].count() == 1


def test_second_concurrent_commit_fails(spark, tmp_path):
    base_release = current_release(spark, str(tmp_path))
    DraftRelease(base_release).commit(by="first")
    with pytest.raises(FileExistsError):
        DraftRelease(base_release).commit(by="second")
    assert current_release(spark, str(tmp_path)).notes == {"by": "first"}


def checkpoint_dir_conf(checkpoint_dir: str) -> dict[str, str]:
    return {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_DIR: checkpoint_dir,
    }


def test_materialize_writes_to_configured_checkpoint_dir(spark, settings, tmp_path):
    settings(checkpoint_dir_conf(str(tmp_path)))
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_scope_removes_only_directories_created_within_it(
    spark, settings, tmp_path
):
    settings(checkpoint_dir_conf(str(tmp_path)))
    existing_dir = create_scratch_folder(spark, "earlier")
    with scratch_scope(spark):
        assert materialize(spark.range(3), "numbers").count() == 3
    assert [str(path) for path in tmp_path.iterdir()] == [existing_dir]


def test_cluster_requires_shared_checkpoint_dir(spark, settings, monkeypatch):
    settings(checkpoint_dir_conf(""))
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_root(spark)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        flag_orphans(spark.range(1), {"id": spark.range(1)})


@pytest.mark.parametrize("file_format", FORMATS)
def test_write_processed_replaces_table_only_on_success_and_archives_previous_version(
    spark, tmp_path, file_format
):
    def read_rows(path) -> list[tuple]:
        return rows(
            spark.read.schema("id long").load(str(path), file_format, header=True)
        )

    table_path = tmp_path / f"numbers.{file_format}"
    write_processed(spark.range(2), str(tmp_path), "numbers", file_format)
    (table_path / "_notes.txt").write_text("put here by hand")
    failing_df = spark.range(5).selectExpr(
        "if(id = 3, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        write_processed(failing_df, str(tmp_path), "numbers", file_format)
    assert read_rows(table_path) == [(0,), (1,)]

    write_processed(spark.range(7, 8), str(tmp_path), "numbers", file_format)
    (archive_path,) = tmp_path.glob(f"_archive/*/{table_path.name}")
    assert (read_rows(table_path), read_rows(archive_path)) == ([(7,)], [(0,), (1,)])
    assert (archive_path / "_notes.txt").exists()
