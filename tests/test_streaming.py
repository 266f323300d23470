"""Streaming jobs produce the same final tables regardless of arrival order or restarts."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallystar.cleaning.star import get_dimension_keys
from tallystar.session import run_concurrently
from tallystar.sources.feeds import read_raw_star
from tallystar.sources.publication import DraftRelease, current_release
from tallystar.streaming import attainment, bookings, cleaning, fulfilment, sinks
from tallystar.streaming.arrivals import read_arrivals
from tests.compare import assert_matches_sql, rows, read_stored_rows
from tests.landing import delivered, line, write_feed


def published(table: str):
    return lambda spark, job_dir: current_release(spark, job_dir)[table]


def without_dimensions(job, **options):
    return lambda stream_df, _dimensions, job_dir: job(stream_df, job_dir, **options)


with_small_key_ranges = partial(without_dimensions, keys_per_range=200)


# Maps each reference SQL statement name to its (streaming job, output table reader) pair.
JOBS = {
    "clean_fact_sales": (cleaning.append_clean_lines, cleaning.appended_lines),
    "stream_quality_monitor": (
        cleaning.monitor_quality,
        published(cleaning.QUALITY_TABLE),
    ),
    "stream_daily_bookings": (
        without_dimensions(bookings.track_bookings),
        published(bookings.TABLE),
    ),
    "stream_live_attainment": (
        with_small_key_ranges(attainment.track_attainment),
        published(attainment.TABLE),
    ),
    "stream_order_fulfilment": (
        with_small_key_ranges(fulfilment.track_fulfilment),
        fulfilment.current_outcomes,
    ),
}


def delete_checkpoint_commit(job_dir: Path, batch: int) -> None:
    """Simulate a crash after a micro-batch writes its output but before its checkpoint commit."""
    for filename in (f"{batch}", f".{batch}.crc"):
        (job_dir / "checkpoint" / "commits" / filename).unlink()


def run_streaming_job(
    spark, name: str, root: Path, dimensions=None, **input_files: list[dict]
) -> DataFrame:
    """Write the input files, start or resume the job, and return its output table once it finishes."""
    (job, read_output), input_dir = JOBS[name], root / "inbox"
    input_dir.mkdir(parents=True, exist_ok=True)
    for file_stem, records in input_files.items():
        write_feed(input_dir / f"{file_stem}.parquet", "sales_extract", records)
    writer = job(
        read_arrivals(spark, str(input_dir), max_files_per_batch=1),
        dimensions,
        str(root / "job"),
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_output(spark, str(root / "job"))


@pytest.fixture(scope="module")
def final_tables(spark, odd_dir, tmp_path_factory) -> dict[str, DataFrame]:
    """Return each job's output table after out-of-order rows, an empty input file and a simulated crash."""
    star = get_dimension_keys(read_raw_star(spark, odd_dir))
    root = tmp_path_factory.mktemp("streams")
    sales_rows = read_stored_rows(star["fact_sales"])

    def run_with_restart(name: str) -> DataFrame:
        run_streaming_job(
            spark,
            name,
            root / name,
            star,
            first=sales_rows[0::3],
            second=sales_rows[1::3],
        )
        delete_checkpoint_commit(root / name / "job", batch=1)
        return run_streaming_job(
            spark, name, root / name, star, empty=[], last=sales_rows[2::3]
        )

    return run_concurrently(spark, run_with_restart, JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_resumed_job_does_not_drop_or_duplicate_rows(final_tables, odd_dir, name):
    assert_matches_sql(final_tables[name], name, odd_dir)


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("stream_live_attainment", "revenue", [350]),
        ("stream_order_fulfilment", "outcome", ["Delivered", "Pending", "Pending"]),
    ],
)
def test_upsert_skips_partitions_between_updated_and_inserted_keys(
    spark, tmp_path, name, column, expected
):
    run_streaming_job(
        spark,
        name,
        tmp_path,
        first=[delivered(line(key, order_status="Open")) for key in (1, 300)],
    )
    (middle_partition_file,) = tmp_path.glob("job/*/range_of_200=1/*/*.parquet")
    # Deliberately corrupt the file so that reading or rewriting this partition would fail.
    middle_partition_file.write_bytes(b"unreadable")
    changes = [
        line(1, 150, updated_at=datetime(2023, 2, 1)),
        line(500, order_status="Open"),
    ]
    result_df = run_streaming_job(
        spark, name, tmp_path, second=list(map(delivered, changes))
    )
    assert [value for (value,) in rows(result_df, column)] == expected


def test_bookings_ignore_duplicate_after_restart_with_clock_set_back(
    spark, tmp_path, monkeypatch
):
    run_streaming_job(
        spark, "stream_daily_bookings", tmp_path, first=[delivered(line(1))]
    )
    monkeypatch.setattr(
        F, "current_timestamp", lambda: expr("current_timestamp() - INTERVAL 5 MINUTES")
    )
    result_df = run_streaming_job(
        spark,
        "stream_daily_bookings",
        tmp_path,
        again=[delivered(line(1), source_row=9)],
    )
    assert rows(result_df, "event_count", "amount", "late_events") == [(1, 100, 0)]


@pytest.mark.parametrize("partition_by", [None, "half"])
def test_retried_batch_replaces_and_archives_first_attempt(
    spark, tmp_path, partition_by
):
    for attempt in (1, 2):
        draft = DraftRelease(current_release(spark, str(tmp_path)), {sinks.BATCH_ID: 0})
        batch_df = spark.range(0, 4, 1, 1).selectExpr(
            "id", f"{attempt} AS attempt", "id % 2 AS half"
        )
        sinks.append_batch(draft, "seen", batch_df, partition_by)
    stored_df = sinks.read_appended_batches(
        draft.commit(), "seen", "id long, attempt int, half long"
    )
    assert rows(stored_df, "id", "attempt") == [(row_id, 2) for row_id in range(4)]
    archived_df = spark.read.parquet(
        *map(str, tmp_path.glob("seen/**/_archive/*/*/*.parquet"))
    )
    assert rows(archived_df, "id", "attempt") == [(row_id, 1) for row_id in range(4)]
