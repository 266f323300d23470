"""Test batch job outputs after successful runs, reruns, failures and interruptions."""

from __future__ import annotations

import csv
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tallystar.cleaning.star import clean_dimensions, clean_star
from tallystar.cleaning.totals import (
    LoadImbalance,
    summarize_load_stages,
    require_reconciled_totals,
)
from tallystar.model import TABLES, SchemaError
from tallystar.plans import queries, refresh, reports
from tallystar.plans.export import FILE_SORT_ORDER, write_fact_by_month
from tallystar.plans.gate import publish_if_valid
from tallystar.plans.merge import QUARANTINED_CHANGES
from tallystar.plans.quarantine import QUARANTINE, publish_with_quarantine
from tallystar.plans.refresh import FAILED, OK, SKIPPED, StageResult, run_stages
from tallystar.plans.transform import transform
from tallystar.quality.checks import in_range
from tallystar.sources.feeds import read_landed_star, read_raw_star
from tallystar.sources.publication import current_release
from tallystar.sources.zones import read_processed
from tests.compare import rows, read_stored_rows
from tests.faults import SimulatedCrash, stop
from tests.landing import customer, day, delivered, minimal_dimensions, line, write_feed


def read_csv_report(reports_dir: Path, name: str) -> list[dict[str, str]]:
    (path,) = (reports_dir / f"{name}.csv").glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def test_transform_writes_nothing_on_missing_input_or_unparseable_date(
    spark, landing, tmp_path
):
    raw = dict(
        read_raw_star(spark, landing(dim_date=[day("2023-01-15", full_date="soon")]))
    )
    with pytest.raises(SparkRuntimeException, match="unreadable full_date"):
        transform(spark, raw, str(tmp_path))
    with pytest.raises(SchemaError, match="is missing"):
        queries.build_star_schema(spark, str(tmp_path / "nowhere"), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_quality_gate_publishes_on_warning_and_keeps_previous_release_on_error(
    spark, landing, tmp_path
):
    warning_tables = minimal_dimensions() | {
        "dim_customer": [customer(1, segment="Other")],
        "fact_sales": [line(1), line(2)],
    }
    error_tables = minimal_dimensions() | {
        "dim_customer": [customer(1), customer(1)],
        "fact_sales": [line(3, quantity=0)],
    }
    assert rows(
        queries.publish_after_gate(spark, landing(**warning_tables), str(tmp_path))
    ) == [(60, 59, 0, 1, "", True, 2)]
    assert rows(
        queries.publish_after_gate(spark, landing(**error_tables), str(tmp_path))
    ) == [(60, 58, 2, 0, "dim_customer,fact_sales", False, 0)]
    release = current_release(spark, str(tmp_path))
    assert set(release) == set(TABLES)
    assert rows(release["fact_sales"], "sales_key") == [(1,), (2,)]
    assert pq.read_table(tmp_path / "checks").num_rows == 2 * 60


def test_quality_gate_supports_custom_tables_and_checks(spark, tmp_path):
    outcome, release = publish_if_valid(
        spark, {"ids": spark.range(5)}, str(tmp_path), [in_range("ids", "id", 1)]
    )
    assert (outcome.total_checks, outcome.blocking_tables, release) == (1, "ids", None)


def test_crashed_refresh_restarts_when_input_changes(
    spark, landing, tmp_path, monkeypatch
):
    landing_dir = landing(**minimal_dimensions(), sales_extract=[delivered(line(1))])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "write_reports", stop)
        queries.full_refresh(spark, landing_dir, str(tmp_path))
    write_feed(
        Path(landing_dir) / "sales_extract.parquet",
        "sales_extract",
        [delivered(line(1))] * 2,
    )
    assert rows(
        queries.full_refresh(spark, landing_dir, str(tmp_path)),
        "stage_number",
        "status",
        "items",
    ) == [(1, OK, 2), (2, FAILED, 60), (3, SKIPPED, None), (4, SKIPPED, None)]


def test_cancelled_job_is_not_marked_failed_and_resumes_at_same_stage(spark, tmp_path):
    def run_forever() -> StageResult:
        spark.sparkContext.setJobGroup("endless", "runs until it is cancelled")
        return StageResult(
            OK, spark.range(0, 10**15, 1, 1).filter("hash(id) = 0").count()
        )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_stages,
            spark,
            {"first": lambda: StageResult(OK, 1), "second": run_forever},
            str(tmp_path),
        )
        while not future.done():
            time.sleep(0.2)
            spark.sparkContext.cancelJobGroup("endless")
    assert "cancelled" in str(future.exception())
    resumed = run_stages(
        spark, {"first": stop, "second": lambda: StageResult(OK, 2)}, str(tmp_path)
    )
    assert resumed == {"first": StageResult(OK, 1), "second": StageResult(OK, 2)}


@pytest.mark.parametrize(("moves", "old", "new"), [(0, 5, 0), (7, 0, 2)])
def test_crash_never_leaves_mix_of_old_and_new_reports(
    spark, empty_dir, tmp_path, monkeypatch, moves, old, new
):
    for name in reports.REPORT_SCHEMAS:
        (tmp_path / f"{name}.csv").mkdir()
        (tmp_path / f"{name}.csv" / "earlier.csv").touch()
    moves_before_crash = iter([reports.move] * moves)
    monkeypatch.setattr(
        reports, "move", lambda *args: next(moves_before_crash, stop)(*args)
    )
    with pytest.raises(SimulatedCrash):
        queries.write_kpi_reports(spark, empty_dir, str(tmp_path))
    assert [
        len(list(tmp_path.glob(f"*.csv/{pattern}")))
        for pattern in ("earlier.csv", "part-*")
    ] == [old, new]


def test_quality_gate_rejects_missing_column_not_covered_by_checks(
    spark, sound_dir, tmp_path
):
    star = dict(clean_dimensions(read_landed_star(spark, sound_dir)))
    with pytest.raises(
        SchemaError, match="fact_sales lacks declared columns: target_amount"
    ):
        publish_if_valid(
            spark,
            star | {"fact_sales": star["fact_sales"].drop("target_amount")},
            str(tmp_path),
        )


def test_merge_skips_quarantined_changes_and_is_idempotent(spark, landing, tmp_path):
    february = datetime(2023, 2, 1)
    march = datetime(2023, 3, 1)
    changes = [
        line(1, 150, updated_at=february),
        line(1, -5, updated_at=march),
        line(3, 30),
        line(4, updated_at=None),
    ]
    existing = [line(1), line(2), line(2), line(5, quantity=0)]
    landing_dir = landing(
        **minimal_dimensions(),
        fact_sales=existing,
        sales_extract=list(map(delivered, changes)),
    )
    for expected in [(100, 180, "RED", 1, 1, 2, 2), (180, 180, "RED", 0, 0, 2, 2)]:
        assert rows(queries.merge_after_gate(spark, landing_dir, str(tmp_path)))[0] == (
            "KPI-001",
            *expected,
        )
    quarantined_df = current_release(spark, str(tmp_path / "published"))[
        QUARANTINED_CHANGES
    ]
    assert rows(quarantined_df, "source_row", "reason") == [
        (2, "range.unit_price in [0.01, None]"),
        (4, "no_time_of_change"),
    ]


def test_reconciliation_fails_when_load_loses_a_line(spark, sound_dir):
    raw = read_raw_star(spark, sound_dir)
    processed = dict(clean_star(raw))
    processed["fact_sales"] = processed["fact_sales"].filter("sales_key <> 7")
    with pytest.raises(LoadImbalance, match="line_count of raw differs by 1"):
        require_reconciled_totals(summarize_load_stages(raw["fact_sales"], processed))


def test_transform_parses_custom_date_formats(spark, landing, tmp_path):
    tables = minimal_dimensions() | {
        "dim_date": [day("2023-01-15", full_date="15.1.2023")],
        "sales_extract": [delivered(line(1), created_at="14/01/2023 09:30")],
    }
    formats = {
        "full_date": ["d.M.yyyy"],
        "created_at": ["dd/MM/yyyy", "dd/MM/yyyy HH:mm"],
        "updated_at": ["d.M.yyyy"],
    }
    transform(
        spark,
        read_raw_star(spark, landing(**tables)),
        str(tmp_path),
        date_formats=formats,
    )
    processed = read_processed(spark, str(tmp_path))
    assert rows(processed["dim_date"], "full_date") == [(date(2023, 1, 15),)]
    timestamps = rows(processed["fact_sales"], "created_at", "updated_at")
    assert timestamps == [(datetime(2023, 1, 14, 9, 30), datetime(2023, 1, 15, 12))]


def test_stage_error_skips_downstream_stages_and_next_run_restarts(spark, tmp_path):
    stages = {
        "first": lambda: StageResult(OK, 1, 0),
        "second": lambda: 1 / 0,
        "third": stop,
    }
    assert run_stages(spark, stages, str(tmp_path)) == {
        "first": StageResult(OK, 1, 0),
        "second": StageResult(FAILED, error="division by zero"),
        "third": StageResult(SKIPPED),
    }
    fixed_stages = dict.fromkeys(stages, lambda: StageResult(OK, 2, 0))
    assert run_stages(spark, fixed_stages, str(tmp_path)) == dict.fromkeys(
        stages, StageResult(OK, 2, 0)
    )


def test_reports_overwrite_previous_output_and_are_sorted(spark, odd_dir, tmp_path):
    (tmp_path / "kpi_results.csv").mkdir()
    (tmp_path / "kpi_results.csv" / "earlier.csv").write_text("kpi_id\nKPI-001\n")
    queries.write_kpi_reports(spark, odd_dir, str(tmp_path))

    scorecard = read_csv_report(tmp_path, "kpi_results")
    assert [row["kpi_id"] for row in scorecard] == [
        f"KPI-{number:03d}" for number in range(1, 11)
    ]
    assert len({row["calculated_at"] for row in scorecard}) == 1
    months = [
        (int(row["year"]), int(row["month_number"]))
        for row in read_csv_report(tmp_path, "kpi_monthly_trend")
    ]
    assert months == sorted(months)
    for name in ("top_products", "top_customers", "regional_performance"):
        revenues = [Decimal(row["revenue"]) for row in read_csv_report(tmp_path, name)]
        assert len(revenues) > 1 and revenues == sorted(revenues, reverse=True)


def test_every_raw_row_is_published_or_quarantined(spark, odd_dir, tmp_path):
    release = publish_with_quarantine(
        spark, read_raw_star(spark, odd_dir), str(tmp_path)
    )
    quarantined_rows = read_stored_rows(release[QUARANTINE])
    assert all(row["reason"] for row in quarantined_rows)
    for name, raw_df in read_raw_star(spark, odd_dir).items():
        output_rows = read_stored_rows(release[name]) + [
            row for row in quarantined_rows if row["table_name"] == name
        ]
        assert sorted(row["source_row"] for row in output_rows) == sorted(
            row["source_row"] for row in read_stored_rows(raw_df)
        )


def test_fact_partitioned_by_month_has_sorted_files_and_supports_pruning(
    spark, sound_dir, tmp_path
):
    fact_df = write_fact_by_month(
        spark, read_landed_star(spark, sound_dir), str(tmp_path)
    )
    march_keys = []
    for path in tmp_path.glob("*/year_month=*/*.parquet"):
        keys = [
            tuple(row.values())
            for row in pq.ParquetFile(path).read(FILE_SORT_ORDER[1:]).to_pylist()
        ]
        assert keys == sorted(keys)
        if path.parent.name == "year_month=202203":
            march_keys += keys
        else:
            # Corrupt the other partitions so the query fails unless they are pruned.
            path.write_bytes(b"unreadable")
    assert march_keys and rows(
        fact_df.filter("year_month = 202203"), *FILE_SORT_ORDER[1:]
    ) == sorted(march_keys)
