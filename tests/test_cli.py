"""Test the CLI end to end, starting from raw CSV files in the source system's format."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallystar.cli import main
from tallystar.sources.publication import current_release
from tests.landing import delivered, minimal_dimensions, line

pytestmark = pytest.mark.usefixtures("spark")


def write_raw_folder(raw_dir: Path, lines: list[dict]) -> str:
    raw_dir.mkdir()
    for name, records in (
        minimal_dimensions() | {"fact_sales": list(map(delivered, lines))}
    ).items():
        with (raw_dir / f"{name}.csv").open("w", newline="") as file:
            writer = csv.DictWriter(file, records[0])
            writer.writeheader()
            writer.writerows(records)
    return str(raw_dir)


def test_drill_down_reflects_load_and_valid_merge_but_not_invalid_merge(
    spark, tmp_path, caplog
):
    initial_dir = write_raw_folder(tmp_path / "first", [line(1, 100), line(2, 200)])
    updates_dir = write_raw_folder(
        tmp_path / "later",
        [line(2, 250, updated_at=datetime(2023, 2, 1)), line(3, 1000)],
    )
    processed_dir, published_dir, output_dir = (
        str(tmp_path / name) for name in ("processed", "published", "answer")
    )
    invalid_dir = write_raw_folder(
        tmp_path / "offending",
        [line(4), line(5, -500, quantity=0, order_status="On Hold")],
    )

    assert main(["transform", initial_dir, processed_dir, "--reconcile"]) == 0
    assert (
        "closing figures: total_rows=2, eligible_rows=2, revenue=300.00" in caplog.text
    )
    assert main(["publish", processed_dir, published_dir]) == 0
    assert main(["audit", published_dir, "--layout", "release"]) == 0
    assert main(["merge", invalid_dir, published_dir]) == 1
    assert current_release(spark, published_dir).number == 1
    assert main(["merge", updates_dir, published_dir]) == 0
    options = [
        "--layout",
        "release",
        "--depth",
        "1",
        "--measures",
        "revenue",
        "orders",
        "--output",
        output_dir,
    ]
    assert main(["drill", published_dir, "dim_region", *options]) == 0
    assert pq.read_table(output_dir).to_pylist() == [
        {"level": 0, "region": None, "revenue": 1350, "orders": 3},
        {"level": 1, "region": "Amber Coast", "revenue": 1350, "orders": 3},
    ]


def test_validate_prints_all_results_before_failing(odd_dir, capsys):
    assert main(["validate", odd_dir, "--layout", "landing"]) == 1
    stdout = capsys.readouterr().out
    assert (stdout.count("|ERROR"), stdout.count("|WARNING")) == (57, 3)


def test_audit_prints_all_results_before_failing(tmp_path, capsys):
    assert (
        main(
            [
                "transform",
                write_raw_folder(tmp_path / "raw", [line(1, channel="Phone")]),
                str(tmp_path),
            ]
        )
        == 0
    )
    assert main(["audit", str(tmp_path)]) == 1
    stdout = capsys.readouterr().out
    assert (stdout.count("|true"), stdout.count("|false")) == (25, 1)


def test_refresh_writes_no_reports_when_validation_fails(tmp_path):
    duplicate_key_dir = write_raw_folder(tmp_path / "raw", [line(1), line(1)])
    assert main(["refresh", duplicate_key_dir, str(tmp_path / "work")]) == 1
    assert {path.name for path in (tmp_path / "work").iterdir()} == {
        "processed",
        "checks",
        "journal",
    }


def test_missing_table_fails_command_and_logs_table_name(tmp_path, caplog):
    assert main(["measure", str(tmp_path)]) == 1
    assert "table fact_sales is missing" in caplog.text


@pytest.mark.parametrize(
    ("command", "options", "complaint"),
    [
        ("measure", ["--by", "colour"], "no table has the attribute"),
        ("drill", ["dim_date", "--depth", "0"], "at least one level"),
    ],
)
def test_invalid_query_exits_with_usage_error(
    sound_dir, caplog, command, options, complaint
):
    assert main([command, sound_dir, *options, "--layout", "landing"]) == 2
    assert complaint in caplog.text
