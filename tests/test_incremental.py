"""Test incremental merges: version precedence, partition rewrites, idempotency and crash recovery."""

from __future__ import annotations

from datetime import datetime

import pytest

from tallystar.cleaning.sales import cast_line_columns
from tallystar.incremental import queries
from tallystar.incremental.sales import merge_lines
from tallystar.model import DIM_CUSTOMER, FACT_SALES
from tallystar.sources.feeds import read_feed
from tallystar.sources.publication import DraftRelease, current_release, publish
from tests.compare import rows
from tests.faults import SimulatedCrash, stop
from tests.landing import (
    customer,
    day,
    delivered,
    minimal_dimensions,
    line,
    write_feed,
    write_landing,
)

LATER = datetime(2023, 2, 1)


@pytest.fixture
def changes_dir(tmp_path) -> str:
    """Write a two-file fact table and changes to one of its files, in a directory whose name needs escaping."""
    landing_dir = tmp_path / "landed 100%"
    landing_dir.mkdir()
    extract = [
        delivered(line(1, 111, updated_at=LATER)),
        delivered(line(1, 150, updated_at=LATER, date_key=20230201)),
        delivered(line(2, 999)),
        delivered(line(4, 40)),
        delivered(line(5, customer_key=9)),
    ]
    days = [day("2023-01-15"), day("2023-02-01"), day("2023-03-01")]
    write_landing(
        landing_dir,
        minimal_dimensions() | {"dim_date": days, "sales_extract": extract},
        without=[FACT_SALES.name],
    )
    fact_dir = landing_dir / "fact_sales.parquet"
    fact_dir.mkdir()
    write_feed(
        fact_dir / "january.parquet",
        FACT_SALES.name,
        [line(1), line(1, updated_at=None), line(2), line(None, 7)],
    )
    write_feed(
        fact_dir / "march.parquet", FACT_SALES.name, [line(3, 30, date_key=20230301)]
    )
    return str(landing_dir)


def test_upsert_applies_only_newer_versions_and_is_idempotent(
    spark, changes_dir, tmp_path
):
    root = str(tmp_path / "stored 100%")
    merged_df = queries.upsert_fact_sales(spark, changes_dir, root)
    assert rows(merged_df, "sales_key", "sales_amount", "action") == [
        (None, 7, "unchanged"),
        (1, 150, "updated"),
        (2, 100, "unchanged"),
        (3, 30, "unchanged"),
        (4, 40, "inserted"),
    ]

    rerun_df = queries.upsert_fact_sales(spark, changes_dir, root)
    assert rows(rerun_df) == [
        (*row, "unchanged") for row in rows(merged_df, *FACT_SALES.columns)
    ]


def test_merge_reads_only_affected_key_ranges_and_rewrites_only_updated_ones(
    spark, landing, tmp_path
):
    def merge(release, changes: list[dict]):
        draft = DraftRelease(release)
        extract_dir = landing(sales_extract=list(map(delivered, changes)))
        merge_lines(
            draft,
            cast_line_columns(read_feed(spark, extract_dir, "sales_extract")),
            keys_per_range=10,
        )
        return draft.commit()

    existing_df = read_feed(
        spark,
        landing(fact_sales=[line(key) for key in (None, 1, 2, 11, 21)]),
        FACT_SALES.name,
    )
    before = merge(publish(spark, str(tmp_path), {FACT_SALES.name: existing_df}), [])
    (unaffected_file,) = tmp_path.glob("data/*/range_of_10=1/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    # Temporarily corrupt the file so the merge fails if it reads this key range.
    unaffected_file.write_bytes(b"unreadable")
    after = merge(before, [line(1, 150, updated_at=LATER), line(22, 7)])
    unaffected_file.write_bytes(original_bytes)

    replaced_paths = set(before.parts[FACT_SALES.name]["paths"]) - set(
        after.parts[FACT_SALES.name]["paths"]
    )
    assert [path.rpartition("/")[2] for path in replaced_paths] == ["range_of_10=0"]
    assert dict(rows(after[FACT_SALES.name], "sales_key", "sales_amount")) == {
        None: 100,
        1: 150,
        2: 100,
        11: 100,
        21: 100,
        22: 7,
    }


def test_crashed_refresh_preserves_tables_and_completes_on_rerun(
    spark, changes_dir, tmp_path, monkeypatch
):
    root = str(tmp_path / "stored")
    commit = DraftRelease.commit
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            DraftRelease,
            "commit",
            lambda draft: stop() if "monthly_summary" in draft.base else commit(draft),
        )
        queries.refresh_changed_months(spark, changes_dir, root)
    assert rows(current_release(spark, root)[FACT_SALES.name], "sales_key") == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
    ]

    def run_refresh() -> list[tuple]:
        columns = ("month_number", "revenue_before", "revenue_after", "touched")
        return rows(queries.refresh_changed_months(spark, changes_dir, root), *columns)

    assert run_refresh() == [(1, 307, 147, True), (2, 0, 150, True), (3, 30, 30, False)]
    assert run_refresh() == [
        (1, 147, 147, False),
        (2, 150, 150, False),
        (3, 30, 30, False),
    ]


def test_customer_upsert_compares_cleaned_values_and_logs_skipped_records(
    spark, landing, tmp_path, caplog
):
    same_when_cleaned = ",".join(
        map(str, customer(1, customer_name=" FIRM 1", is_active="yes").values())
    )
    # Synthetic records; the last two are deliberately invalid.
    texts = [
        "header",
        same_when_cleaned,
        "2,C,earlier",
        "2,C,later",
        "4,C,new",
        '5,"open',
        "x,C,keyless",
    ]
    landing_dir = landing(
        dim_customer=[customer(1), customer(2), customer(3)],
        customer_csv_records=[
            {"file_name": "a.csv", "record_text": text} for text in texts
        ],
    )
    merged_df = queries.upsert_dim_customer(spark, landing_dir, str(tmp_path))
    assert rows(merged_df, "customer_key", "customer_name", "segment", "action") == [
        (1, "Firm 1", "Mid-Market", "unchanged"),
        (2, "Later", None, "updated"),
        (3, "Firm 3", "Startup", "unchanged"),
        (4, "New", None, "inserted"),
    ]
    assert "1 malformed, 1 without a key" in caplog.text
    rerun_df = queries.upsert_dim_customer(spark, landing_dir, str(tmp_path))
    assert rows(rerun_df) == [
        (*row, "unchanged") for row in rows(merged_df, *DIM_CUSTOMER.columns)
    ]
