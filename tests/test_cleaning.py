"""Test cleaning, pricing and calendar generation against hand-calculated rows."""

from __future__ import annotations

import time
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Observation

from tallystar.cleaning import queries
from tallystar.cleaning.calendar import build_calendar
from tallystar.cleaning.pricing import PRICED_COLUMNS
from tests.compare import assert_matches_sql, rows
from tests.landing import day, delivered, minimal_dimensions, line, product


def test_unparseable_date_raises_even_in_dropped_row(spark, landing):
    landing_dir = landing(
        dim_date=[day("2023-01-15"), day("2023-01-15", full_date="15.01.2023")]
    )
    with pytest.raises(
        SparkRuntimeException, match="unreadable full_date: '15.01.2023'"
    ):
        queries.clean_dim_date(spark, landing_dir).count()


def test_products_missing_either_price_are_dropped_and_counted(spark, landing):
    catalog = [
        product(1),
        product(2, unit_cost="n/a"),
        product(3, list_price=None),
        product(4, list_price="-1"),
    ]
    metrics = Observation()
    assert rows(
        queries.clean_dim_product(spark, landing(dim_product=catalog), metrics),
        "product_key",
    ) == [(1,), (4,)]
    assert metrics.get == {"rows_read": 4, "unpriced_rows": 2}


def test_every_line_is_cleaned_or_rejected_with_reason(spark, landing):
    amounts = {
        "quantity": 5,
        "unit_price": 1350,
        "discount_pct": "0.10",
        "gross_margin": 1825,
        "target_amount": 6000,
    }
    extract = [
        delivered(line(1, 6075, **amounts)),
        delivered(line(2, 0, order_status="Cancelled")),
        delivered(line(3, product_key=2, region_key=None), cogs="n/a"),
        delivered(line(4), quantity="2.5"),
    ]
    catalog = [product(1), product(1), product(2, list_price="")]
    landing_dir = landing(
        **minimal_dimensions() | {"dim_product": catalog, "sales_extract": extract}
    )
    metrics = Observation()

    derived_columns = (
        "gross_margin_pct",
        "target_attainment_pct",
        "discount_impact",
        "is_revenue_eligible",
    )
    assert rows(
        queries.clean_fact_sales(spark, landing_dir, metrics),
        "sales_key",
        *derived_columns,
    ) == [
        (1, 30.04, 101.25, 675, True),
        (2, None, None, 0, False),
    ]
    assert metrics.get == {"rows_read": 4, "orphan_rows": 1, "null_measure_rows": 1}
    assert rows(
        queries.rejected_sales_lines(spark, landing_dir),
        "sales_key",
        "reason",
        "bad_columns",
    ) == [
        (3, "orphan", "product_key,region_key,cogs"),
        (4, "null_measure", "quantity"),
    ]


def test_rejects_same_lines_with_auto_broadcast_disabled(spark, odd_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        queries.rejected_sales_lines(spark, odd_dir), "rejected_sales_lines", odd_dir
    )


def test_pricing_rounds_each_step_and_returns_null_on_overflow(spark, landing):
    order = {
        "product_key": 1,
        "quantity": 3,
        "discount_pct": "0.10",
        "target_factor": "1.05",
    }
    landing_dir = landing(
        dim_product=[
            product(1, list_price="?"),
            product(1, list_price="10.10"),
            product(2, list_price="99999999"),
        ],
        unpriced_lines=[
            order,
            order | {"product_key": 2, "quantity": 2_000_000},
            order | {"product_key": 9},
        ],
    )
    assert rows(queries.price_order_lines(spark, landing_dir), *PRICED_COLUMNS) == [
        tuple(map(Decimal, ("9.60", "25.92", "60.00", "-34.08", "27.22"))),
        (Decimal("94999999.05"), None, 60_000_000, None, None),
    ]


def test_malformed_csv_records_are_flagged_not_repaired(spark, landing):
    # Synthetic records, deliberately malformed.
    texts = [
        "header",
        '1,C,"x ""y"",\nz",NA',
        "",
        '2,"open',
        '3,a"b',
        "4,2,3,4,5,6,7,8,9",
        ' 5,"null",a\\b',
    ]
    landing_dir = landing(
        customer_csv_records=[
            {"file_name": "a.csv", "record_text": text} for text in texts
        ]
    )
    columns = (
        "source_row",
        "is_malformed",
        "customer_key",
        "customer_id",
        "customer_name",
        "segment",
    )
    assert rows(queries.parse_customer_csv(spark, landing_dir), *columns) == [
        (2, False, 1, "C", 'x "y",\nz', None),
        *((source_row, True, None, None, None, None) for source_row in (4, 5, 6)),
        (7, False, None, None, "a\\b", None),
    ]


def test_calendar_matches_python_across_leap_year_boundaries(spark):
    start = date(2023, 12, 20)
    holidays = ["02-29", "01-01"]
    calendar = (
        build_calendar(spark, start, start + timedelta(days=399), holidays)
        .orderBy("date_key")
        .collect()
    )
    assert [row.asDict() for row in calendar] == [
        day(
            str(dt),
            full_date=dt,
            is_weekend=dt.weekday() >= 5,
            is_holiday=f"{dt:%m-%d}" in holidays,
        )
        for dt in (start + timedelta(days=offset) for offset in range(400))
    ]


def test_dropped_row_counts_are_logged_by_default(spark, landing, caplog):
    queries.clean_dim_product(
        spark, landing(dim_product=[product(1), product(2, unit_cost=None)])
    ).collect()
    message = "products dropped: {'rows_read': 2, 'unpriced_rows': 1}"
    deadline = time.monotonic() + 30
    while message not in caplog.text and time.monotonic() < deadline:
        time.sleep(0.05)
    assert message in caplog.text


def test_parse_mixed_dates_uses_first_fully_matching_format(spark, landing):
    expected = {
        " 2020-02-29 ": (1, datetime(2020, 2, 29)),
        "2023-03-12 02:30:00": (2, datetime(2023, 3, 12, 2, 30)),
        "1582-10-10T23:59:59": (3, datetime(1582, 10, 10, 23, 59, 59)),
        "03/04/2020": (4, datetime(2020, 4, 3)),
        "31/12/2020 07:05": (5, datetime(2020, 12, 31, 7, 5)),
    }
    # Synthetic dates, deliberately invalid or malformed.
    invalid = [
        "30/02/2020",
        "3/4/2020",
        "0000-01-01",
        "2020-01-01 24:00:00",
        "2020-01-01 23:59:60",
        "\t2020-01-01",
    ]
    expected |= dict.fromkeys([*invalid, "2020-01-01\n", "", None], (None, None))
    landing_dir = landing(
        dim_product=[product(1, launch_date=text) for text in expected]
    )
    assert {
        row[3]: row[4:]
        for row in queries.parse_mixed_dates(spark, landing_dir).collect()
    } == expected
    with pytest.raises(ValueError, match="cannot read 'yy'"):
        queries.parse_mixed_dates(spark, landing_dir, {"launch_date": ["dd/MM/yy"]})
