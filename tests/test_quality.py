"""Tests for data quality checks: violation counts per check type and suite-level results."""

from __future__ import annotations

from collections import Counter

import pytest

from tallystar.cleaning.star import reporting_star
from tallystar.model import SchemaError
from tallystar.quality import audits, checks, queries, repairs
from tallystar.quality.acceptance import ACCEPTANCE_BOUNDS, acceptance
from tallystar.quality.conformance import check_schema_conformance
from tallystar.quality.suites import GATE_CHECKS
from tallystar.sources.feeds import read_landed_star
from tests.compare import rows
from tests.landing import customer, day, employee, minimal_dimensions, line, product


def test_quality_gate_has_sixty_unique_checks_including_three_warnings():
    assert len({(check.table, check.name) for check in GATE_CHECKS}) == 60
    assert Counter(check.severity for check in GATE_CHECKS) == {
        checks.ERROR: 57,
        checks.WARNING: 3,
    }


def test_null_handling_per_check_type(frame):
    star = {
        "t": frame(
            "key int, quarter string",
            [(1, "Q1"), (1, "Q5"), (None, "Q5"), (None, None), (7, "it's")],
        ),
        "parent": frame("key int", [(1,), (1,), (None,)]),
    }
    expected_violations = {
        checks.not_null("t", "key")[0]: 2,
        checks.unique_key("t", "key"): 2,
        checks.foreign_key("t", "key", "parent"): 3,
        checks.foreign_key("t", "key", "parent", nulls_fail=False): 1,
        checks.in_range("t", "key", 1, 7): 0,
        checks.in_range("t", "key", high=6, nulls_fail=True): 3,
        checks.one_of("t", "quarter", ["Q1", "it's"], "rows"): 3,
        checks.implies("t", "key", "quarter = 'Q5'", "key > 0", "implied"): 1,
        checks.known_values("t", "quarter", ["Q1", "it's"], "values"): 2,
    }
    results = (
        checks.evaluate_checks(star, list(expected_violations))
        .orderBy("position")
        .collect()
    )
    assert [result.row_count for result in results] == list(
        expected_violations.values()
    )
    assert [result.message for result in results if result.passed] == ["OK"]
    assert results[-1].message == "2 unknown values of quarter: Q5, null"


def test_rate_equal_to_threshold_fails(spark, landing):
    lines = [line(key) for key in range(98)] + [
        line(98, employee_key=None),
        line(99, gross_margin=99),
    ]
    lines[0]["unit_price"] = "100.99"
    star = read_landed_star(spark, landing(fact_sales=lines))
    assert rows(audits.check_null_rates(star).filter("NOT passed")) == [
        ("employee_key", 1, 0.01, False)
    ]
    assert rows(audits.reconcile_amounts(star)) == [
        ("gross_margin", 100, 1, 0.99, False),
        ("sales_amount", 100, 0, 1.0, True),
    ]


def test_order_consistency_treats_null_as_distinct_value_and_line_number(
    spark, landing
):
    lines = [
        line(order_id="sound", line_number=number)
        for number in (None, 0, 64, -1, 63, -64)
    ]
    lines += [
        line(order_id="odd", line_number=None, channel=channel)
        for channel in ("Direct", None)
    ]
    lines += [
        line(order_id="unknown", line_number=n, order_status=status)
        for n, status in enumerate(("Held", "held"))
    ]
    lines += [
        line(order_id="long", line_number=number, channel="Phone")
        for number in (5, 5, 200, 200, 264)
    ]
    sales_df = read_landed_star(spark, landing(fact_sales=lines))["fact_sales"]
    assert rows(repairs.find_inconsistent_orders(sales_df)) == [
        ("long", 5, "", 2),
        ("odd", 2, "channel", 1),
        ("unknown", 2, "order_status", 0),
    ]


def test_sale_is_premature_only_before_a_known_start_date(spark, landing):
    tables = minimal_dimensions() | {
        "dim_date": [day("2023-01-15"), day("2023-01-18")],
        "fact_sales": [line(1), line(2, date_key=None), line(3, date_key=20230118)],
        "dim_product": [product(1, launch_date="2023-01-18")],
        "dim_customer": [customer(1, acquisition_date="2023-01-15")],
        "dim_employee": [employee(1, hire_date="unknown")],
    }
    assert rows(
        audits.check_premature_sales(reporting_star(spark, landing(**tables)))
    ) == [
        ("acquisition_date", 2, 0, 0, True),
        ("hire_date", 0, 0, None, True),
        ("launch_date", 2, 1, -3, False),
    ]


def test_schema_conformance_reports_missing_table_or_column(spark, sound_dir):
    star = dict(read_landed_star(spark, sound_dir))
    with pytest.raises(SchemaError, match="dim_customer lacks declared columns: email"):
        check_schema_conformance(
            star | {"dim_customer": star["dim_customer"].drop("email")}
        )
    del star["dim_region"]
    with pytest.raises(SchemaError, match="dim_region is missing"):
        check_schema_conformance(star)


def test_failure_message_lists_all_invalid_quarters(spark, landing):
    invalid_quarters = [f"X{number:03d}" for number in range(130)]
    date_rows = [
        day("2023-01-15", date_key=key, quarter=quarter)
        for key, quarter in enumerate(invalid_quarters)
    ]
    failures_df = queries.dq_suite_date(spark, landing(dim_date=date_rows)).filter(
        "NOT passed"
    )
    assert rows(failures_df, "message") == [
        (f"130 unknown values of quarter: {', '.join(invalid_quarters)}",)
    ]


def test_each_acceptance_test_can_fail(frame):
    kpis = [
        ("KPI-001", 0.0),
        ("KPI-002", 100.01),
        ("KPI-004", -1.0),
        ("KPI-005", None),
        ("KPI-007", -0.01),
    ]
    star = {
        "fact_sales": frame(
            "order_status string, is_revenue_eligible boolean",
            [("Cancelled", True)] * 999,
        ),
        "dim_date": frame("date_key bigint", []),
    }
    reports = {
        "kpi_results": frame("kpi_id string, value double", kpis),
        "kpi_monthly_trend": frame("year int", [(2023,)] * 11),
        "top_products": frame("position int", []),
        "regional_performance": frame("revenue_share_pct double", [(60.0,), (38.99,)]),
    }
    observed = [999, 0, 999, 5, 0, 100.01, -1, None, -0.01, 11, 0, 98.99]
    assert rows(acceptance(star, reports)) == sorted(
        zip(ACCEPTANCE_BOUNDS, observed, [False] * 12)
    )
