"""Tests for the KPI scorecard and catalog against hand-calculated values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallystar.kpis import queries
from tallystar.kpis.catalog import CATALOG, Kpi, at_most, evaluate_kpis, parse_catalog
from tallystar.model import TOTAL_TYPE
from tests.compare import rows
from tests.landing import day, line

JANUARY = day("2023-01-15")
MARCH = day("2023-03-02")

SALES = [
    line(
        1,
        1000,
        order_id="A",
        gross_margin=400,
        cogs=600,
        target_amount=1200,
        discount_pct="0.05",
    ),
    line(
        2,
        500,
        order_id="A",
        gross_margin=100,
        cogs=400,
        target_amount=800,
        discount_pct="0.20",
        product_key=2,
    ),
    line(
        3,
        1600,
        order_id="B",
        gross_margin=740,
        cogs=860,
        date_key=MARCH["date_key"],
        employee_key=2,
    ),
    line(4, 9999, order_id="C", order_status="Cancelled", customer_key=3),
]


def test_scorecard_excludes_cancelled_lines_and_empty_months(spark, landing):
    scorecard = queries.kpi_scorecard(
        spark, landing(fact_sales=SALES, dim_date=[JANUARY, MARCH])
    )
    assert rows(scorecard, "kpi_id", "value", "rag_status") == [
        ("KPI-001", 3100, "RED"),
        ("KPI-002", 40, "GREEN"),
        ("KPI-003", 6.6667, "GREEN"),
        ("KPI-004", 1550, "AMBER"),
        ("KPI-005", 86.1111, "AMBER"),
        ("KPI-006", 2, "RED"),
        ("KPI-007", 8.3333, "GREEN"),
        ("KPI-008", 1550, "RED"),
        ("KPI-009", 1, "RED"),
        ("KPI-010", 100, "INFO"),
    ]


def test_rag_status_uses_unrounded_value_and_negative_denominator_returns_zero(
    spark, landing
):
    data_dir = landing(
        fact_sales=[line(1, 1_000_000, gross_margin="399999.99", target_amount=-5)],
        dim_date=[JANUARY],
    )
    results = {
        row.kpi_id: (row.value, row.rag_status)
        for row in queries.kpi_scorecard(spark, data_dir).collect()
    }
    assert results["KPI-002"] == (40, "AMBER")
    assert results["KPI-003"] == (0, "AMBER")
    assert results["KPI-005"] == (0, "RED")


def test_custom_catalog_sets_labels_and_thresholds_adds_measures_and_skips_unknown_ids(
    spark, landing
):
    common_fields = {
        "category": "Own",
        "unit": "currency",
        "formula": "text",
        "owner": "ignored",
    }
    entries = [
        {
            "id": "KPI-001",
            "name": "Turnover",
            "thresholds": {"good": {"operator": ">", "value": 3000}},
        },
        {
            "id": "COST",
            "name": "Cost",
            "measure": "cogs",
            "thresholds": at_most(100, 1000, 2000),
        },
        {"id": "KPI-099", "name": "Unknown"},
    ]
    catalog = parse_catalog(
        {"kpi_catalog": {"kpis": [entry | common_fields for entry in entries]}}
    )
    scorecard = queries.kpi_scorecard(spark, landing(fact_sales=SALES), catalog)
    assert rows(scorecard, "kpi_name", "value", "rag_status") == [
        ("Cost", 1860, "AMBER"),
        ("Turnover", 3100, "GREEN"),
    ]


def test_trillion_row_totals_do_not_overflow(frame):
    totals = frame(
        f"revenue {TOTAL_TYPE}, gross_margin {TOTAL_TYPE}",
        [(Decimal(3 * 10**18), Decimal(10**18))],
    )
    assert rows(evaluate_kpis(totals, CATALOG[:2], places=4), "kpi_id", "value") == [
        ("KPI-001", 3e18),
        ("KPI-002", 33.3333),
    ]
    assert rows(evaluate_kpis(totals, [], places=4)) == []


def test_unknown_measure_is_rejected():
    with pytest.raises(ValueError, match="unknown measure 'cog'"):
        Kpi("COST", "Cost", "Own", "currency", "text", measure="cog")


def test_top_products_is_limited_to_twenty_and_includes_unmatched_product_keys(
    spark, landing
):
    lines = [line(key, product_key=key) for key in range(25, 0, -1)] + [
        line(99, 5000, product_key=None)
    ]
    top_products_df = queries.top_products(spark, landing(fact_sales=lines))
    assert rows(top_products_df, "position", "product_key", "product_name") == [
        (key, key, None) for key in range(1, 21)
    ]
