"""Test reports and analyses against hand-calculated results for six order lines."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from math import log

import pytest

from tallystar.dashboard.filters import Selection
from tallystar.registry import discover_queries
from tallystar.session import run_concurrently
from tests.compare import assert_same_rows
from tests.landing import (
    customer,
    day,
    delivered,
    employee,
    line,
    product,
    region,
    write_landing,
)

DEC_15, JAN_15, JAN_17, JAN_31, MAR_01 = map(
    date.fromisoformat,
    ("2022-12-15", "2023-01-15", "2023-01-17", "2023-01-31", "2023-03-01"),
)

FIELDS = "order_id date_key product_key customer_key region_key quantity gross_margin cogs target_amount discount_pct"
LINES = [
    line(key, sales, **dict(zip(FIELDS.split(), values)))
    for key, sales, *values in [
        (1, 200, "A", 20221215, 1, 1, 1, 2, 100, 100, 200, 0),
        (2, 360, "B", 20230115, 1, 1, 1, 3, 90, 270, 400, "0.10"),
        (3, 40, "B", 20230115, 4, 1, 1, 1, 30, 10, 100, "0.20"),
        (4, 100, "C", 20230131, 2, 2, 2, 1, 50, 50, 50, 0),
        (5, 300, "D", 20230301, 2, 2, 1, 4, 30, 270, 500, "0.50"),
    ]
] + [
    line(6, 1000, order_id="E", product_key=9, customer_key=4, order_status="Cancelled")
]

# The extract delivers every line on 15 January, and cancels the first two days later.
TABLES = {
    "dim_date": [day(str(full_date)) for full_date in (DEC_15, JAN_15, JAN_31, MAR_01)],
    "dim_product": [product(1), product(2), product(4)],
    "dim_customer": [
        customer(1),
        customer(2),
        customer(4),
        customer(14),
        customer(1, customer_name="Renamed"),
    ],
    "dim_employee": [employee(1)],
    "dim_region": [region(1), region(2), region(1)],
    "fact_sales": LINES,
    "sales_extract": [
        *map(delivered, LINES),
        delivered(
            LINES[0]
            | {"order_status": "Cancelled", "updated_at": datetime(2023, 1, 17, 6)}
        ),
    ],
    "inventory_snapshots": [
        {"date_key": date_key, "product_key": key, "inventory_value": value}
        for date_key, key, value in [
            (20230115, 1, 100),
            (20230115, 1, 150),
            (20230115, 2, 50),
            (20230301, 1, 400),
        ]
    ],
}

# Maps each query name to the columns to compare, followed by all expected rows.
EXPECTED = {
    "monthly_trend": (
        "year month_number revenue gross_margin cogs orders customers gross_margin_pct avg_discount revenue_growth_mom",
        (2022, 12, 200, 100, 100, 1, 1, 50.0, 0.0, None),
        (2023, 1, 500, 170, 330, 2, 2, 34.0, 0.1, 150.0),
        (2023, 3, 300, 30, 270, 1, 1, 10.0, 0.5, -40.0),
    ),
    "top_customers": (
        "position customer_key revenue orders customer_name segment avg_order_value",
        (1, 1, 600, 2, "Firm 1", "Mid-Market", 300.0),
        (2, 2, 400, 2, "Firm 2", "SMB", 200.0),
    ),
    "regional_performance": (
        "position region revenue orders customers target revenue_share_pct gross_margin_pct target_attainment_pct",
        (1, "Amber Coast", 900, 3, 2, 1200, 90.0, 27.78, 75.0),
        (2, "Far Straits", 100, 1, 1, 50, 10.0, 50.0, 200.0),
    ),
    "recent_months_vs_peak": (
        "year month_number revenue growth_pct ratio_to_peak",
        (2022, 12, 200, None, 0.4),
        (2023, 1, 500, 150.0, 1.0),
        (2023, 3, 300, -40.0, 0.6),
    ),
    "load_summary": (
        "total_rows eligible_rows revenue avg_gross_margin_pct orders customers products first_date last_date",
        (6, 5, 1000, 42.0, 4, 2, 3, DEC_15, MAR_01),
    ),
    "raw_control_totals": (
        "received_date row_count revenue orders",
        (None, 7, 2200, 5),
        (JAN_15, 6, 2000, 5),
        (JAN_17, 1, 200, 1),
    ),
    "reconcile_load": (
        "stage line_count revenue orders customers products avg_gross_margin_pct",
        ("raw", 7, 2200, 5, 3, 4, None),
        ("orphan", 1, 1000, 1, 1, 1, None),
        ("null_measure", 0, 0, 0, 0, 0, None),
        ("written", 6, 1200, 4, 2, 3, 260 / 6),
        ("cancelled", 1, 200, 1, 1, 1, 50.0),
        ("eligible", 5, 1000, 4, 2, 3, 42.0),
    ),
    "customer_acquisition_rate": (
        "year month_number new_customers total_customers acquisition_rate_pct",
        (2020, 2, 1, 1, 100.0),
        (2020, 3, 2, 3, 200 / 3),
        (2020, 5, 1, 4, 25.0),
    ),
    "inventory_turnover": (
        "year snapshots average_inventory cogs turnover",
        (2023, 2, 300.0, 600, 2.0),
    ),
    "monthly_kpi_alerts": (
        "region_key kpi_id month_number value previous_status rag_status",
        (1, "KPI-002", 1, 30.0, "GREEN", "AMBER"),
        (1, "KPI-005", 1, 80.0, "GREEN", "AMBER"),
        (1, "KPI-007", 1, 15.0, "GREEN", "AMBER"),
        (1, "KPI-002", 3, 10.0, "AMBER", "RED"),
        (1, "KPI-005", 3, 60.0, "AMBER", "RED"),
        (1, "KPI-007", 3, 50.0, "AMBER", "RED"),
    ),
    "filtered_overview": (
        "filter_name line_count revenue orders customers",
        ("none", 5, 1000, 4, 2),
        ("date", 4, 800, 3, 2),
        ("region", 4, 900, 3, 2),
        ("segment", 2, 400, 2, 1),
        ("all", 1, 300, 1, 1),
    ),
    "monthly_chart_series": (
        "year month_number revenue average_revenue target_attainment_pct gross_margin_pct growth_pct",
        (2022, 12, 200, 1000 / 3, 100.0, 50.0, None),
        (2023, 1, 500, 1000 / 3, 1000 / 11, 34.0, 150.0),
        (2023, 3, 300, 1000 / 3, 60.0, 10.0, -40.0),
    ),
    "region_kpi_table": (
        "is_total region position revenue target gross_margin_pct target_attainment_pct orders color",
        (False, "Amber Coast", 1, 900, 1200, 250 / 9, 75.0, 3, "red"),
        (False, "Far Straits", 2, 100, 50, 50.0, 200.0, 1, "green"),
        (True, None, None, 1000, 1250, 30.0, 80.0, 4, "yellow"),
    ),
    "price_volume_bridge": (
        "category year revenue_change volume_effect price_effect assortment_effect",
        ("Category 1", 2023, 200, 100.0, 60.0, 40),
    ),
    "daily_revenue_to_date": (
        "region_key full_date revenue month_to_date year_to_date trailing_28_days",
        (1, DEC_15, 200, 200, 200, 200),
        (1, JAN_15, 400, 400, 400, 400),
        (1, JAN_31, 0, 400, 400, 400),
        (1, MAR_01, 300, 300, 700, 300),
        (2, DEC_15, 0, 0, 0, 0),
        (2, JAN_15, 0, 0, 0, 0),
        (2, JAN_31, 100, 100, 100, 100),
        (2, MAR_01, 0, 0, 100, 0),
    ),
    "customer_cohort_retention": (
        "cohort_month months_since active_customers cohort_size revenue retention_pct",
        (date(2022, 12, 1), 0, 1, 1, 200, 100.0),
        (date(2022, 12, 1), 1, 1, 1, 400, 100.0),
        (date(2023, 1, 1), 0, 1, 1, 100, 100.0),
        (date(2023, 1, 1), 2, 1, 1, 300, 100.0),
    ),
    "discount_response": (
        "category line_count intercept slope",
        ("Category 1", 3, log(6) / 3 + log(2) / 2, -5 * log(2)),
        ("Category 2", 2, 0.0, 2 * log(4)),
    ),
    "dq_orphan_keys": (
        "column_name key_value line_count revenue",
        ("product_key", 9, 1, 0),
    ),
    "dq_repeated_keys": (
        "table_name key_value row_count variants",
        ("dim_customer", 1, 2, 2),
        ("dim_region", 1, 2, 1),
    ),
    "status_backlog_by_day": (
        "status_date order_status entered exited closing_lines",
        (JAN_15, "Delivered", 5, 0, 5),
        (JAN_15, "Cancelled", 1, 0, 1),
        (JAN_17, "Delivered", 0, 1, 4),
        (JAN_17, "Cancelled", 1, 0, 2),
    ),
    "backfill_daily_kpis": (
        "refresh_date line_count revenue orders customers gross_margin_pct target_attainment_pct avg_order_value",
        (date(2023, 1, 16), 5, 1000, 4, 2, 30.0, 80.0, 250.0),
        (JAN_17, 4, 800, 3, 2, 25.0, 8000 / 105, 800 / 3),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    landing_dir = write_landing(tmp_path_factory.mktemp("by-hand"), TABLES)
    queries = discover_queries()
    selection = Selection(last_months=2, regions=["Amber Coast"], segments=["SMB"])
    queries["filtered_overview"] = partial(
        queries["filtered_overview"], selection=selection
    )

    def run_query(name: str) -> list:
        return (
            queries[name](spark, landing_dir)
            .select(*EXPECTED[name][0].split())
            .collect()
        )

    return run_concurrently(spark, run_query, EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(results, name):
    assert_same_rows(results[name], EXPECTED[name][1:])
