"""Test measures, filters and drill-downs with options the standard datasets do not use."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from tallystar.cleaning.star import reporting_star
from tallystar.dashboard.datasets import revenue_by_country
from tallystar.dashboard.drill import drill
from tallystar.dashboard.filters import Selection, filter_star, filter_lines
from tallystar.dashboard.queries import drill_product
from tallystar.dashboard.tiles import executive_tiles
from tallystar.kpis.reports import monthly_trend
from tallystar.measures import GROWTH_MEASURE, query_measures
from tallystar.model import DIM_PRODUCT
from tallystar.operators.skew import split_hot
from tallystar.plans.dashboard import publish_dashboard
from tests.compare import assert_matches_sql, rows
from tests.landing import customer, day, line, product, region, write_landing


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    tables = {
        "dim_date": [
            day(text)
            for text in ("2022-03-31", "2022-04-01", "2023-03-31", "2023-06-01")
        ],
        "dim_product": [product(1), product(2)],
        "dim_customer": [customer(1, segment="smb"), customer(2, segment="Startup")],
        "dim_region": [region(1, region=" North "), region(2, region="South")],
        "fact_sales": [
            line(1, 100, date_key=20220331),
            line(2, 200, date_key=20220401, order_id="A", customer_key=2),
            line(
                3, 400, date_key=20220401, order_id="A", customer_key=2, product_key=2
            ),
            line(4, 900, date_key=20230331, region_key=2, product_key=None),
            line(5, 5000, date_key=20230601, order_status="Cancelled"),
        ],
    }
    return reporting_star(
        spark, write_landing(tmp_path_factory.mktemp("landing"), tables)
    )


@pytest.mark.parametrize(
    ("selection", "keys"),
    [
        (Selection(), [1, 2, 3, 4]),
        (Selection(last_months=12), [2, 3, 4]),
        (Selection(first_day=date(2022, 3, 31), last_day=date(2022, 4, 1)), [1, 2, 3]),
        (Selection(last_day=date(2022, 4, 30), last_months=1), [1, 2, 3]),
        (Selection(regions=["North"], segments=["SMB", "Enterprise"]), [1]),
    ],
)
def test_filters_combine_and_empty_selection_keeps_all_eligible_lines(
    star, selection, keys
):
    assert rows(filter_lines(star, selection), "sales_key") == [(key,) for key in keys]


def test_dataset_accepts_filtered_star(star):
    assert rows(
        revenue_by_country(filter_star(star, Selection(regions=["North"])))
    ) == [("Country 1", 700)]


def test_cancelled_lines_are_included_only_when_requested(star):
    by_segment_df = query_measures(
        star, ["segment"], ["revenue"], include_cancelled=True
    )
    assert rows(query_measures(star, [], ["revenue", "orders"])) == [(1600, 3)]
    assert rows(by_segment_df) == [("SMB", 6000), ("Startup", 600)]


def test_growth_uses_previous_available_month_in_same_group(star):
    growth_df = query_measures(
        star, ["segment", "year", "month_number"], [GROWTH_MEASURE]
    )
    assert rows(growth_df) == [
        ("SMB", 2022, 3, None),
        ("SMB", 2023, 3, 800),
        ("Startup", 2022, 4, None),
    ]


@pytest.mark.parametrize(
    ("by", "measures", "complaint"),
    [
        (["colour"], ["revenue"], "no table has the attribute 'colour'"),
        (["year"], ["profit"], "unknown measure 'profit'"),
        (["year"], [GROWTH_MEASURE], "needs year and month_number"),
        (
            ["year", "month_number", "full_date"],
            [GROWTH_MEASURE],
            "no finer date attribute",
        ),
    ],
)
def test_invalid_measure_query_raises_value_error(star, by, measures, complaint):
    with pytest.raises(ValueError, match=complaint):
        query_measures(star, by, measures)


def test_drill_down_counts_distinct_orders_per_node(star):
    assert rows(
        drill(star, DIM_PRODUCT, ["revenue", "orders", "products"], depth=1)
    ) == [
        (0, None, 1600, 3, 2),
        (1, None, 900, 1, 0),
        (1, "Category 1", 300, 2, 1),
        (1, "Category 2", 400, 1, 1),
    ]


def test_splitting_hot_keys_preserves_drill_down_results(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        "tallystar.dashboard.drill.split_hot", partial(split_hot, hot_rows=5)
    )
    assert_matches_sql(drill_product(spark, odd_dir), "drill_product", odd_dir)


def test_tile_period_ends_at_latest_sale_and_excludes_same_day_of_prior_year(star):
    tiles = {tile: tuple(values) for tile, *values in executive_tiles(star).collect()}
    assert tiles["revenue"] == (date(2023, 3, 31), 1500, 100, "red")
    assert tiles["avg_order_value"] == (date(2023, 3, 31), 750, 100, None)


def test_shorter_period_compares_revenue_to_prior_period_and_margin_to_prior_year(star):
    tiles = {
        row.tile: (row.value, row.comparison_value)
        for row in executive_tiles(star, months=3).collect()
    }
    assert tiles["revenue"] == (900, 0)
    assert tiles["gross_margin_pct"] == (100, 100)


def test_growth_uses_prior_months_outside_date_filter(star):
    recent = filter_star(star, Selection(first_day=date(2023, 1, 1)))
    assert rows(
        query_measures(recent, ["year", "month_number"], ["revenue", GROWTH_MEASURE])
    ) == [(2023, 3, 900, 50)]
    assert rows(
        monthly_trend(filter_star(recent, Selection(segments=["SMB"]))),
        "revenue_growth_mom",
    ) == [(800,)]


def test_date_range_filters_dashboard_but_not_comparison_periods(spark, star, tmp_path):
    datasets = publish_dashboard(
        spark, star, str(tmp_path), Selection(first_day=date(2023, 1, 1))
    )
    tiles = {
        row.tile: (row.value, row.comparison_value)
        for row in datasets["executive_tiles"].collect()
    }
    assert (tiles["revenue"], tiles["target_attainment_pct"]) == (
        (900, 100),
        (100, 1500),
    )
    assert rows(
        datasets["monthly_chart_series"], "revenue", "average_revenue", "growth_pct"
    ) == [(900, 900, 50)]
    assert rows(
        datasets["revenue_yoy_variance"], "year", "previous_revenue", "variance"
    ) == [(2023, 700, 200)]
    assert rows(datasets["region_kpi_table"], "region", "revenue", "orders") == [
        (None, 900, 1),
        ("South", 900, 1),
    ]
