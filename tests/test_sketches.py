"""Tests comparing sketch estimates with exact results, on sample tables that exceed sketch capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallystar.analysis import queries
from tests.compare import sort_rows, rows, fetch_sql_rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dir, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(sample_dir / "sf0.1")


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing a tolerance of 5% or 2 (whichever is larger) in the last two columns."""
    assert [row[:-2] for row in estimated] == [row[:-2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[-2:] == pytest.approx(
            exact_row[-2:], rel=0.05, abs=2
        ), exact_row


def test_approx_cube_counts_are_within_tolerance(spark, data_dir):
    exact = sort_rows(fetch_sql_rows("exact_drill_counts", data_dir))
    assert_close_counts(rows(queries.approx_drill_counts(spark, data_dir)), exact)


def test_rolling_customer_counts_are_deduplicated_across_months(spark, data_dir):
    exact = sort_rows(fetch_sql_rows("exact_rolling_customers", data_dir))
    assert_close_counts(rows(queries.approx_rolling_customers(spark, data_dir)), exact)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_channel = dict(fetch_sql_rows("sorted_order_values", data_dir))
    channel_stats = queries.approx_order_value_percentiles(spark, data_dir).collect()
    assert {row.channel: row.orders for row in channel_stats} == {
        key: len(v) for key, v in values_by_channel.items()
    }
    for row in channel_stats:
        values = values_by_channel[row.channel]
        tolerance = 0.002 * row.orders + 1
        assert row.avg_order_value == pytest.approx(
            float(sum(values) / len(values)), rel=1e-12
        )
        for percentile in (25, 50, 75, 90, 99):
            min_rank = bisect_left(values, row[f"p{percentile}"]) + 1
            max_rank = bisect_right(values, row[f"p{percentile}"])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * row.orders
                <= max_rank + tolerance
            )


def test_finds_all_frequent_keys_and_excludes_rare_keys(spark, data_dir):
    frequencies = fetch_sql_rows("key_frequencies", data_dir)
    exact = {(column, key): count for column, key, count, _ in frequencies}
    total = frequencies[0][-1]
    estimated = {
        (row.column_name, row.key_value): row
        for row in queries.approx_frequent_keys(spark, data_dir).collect()
    }
    assert (
        estimated.keys()
        >= {key for key, count in exact.items() if count >= 0.01 * total}
        != set()
    )
    for key, row in estimated.items():
        assert row.total_lines == total and exact[key] >= 0.005 * total
        assert abs(row.estimated_lines - exact[key]) <= 0.002 * total
