"""Tests for the ML models: holdout accuracy, data leakage and handling of dirty data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, time
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tallystar.learning import queries
from tallystar.learning.clusters import RFM_FEATURES
from tallystar.learning.recommendations import (
    AssociationRuleParams,
    mine_association_rules,
)
from tallystar.session import run_concurrently
from tallystar.sources.feeds import read_feed
from tests.compare import assert_same_rows, rows, fetch_sql_rows
from tests.landing import (
    customer,
    day,
    line,
    generate_dirty_tables,
    product,
    region,
    write_landing,
)

CUTOFF = datetime.combine(queries.CUTOFF, time())
PREDICTION_QUERIES = (
    "cancellation_risk",
    "customer_churn_risk",
    "product_recommendations",
    "forecast_monthly_revenue",
)


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, tmp_path_factory) -> dict[str, str]:
    """Return dataset paths: sample, dirty, and dirty with all lines on or after the cutoff cancelled."""
    tables = generate_dirty_tables()
    for sale in tables["fact_sales"]:
        if sale["created_at"] and sale["created_at"] >= CUTOFF:
            sale["order_status"] = "Cancelled"
    modified_holdout_dir = write_landing(tmp_path_factory.mktemp("future"), tables)
    return {
        "sample": str(sample_dir / "sf0.1"),
        "odd": odd_dir,
        "other future": modified_holdout_dir,
    }


@pytest.fixture(scope="module")
def results(spark, folders) -> dict[tuple[str, str], list]:
    """Run the models concurrently and return their output rows, keyed by (model, dataset)."""
    cases = [(model, dataset) for dataset in folders for model in PREDICTION_QUERIES]
    cases += [
        (model, dataset)
        for dataset in ("sample", "odd")
        for model in ("customer_clusters", "unusual_sales_lines")
    ]
    return run_concurrently(
        spark,
        lambda case: getattr(queries, case[0])(spark, folders[case[1]]).collect(),
        cases,
    )


def area_under_curve(labels: list[bool], scores: list[float]) -> float:
    ranks = pd.Series(scores).rank()[labels]
    num_positives = sum(labels)
    return (ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def purchases(data_dir: str) -> tuple[dict[int, set[int]], dict[int, set[int]]]:
    """Return each customer's purchased products, split into training (before the cutoff) and holdout sets."""
    train_purchases = {}
    holdout_purchases = defaultdict(set)
    for is_before_cutoff, customer_key, products in fetch_sql_rows(
        "customer_purchases", data_dir
    ):
        (train_purchases if is_before_cutoff else holdout_purchases)[customer_key] = (
            set(products)
        )
    return train_purchases, holdout_purchases


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(results):
    _, _, labels, scores = map(list, zip(*results["cancellation_risk", "sample"]))
    assert area_under_curve(labels, scores) >= 0.70
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.03)


def test_churn_risk_meets_auc_threshold(results):
    _, _, labels, scores = map(list, zip(*results["customer_churn_risk", "sample"]))
    assert area_under_curve(labels, scores) >= 0.72


@pytest.mark.parametrize(
    ("model", "statement"),
    [
        ("cancellation_risk", "recent_orders"),
        ("customer_churn_risk", "earlier_customers"),
    ],
)
def test_risk_models_score_all_orders_and_customers_in_dirty_data(
    results, odd_dir, model, statement
):
    assert_same_rows(
        [row[:3] for row in results[model, "odd"]], fetch_sql_rows(statement, odd_dir)
    )
    assert all(0 <= row.risk <= 1 for row in results[model, "odd"])


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        ("cancellation_risk", ("order_id", "risk")),
        ("customer_churn_risk", ("customer_key", "risk")),
        (
            "product_recommendations",
            ("customer_key", "position", "product_key", "score"),
        ),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(results, model, columns):
    assert_same_rows(
        *(
            [[row[c] for c in columns] for row in results[model, dataset]]
            for dataset in ("odd", "other future")
        )
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_recommends_five_known_unpurchased_products_per_customer(
    results, folders, tables
):
    train_purchases, _ = purchases(folders[tables])
    known_items = set().union(*train_purchases.values())
    recs = defaultdict(list)
    for rec in sorted(results["product_recommendations", tables]):
        recs[rec.customer_key].append(rec)
    assert recs.keys() <= train_purchases.keys()
    for customer_key, purchased in train_purchases.items():
        items = {rec.product_key for rec in recs[customer_key]}
        scores = [rec.score for rec in recs[customer_key]]
        assert (
            len(items) == min(5, len(known_items) - len(purchased))
            and items <= known_items
            and items.isdisjoint(purchased)
        )
        assert [rec.position for rec in recs[customer_key]] == list(
            range(1, len(items) + 1)
        )
        assert scores == sorted(scores, reverse=True)


def test_recommendations_outperform_popularity_baseline(results, folders):
    train_purchases, holdout_purchases = purchases(folders["sample"])
    buyer_counts = Counter(
        item for purchased in train_purchases.values() for item in purchased
    )
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = sum(
        item in holdout_purchases[customer_key]
        for customer_key, purchased in train_purchases.items()
        for item in islice((item for item in best_sellers if item not in purchased), 5)
    )
    recs = results["product_recommendations", "sample"]
    assert (
        sum(rec.product_key in holdout_purchases[rec.customer_key] for rec in recs)
        > baseline_hits
    )


def test_forecast_outperforms_seasonal_naive_baseline(results, folders):
    monthly_revenue = fetch_sql_rows("regional_monthly_revenue", folders["sample"])
    actual = defaultdict(
        int, {(region, month): revenue for region, month, revenue in monthly_revenue}
    )
    backtest = [
        row
        for row in results["forecast_monthly_revenue", "sample"]
        if row.month_start.year == 2023
    ]
    assert all(
        revenue == actual[region, month] for region, month, revenue, _ in backtest
    )
    error = sum(abs(forecast - float(revenue)) for _, _, revenue, forecast in backtest)
    assert error < sum(
        abs(actual[region, month.replace(year=2022)] - revenue)
        for region, month, revenue, _ in backtest
    )


def test_forecast_returns_twelve_valid_months_per_region(results):
    forecasts = results["forecast_monthly_revenue", "odd"]
    assert set(Counter(row.region for row in forecasts).values()) == {12}
    assert all(0 <= row.forecast_revenue < float("inf") for row in forecasts)
    assert all(
        (row.actual_revenue is None) == (row.month_start >= date(2024, 1, 1))
        for row in forecasts
    )


@pytest.mark.parametrize(
    "days", [["2020-09-01"], ["2020-03-01"], ["0001-07-01", "0002-07-01"]]
)
def test_forecast_returns_twelve_months_for_arbitrarily_old_sales(spark, landing, days):
    date_rows = [day(iso_date, date_key=key) for key, iso_date in enumerate(days)]
    lines = [line(key, 100**key * 100, date_key=key) for key in range(len(days))]
    data_dir = landing(dim_date=date_rows, dim_region=[region(1)], fact_sales=lines)
    forecasts = [
        value
        for (value,) in rows(
            queries.forecast_monthly_revenue(spark, data_dir), "forecast_revenue"
        )
    ]
    assert len(forecasts) == 12 and all(0 < value < float("inf") for value in forecasts)


def test_sales_after_forecast_origin_do_not_leak_into_forecast(spark, landing, results):
    tables = generate_dirty_tables()
    holdout_date_keys = {
        row["date_key"]
        for row in tables["dim_date"]
        if (row["date_key"] or 0) >= 20230701
    }
    tables["fact_sales"] = [
        sale
        for sale in tables["fact_sales"]
        if sale["date_key"] not in holdout_date_keys
    ]
    train_only_forecasts = queries.forecast_monthly_revenue(
        spark, landing(**tables)
    ).collect()
    assert_same_rows(
        *(
            [
                (row.region, row.month_start, row.forecast_revenue)
                for row in forecasts
                if row.month_start.year == 2023
            ]
            for forecasts in (
                train_only_forecasts,
                results["forecast_monthly_revenue", "odd"],
            )
        )
    )


@pytest.mark.parametrize("slice_length", [2, 25])
def test_association_rules_are_independent_of_slice_length(spark, slice_length):
    purchases_df = spark.range(600).selectExpr(
        "if(id < 200, 0, id % 40) AS customer_key", "id % 211 AS product_key"
    )
    purchases_df = purchases_df.distinct().selectExpr(
        "*", "pmod(hash(customer_key, product_key), 9) AS first_bought"
    )
    params = AssociationRuleParams(min_support=1, min_confidence=0)
    assert rows(mine_association_rules(purchases_df, params, slice_length)) == rows(
        mine_association_rules(purchases_df, params, 10**9)
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_clusters_are_compact_and_customers_are_assigned_to_nearest_centroid(
    results, folders, tables
):
    customers = results["customer_clusters", tables]
    assert_same_rows(
        [row[:4] for row in customers],
        fetch_sql_rows("customer_traits", folders[tables]),
    )

    log_features = np.log1p(
        np.array(
            [
                [max(float(row[feature]), 0) for feature in RFM_FEATURES]
                for row in customers
            ]
        )
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = np.array([row.cluster for row in customers])
    assert set(labels) == {0, 1, 2, 3}
    squared_distances = np.stack(
        [((points - points[labels == n].mean(0)) ** 2).sum(1) for n in range(4)]
    )
    assert (squared_distances.argmin(0) == labels).mean() >= 0.95
    assert np.choose(labels, squared_distances).sum() <= (points**2).sum() / 2


def test_identical_customers_share_one_cluster(spark, landing):
    data_dir = landing(fact_sales=[line(key, customer_key=key) for key in range(3)])
    assert rows(queries.customer_clusters(spark, data_dir), "cluster") == [(0,)] * 3


def test_flags_injected_anomalies_but_not_normal_or_invalid_lines(spark, landing):
    lines = [
        line(
            key,
            product_key=key % 10,
            customer_key=key % 7,
            quantity=4 + key % 3,
            unit_price=99 + key % 3,
        )
        for key in range(300)
    ]
    lines[10] |= {"unit_price": 1000}
    lines[20] |= {"quantity": 500}
    lines[30] |= {"discount_pct": "0.60", "unit_price": 70}
    lines[40] |= {"quantity": -500}
    lines[50] |= {"discount_pct": None}
    data_dir = landing(
        fact_sales=lines,
        dim_product=list(map(product, range(10))),
        dim_customer=list(map(customer, range(7))),
    )
    flagged = rows(queries.unusual_sales_lines(spark, data_dir), "sales_key", "reasons")
    assert flagged == [(10, "price"), (20, "quantity"), (30, "discount")]


def test_anomaly_rate_is_low_enough_for_manual_review(spark, results, folders):
    line_count = read_feed(spark, folders["sample"], "fact_sales").count()
    assert 0 < len(results["unusual_sales_lines", "sample"]) < 0.02 * line_count
