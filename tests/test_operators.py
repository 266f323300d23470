"""Tests for the generic DataFrame operators against brute-force reference results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col

from tallystar.operators.baskets import find_frequent_pairs
from tallystar.operators.graph import find_ancestors, components
from tallystar.operators.keys import (
    first_per_key,
    flag_orphans,
    last_per_key,
    lookup,
    with_group_totals,
)
from tallystar.operators.ranking import (
    descending_order,
    running_totals,
    top_n,
    with_rank,
)
from tallystar.operators.rollup import (
    distinct_subtotals,
    distinct_subtotals_in_one_sort,
)
from tallystar.operators.runs import build_validity_periods
from tallystar.operators.skew import split_hot
from tests.compare import sort_rows, rows

LABELLED_SCHEMA = "source_row int, key int, label string"


def test_deduplication_keeps_whole_rows_and_groups_null_keys(frame):
    df = frame(
        LABELLED_SCHEMA, [(4, 1, "b"), (2, 1, None), (3, None, "c"), (1, None, "d")]
    )
    assert rows(first_per_key(df, ["key"])) == [(1, None, "d"), (2, 1, None)]
    assert rows(last_per_key(df, ["key"])) == [(3, None, "c"), (4, 1, "b")]


def test_lookup_does_not_duplicate_or_drop_rows(frame):
    dim_df = frame(
        LABELLED_SCHEMA, [(2, 1, "later"), (1, 1, "first"), (3, None, "keyless")]
    )
    enriched_df = lookup(
        frame("key int", [(1,), (1,), (9,), (None,)]), dim_df, "key", ["label"]
    )
    assert rows(enriched_df) == [(None, None), (1, "first"), (1, "first"), (9, None)]


def test_group_totals_include_the_null_group(frame):
    df = frame("key int, amount int", [(None, 1), (None, 2), (1, 4)])
    assert rows(with_group_totals(df, ["key"], F.sum("amount"))) == [
        (None, 1, 3),
        (None, 2, 3),
        (1, 4, 4),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "1KB", "-1"])
def test_orphan_flags_are_independent_of_broadcast_threshold(
    spark, frame, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    child_rows = [(few, many) for few in (1, 2, None) for many in (1, 1, -5, None)]
    parents = {
        "few": frame("few bigint", [(1,), (1,), (None,)]),
        "many": spark.range(5000).toDF("many"),
    }
    flagged_df = flag_orphans(frame("few bigint, many bigint", child_rows), parents)
    assert flagged_df.columns == ["few", "many", "orphan"]
    assert rows(flagged_df, "few", "many", "orphan.*") == sort_rows(
        (few, many, few != 1, many != 1) for few, many in child_rows
    )


def test_top_n_breaks_ties_by_lowest_key_and_respects_limit(frame):
    tied_df = frame("key int, revenue int", [(key, 5) for key in (None, 4, 3, 2, 1)])
    assert rows(
        top_n(tied_df, 3, descending_order("revenue", "key")), "position", "key"
    ) == [(1, 1), (2, 2), (3, 3)]


def test_running_totals_and_ranks_are_correct_across_partitions(frame, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    records = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), key, rng.randint(-5, 20))
        for key in range(300)
    ]
    df = frame("team string, key int, amount int", records)

    expected_totals, expected_ranks = [], []
    for team in ("hot", "cold", None):
        keys, values = zip(
            *((key, amount) for row_team, key, amount in records if row_team == team)
        )
        expected_totals += [
            (key, running_total, sum(values))
            for key, running_total in zip(keys, accumulate(values))
        ]
        expected_ranks += [
            (key, 1 + sum(other > value for other in values))
            for key, value in zip(keys, values)
        ]
    totals_df = running_totals(df, [asc("key")], {"reached": col("amount")}, ["team"])
    assert rows(totals_df, "key", "reached", "reached_overall") == sorted(
        expected_totals
    )
    assert rows(with_rank(df, "amount", ["team"], "rank"), "key", "rank") == sorted(
        expected_ranks
    )


@pytest.mark.parametrize("count", [distinct_subtotals, distinct_subtotals_in_one_sort])
def test_distinct_subtotals_count_each_value_once_per_rollup_group(frame, count):
    rng = random.Random(2)
    records = [
        (*rng.choices(["x", "y", None], k=3), rng.choice([None, *range(40)]))
        for _ in range(250)
    ]
    values_by_group = defaultdict(set)
    for *path, value in records:
        for level in range(4):
            values_by_group[(level, *path[:level], *[None] * (3 - level))] |= {
                value
            } - {None}
    counts_df = count(
        frame("a string, b string, c string, value int", records),
        ["a", "b", "c"],
        "value",
        "n",
    )
    assert rows(counts_df, "level", "a", "b", "c", "n") == sort_rows(
        (*group, len(values)) for group, values in values_by_group.items()
    )


def test_split_hot_isolates_all_rows_of_hot_keys(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    regular_df, hot_df = split_hot(df, "key")
    assert rows(hot_df.groupBy("key").count()) == [(-1, 100_000)]
    assert regular_df.count() == 200_000
    assert split_hot(regular_df, "key")[1] is None


def test_validity_periods_are_correct_for_regular_keys_and_hot_keys_merged_across_days(
    frame,
):
    rng = random.Random(3)
    discarded_events, valid_events, expected = (
        [(None, datetime(2023, 1, 1), "Open"), (1, None, "Open")],
        [],
        [],
    )
    for key in range(100):
        times = [
            datetime(2023, 1, 1) + timedelta(hours=n)
            for n in sorted(rng.sample(range(150), rng.randint(1, 20)))
        ]
        history = [
            (key, time, rng.choice(["Open", "Open", "Open", "Shipped", None]))
            for time in times
        ]
        start_events = [
            next(run) for _, run in groupby(history, key=lambda event: event[2])
        ]
        end_times = [event[1] for event in start_events[1:]] + [None]
        expected += [
            (key, n + 1, status, time, end_times[n])
            for n, (_, time, status) in enumerate(start_events)
        ]
        discarded_events.append((key, rng.choice(times), "Cancelled"))
        valid_events += history
    rng.shuffle(valid_events)
    records = [
        (source_row, *event)
        for source_row, event in enumerate(discarded_events + valid_events)
    ]
    df = frame("source_row int, key int, time timestamp_ntz, status string", records)
    assert (
        rows(build_validity_periods(df, "key", "time", "status", hot_rows=8))
        == expected
    )


def test_find_ancestors_follows_long_chains_and_terminates_on_cycles(frame):
    rng = random.Random(4)
    parents = (
        {node: node + 1 for node in range(100, 140)}
        | {node: rng.randrange(50) for node in range(45)}
        | {60: 60}
    )
    expected = []
    for node in parents:
        distances, current = {}, node
        while current in parents and parents[current] not in distances:
            current = parents[current]
            distances[current] = len(distances) + 1
        expected += [
            (node, ancestor, distance) for ancestor, distance in distances.items()
        ]
    assert rows(
        find_ancestors(frame("node int, parent int", parents.items()))
    ) == sorted(expected)


def test_connected_components_are_labelled_by_minimum_node_id(frame):
    rng = random.Random(5)
    path = rng.sample(range(200, 260), 60)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(120), rng.randrange(120)) for _ in range(70)),
        (500, 500),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert rows(components(frame("one int, other int", edges))) == sorted(expected)


@pytest.mark.parametrize(("min_baskets", "block_size"), [(3, 4), (1, 7)])
def test_finds_all_frequent_pairs_when_baskets_exceed_block_size(
    frame, min_baskets, block_size
):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 4, 5, 9, 25])) for _ in range(50)
    ] + [list(range(60))]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    basket_items_df = frame(
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert (
        rows(find_frequent_pairs(basket_items_df, min_baskets, block_size)) == expected
    )
