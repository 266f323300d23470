"""Tests for physical plan properties that determine performance on large and skewed tables."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest

from tallystar import measures
from tallystar.cleaning.queries import clean_fact_sales
from tallystar.cleaning.star import reporting_star
from tallystar.dashboard.filters import Selection, filter_lines
from tallystar.dashboard.queries import (
    filtered_overview,
    measure_query,
    revenue_by_category,
)
from tallystar.kpis.reports import build_kpi_reports
from tallystar.operators.keys import flag_matches, lookup, split_by_parent
from tallystar.operators.packing import (
    flag_integer_matches,
    only_listed,
    pack_attributes,
)
from tallystar.operators.ranking import descending_order, top_n, top_n_per_group
from tallystar.plans.dashboard import publish_dashboard
from tallystar.plans.reports import write_reports
from tallystar.quality.acceptance import acceptance
from tests.compare import physical_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_SIZE_LIMIT = 8000

# Spark's broadcast and skewed partition thresholds, scaled down for test data.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_report_scan_uses_column_pruning_and_predicate_pushdown(spark, sound_dir):
    (scan,) = re.findall(
        r"FileScan parquet \[.*sales_amount.*",
        physical_plan(revenue_by_category(spark, sound_dir)),
    )
    assert "PushedFilters: [Not(EqualNullSafe(order_status,Cancelled))]" in scan
    assert (
        "ReadSchema: struct<product_key:bigint,sales_amount:decimal(14,2),order_status:string>"
        in scan
    )


def test_date_filter_is_pushed_down_to_fact_scan(spark, sound_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    january_filter = Selection(first_day=date(2021, 1, 1), last_day=date(2021, 1, 31))
    plan = physical_plan(filter_lines(reporting_star(spark, sound_dir), january_filter))
    assert (
        "GreaterThanOrEqual(date_key,20210101), LessThanOrEqual(date_key,20210128)"
        in plan
    )


def test_fact_cleaning_codegen_stays_within_jit_method_size_limit(
    spark, sound_dir, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    clean_fact_sales(spark, sound_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= JIT_METHOD_SIZE_LIMIT
    )


def test_joins_avoid_fact_shuffle_when_dimensions_exceed_broadcast_threshold(
    spark, sample_dir, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    plan = physical_plan(clean_fact_sales(spark, str(sample_dir / "sf0.1")))
    assert "slot:int,key:bigint" in plan
    assert plan.count("BroadcastHashJoin") == 5 and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    ("join", "argument"), [(lookup, ["label"]), (flag_matches, "is_known")]
)
def test_hot_key_triggers_skew_join_optimization(spark, settings, join, argument):
    settings(SMALL_CLUSTER_CONF)
    fact_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 7, id) AS key", "xxhash64(id) AS payload"
    )
    dim_df = spark.range(60_000).selectExpr(
        "id AS source_row", "id % 50000 AS key", "'any' AS label"
    )
    joined_df = join(fact_df, dim_df, "key", argument).selectExpr(
        "count(*)", "max(hash(*))"
    )
    assert joined_df.collect()[0][0] == 60_000
    assert "skew=true" in physical_plan(joined_df)


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id AS key", "id % 2 AS team", "id AS sold")
    order = descending_order("sold", "key")
    assert "TakeOrderedAndProject(limit=3" in physical_plan(top_n(df, 3, order))
    assert "row_number(), 3, Partial" in physical_plan(
        top_n_per_group(df, 3, ["team"], order)
    )


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        (write_reports, 7),
        (
            lambda _spark, star, _output_dir: acceptance(
                star, build_kpi_reports(star)
            ).collect(),
            7,
        ),
        (publish_dashboard, 6),
    ],
)
def test_job_outputs_share_fact_table_scans(
    spark, sound_dir, tmp_path, job, most_scans
):
    star = dict(reporting_star(spark, sound_dir))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fact_df = star["fact_sales"]
    job(
        spark,
        star | {"fact_sales": fact_df.mapInArrow(count_rows, fact_df.schema)},
        str(tmp_path),
    )
    assert 0 < rows_read.value <= most_scans * fact_df.count()


def test_split_by_parent_avoids_shuffling_rows_outside_parent_key_ranges(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4KB"})
    parent_df = spark.range(0, 6000, 2)
    child_df = spark.range(-1, 50_000).selectExpr("nullif(id, -1) AS id")
    matched_df, unmatched_df = split_by_parent(child_df, parent_df, "id")
    assert (matched_df.count(), unmatched_df.count()) == (3000, 47_001)
    assert physical_plan(unmatched_df).count("BroadcastHashJoin") == 2


@pytest.mark.parametrize("values", [1, 3, 15, 16, 300])
def test_packed_attributes_match_lookup_join_across_bit_widths(frame, values):
    keys = [*range(-70, 400), -(2**63), 2**63 - 1, None, 5]
    labels = [None, *map(str, range(1, values))]
    dim_rows = [
        (index, key, labels[index % values])
        for index, key in enumerate(keys)
        if key != 300
    ]
    dim_df = frame("source_row long, key long, label string", dim_rows)
    fact_df = frame("key long", [(key,) for key in (*keys, 400, 9000)])
    enriched_df = pack_attributes(dim_df, "key", ["label"]).label(fact_df)
    assert Counter(enriched_df.collect()) == Counter(
        lookup(fact_df, dim_df, "key", ["label"]).collect()
    )


@pytest.mark.parametrize(("key", "label"), [("xxhash64(id)", "id % 2"), ("id", "id")])
def test_sparse_keys_and_high_cardinality_attributes_are_not_packed(
    spark, settings, key, label
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100KB"})
    dim_df = spark.range(70_000).selectExpr(
        "id AS source_row", f"{key} AS key", f"{label} AS label"
    )
    assert pack_attributes(dim_df, "key", ["label"]) is None


def test_low_cardinality_attributes_of_large_dimensions_are_joined_without_shuffle(
    spark, sample_dir, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "12KB"})
    star = reporting_star(spark, str(sample_dir / "sf0.1"))
    enriched_df, shuffled = measures.enrich_lines(
        star["fact_sales"], star, ["category", "segment"]
    )
    assert not shuffled and "Exchange hashpartitioning" not in physical_plan(
        enriched_df
    )


@pytest.mark.parametrize(
    ("threshold", "is_packed"), [("10MB", False), ("4KB", True), ("-1", False)]
)
def test_key_matching_is_consistent_across_broadcast_packed_and_shuffle_joins(
    spark, settings, threshold, is_packed
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    keys_df = (
        spark.range(-600, 6000, 3)
        .union(spark.range(1))
        .selectExpr("nullif(id, 3) AS id")
    )
    df = spark.range(-700, 7000).selectExpr("nullif(id, 6) AS id")
    expected = [key for key in range(-600, 6000, 3) if key not in (3, 6)]
    matched_df = only_listed(df, keys_df, "id")
    assert (
        sorted(row.id for row in matched_df.collect()) == expected
        and ("_packed" in physical_plan(matched_df)) == is_packed
    )
    flag_counts = Counter(
        row.known for row in flag_integer_matches(df, keys_df, "id", "known").collect()
    )
    assert flag_counts == {True: len(expected), False: 7700 - len(expected)}
