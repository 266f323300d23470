"""Drill down a dimension's hierarchy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tallystar.measures import (
    TOTALS,
    roll_up_totals,
    aggregate,
    get_eligible_lines,
    measure_column,
    get_required_totals,
    with_attributes,
)
from tallystar.model import Star, Table
from tallystar.operators.keys import union_all
from tallystar.operators.rollup import (
    distinct_subtotals,
    distinct_subtotals_in_one_sort,
    compute_subtotals,
)
from tallystar.operators.skew import split_hot


def _compute_partial_distinct_counts(
    lines: DataFrame, star: Star, dimension: Table, hierarchy: Sequence[str], name: str
) -> Iterator[DataFrame]:
    """Yield partial distinct counts per node. They cover disjoint values, so they can be summed.

    After deduplication, each value has at most one row per dimension key, so only growing
    dimensions need skew handling.
    """
    value_col = TOTALS[name].column
    key_value_pairs = lines.select(dimension.key, value_col).filter(
        isnotnull(value_col)
    )
    if dimension.grows:
        non_skewed_pairs, skewed_pairs = split_hot(key_value_pairs, value_col)
        # Repartition before joining the attributes: a broadcast join preserves this partitioning.
        key_value_pairs = non_skewed_pairs.repartition(value_col)
        if skewed_pairs is not None:
            yield distinct_subtotals(
                with_attributes(skewed_pairs.distinct(), star, hierarchy),
                hierarchy,
                value_col,
                name,
            )
    yield distinct_subtotals_in_one_sort(
        with_attributes(key_value_pairs.distinct(), star, hierarchy),
        hierarchy,
        value_col,
        name,
    )


def drill(
    star: Star,
    dimension: Table,
    measures: Sequence[str],
    depth: int | None = None,
    lines: DataFrame | None = None,
    summed_lines: DataFrame | None = None,
) -> DataFrame:
    """Compute measures for every node of a hierarchy, from the grand total (level 0) down to ``depth``.

    Each node is aggregated over its own lines, so ratios and distinct counts are correct at all
    levels. Lines with no match in the dimension are kept, with null attributes.

    A single ``rollup`` would duplicate each line once per level and distinct count. Instead, sums
    are rolled up from one row per key, and each distinct count from deduplicated (key, value)
    pairs. ``summed_lines`` can supply pre-aggregated lines for the additive totals.
    """
    if depth is not None and depth < 1:
        raise ValueError("a drill-down goes at least one level deep")
    lines = get_eligible_lines(star) if lines is None else lines
    hierarchy = dimension.hierarchy[:depth]
    key = dimension.key
    distinct_totals = [
        name for name in get_required_totals(measures) if TOTALS[name].distinct
    ]
    additive_totals = [
        name
        for name in get_required_totals([*measures, "line_count"])
        if name not in distinct_totals
    ]

    totals_by_key = aggregate(
        lines if summed_lines is None else summed_lines, [key], additive_totals
    )
    partial_aggs = []
    for name in distinct_totals:
        if TOTALS[name].column == key:
            totals_by_key = totals_by_key.withColumn(
                name, col(key).isNotNull().cast("bigint")
            )
            additive_totals.append(name)
        else:
            partial_aggs += _compute_partial_distinct_counts(
                lines, star, dimension, hierarchy, name
            )
    enriched_totals = with_attributes(totals_by_key, star, hierarchy)
    partial_aggs.append(
        compute_subtotals(
            enriched_totals,
            hierarchy,
            *(TOTALS[name].over_parts(name) for name in additive_totals),
        )
    )

    group_cols = ["level", *hierarchy]
    nodes = (
        partial_aggs[0]
        if len(partial_aggs) == 1
        else roll_up_totals(union_all(partial_aggs), group_cols, measures)
    )
    return nodes.select(*group_cols, *map(measure_column, measures))
