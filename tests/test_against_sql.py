"""Tests comparing each query with its DuckDB reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tallystar.crosscheck import has_sql
from tallystar.registry import discover_queries
from tests.compare import assert_matches_sql, physical_plan

QUERIES = discover_queries()

# Physical plan operators that scale poorly: Cartesian products, nested loop joins and Python UDFs.
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module", autouse=True)
def guarded_writes():
    """Apply the same physical plan check to a job's intermediate writes as to its final result."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert not UNSCALABLE_PLAN_PATTERN.findall(physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "save"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    data_dirs = {
        "sample": str(sample_dir / "sf0.01"),
        "odd": odd_dir,
        "empty": empty_dir,
    }

    def compare(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, data_dirs[tables])
        assert not UNSCALABLE_PLAN_PATTERN.findall(physical_plan(result_df))
        assert_matches_sql(result_df, name, data_dirs[tables])

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
