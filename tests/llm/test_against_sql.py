"""Compare the corpus queries that can be expressed in SQL with their DuckDB equivalents."""

from __future__ import annotations

import duckdb
import pytest

from tallystar.crosscheck import build_duckdb_sql
from tallystar.llm import queries
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, "exact_copies"),
        (queries.url_verdicts, "url_verdicts"),
        (queries.quality_verdicts, "base_quality_figures"),
        (queries.curriculum_plan, "source_targets"),
    ],
)
def test_query_matches_duckdb(spark, sample_folder, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'"
        )
    expected = connection.sql(build_duckdb_sql(statement))
    assert_same_rows(
        query(spark, sample_folder).select(*expected.columns).collect(),
        expected.fetchall(),
    )
