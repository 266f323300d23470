"""Embed configuration and job results in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tallystar.model import to_ddl


def records(rows: Iterable[Mapping[str, object]], schema: Mapping[str, str]) -> Column:
    """Build a literal array of structs. Fields missing from a row are null."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{to_ddl(schema)}>>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: Mapping[str, str]
) -> DataFrame:
    """Return :func:`records` as a DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(inline(records(rows, schema)))
