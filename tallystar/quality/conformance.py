"""Validate raw tables against the column types and constraints declared in the model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, expr

from tallystar.functions.parsing import is_unparseable
from tallystar.model import TABLES, Field, SchemaError, Star, require_columns
from tallystar.quality.checks import (
    Check,
    RowRule,
    evaluate_checks,
    foreign_key,
    in_range,
    one_of,
)

VIOLATION_COLUMNS = ("null_rows", "type_rows", "value_rows")


def _build_field_checks(table: str, field: Field, actual_type: str) -> Iterator[Check]:
    """Yield the checks for a field definition, each named after the violation column it contributes to."""
    column = field.name
    null_violation = "false" if field.nullable else f"{column} IS NULL"
    yield RowRule(
        table=table,
        column=column,
        name="null_rows",
        offence=null_violation,
        problem="rows are null",
    )
    if actual_type == "string" and field.arrives_as_text:
        type_violation = is_unparseable(column, field.type)
        message = f"rows are not {field.type}"
        yield RowRule(
            table=table,
            column=column,
            name="type_rows",
            offence=type_violation,
            problem=message,
        )
    if field.bounds:
        yield replace(in_range(table, column, *field.bounds), name="value_rows")
    if field.values:
        yield one_of(table, column, field.values, "value_rows", nulls_fail=False)
    if field.parent:
        yield replace(
            foreign_key(table, column, field.parent, nulls_fail=False),
            name="value_rows",
        )


def check_schema_conformance(star: Star) -> DataFrame:
    """Count disallowed nulls, unparseable strings and invalid values for each declared column.

    Raises :class:`SchemaError` if a declared table or column is missing.
    """
    checks: list[Check] = []
    for table in TABLES.values():
        if table.name not in star:
            raise SchemaError(f"table {table.name} is missing")
        actual_types = dict(star[table.name].dtypes)
        require_columns(table.name, actual_types, table.columns)
        for field in table.fields:
            checks += _build_field_checks(table.name, field, actual_types[field.name])
    count_exprs = (
        f"nvl(sum(row_count) FILTER (WHERE check_name = '{name}'), 0) AS {name}"
        for name in VIOLATION_COLUMNS
    )
    return (
        evaluate_checks(star, checks)
        .groupBy("table_name", "column_name")
        .agg(*map(expr, count_exprs), bool_and("passed").alias("passed"))
    )
