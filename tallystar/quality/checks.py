"""Data quality check types and :func:`evaluate_checks`, which runs any combination of them.

A check counts violations and passes if there are none. Checks of the same type on the same table
share a single pass, and no pass shuffles more than the key columns.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit

from tallystar.functions.literals import records
from tallystar.model import Star
from tallystar.operators.keys import find_orphan_keys, union_all

ERROR = "ERROR"
WARNING = "WARNING"

REPORT_COLUMNS = (
    "table_name",
    "check_name",
    "passed",
    "message",
    "severity",
    "row_count",
)


@dataclass(frozen=True, kw_only=True, eq=False)
class Check(ABC):
    """Base class for a check on one table. ``problem`` follows the violation count in the failure message."""

    table: str
    column: str
    name: str
    problem: str
    severity: str = ERROR

    @classmethod
    @abstractmethod
    def count(cls, df: DataFrame, checks: Sequence[Check], star: Star) -> DataFrame:
        """Return one row with a ``counts`` array of violations per check, even if ``df`` is empty.

        Implementations may add ``rows_checked`` and a ``details`` array for the failure messages.
        """


@dataclass(frozen=True, kw_only=True, eq=False)
class RowRule(Check):
    """Counts rows matching the violation predicate ``offence``, given as a Column or SQL string."""

    offence: Column | str

    def offended(self) -> Column:
        return expr(self.offence) if isinstance(self.offence, str) else self.offence

    @classmethod
    def count(cls, df: DataFrame, checks: Sequence[RowRule], star: Star) -> DataFrame:
        counts = array(*(count_if(check.offended()) for check in checks))
        return df.agg(counts.alias("counts"), F.count("*").alias("rows_checked"))


class ValueRule(RowRule):
    """Counts and lists distinct invalid values, including null.

    All values go into one message, so use this for fixed-size tables and categorical columns.
    """

    @classmethod
    def count(cls, df: DataFrame, checks: Sequence[RowRule], star: Star) -> DataFrame:
        def find_invalid_values(index: int) -> DataFrame:
            value = col(checks[index].column).cast("string").alias("value")
            return (
                df.filter(checks[index].offended())
                .select(lit(index).alias("slot"), value)
                .distinct()
            )

        def format_values(values_df: DataFrame) -> Column:
            return values_df.selectExpr(
                "array_join(array_sort(array_agg(nvl(value, 'null'))), ', ')"
            ).scalar()

        invalid_value_dfs = [find_invalid_values(index) for index in range(len(checks))]
        counts = array(
            *(count_if(col("slot") == index) for index in range(len(checks)))
        )
        return (
            union_all(invalid_value_dfs)
            .agg(counts.alias("counts"))
            .withColumn("details", array(*map(format_values, invalid_value_dfs)))
        )


class UniqueKey(Check):
    """Counts duplicate rows, excluding the first row per key. Null keys are treated as equal."""

    @classmethod
    def count(cls, df: DataFrame, checks: Sequence[Check], star: Star) -> DataFrame:
        count_exprs = (
            f"count(*) - count(DISTINCT {check.column}) - least(count_if({check.column} IS NULL), 1)"
            for check in checks
        )
        return df.agg(array(*map(expr, count_exprs)).alias("counts"))


@dataclass(frozen=True, kw_only=True, eq=False)
class ForeignKey(Check):
    """Counts rows whose key has no match in the ``parent`` table's column of the same name."""

    parent: str
    nulls_fail: bool = True

    @classmethod
    def count(
        cls, df: DataFrame, checks: Sequence[ForeignKey], star: Star
    ) -> DataFrame:
        count_exprs = (
            f"nvl(sum(row_count) FILTER (WHERE slot = {index} AND ({check.nulls_fail} OR key IS NOT NULL)), 0)"
            for index, check in enumerate(checks)
        )
        orphan_keys_df = find_orphan_keys(
            df, [(check.column, star[check.parent]) for check in checks]
        )
        return orphan_keys_df.agg(array(*map(expr, count_exprs)).alias("counts"))


def not_null(table: str, *columns: str) -> list[RowRule]:
    """Build a not-null check for each column."""
    return [
        RowRule(
            table=table,
            column=column,
            name=f"no_nulls.{column}",
            offence=f"{column} IS NULL",
            problem=f"rows have no {column}",
        )
        for column in columns
    ]


def unique_key(table: str, column: str) -> UniqueKey:
    """Build a uniqueness check for ``column``."""
    name = f"no_duplicate_pk.{column}"
    return UniqueKey(
        table=table,
        column=column,
        name=name,
        problem=f"rows repeat another row's {column}",
    )


def foreign_key(
    table: str, column: str, parent: str, nulls_fail: bool = True
) -> ForeignKey:
    """Build a referential integrity check against the ``parent`` table."""
    return ForeignKey(
        table=table,
        column=column,
        name=f"fk.{column} → {parent}.{column}",
        problem=f"rows have a {column} that {parent} does not know",
        parent=parent,
        nulls_fail=nulls_fail,
    )


def holds(
    table: str,
    column: str,
    condition: str,
    name: str | None = None,
    nulls_fail: bool = False,
    severity: str = ERROR,
) -> RowRule:
    """Build a check that every row satisfies a SQL condition on ``column``. ``name`` defaults to the condition.

    Rows where the condition evaluates to null are violations only if ``nulls_fail`` is set.
    """
    return RowRule(
        table=table,
        column=column,
        name=name or condition,
        offence=f"({condition}) IS {'NOT TRUE' if nulls_fail else 'FALSE'}",
        problem=f"rows do not meet {condition}",
        severity=severity,
    )


def in_range(
    table: str,
    column: str,
    low: float | None = None,
    high: float | None = None,
    nulls_fail: bool = False,
    severity: str = ERROR,
) -> RowRule:
    """Build an inclusive range check. A bound of None leaves that side unbounded."""
    predicates = [
        f"{column} {op} {bound}"
        for op, bound in ((">=", low), ("<=", high))
        if bound is not None
    ]
    condition = " AND ".join(predicates) or f"{column} = {column}"
    return holds(
        table,
        column,
        condition,
        f"range.{column} in [{low}, {high}]",
        nulls_fail,
        severity,
    )


def _in_list_sql(column: str, values: Sequence[str]) -> str:
    quoted_values = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return f"{column} IN ({', '.join(quoted_values)})"


def one_of(
    table: str,
    column: str,
    allowed_values: Sequence[str],
    name: str,
    nulls_fail: bool = True,
    severity: str = ERROR,
) -> RowRule:
    """Build a check that counts rows whose value has no exact match in ``allowed_values``."""
    return holds(
        table, column, _in_list_sql(column, allowed_values), name, nulls_fail, severity
    )


def known_values(
    table: str, column: str, allowed_values: Sequence[str], name: str
) -> ValueRule:
    """Build a check like :func:`one_of` that counts and lists distinct invalid values instead of rows."""
    violation = f"({_in_list_sql(column, allowed_values)}) IS NOT TRUE"
    return ValueRule(
        table=table,
        column=column,
        name=name,
        offence=violation,
        problem=f"unknown values of {column}",
    )


def implies(
    table: str, column: str, when_condition: str, then_condition: str, name: str
) -> RowRule:
    """Build a check that rows matching ``when_condition`` also satisfy ``then_condition``, both given as SQL."""
    return holds(
        table,
        column,
        f"({when_condition}) IS NOT TRUE OR ({then_condition})",
        name,
        nulls_fail=True,
    )


def evaluate_checks(star: Star, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one result row for each, whether it passed or failed.

    In addition to :data:`REPORT_COLUMNS`, each row has the check's ``position`` in ``checks``, its
    ``column_name`` and, for row rules, ``rows_checked``.
    """
    check_groups: dict[tuple[type[Check], str], list[int]] = {}
    for position, check in enumerate(checks):
        check_groups.setdefault((type(check), check.table), []).append(position)
    counts_df = union_all(
        check_type.count(
            star[table], [checks[position] for position in positions], star
        ).withColumn("positions", lit(positions))
        for (check_type, table), positions in check_groups.items()
    )
    optional_columns = {"rows_checked": "bigint", "details": "array<string>"}
    aligned_df = counts_df.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in optional_columns.items()
            if name not in counts_df.columns
        }
    )
    field_types = dict.fromkeys(
        ("table", "column", "name", "problem", "severity"), "string"
    )
    check_metadata = records(
        ({field: getattr(check, field) for field in field_types} for check in checks),
        field_types,
    )
    return (
        aligned_df.selectExpr("*", "posexplode(counts) AS (slot, row_count)")
        .withColumn("check", check_metadata[expr("positions[slot]")])
        .selectExpr(
            "positions[slot] AS position",
            "check.table AS table_name",
            "check.column AS column_name",
            "check.name AS check_name",
            "row_count = 0 AS passed",
            "if(row_count = 0, 'OK', concat_ws(': ', row_count || ' ' || check.problem, details[slot])) AS message",
            "check.severity AS severity",
            "rows_checked",
            "row_count",
        )
    )
