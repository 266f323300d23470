"""Sums and ratios of monetary amounts.

Sums use exact arithmetic, so totals do not depend on how the rows are partitioned.
Operands are counts or amounts with at most two decimal places. Division by zero returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide, when

from tallystar.model import TOTAL_TYPE

# Cents are split at this base into two 64-bit sums, because a single sum could overflow. The low
# part supports nine trillion rows and the high part covers the full range of TOTAL_TYPE.
_CARRY_BASE = 1_000_000

# Below this dividend, dividing integers as doubles cannot produce a false rounding tie.
_MAX_EXACT_DIVIDEND = 2**52


def money_sum(amount: Column | str) -> Column:
    """Sum an amount, ignoring nulls. Return 0 if there are no values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def to_cents_sql(amount: str) -> str:
    """Return SQL that converts a line amount to integer cents. Its 14 digits fit in a double without loss."""
    return f"bigint(rint(double({amount}) * 100))"


def sum_line_amount(amount: str, condition: str = "true") -> Column:
    """Compute the :func:`money_sum` of a line amount over the rows that match a SQL condition.

    Spark sums decimals of this precision as heap objects. Summing integer cents gives the same
    total in about a quarter of the time.
    """
    high, low = (
        f"sum({to_cents_sql(amount)} {op} {_CARRY_BASE}) FILTER (WHERE {condition})"
        for op in ("DIV", "%")
    )
    return expr(
        f"CAST(nvl(CAST({high} AS decimal(20)) * {_CARRY_BASE} + {low}, 0) * 0.01 AS {TOTAL_TYPE})"
    )


def ratio(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """Return ``factor * numerator / denominator`` as a double.

    Both operands are scaled to integers before the cast to double. The division is then the
    only inexact step, so a ratio that lies exactly on a threshold compares as equal to it.
    """
    return try_divide(
        (numerator * (100 * factor)).cast("double"), (denominator * 100).cast("double")
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(part, total, 100)


def line_percent(part: str, total: str) -> Column:
    """Return one line amount as a percentage of another, rounded half-even from its exact value.

    Falls back to the much slower decimal division only for amounts of several billion or more.
    """
    dividend = expr(f"{to_cents_sql(part)} * 10000")
    double_result = (
        rint(try_divide(dividend, expr(to_cents_sql(total)))).cast("bigint") / 100
    )
    decimal_result = expr(f"double(bround(try_divide({part} * 100, {total}), 2))")
    return when(F.abs(dividend) < _MAX_EXACT_DIVIDEND, double_result).otherwise(
        decimal_result
    )


def rounded_ratio(
    numerator: str, denominator: str, factor: int = 1, places: int = 2
) -> Column:
    """Return the :func:`ratio` of two SQL expressions, rounded half-even from its exact value.

    Ties are detected from the remainder of an integer division, because a quotient that has
    already lost precision as a double or decimal can look like a tie without being one.
    """
    abs_divisor = f"abs({denominator})"
    dividend = f"(abs({numerator}) * {2 * factor * 10**places} + {abs_divisor})"
    half_up = f"{dividend} DIV (2 * {abs_divisor})"
    is_odd_tie = f"{dividend} % (4 * {abs_divisor}) = 2 * {abs_divisor}"
    sign = f"int(sign({numerator}) * sign({denominator}))"
    return expr(
        f"if({denominator} = 0, NULL, {sign} * ({half_up} - int({is_odd_tie})) / {10**places})"
    )
