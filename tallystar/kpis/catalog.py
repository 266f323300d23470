"""KPI definitions: labels, thresholds and formulas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bround, col, expr, posexplode, when

from tallystar.functions.arithmetic import ratio, rounded_ratio
from tallystar.functions.literals import records
from tallystar.functions.status import TIER_TYPES, rag_status
from tallystar.measures import RATIOS, TOTALS, Ratio
from tallystar.model import TOTAL_TYPE

Tier = Mapping[str, Any]
"""A threshold such as ``{"operator": ">=", "value": 40}``."""

# Each standard KPI is an aggregate column or a ratio of two aggregate columns.
FORMULAS: dict[str, str | Ratio] = {
    "KPI-001": "revenue",
    "KPI-002": RATIOS["gross_margin_pct"],
    "KPI-003": Ratio("last_month_change", "prior_month_revenue", 100),
    "KPI-004": RATIOS["avg_order_value"],
    "KPI-005": RATIOS["target_attainment_pct"],
    "KPI-006": "orders",
    "KPI-007": RATIOS["avg_discount_pct"],
    "KPI-008": RATIOS["revenue_per_rep"],
    "KPI-009": "customers",
    "KPI-010": Ratio("top_product_revenue", "product_revenue", 100),
}

ATTAINMENT_KPI_ID = "KPI-005"

_TERMS_SCHEMA = (
    f"struct<dividend: decimal(28,2), divisor: {TOTAL_TYPE}, fallback: double>"
)


@dataclass(frozen=True)
class Kpi:
    """A catalog entry. ``formula`` is for display only.

    A standard ``id`` determines the computation. Custom KPIs specify a ``measure`` from the model.
    """

    id: str
    name: str
    category: str
    unit: str
    formula: str
    thresholds: Mapping[str, Tier] = field(default_factory=dict)
    measure: str | None = None

    def __post_init__(self) -> None:
        if self.measure not in (None, *TOTALS, *RATIOS):
            raise ValueError(f"{self.id} names the unknown measure {self.measure!r}")

    @property
    def computation(self) -> str | Ratio | None:
        """The aggregate column or ratio that defines the KPI, or None if it cannot be computed."""
        return RATIOS.get(self.measure, self.measure) or FORMULAS.get(self.id)

    def terms(self) -> Column:
        """Build the input struct for :func:`kpi_value` from aggregate columns. All KPIs share its schema.

        A ratio falls back to 0 unless its divisor is positive. Average discount falls back to null,
        because 0 would give missing data the best status.
        """
        spec = (
            self.computation
            if isinstance(self.computation, Ratio)
            else Ratio(self.computation, "1")
        )
        fallback = "NULL" if spec.denominator == "discount_lines" else "0"
        return expr(
            f"CAST(({spec.numerator} * {spec.factor}, {spec.denominator}, {fallback}) AS {_TERMS_SCHEMA})"
        )


def _build_tiers(
    operator: str, critical_operator: str, **thresholds: float
) -> dict[str, Tier]:
    tiers = {
        tier: {"operator": operator, "value": threshold}
        for tier, threshold in thresholds.items()
    }
    return tiers | {
        "critical": {"operator": critical_operator, "value": thresholds["warning"]}
    }


def at_least(excellent: float, good: float, warning: float) -> dict[str, Tier]:
    """Build thresholds for a KPI where higher is better."""
    return _build_tiers(">=", "<", excellent=excellent, good=good, warning=warning)


def at_most(excellent: float, good: float, warning: float) -> dict[str, Tier]:
    """Build thresholds for a KPI where lower is better."""
    return _build_tiers("<=", ">", excellent=excellent, good=good, warning=warning)


# The standard catalog: id, name, category, unit, formula text and thresholds of the ten KPIs.
CATALOG = (
    Kpi(
        "KPI-001",
        "Total Revenue",
        "Sales",
        "currency",
        "SUM(sales_amount) WHERE order_status != 'Cancelled'",
        at_least(10_000_000, 7_000_000, 4_000_000),
    ),
    Kpi(
        "KPI-002",
        "Gross Margin Percentage",
        "Profitability",
        "percentage",
        "(SUM(gross_margin) / SUM(sales_amount)) * 100",
        at_least(55, 40, 25),
    ),
    Kpi(
        "KPI-003",
        "Revenue Growth MoM",
        "Trend",
        "percentage",
        "((current_month_revenue - prior_month_revenue) / prior_month_revenue) * 100",
        at_least(10, 5, 0),
    ),
    Kpi(
        "KPI-004",
        "Average Order Value",
        "Sales",
        "currency",
        "SUM(sales_amount) / COUNT(DISTINCT order_id)",
        at_least(5_000, 2_000, 500),
    ),
    Kpi(
        "KPI-005",
        "Sales Target Attainment",
        "Performance",
        "percentage",
        "(SUM(sales_amount) / SUM(target_amount)) * 100",
        at_least(110, 100, 80),
    ),
    Kpi(
        "KPI-006",
        "Total Orders",
        "Sales",
        "count",
        "COUNT(DISTINCT order_id)",
        at_least(2_000, 1_000, 500),
    ),
    Kpi(
        "KPI-007",
        "Discount Rate",
        "Sales",
        "percentage",
        "AVG(discount_pct) * 100",
        at_most(5, 10, 20),
    ),
    Kpi(
        "KPI-008",
        "Revenue per Employee",
        "Productivity",
        "currency",
        "SUM(sales_amount) / COUNT(DISTINCT employee_key)",
        at_least(500_000, 250_000, 100_000),
    ),
    Kpi(
        "KPI-009",
        "Customer Count",
        "Customer",
        "count",
        "COUNT(DISTINCT customer_key)",
        at_least(200, 100, 50),
    ),
    Kpi(
        "KPI-010",
        "Top 10 Products Revenue Share",
        "Product",
        "percentage",
        "SUM(top_10_products.sales_amount) / SUM(all.sales_amount) * 100",
    ),
)


def parse_catalog(document: Mapping[str, Any]) -> tuple[Kpi, ...]:
    """Parse a catalog from a JSON document of the form ``{"kpi_catalog": {"kpis": [...]}}``.

    Entries have the fields of :class:`Kpi`. Extra fields are ignored.
    """
    required_keys = ("id", "name", "category", "unit", "formula")
    return tuple(
        Kpi(
            *(entry[key] for key in required_keys),
            entry.get("thresholds") or {},
            entry.get("measure"),
        )
        for entry in document["kpi_catalog"]["kpis"]
    )


def filter_kpis_by_id(catalog: Sequence[Kpi], kpi_ids: Sequence[str]) -> list[Kpi]:
    """Return the catalog entries whose id is in ``kpi_ids``."""
    return [kpi for kpi in catalog if kpi.id in kpi_ids]


def get_input_columns(kpis: Sequence[Kpi]) -> list[str]:
    """Return the aggregate columns needed to compute the given KPIs."""
    columns: list[str] = []
    for computation in (kpi.computation for kpi in kpis):
        columns += (
            [computation]
            if isinstance(computation, str)
            else [computation.numerator, computation.denominator]
        )
    return list(dict.fromkeys(columns))


def build_terms_array(kpis: Sequence[Kpi]) -> Column:
    """Return the :meth:`Kpi.terms` of the given KPIs as an array column."""
    return array(*(kpi.terms() for kpi in kpis)).cast(f"array<{_TERMS_SCHEMA}>")


def kpi_value(terms: str, places: int | None = None) -> Column:
    """Compute a KPI value from a :meth:`Kpi.terms` column, rounding half-even if ``places`` is given."""
    dividend = col(f"{terms}.dividend")
    divisor = col(f"{terms}.divisor")
    if places is None:
        total = dividend
        quotient = ratio(dividend, divisor)
    else:
        total = bround(dividend, places)
        quotient = rounded_ratio(f"{terms}.dividend", f"{terms}.divisor", 1, places)
    return (
        when(divisor == 1, total.cast("double"))
        .when(divisor > 0, quotient)
        .otherwise(col(f"{terms}.fallback"))
    )


def evaluate_kpis(
    totals: DataFrame, catalog: Sequence[Kpi], places: int | None = None
) -> DataFrame:
    """Explode each row of ``totals`` into one row per KPI, with its labels, ``value`` and ``rag_status``.

    The status is evaluated before the value is rounded to ``places``.
    """
    label_schema = dict.fromkeys(
        ("kpi_id", "kpi_name", "category", "unit", "formula"), "string"
    )
    entries = records(
        (
            dict(zip(label_schema, (k.id, k.name, k.category, k.unit, k.formula)))
            | dict(k.thresholds)
            for k in catalog
        ),
        label_schema | TIER_TYPES,
    )
    evaluated = (
        totals.select("*", posexplode(entries).alias("_slot", "_kpi"))
        .select("*", "_kpi.*", build_terms_array(catalog)[col("_slot")].alias("_terms"))
        .withColumn("value", kpi_value("_terms"))
        .withColumns(
            {"rag_status": rag_status("value"), "value": kpi_value("_terms", places)}
        )
    )
    return evaluated.drop("_slot", "_kpi", "_terms", *TIER_TYPES)


def with_attainment(totals: DataFrame) -> DataFrame:
    """Add ``target_attainment_pct`` and its ``rag_status`` to rows with ``revenue`` and ``target``."""
    evaluated = evaluate_kpis(totals, filter_kpis_by_id(CATALOG, [ATTAINMENT_KPI_ID]))
    return evaluated.select(
        *totals.columns, col("value").alias("target_attainment_pct"), "rag_status"
    )
