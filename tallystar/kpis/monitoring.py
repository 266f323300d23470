"""KPI monitoring by location: location-specific thresholds and month-over-month status changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from tallystar.functions.status import rag_status
from tallystar.kpis.catalog import (
    CATALOG,
    Kpi,
    evaluate_kpis,
    get_input_columns,
    kpi_value,
    build_terms_array,
    filter_kpis_by_id,
)
from tallystar.measures import (
    MONTH,
    aggregate,
    get_eligible_lines,
    compute_monthly_totals,
)
from tallystar.model import SOURCE_ROW, Star
from tallystar.operators.series import previous

LOCATION_KPIS = ("KPI-001", "KPI-002", "KPI-004", "KPI-005", "KPI-006", "KPI-007")

# Margin, attainment and discount: the KPIs whose thresholds do not depend on a location's size.
ALERT_KPIS = ("KPI-002", "KPI-005", "KPI-007")


def compute_status_by_location(
    star: Star, thresholds: DataFrame, kpi_ids: Sequence[str] = LOCATION_KPIS
) -> DataFrame:
    """Compute the value and RAG status for the location and KPI in each row of ``thresholds``.

    Locations without sales use zero totals. Rows for other KPIs or with a null location are dropped.
    """
    kpis = filter_kpis_by_id(CATALOG, kpi_ids)
    input_columns = get_input_columns(kpis)
    totals = aggregate(get_eligible_lines(star), ["region_key"], input_columns)
    terms_by_id = map_from_arrays(
        lit([kpi.id for kpi in kpis]), build_terms_array(kpis)
    )
    return (
        thresholds.filter(col("region_key").isNotNull() & col("kpi_id").isin(*kpi_ids))
        .join(totals, "region_key", "left")
        .fillna(0, subset=input_columns)
        .withColumn("terms", terms_by_id[col("kpi_id")])
        .withColumn("value", kpi_value("terms"))
        .select(
            SOURCE_ROW,
            "region_key",
            "kpi_id",
            "value",
            rag_status("value").alias("rag_status"),
        )
    )


def detect_status_changes(
    star: Star, kpi_ids: Sequence[str] = ALERT_KPIS, catalog: Sequence[Kpi] = CATALOG
) -> DataFrame:
    """Return the months in which a location's KPI status differs from its previous month with sales."""
    kpis = filter_kpis_by_id(catalog, kpi_ids)
    totals = compute_monthly_totals(
        star, get_input_columns(kpis), ["region_key"]
    ).dropna(subset="region_key")
    partition_keys = ["region_key", "kpi_id"]
    return (
        evaluate_kpis(totals, kpis)
        .select(*partition_keys, *MONTH, "value", "rag_status")
        .withColumn("previous_status", previous("rag_status", MONTH, partition_keys))
        .filter(col("rag_status") != col("previous_status"))
    )
