"""Reporting hierarchy and sales performance by rep and team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tallystar.functions.arithmetic import money_sum, percent
from tallystar.kpis.catalog import with_attainment
from tallystar.measures import aggregate, get_eligible_lines, with_attributes
from tallystar.model import Star
from tallystar.operators.graph import find_ancestors
from tallystar.operators.keys import first_per_key, flag_matches, members
from tallystar.operators.ranking import with_rank


def rep_leaderboard(star: Star) -> DataFrame:
    """Return annual revenue, attainment, RAG status and department rank for each rep in ``dim_employee``."""
    lines = with_attributes(get_eligible_lines(star), star, ["year"]).dropna(
        subset=["year", "employee_key"]
    )
    rep_totals = aggregate(lines, ["year", "employee_key"], ["revenue", "target"]).join(
        members(star["dim_employee"], "employee_key", ["department"]), "employee_key"
    )
    return with_attainment(
        with_rank(rep_totals, "revenue", ["year", "department"], "department_rank")
    ).select(
        "year",
        "employee_key",
        "department",
        "revenue",
        "target",
        "target_attainment_pct",
        "rag_status",
        "department_rank",
    )


def _build_manager_closure(employees: DataFrame) -> DataFrame:
    """Build the ``(employee_key, manager_key, distance)`` closure table. Duplicate ids resolve to the lowest key."""
    staff = members(employees, "employee_key", ["employee_id", "manager_id"])
    manager_lookup = staff.selectExpr(
        "employee_id AS manager_id", "employee_key AS parent"
    )
    edges = staff.join(
        first_per_key(manager_lookup, ["manager_id"], ["parent"]), "manager_id"
    )
    return find_ancestors(
        edges.selectExpr("employee_key AS node", "parent")
    ).selectExpr("node AS employee_key", "ancestor AS manager_key", "distance")


def management_chain(employees: DataFrame) -> DataFrame:
    """Return each employee's direct and indirect managers, flagging top-level managers and those in a cycle."""
    closure = _build_manager_closure(employees)
    non_root_keys = closure.filter("distance = 1").selectExpr(
        "employee_key AS manager_key"
    )
    cycle_members = closure.filter("employee_key = manager_key")
    flagged = flag_matches(
        closure, non_root_keys, "manager_key", "is_managed"
    ).withColumn("is_top", ~col("is_managed"))
    return flag_matches(
        flagged.drop("is_managed"), cycle_members, "manager_key", "manager_in_loop"
    )


def team_revenue(star: Star) -> DataFrame:
    """Roll up team size, revenue and attainment over each employee and their direct and indirect reports."""
    employee_keys = star["dim_employee"].select("employee_key").dropna().distinct()
    descendants = (
        _build_manager_closure(star["dim_employee"])
        .filter("employee_key <> manager_key")
        .drop("distance")
    )
    teams = (
        descendants.unionByName(
            employee_keys.withColumn("manager_key", col("employee_key"))
        )
        .join(
            aggregate(
                get_eligible_lines(star), ["employee_key"], ["revenue", "target"]
            ),
            "employee_key",
            "left",
        )
        .groupBy("manager_key")
        .agg(
            count("*").alias("team_size"),
            money_sum(expr("if(employee_key = manager_key, revenue, NULL)")).alias(
                "own_revenue"
            ),
            money_sum("revenue").alias("team_revenue"),
            money_sum("target").alias("team_target"),
        )
    )
    attainment = percent(col("team_revenue"), col("team_target"))
    return teams.withColumnRenamed("manager_key", "employee_key").withColumn(
        "team_attainment_pct", attainment
    )
