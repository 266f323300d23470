"""The command line. A command exits with 0 if all went well, 1 if the data failed it and 2 if it was misused."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.cleaning.formats import normalize_dates
from tallystar.cleaning.star import clean_dimensions, reporting_star
from tallystar.cleaning.totals import (
    LoadImbalance,
    summarize_load_stages,
    require_reconciled_totals,
)
from tallystar.dashboard.drill import drill
from tallystar.dashboard.filters import Selection, filter_star, filter_lines
from tallystar.kpis.catalog import CATALOG, Kpi, parse_catalog
from tallystar.measures import query_measures
from tallystar.model import DIMENSIONS, TABLES, SchemaError, Star
from tallystar.plans.dashboard import publish_dashboard
from tallystar.plans.export import export_csv, write_fact_by_month
from tallystar.plans.gate import publish_if_valid, run_quality_gate
from tallystar.plans.merge import merge_if_valid
from tallystar.plans.quarantine import QUARANTINE, GateClosed, publish_with_quarantine
from tallystar.plans.refresh import OK, refresh
from tallystar.plans.reports import write_reports
from tallystar.plans.transform import log_summary_metrics, transform
from tallystar.quality.audits import audit
from tallystar.registry import discover_queries
from tallystar.session import build_session
from tallystar.sources.feeds import read_landed_star, read_raw_star
from tallystar.sources.publication import current_release, list_expired_paths
from tallystar.sources.storage import (
    materialize,
    read_json,
    create_scratch_folder,
    get_scratch_root,
)
from tallystar.sources.zones import FORMATS, read_processed, read_raw
from tallystar.streaming.arrivals import read_arrivals
from tallystar.streaming.attainment import track_attainment
from tallystar.streaming.bookings import track_bookings
from tallystar.streaming.cleaning import append_clean_lines, monitor_quality
from tallystar.streaming.fulfilment import track_fulfilment

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

# The ways in which a folder can hold raw tables, and those in which it can hold a star.
RAW_LAYOUTS = ("csv", "landing")
STAR_LAYOUTS = {
    "parquet": read_processed,
    "csv": partial(read_processed, file_format="csv"),
    "release": current_release,
    "landing": reporting_star,
}

STREAMS = {
    "bookings": track_bookings,
    "attainment": track_attainment,
    "fulfilment": track_fulfilment,
}
STREAMS_WITH_DIMENSIONS = {"clean": append_clean_lines, "quality": monitor_quality}


def _load_raw_tables(spark: SparkSession, args: Namespace) -> Star:
    raw = (
        read_raw(spark, args.raw, multi_line=args.multi_line)
        if args.layout == "csv"
        else read_raw_star(spark, args.raw)
    )
    return normalize_dates(
        raw, {column: formats for column, *formats in args.date_formats}
    )


def _load_star(spark: SparkSession, args: Namespace) -> Star:
    return STAR_LAYOUTS[args.layout](spark, args.star)


def _load_cleaned_star(spark: SparkSession, args: Namespace) -> Star:
    """The star as the gate must see it. Only a landing folder still holds rows that cleaning drops."""
    return (
        clean_dimensions(read_landed_star(spark, args.star))
        if args.layout == "landing"
        else _load_star(spark, args)
    )


def _load_catalog(spark: SparkSession, args: Namespace) -> Sequence[Kpi]:
    return parse_catalog(read_json(spark, args.catalog)) if args.catalog else CATALOG


def _build_selection(args: Namespace) -> Selection:
    return Selection(
        args.first_day,
        args.last_day,
        args.last_months,
        tuple(args.regions),
        tuple(args.segments),
    )


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    """Write all rows to a new Parquet folder or, without one, show the first."""
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _transform(spark: SparkSession, args: Namespace) -> bool:
    """Clean six raw tables and write the processed star, then log its closing figures."""
    raw = _load_raw_tables(spark, args)
    transform(spark, raw, args.processed, args.format)
    processed = read_processed(spark, args.processed, args.format)
    log_summary_metrics(processed)
    if args.reconcile:
        stages = materialize(
            summarize_load_stages(raw["fact_sales"], processed), "stages"
        )
        _write_or_show(stages)
        require_reconciled_totals(stages)
    return True


def _validate(spark: SparkSession, args: Namespace) -> bool:
    """Show the result of all sixty checks; fail if one of severity ERROR does."""
    verdict = run_quality_gate(
        spark,
        _load_cleaned_star(spark, args),
        args.checks or create_scratch_folder(spark, "checks"),
    )
    _write_or_show(
        verdict.results.orderBy("passed", "severity", "table_name", "check_name")
    )
    return not verdict.error_checks


def _audit(spark: SparkSession, args: Namespace) -> bool:
    """Show the 26 data tests of a processed folder or a release; fail if one does."""
    results = materialize(audit(_load_star(spark, args)), "audit")
    _write_or_show(results.orderBy("passed", "test_name", "table_name", "column_name"))
    return results.filter("NOT passed").isEmpty()


def _publish(spark: SparkSession, args: Namespace) -> bool:
    """Publish a star as a new release, if it passes the checks."""
    _, release = publish_if_valid(spark, _load_cleaned_star(spark, args), args.root)
    return release is not None


def _reports(spark: SparkSession, args: Namespace) -> bool:
    """Write the KPI scorecard and its four reports as CSV."""
    _write_or_show(
        write_reports(
            spark, _load_star(spark, args), args.folder, _load_catalog(spark, args)
        )["kpi_results"]
    )
    return True


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Transform, validate, report and test in turn, or finish a run that was stopped."""
    outcomes = refresh(
        spark,
        _load_raw_tables(spark, args),
        args.folder,
        _load_catalog(spark, args),
        resume=not args.start_over,
    )
    for stage, outcome in outcomes.items():
        log.info(
            "%s: %s (%s items, %s problems)",
            stage,
            outcome.status,
            outcome.items,
            outcome.problems,
        )
    return all(outcome.status == OK for outcome in outcomes.values())


def _quarantine(spark: SparkSession, args: Namespace) -> bool:
    """Set aside the raw rows that would fail the checks, then publish and report on the rest."""
    release = publish_with_quarantine(
        spark, _load_raw_tables(spark, args), f"{args.folder}/published"
    )
    write_reports(spark, release, f"{args.folder}/reports", _load_catalog(spark, args))
    _write_or_show(
        release[QUARANTINE]
        .groupBy("table_name", "reason")
        .count()
        .orderBy("table_name", "reason")
    )
    return True


def _merge(spark: SparkSession, args: Namespace) -> bool:
    """Merge new raw order lines into a published star, if the result passes the checks."""
    merged = merge_if_valid(
        current_release(spark, args.root),
        _load_raw_tables(spark, args)["fact_sales"],
        args.quarantine,
    )
    if merged.release is None:
        return False
    if args.reports:
        write_reports(spark, merged.release, args.reports, _load_catalog(spark, args))
    _write_or_show(merged.merge.accepted.groupBy("action").count())
    return True


def _expired(spark: SparkSession, args: Namespace) -> bool:
    """Print the files and folders that only older releases need, in the order in which they may be removed."""
    for path in list_expired_paths(spark, args.root, args.keep):
        print(path)
    return True


def _dashboard(spark: SparkSession, args: Namespace) -> bool:
    """Publish the datasets behind the dashboard, for all sales or under its filters."""
    publish_dashboard(spark, _load_star(spark, args), args.root, _build_selection(args))
    return True


def _export(spark: SparkSession, args: Namespace) -> bool:
    """Write the six tables as CSV for a BI tool."""
    star = _load_star(spark, args)
    export_csv(spark, {name: star[name] for name in TABLES}, args.folder)
    return True


def _partition(spark: SparkSession, args: Namespace) -> bool:
    """Write a copy of the order lines that is laid out by month."""
    write_fact_by_month(spark, _load_star(spark, args), args.folder)
    return True


def _measure(spark: SparkSession, args: Namespace) -> bool:
    """Answer any measures by any attributes, under the dashboard's filters."""
    star = filter_star(_load_star(spark, args), _build_selection(args))
    _write_or_show(
        query_measures(
            star, args.by, args.measures, include_cancelled=args.include_cancelled
        ),
        args.output,
    )
    return True


def _drill(spark: SparkSession, args: Namespace) -> bool:
    """Answer any measures at every level of a dimension's hierarchy, under the dashboard's filters."""
    star = _load_star(spark, args)
    dimension = TABLES[args.dimension]
    lines = filter_lines(star, _build_selection(args), args.include_cancelled)
    nodes = drill(star, dimension, args.measures, args.depth, lines)
    _write_or_show(
        nodes.orderBy("level", *dimension.hierarchy[: args.depth]), args.output
    )
    return True


def _stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job over the Parquet files that arrive in an inbox."""
    arrivals = read_arrivals(spark, args.inbox, args.max_files)
    if args.job in STREAMS:
        writer = STREAMS[args.job](arrivals, args.folder)
    elif args.star:
        writer = STREAMS_WITH_DIMENSIONS[args.job](
            arrivals, _load_cleaned_star(spark, args), args.folder
        )
    else:
        raise ValueError(
            f"the {args.job} stream needs dimensions: name them with --star"
        )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
    return True


def _query(spark: SparkSession, args: Namespace) -> bool:
    """Run a named query over a landing folder."""
    rows = discover_queries()[args.name](spark, args.landing)
    # Showing the first rows would not compute the others, and so not count those that cleaning drops.
    _write_or_show(rows if args.output else materialize(rows, "result"), args.output)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], bool], *folders: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(folder)
            layouts = list(
                {"raw": RAW_LAYOUTS, "star": STAR_LAYOUTS}.get(folder.lstrip("-"), ())
            )
            if layouts:
                about = f"how {folder} holds its tables (default: %(default)s)"
                added.add_argument(
                    "--layout", choices=layouts, default=layouts[0], help=about
                )
        if "raw" in folders:
            about = "CSV tables whose quoted fields may span lines; each of their files is then read by one task"
            added.add_argument(
                "--multi-line",
                nargs="+",
                choices=TABLES,
                default=[],
                metavar="TABLE",
                help=about,
            )
            about = "a column, then formats such as dd/MM/yyyy that it may have besides ISO; may be repeated"
            added.add_argument(
                "--date-formats", nargs="+", action="append", default=[], help=about
            )
        return added

    load = command(_transform, "raw", "processed")
    load.add_argument("--format", choices=FORMATS, default=FORMATS[0])
    load.add_argument(
        "--reconcile",
        action="store_true",
        help="account for every raw line and its revenue",
    )
    command(_validate, "star").add_argument(
        "--checks", help="a folder that keeps the results of every run"
    )
    command(_audit, "star")
    command(_publish, "star", "root")
    reports = command(_reports, "star", "folder")
    staged = command(_refresh, "raw", "folder")
    staged.add_argument(
        "--start-over", action="store_true", help="do not resume a stopped run"
    )
    merge = command(_merge, "raw", "root")
    merge.add_argument(
        "--quarantine",
        action="store_true",
        help="set offending lines aside instead of failing",
    )
    merge.add_argument(
        "--reports", help="a folder that receives the KPI reports of the new release"
    )
    for reporting in (reports, staged, merge, command(_quarantine, "raw", "folder")):
        reporting.add_argument(
            "--catalog", help="a JSON file that replaces the standard KPI catalog"
        )
    command(_expired, "root").add_argument(
        "--keep", type=int, default=2, help="releases to keep (default: 2)"
    )
    dashboard = command(_dashboard, "star", "root")
    command(_export, "star", "folder")
    command(_partition, "star", "folder")

    measure = command(_measure, "star")
    drill_down = command(_drill, "star")
    measure.add_argument(
        "--by",
        nargs="+",
        default=[],
        help="attributes of the lines or of any dimension",
    )
    drill_down.add_argument(
        "dimension", choices=[dimension.name for dimension in DIMENSIONS]
    )
    drill_down.add_argument(
        "--depth",
        type=int,
        help="the number of levels below the grand total (default: all)",
    )
    for filtered in (measure, drill_down, dashboard):
        filtered.add_argument(
            "--regions", nargs="+", default=[], help="macro regions (default: all)"
        )
        filtered.add_argument(
            "--segments", nargs="+", default=[], help="customer segments (default: all)"
        )
        filtered.add_argument("--first-day", type=date.fromisoformat)
        filtered.add_argument("--last-day", type=date.fromisoformat)
        filtered.add_argument(
            "--last-months", type=int, help="up to --last-day or else the latest sale"
        )
    for measuring in (measure, drill_down):
        measuring.add_argument("--measures", nargs="+", default=["revenue"])
        measuring.add_argument("--include-cancelled", action="store_true")

    stream = command(_stream, "inbox", "folder", "--star")
    stream.add_argument(
        "--job", required=True, choices=[*STREAMS_WITH_DIMENSIONS, *STREAMS]
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of catching up",
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")

    query = command(_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("landing")
    for answering in (measure, drill_down, query):
        answering.add_argument(
            "--output", help="a new folder that receives the whole result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    spark = build_session()
    get_scratch_root(spark)
    try:
        return 0 if args.run(spark, args) else 1
    except (SchemaError, GateClosed, LoadImbalance) as error:
        log.error("%s", error)
        return 1
    except ValueError as error:
        log.error("%s", error)
        return 2
