"""Load and question a flight warehouse from the command line."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmart.functions.dates import DEFAULT_CALENDAR, Calendar
from flightmart.jobs import maintenance
from flightmart.jobs.creation import create_warehouse, list_tables
from flightmart.jobs.deliveries import load_delivery
from flightmart.jobs.ingest import QUARANTINES
from flightmart.jobs.refresh import build_from_files, refresh_warehouse
from flightmart.jobs.updates import extend_calendar, keep_ground_stops, update_warehouse
from flightmart.jobs.upserts import as_deliveries
from flightmart.operators.frames import literal_rows
from flightmart.plans.dimensions import Dimensions, read_stored_calendar
from flightmart.plans.star import Star
from flightmart.quality.reconciliation import run_totals, table_totals
from flightmart.queries.catalog import get_all_queries
from flightmart.reports.catalog import STAR_REPORTS
from flightmart.schema import source
from flightmart.schema.star import (
    DIM_AUDIT,
    DIMENSIONS,
    FACT_FLIGHT,
    FACTS,
    GROUND_STOPS,
    WATERMARKS,
)
from flightmart.schema.working import DAILY_FACT_DAYS, REJECTED_LEGS, EFFECTIVE_LEGS
from flightmart.session import build_session
from flightmart.sources.tables import Sources, create_raw_file_sources
from flightmart.sources.warehouse import Snapshot, Warehouse
from flightmart.streaming import aircraft, flights, punctuality, turnarounds
from flightmart.streaming.runner import read_parquet_stream

_FACTS = {fact.name: fact for fact in (*FACTS, GROUND_STOPS)}

# For each stream, the table that its arriving files follow and the table that it keeps current.
_STREAM_TABLES = {
    "flight_lines": (source.FLIGHT_LINES, flights.STREAMED_LEGS),
    "flight_fact": (source.FLIGHTS, FACT_FLIGHT),
    "flight_corrections": (source.FLIGHT_UPDATES, source.FLIGHTS),
    "daily_activity": (source.FLIGHT_UPDATES, flights.DAILY_ACTIVITY),
    "turnaround_pairs": (source.FLIGHTS, turnarounds.TURNAROUND_PAIRS),
    "aircraft_history": (source.AIRCRAFT_STAGING, aircraft.AIRCRAFT_HISTORY),
    "airport_punctuality": (source.FLIGHTS, punctuality.AIRPORT_PUNCTUALITY),
}

_TABLES = {
    table.name: table
    for table in (
        *(*DIMENSIONS, *_FACTS.values(), DIM_AUDIT, WATERMARKS),
        *(EFFECTIVE_LEGS, REJECTED_LEGS, DAILY_FACT_DAYS, *QUARANTINES.values()),
        *(target for _, target in _STREAM_TABLES.values()),
        *(
            flights.STREAM_QUARANTINE,
            flights.DAILY_ACTIVITY_LEDGER,
            turnarounds.SEEN_LEGS,
            aircraft.AIRCRAFT_STATES,
        ),
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.command(build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def create(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the tables that a warehouse lacks, and list all of them."""
    warehouse = Warehouse(spark, args.warehouse)
    create_warehouse(warehouse)
    return list_tables(warehouse.snapshot())


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a warehouse from the five raw files."""
    warehouse = Warehouse(spark, args.warehouse)
    build_from_files(
        _read_raw_sources(spark, args),
        warehouse,
        args.run_at,
        _resolve_calendar(spark, args),
    )
    return table_totals(warehouse.snapshot())


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the source tables into the dimensions and rebuild the facts."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_warehouse(
        Sources(spark, args.sources),
        warehouse,
        args.run_at,
        _resolve_calendar(spark, args),
        args.effective,
    )
    return table_totals(warehouse.snapshot())


def update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the dimensions, and apply the legs that are new or corrected to all facts and the ground stops."""
    warehouse = Warehouse(spark, args.warehouse)
    update_warehouse(
        Sources(spark, args.sources), warehouse, args.run_at, args.effective, args.until
    )
    keep_ground_stops(warehouse, args.run_at)
    return run_totals(warehouse.snapshot())


def deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a further delivery of the five raw files to a loaded warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    load_delivery(
        _read_raw_sources(spark, args), warehouse, args.run_at, args.effective
    )
    return run_totals(warehouse.snapshot())


def extend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extend the calendar to a new first or last day, and backfill the facts."""
    warehouse = Warehouse(spark, args.warehouse)
    extend_calendar(warehouse, _resolve_calendar(spark, args), args.run_at)
    return run_totals(warehouse.snapshot())


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the files of a table's many small loads, and list the folders that are no longer needed."""
    warehouse = Warehouse(spark, args.warehouse)
    table = _TABLES[args.table]
    if warehouse.has(table):
        with warehouse.load() as load:
            maintenance.compact(load, table)
    unused = maintenance.unused_folders(warehouse.snapshot(), table)
    return literal_rows(
        spark, "unused_folder string", [{"unused_folder": folder} for folder in unused]
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current from the Parquet files that arrive in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    calendar = _resolve_calendar(spark, args)
    arriving, target = _STREAM_TABLES[args.name]
    session = (
        punctuality.create_streaming_session(spark)
        if target is punctuality.AIRPORT_PUNCTUALITY
        else spark
    )
    rows = read_parquet_stream(session, arriving, args.inbox, args.files_per_batch)
    jobs = {
        "flight_lines": partial(flights.stream_flight_lines, lines=rows),
        "flight_fact": partial(
            flights.stream_flight_fact,
            flights=rows,
            dimensions=partial(Dimensions.stored, calendar=calendar),
        ),
        "flight_corrections": partial(flights.stream_flight_corrections, updates=rows),
        "daily_activity": partial(
            flights.stream_daily_activity, feed=as_deliveries(rows, is_update=True)
        ),
        "turnaround_pairs": partial(
            turnarounds.stream_turnaround_pairs, flights=rows, calendar=calendar
        ),
        "aircraft_history": partial(aircraft.stream_aircraft_history, extracts=rows),
        "airport_punctuality": partial(
            punctuality.stream_airport_punctuality, flights=rows
        ),
    }
    jobs[args.name](warehouse, every=args.every).awaitTermination()
    return warehouse.read(target)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a business report on the stored facts."""
    return STAR_REPORTS[args.name](
        Star.stored(
            _require_loaded_snapshot(spark, args), _resolve_calendar(spark, args)
        )
    )


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sum measures of a stored fact by attributes of its dimensions."""
    star = Star.stored(
        _require_loaded_snapshot(spark, args), _resolve_calendar(spark, args)
    )
    by = {attribute.replace(".", "_"): attribute for attribute in args.by}
    where = {
        attribute: values.split(",")
        for attribute, _, values in (item.partition("=") for item in args.where)
    }
    answer = star.query(_FACTS[args.fact], args.measures, by, where)
    return answer.orderBy(*by) if by else answer


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables."""
    maintenance.register_views(_require_loaded_snapshot(spark, args), _TABLES.values())
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query straight from the source tables."""
    return get_all_queries()[args.name](spark, args.sources)


def _require_loaded_snapshot(spark: SparkSession, args: Namespace) -> Snapshot:
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    if not snapshot.entries:
        raise SystemExit(f"there is no warehouse at {args.warehouse}")
    return snapshot


def _read_raw_sources(spark: SparkSession, args: Namespace) -> Sources:
    return create_raw_file_sources(
        spark, args.flights, args.airports, args.airlines, args.registry, args.models
    )


def _resolve_calendar(spark: SparkSession, args: Namespace) -> Calendar:
    current = read_stored_calendar(Warehouse(spark, args.warehouse)) or DEFAULT_CALENDAR
    return Calendar(
        args.first_day or current.first_day, args.last_day or current.last_day
    )


def _build_parser() -> ArgumentParser:
    result = ArgumentParser(add_help=False)
    result.add_argument(
        "--output",
        help="a new folder that receives the result as Parquet, instead of showing it",
    )
    result.add_argument("--rows", type=int, default=50, help="how many rows to show")

    sources = ArgumentParser(add_help=False)
    sources.add_argument("--sources", required=True, help="the folder of source tables")

    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    for option in ("--first-day", "--last-day"):
        warehouse.add_argument(
            option,
            type=date.fromisoformat,
            help="by default as stored, else that of 2015",
        )

    files = ArgumentParser(add_help=False)
    for option in ("--flights", "--airports", "--airlines", "--registry", "--models"):
        files.add_argument(option, required=True, help="a file, a folder or a glob")

    versions = ArgumentParser(add_help=False)
    versions.add_argument(
        "--effective",
        type=date.fromisoformat,
        help="the first day of new aircraft versions; by default the run's",
    )

    run = ArgumentParser(add_help=False)
    run.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="repeat it to resume a stopped run",
    )

    parser = ArgumentParser(prog="flightmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Namespace], DataFrame],
        *options: ArgumentParser,
    ) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__, parents=[*options, result], help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(create, warehouse)
    add(build, files, warehouse, run)
    add(refresh, sources, warehouse, run, versions)
    add(update, sources, warehouse, run, versions).add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="leave changes after this time to a later run",
    )
    add(deliver, files, warehouse, run, versions)
    add(extend, warehouse, run)
    add(compact, warehouse).add_argument(
        "table", choices=_TABLES, metavar="table", help=", ".join(_TABLES)
    )
    streaming = add(stream, warehouse)
    streaming.add_argument("name", choices=_STREAM_TABLES)
    streaming.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    streaming.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, take what is there and end",
    )
    streaming.add_argument("--files-per-batch", type=int)
    add(report, warehouse).add_argument(
        "name", choices=STAR_REPORTS, metavar="name", help=", ".join(STAR_REPORTS)
    )
    asking = add(ask, warehouse)
    asking.add_argument("fact", choices=_FACTS)
    asking.add_argument("--measures", nargs="+", default=["row_count"])
    asking.add_argument("--by", nargs="+", default=[], metavar="ROLE.COLUMN")
    asking.add_argument(
        "--where", nargs="+", default=[], metavar="ROLE.COLUMN=VALUE[,VALUE]"
    )
    add(sql, warehouse).add_argument("statement")
    names = list(get_all_queries())
    add(query, sources).add_argument(
        "name", choices=names, metavar="name", help=", ".join(names)
    )
    return parser
