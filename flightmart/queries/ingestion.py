"""Raw file ingestion, staging, incremental extracts and source data cleansing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightmart.folders import materialize
from flightmart.functions.clocks import timestamp_literal
from flightmart.jobs import aircraft, facts, ingest, staging
from flightmart.operators.frames import union_all
from flightmart.plans import cleansing
from flightmart.plans.ingest import screen_flight_files
from flightmart.reports.network import find_unambiguous_recodings
from flightmart.schema import source
from flightmart.schema.files import AIRLINE_FILE_FIELDS, AIRPORT_FILE_FIELDS
from flightmart.schema.working import QUARANTINED_LEGS, VALID_LEGS
from flightmart.sources.tables import Sources, read_changed_since
from flightmart.sources.warehouse import Warehouse


def flight_file_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines in each raw flight file and report whether the file is within the error budget."""
    return screen_flight_files(Sources(spark, data_dir).read(source.FLIGHT_LINES))


def ingest_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw flight files and return typed flight legs."""
    with Warehouse.temporary(spark).load() as load:
        ingest.ingest_flights(
            load, Sources(spark, data_dir).read(source.FLIGHT_LINES), datetime.now()
        )
    return load.read(source.FLIGHTS).drop(*source.TIMESTAMP_FIELDS)


def ingest_airport_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw airport file, deduplicating by airport code."""
    with Warehouse.temporary(spark).load() as load:
        ingest.ingest_airports(
            load, Sources(spark, data_dir).read(source.AIRPORT_LINES), datetime.now()
        )
    return load.read(source.AIRPORTS).select(*AIRPORT_FILE_FIELDS)


def ingest_airline_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw airline file, deduplicating by airline code."""
    with Warehouse.temporary(spark).load() as load:
        ingest.ingest_airlines(
            load, Sources(spark, data_dir).read(source.AIRLINE_LINES), datetime.now()
        )
    return load.read(source.AIRLINES).select(*AIRLINE_FILE_FIELDS)


def ingest_aircraft_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the registry and model files, setting each aircraft's owner to its most frequent carrier."""
    sources = Sources(spark, data_dir)
    inputs = map(
        sources.read, (source.REGISTRY_LINES, source.MODEL_LINES, source.FLIGHTS)
    )
    with Warehouse.temporary(spark).load() as load:
        ingest.ingest_registry(load, *inputs, datetime.now())
    return load.read(source.AIRCRAFT).select(*source.AIRCRAFT_ATTRIBUTES)


def stage_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage airports, airlines and aircraft, then unpivot the staged strings to one row per source row and column."""
    with Warehouse.temporary(spark).load() as load:
        staging.stage_source_tables(load, Sources(spark, data_dir), datetime.now())
    return union_all(
        load.read(staging_table)
        .selectExpr(
            f"'{table.name}' AS source_table", f"{table.unique[0]} AS business_key", "*"
        )
        .unpivot(
            ["source_table", "business_key"],
            staging.staged_columns(table),
            "column_name",
            "staged_text",
        )
        for table, staging_table in staging.STAGING_TABLES.items()
    )


def convert_staged_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged aircraft columns to their target types, reporting values that fail to parse or are too long."""
    with Warehouse.temporary(spark).load() as load:
        staging.convert_staged_aircraft(
            load, Sources(spark, data_dir).read(source.AIRCRAFT_STAGING)
        )
    return load.read(staging.CONVERTED_AIRCRAFT)


def extract_changed_flights(
    spark: SparkSession, data_dir: str, mark: datetime = datetime(2015, 10, 1)
) -> DataFrame:
    """Extract legs updated after the watermark `mark` and return them with the next watermark."""
    changed_flights = read_changed_since(Sources(spark, data_dir), source.FLIGHTS, mark)
    with Warehouse.temporary(spark).load() as load:
        next_watermark = staging.extract_changed_flights(load, changed_flights, mark)
    return load.read(staging.FLIGHT_EXTRACT).select(
        "flight_id",
        "flight_date",
        "bk_flight_dated",
        "tail_number",
        "origin_code",
        "destination_code",
        "updated_date",
        timestamp_literal(next_watermark).alias("next_mark"),
    )


def repair_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the repair rules and return each leg's repairable columns with the number of values changed."""
    repaired = cleansing.repair_flights(Sources(spark, data_dir).read(source.FLIGHTS))
    return repaired.select("flight_id", *cleansing.REPAIRS, "repairs")


def split_inconsistent_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine cancelled legs that have an arrival time and return the validation result for every leg."""
    with Warehouse.temporary(spark).load() as load:
        facts.quarantine_inconsistent_legs(
            load, Sources(spark, data_dir).read(source.FLIGHTS)
        )
    legs = union_all([load.read(VALID_LEGS), load.read(QUARANTINED_LEGS)])
    return legs.selectExpr(
        "flight_id", "cancelled", "arrival_time", "coalesce(reason, 'valid') AS verdict"
    )


def recode_numeric_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's route with numeric airport IDs replaced by IATA codes where the match is unambiguous."""
    sources = Sources(spark, data_dir)
    flights = sources.read(source.FLIGHTS)
    code_mapping = find_unambiguous_recodings(
        flights, sources.read(source.AIRPORTS).select("iata_code")
    )
    routes = flights.selectExpr(
        "*",
        "origin_airport AS stored_origin",
        "destination_airport AS stored_destination",
    )
    recoded = cleansing.recode_airports(routes, materialize(code_mapping))
    return recoded.select(
        "flight_id",
        "stored_origin",
        "stored_destination",
        "origin_airport",
        "destination_airport",
    )


def assign_aircraft_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each aircraft's owner to its most frequent carrier and return the old and new owners with leg counts."""
    sources = Sources(spark, data_dir)
    with Warehouse.temporary(spark).load() as load:
        owner_assignments = aircraft.assign_owners(
            load, sources.read(source.AIRCRAFT), sources.read(source.FLIGHTS)
        )
    return owner_assignments.select(
        "tail_number",
        "previous_owner",
        "airline_owner",
        "owner_legs",
        "total_legs",
        "carriers",
    )


def update_busiest_aircraft(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    engine_type: str = "Turbo-fan",
    updated_at: datetime = datetime(2026, 2, 1, 8),
) -> DataFrame:
    """Update the engine type of the `count` aircraft with the most legs and return the aircraft table."""
    sources = Sources(spark, data_dir)
    fleet = sources.read(source.AIRCRAFT)
    flights = sources.read(source.FLIGHTS)
    column_updates = {
        "engine_type": lit(engine_type),
        "updated_date": timestamp_literal(updated_at),
    }
    with Warehouse.temporary(spark).load() as load:
        updated = aircraft.update_busiest(load, fleet, flights, count, column_updates)
    return updated.select(
        "aircraft_id", "tail_number", *column_updates, "busy_rank", "legs"
    )
