"""Backfills that replay a stored table through a streaming job in micro-batches until all rows are processed."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.jobs.upserts import change_feed
from flightmart.plans.dimensions import Dimensions
from flightmart.schema.source import (
    AIRCRAFT_STAGING,
    FLIGHT_LINES,
    FLIGHT_UPDATES,
    FLIGHTS,
)
from flightmart.schema.star import FACT_FLIGHT
from flightmart.schema.table import Table
from flightmart.sources.tables import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.streaming import aircraft, flights, punctuality, turnarounds
from flightmart.streaming.runner import replay_as_stream


def stream_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flight files and return the counts of loaded, malformed and rejected lines per file."""
    warehouse = Warehouse.temporary(spark)
    flights.stream_flight_lines(
        warehouse, _replay_source_table(spark, data_dir, FLIGHT_LINES)
    ).awaitTermination()
    return flights.count_line_outcomes(warehouse.snapshot())


def stream_flight_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all legs into the flight fact table and return the result."""
    warehouse = Warehouse.temporary(spark)
    dimensions = Dimensions.of_sources(Sources(spark, data_dir))
    flights.stream_flight_fact(
        warehouse, _replay_source_table(spark, data_dir, FLIGHTS), lambda _: dimensions
    ).awaitTermination()
    return warehouse.read(FACT_FLIGHT).select(
        "flight_id",
        "date_key",
        "dep_time_key",
        "arr_time_key",
        "origin_airport_key",
        "dest_airport_key",
        "airline_key",
        "aircraft_key",
        "arr_delay_mins",
        "is_delayed",
        "is_cancelled",
        "estimated_loss_usd",
    )


def stream_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates into the flight table and return each leg with its upsert outcome."""
    warehouse = Warehouse.temporary(spark)
    original_flights = Sources(spark, data_dir).read(FLIGHTS)
    with warehouse.load() as load:
        load.replace(FLIGHTS, original_flights)
    flights.stream_flight_corrections(
        warehouse, _replay_source_table(spark, data_dir, FLIGHT_UPDATES)
    ).awaitTermination()
    original_timestamps = original_flights.selectExpr(
        "flight_id", "updated_date AS original_date"
    )
    joined = warehouse.read(FLIGHTS).join(original_timestamps, "flight_id", "left")
    return joined.selectExpr(
        "flight_id",
        "flight_year",
        "flight_month",
        "flight_day",
        "airline_code",
        "tail_number",
        "origin_airport",
        "destination_airport",
        "arrival_delay",
        "cancelled",
        "updated_date",
        """CASE WHEN original_date IS NULL THEN 'inserted'
            WHEN updated_date > original_date THEN 'updated' ELSE 'kept' END AS outcome""",
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all legs and their corrections and return the totals per tail number and day."""
    warehouse = Warehouse.temporary(spark)
    changes = change_feed(
        _replay_source_table(spark, data_dir, FLIGHTS),
        _replay_source_table(spark, data_dir, FLIGHT_UPDATES),
    )
    flights.stream_daily_activity(warehouse, changes).awaitTermination()
    return warehouse.read(flights.DAILY_ACTIVITY)


def stream_turnaround_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all legs and return the turnaround pairs, including those that span micro-batches."""
    warehouse = Warehouse.temporary(spark)
    turnarounds.stream_turnaround_pairs(
        warehouse, _replay_source_table(spark, data_dir, FLIGHTS)
    ).awaitTermination()
    return warehouse.read(turnarounds.TURNAROUND_PAIRS)


def stream_aircraft_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged extracts and return the effective-dated aircraft versions."""
    warehouse = Warehouse.temporary(spark)
    aircraft.stream_aircraft_history(
        warehouse, _replay_source_table(spark, data_dir, AIRCRAFT_STAGING)
    ).awaitTermination()
    return warehouse.read(aircraft.AIRCRAFT_HISTORY)


def stream_airport_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all legs and return departures, delays and cancellations per airport and three-hour sliding window."""
    warehouse = Warehouse.temporary(spark)
    legs = _replay_source_table(
        punctuality.create_streaming_session(spark), data_dir, FLIGHTS
    )
    punctuality.stream_airport_punctuality(warehouse, legs).awaitTermination()
    return warehouse.read(punctuality.AIRPORT_PUNCTUALITY)


def _replay_source_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return replay_as_stream(spark, table, Sources(spark, data_dir).path(table))
