"""Full and incremental fact table loads."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmart.jobs import facts, incremental
from flightmart.jobs.audit import run_audited
from flightmart.jobs.dimensions import store_dimension
from flightmart.jobs.upserts import change_feed
from flightmart.operators.keys import highest_key
from flightmart.plans import rotations
from flightmart.plans.dimensions import Dimensions, AircraftVersionPolicy
from flightmart.plans.flight_fact import (
    add_flight_keys,
    lookup_keys_or_unknown,
    get_rejected_legs,
)
from flightmart.plans.star import Filters, OutputSpec, Star
from flightmart.plans.turnarounds import get_pairable_legs, turnaround_pairs
from flightmart.reports import ground
from flightmart.schema.source import AIRCRAFT_VERSIONS, FLIGHT_UPDATES, FLIGHTS
from flightmart.schema.star import (
    DIM_AUDIT,
    DIMENSIONS,
    FACT_AIRCRAFT_DAILY,
    FACT_FLIGHT,
    FACT_TURNAROUND,
    GROUND_STOPS,
    UNKNOWN_KEY,
)
from flightmart.schema.working import CURRENT_FLIGHTS
from flightmart.session import run_concurrently
from flightmart.sources.tables import Sources
from flightmart.sources.warehouse import Warehouse

# Upper bounds that split a year of changes into incremental runs. The last run processes all remaining changes.
RUN_CUTOFFS = (datetime(2015, 7, 1), datetime(2016, 1, 1), None)

_LEG_KEYS = ("origin_airport_key", "dest_airport_key", "airline_key")
_STOP_MEASURES = ("actual_mins", "variance_mins", "is_bottleneck")
_STOP_GROUP_ATTRIBUTES = {
    "airline_code": "airline.airline_code",
    "state": "airport.state",
    "manufacturer": "aircraft.manufacturer",
    "arrival_quarter": "arrival_date.quarter",
    "departure_period": "departure_time.time_period",
}


def load_flight_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the flight fact, with one row per leg that matches every dimension."""
    sources = Sources(spark, data_dir)
    with Warehouse.temporary(spark).load() as load:
        facts.load_flight_fact(
            load, sources.read(FLIGHTS), Dimensions.of_sources(sources)
        )
    return load.read(FACT_FLIGHT).drop(
        "has_arrived", "tail_number", "updated_date", "insert_audit_key"
    )


def rejected_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs that the flight fact load would reject, with the first failed lookup for each."""
    sources = Sources(spark, data_dir)
    rejected = get_rejected_legs(
        add_flight_keys(sources.read(FLIGHTS), Dimensions.of_sources(sources))
    )
    return rejected.select("flight_id", "reason", "failed_value", "failed_tests")


def flight_keys_with_unknowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's dimension keys, including its first, current and point-in-time aircraft version keys."""
    sources = Sources(spark, data_dir)
    return lookup_keys_or_unknown(sources.read(FLIGHTS), Dimensions.of_sources(sources))


def load_repaired_flight_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight fact, repairing legs instead of rejecting them, and report each leg's aircraft match type."""
    sources = Sources(spark, data_dir)
    with Warehouse.temporary(spark).load() as load:
        facts.load_repaired_flight_fact(
            load, sources.read(FLIGHTS), Dimensions.of_sources(sources)
        )
    max_existing_key = highest_key(sources.read(AIRCRAFT_VERSIONS), "aircraft_key")
    legs = load.read(FACT_FLIGHT).withColumn("last_old_key", max_existing_key)
    return legs.selectExpr(
        "flight_id",
        "date_key",
        "tail_number",
        f"""CASE WHEN aircraft_key = {UNKNOWN_KEY} THEN 'unknown'
            WHEN aircraft_key > last_old_key THEN 'placeholder' ELSE 'version' END AS aircraft_match""",
        "if(aircraft_key BETWEEN 1 AND last_old_key, aircraft_key, NULL) AS version_key",
        "aircraft_key",
        *_LEG_KEYS,
        "carrier_delay_mins",
        "estimated_loss_usd",
    )


def load_flight_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new and updated legs into the flight fact in three incremental runs, tagging each row with its run."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feed = _read_change_feed(sources)
    dimensions = Dimensions.of_sources(sources)
    for run_no, cutoff in enumerate(RUN_CUTOFFS, start=1):
        with warehouse.load({FACT_FLIGHT: run_no}) as load:
            incremental.update_flight_fact(load, feed, dimensions, cutoff)
    return warehouse.read(FACT_FLIGHT).selectExpr(
        "flight_id",
        "date_key",
        *_LEG_KEYS,
        "aircraft_key",
        "arr_delay_mins",
        "estimated_loss_usd",
        "updated_date",
        "insert_audit_key AS run_no",
    )


def audit_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit records for three incremental flight upserts and a fourth run with no new changes."""
    warehouse = Warehouse.temporary(spark)
    feed = _read_change_feed(Sources(spark, data_dir))
    for cutoff in (*RUN_CUTOFFS, None):
        upsert = partial(incremental.update_current_flights, feed=feed, until=cutoff)
        run_audited(
            warehouse,
            "update_current_flights",
            datetime.now(),
            [CURRENT_FLIGHTS],
            upsert,
        )
    runs = (
        warehouse.read(DIM_AUDIT)
        .filter("audit_key > 0")
        .withColumnRenamed("audit_key", "run_no")
    )
    return runs.select(
        "run_no",
        "mark_before",
        "mark_after",
        "rows_read",
        "rows_inserted",
        "rows_updated",
    )


def load_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the daily aircraft snapshot."""
    sources = Sources(spark, data_dir)
    with Warehouse.temporary(spark).load() as load:
        facts.load_daily_fact(
            load, sources.read(FLIGHTS), Dimensions.of_sources(sources)
        )
    return load.read(FACT_AIRCRAFT_DAILY).drop("insert_audit_key")


def load_daily_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily aircraft snapshot from new and updated legs in three incremental runs."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feed = _read_change_feed(sources)
    dimensions = Dimensions.of_sources(sources)
    for cutoff in RUN_CUTOFFS:
        with warehouse.load() as load:
            incremental.update_daily_fact(load, feed, dimensions, cutoff)
    return warehouse.read(FACT_AIRCRAFT_DAILY).drop("insert_audit_key")


def load_turnaround_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the turnaround fact from staged leg pairs."""
    sources = Sources(spark, data_dir)
    with Warehouse.temporary(spark).load() as load:
        facts.rebuild_turnaround_fact(
            load, sources.read(FLIGHTS), Dimensions.of_sources(sources), staged=True
        )
    return load.read(FACT_TURNAROUND).drop("insert_audit_key")


def turnaround_pairs_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate pairs of inbound and outbound legs across all years, including cancelled legs."""
    legs = get_pairable_legs(
        Sources(spark, data_dir).read(FLIGHTS), include_cancelled=True
    )
    with Warehouse.temporary(spark).load() as load:
        pairs = facts.stage_turnaround_pairs(load, turnaround_pairs(legs, legs))
    return pairs.drop("bk_inbound", "bk_outbound")


def consecutive_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual ground stops by pairing each departure only with the same aircraft's previous leg."""
    stops = rotations.consecutive_turnarounds(Sources(spark, data_dir).read(FLIGHTS))
    flight_id_cols = ("outbound_flight_id", "inbound_flight_id")
    return stops.select(
        *flight_id_cols,
        "tail_number",
        "airport_code",
        "arrival_ts",
        "departure_ts",
        *_STOP_MEASURES,
    )


def load_consecutive_turnaround_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the turnaround fact from consecutive legs only, using the aircraft version as of the arrival date."""
    sources = Sources(spark, data_dir)
    stops = rotations.consecutive_turnarounds(sources.read(FLIGHTS))
    with Warehouse.temporary(spark).load() as load:
        facts.load_turnaround_fact(
            load, stops, Dimensions.of_sources(sources), AircraftVersionPolicy.AS_OF
        )
    return load.read(FACT_TURNAROUND).drop("insert_audit_key")


def accumulate_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the accumulating snapshot of open and completed ground stops in three incremental runs."""
    warehouse = Warehouse.temporary(spark)
    flights = Sources(spark, data_dir).read(FLIGHTS)
    for cutoff in RUN_CUTOFFS:
        with warehouse.load() as load:
            incremental.accumulate_ground_stops(load, flights, cutoff)
    inbound_cols = ("inbound_flight_id", "tail_number", "airport_code", "arrival_ts")
    return warehouse.read(GROUND_STOPS).select(
        *inbound_cols, "outbound_flight_id", "departure_ts", *_STOP_MEASURES
    )


def slice_ground_stops(
    spark: SparkSession,
    data_dir: str,
    by: OutputSpec = _STOP_GROUP_ATTRIBUTES,
    where: Filters | None = None,
) -> DataFrame:
    """Load the ground stop snapshot in three runs, then aggregate open and completed stops by dimension attributes."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    get_members = Dimensions.of_sources(sources).members
    with warehouse.load() as load:
        run_concurrently(
            spark,
            *(
                partial(store_dimension, load, table, get_members(table))
                for table in DIMENSIONS
            ),
        )
    for cutoff in RUN_CUTOFFS:
        with warehouse.load() as load:
            incremental.accumulate_ground_stops(
                load, sources.read(FLIGHTS), cutoff, Dimensions.stored(load)
            )
    return ground.aggregate_ground_stops(Star.stored(warehouse.snapshot()), by, where)


def _read_change_feed(sources: Sources) -> DataFrame:
    return change_feed(sources.read(FLIGHTS), sources.read(FLIGHT_UPDATES))
