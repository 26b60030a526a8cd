"""Dimension loads. `prior_key` is a member's surrogate key before the load, or null for newly inserted members."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from flightmart.jobs import dimensions
from flightmart.jobs.audit import MANUAL_AUDIT_KEY
from flightmart.jobs.refresh import refresh_dimensions
from flightmart.jobs.staging import stage_source_table
from flightmart.operators.lookups import lookup
from flightmart.operators.scd import INSERTED, UNCHANGED, UPDATED, MergeRules
from flightmart.plans.dimensions import without_unknown_member
from flightmart.plans.ingest import clean_airlines, clean_airports
from flightmart.quality.constraints import count_unknown_members
from flightmart.schema import source
from flightmart.schema.star import (
    AUDIT_KEYS,
    DIM_AIRCRAFT,
    DIM_AIRLINE,
    DIM_AIRPORT,
    UNKNOWN_KEY,
)
from flightmart.sources.tables import Sources
from flightmart.sources.warehouse import Snapshot, Warehouse

_WAS_INSERTED = f"insert_audit_key = {MANUAL_AUDIT_KEY}"
_WAS_UPDATED = f"update_audit_key = {MANUAL_AUDIT_KEY}"


def load_airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a newer airport file into the airport dimension (SCD Type 1)."""
    sources = Sources(spark, data_dir)
    incoming = clean_airports(sources.read(source.AIRPORT_LINES)).accepted
    members = _airports_after_merge(sources, incoming, dimensions.AIRPORT_RULES)
    incoming_codes = incoming.selectExpr(
        "iata_code AS airport_code", "true AS is_listed"
    )
    return lookup(members, incoming_codes, "airport_code").selectExpr(
        "airport_code",
        "airport_key",
        f"if({_WAS_INSERTED}, NULL, airport_key) AS prior_key",
        *dimensions.AIRPORT_RULES.overwritten,
        f"""CASE WHEN {_WAS_INSERTED} THEN 'inserted'
            WHEN is_listed AND airport_key <> {UNKNOWN_KEY} THEN 'overwritten' ELSE 'kept' END AS outcome""",
    )


def merge_airport_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a newer airport file into the airport dimension, updating only the coordinates of existing members."""
    sources = Sources(spark, data_dir)
    incoming = clean_airports(sources.read(source.AIRPORT_LINES)).accepted
    members = _airports_after_merge(
        sources, incoming, dimensions.AIRPORT_COORDINATE_RULES
    )
    outcome = (
        when(expr(_WAS_INSERTED), INSERTED)
        .when(expr(_WAS_UPDATED), UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        without_unknown_member(members, DIM_AIRPORT)
        .withColumn("outcome", outcome)
        .drop("airport_key", *AUDIT_KEYS)
    )


def load_airline_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a newer airline file into the dimension, tagging new and renamed airlines with the manual audit key."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        dimensions.merge_airlines(load, sources.read(source.AIRLINES))
    with warehouse.load({DIM_AIRLINE: MANUAL_AUDIT_KEY}) as load:
        dimensions.merge_airlines(
            load, clean_airlines(sources.read(source.AIRLINE_LINES)).accepted
        )
    prior_key_expr = f"if({_WAS_INSERTED}, NULL, airline_key) AS prior_key"
    return warehouse.read(DIM_AIRLINE).selectExpr(
        "airline_code", "airline_key", prior_key_expr, "airline_name", *AUDIT_KEYS
    )


def load_aircraft_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge aircraft as SCD Type 2, tracking engine, owner and model changes with only the active flag."""
    sources = Sources(spark, data_dir)
    history = sources.read(source.AIRCRAFT_VERSIONS)
    with Warehouse.temporary(spark).load({DIM_AIRCRAFT: MANUAL_AUDIT_KEY}) as load:
        staged = stage_source_table(load, sources, source.AIRCRAFT, datetime.now())
        dimensions.merge_aircraft_flagged(load, staged, history=history)
    return _read_versions_with_prior_key(load).drop("age_band")


def load_aircraft_dimension_dated(
    spark: SparkSession, data_dir: str, effective: date = date(2016, 1, 1)
) -> DataFrame:
    """Merge aircraft as SCD Type 2, starting a new version on the effective date when the engine or owner changes."""
    sources = Sources(spark, data_dir)
    history = sources.read(source.AIRCRAFT_VERSIONS)
    with Warehouse.temporary(spark).load({DIM_AIRCRAFT: MANUAL_AUDIT_KEY}) as load:
        dimensions.merge_aircraft_dated(
            load, sources.read(source.AIRCRAFT), effective, history=history
        )
    return _read_versions_with_prior_key(load)


def load_all_dimensions(
    spark: SparkSession, data_dir: str, effective: date = date(2016, 1, 1)
) -> DataFrame:
    """The number of members, and of unknown members, in each of the five dimensions after loading them all."""
    warehouse = Warehouse.temporary(spark)
    refresh_dimensions(
        Sources(spark, data_dir), warehouse, datetime.now(), effective=effective
    )
    return count_unknown_members(warehouse.snapshot())


def classify_aircraft_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an aircraft merge, classifying each source row as new, inferred, historical, overwrite or unchanged."""
    sources = Sources(spark, data_dir)
    return dimensions.preview_aircraft_merge(
        sources.read(source.AIRCRAFT_VERSIONS), sources.read(source.AIRCRAFT)
    )


def add_placeholder_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return placeholders (inferred members) for flight tail numbers missing from the aircraft dimension."""
    sources = Sources(spark, data_dir)
    history = sources.read(source.AIRCRAFT_VERSIONS)
    with Warehouse.temporary(spark).load() as load:
        placeholders = dimensions.add_placeholder_aircraft(
            load, sources.read(source.FLIGHTS), history=history
        )
    return placeholders.selectExpr(
        "tail_number", "* EXCEPT (tail_number, year_manufactured, age_band)"
    ).drop(*AUDIT_KEYS)


def complete_placeholder_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill placeholders for newly registered aircraft and return all original placeholders with their status."""
    sources = Sources(spark, data_dir)
    history = sources.read(source.AIRCRAFT_VERSIONS)
    aircraft = sources.read(source.AIRCRAFT)
    with Warehouse.temporary(spark).load() as load:
        dimensions.complete_placeholder_aircraft(load, aircraft, history=history)
    placeholder_keys = history.filter(dimensions.is_placeholder()).select(
        "aircraft_key"
    )
    versions = lookup(
        load.read(DIM_AIRCRAFT).select(*history.columns),
        placeholder_keys,
        "aircraft_key",
        "left_semi",
    )
    registered_tails = aircraft.selectExpr(
        "tail_number", "true AS completed"
    ).distinct()
    return lookup(
        versions, registered_tails, "tail_number", spread_by="aircraft_key"
    ).fillna(False, ["completed"])


def _airports_after_merge(
    sources: Sources, incoming: DataFrame, rules: MergeRules
) -> DataFrame:
    warehouse = Warehouse.temporary(sources.spark)
    with warehouse.load() as load:
        dimensions.merge_airports(load, sources.read(source.AIRPORTS), rules)
    with warehouse.load({DIM_AIRPORT: MANUAL_AUDIT_KEY}) as load:
        dimensions.merge_airports(load, incoming, rules)
    return warehouse.read(DIM_AIRPORT)


def _read_versions_with_prior_key(warehouse: Snapshot) -> DataFrame:
    versions = without_unknown_member(warehouse.read(DIM_AIRCRAFT), DIM_AIRCRAFT)
    prior_key_expr = f"if({_WAS_INSERTED}, NULL, aircraft_key) AS prior_key"
    return versions.selectExpr(
        "tail_number", prior_key_expr, "* EXCEPT (tail_number)"
    ).drop(*AUDIT_KEYS)
