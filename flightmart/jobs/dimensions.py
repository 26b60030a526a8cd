"""Loading the dimensions. Every job leaves exactly one unknown member and can be repeated without effect.

If a source repeats a business key, the row that it wrote last counts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from flightmart.functions.dates import DEFAULT_CALENDAR, Calendar
from flightmart.operators import scd
from flightmart.operators.changes import latest_per_key
from flightmart.operators.frames import conform_to_schema
from flightmart.plans.dimensions import (
    to_aircraft_members,
    to_airline_members,
    to_airport_members,
    has_members,
    with_age_band,
    with_unknown_member,
    without_unknown_member,
)
from flightmart.schema.star import (
    DIM_AIRCRAFT,
    DIM_AIRLINE,
    DIM_AIRPORT,
    UNKNOWN_MEMBERS,
)
from flightmart.schema.table import Table
from flightmart.sources.warehouse import LoadTransaction

AIRLINE_RULES = scd.MergeRules(
    "airline_key",
    "airline_code",
    overwritten=("airline_name",),
    reserved=UNKNOWN_MEMBERS[DIM_AIRLINE]["airline_code"],
)
AIRPORT_RULES = scd.MergeRules(
    "airport_key",
    "airport_code",
    overwritten=("airport_name", "city", "state", "latitude", "longitude"),
    reserved=UNKNOWN_MEMBERS[DIM_AIRPORT]["airport_code"],
)
AIRPORT_COORDINATE_RULES = scd.MergeRules(
    "airport_key", "airport_code", overwritten=("latitude", "longitude")
)
DATED_AIRCRAFT_RULES = scd.MergeRules(
    "aircraft_key",
    "tail_number",
    overwritten=("manufacturer", "model_name", "year_manufactured"),
    versioned=("engine_type", "airline_owner"),
)
FLAGGED_AIRCRAFT_RULES = scd.MergeRules(
    "aircraft_key",
    "tail_number",
    versioned=("engine_type", "airline_owner", "model_name"),
)

# Default attributes for late-arriving aircraft, which appear in flights but are not yet registered.
# The manufacturer value identifies these placeholder rows.
PLACEHOLDER_AIRCRAFT = {
    "manufacturer": "Mock Manufacturer",
    "model_name": "Mock Model",
    "airline_owner": "UN",
}


def store_dimension(
    load: LoadTransaction, dimension: Table, members: DataFrame
) -> None:
    """Overwrite a dimension with members that already have surrogate keys."""
    load.replace(dimension, with_unknown_member(members, dimension))


def merge_airports(
    load: LoadTransaction, airports: DataFrame, rules: scd.MergeRules = AIRPORT_RULES
) -> None:
    """Upsert airports (SCD Type 1) from a full or partial extract."""
    _merge_reference_dimension(
        load,
        DIM_AIRPORT,
        to_airport_members(_get_latest_records(airports, "iata_code")),
        rules,
    )


def merge_airlines(
    load: LoadTransaction, airlines: DataFrame, rules: scd.MergeRules = AIRLINE_RULES
) -> None:
    """Upsert airlines (SCD Type 1) from a full or partial extract."""
    _merge_reference_dimension(
        load,
        DIM_AIRLINE,
        to_airline_members(_get_latest_records(airlines, "iata_code")),
        rules,
    )


def merge_aircraft_dated(
    load: LoadTransaction,
    aircraft: DataFrame,
    effective_date: date,
    calendar: Calendar = DEFAULT_CALENDAR,
    history: DataFrame | None = None,
) -> None:
    """Merge aircraft using SCD Type 2 with effective dates.

    An engine or owner change creates a new version starting on `effective_date`; other changes overwrite in place.
    In all aircraft jobs, `history` provides the initial versions if the dimension has no members yet.
    """
    source_df = _prepare_incoming_aircraft(aircraft)
    merged_df = scd.merge_type2_dated(
        _read_aircraft_versions(load, history),
        source_df,
        DATED_AIRCRAFT_RULES,
        effective_date,
    )
    _write_merged_dimension(load, DIM_AIRCRAFT, with_age_band(merged_df, calendar))


def merge_aircraft_flagged(
    load: LoadTransaction,
    aircraft: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    history: DataFrame | None = None,
) -> None:
    """Merge aircraft using SCD Type 2 with an active flag instead of effective dates.

    An engine, owner or model change adds a new active version.
    """
    source_df = _prepare_incoming_aircraft(aircraft)
    merged_df = scd.merge_type2_flagged(
        _read_aircraft_versions(load, history), source_df, FLAGGED_AIRCRAFT_RULES
    )
    _write_merged_dimension(load, DIM_AIRCRAFT, with_age_band(merged_df, calendar))


def add_placeholder_aircraft(
    load: LoadTransaction,
    legs: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    history: DataFrame | None = None,
) -> DataFrame:
    """Append a placeholder for each tail number in `legs` missing from the dimension, and return the added rows."""
    if not has_members(load, DIM_AIRCRAFT):
        store_dimension(
            load,
            DIM_AIRCRAFT,
            with_age_band(_read_aircraft_versions(load, history), calendar),
        )
    placeholders = scd.placeholder_members(
        _read_aircraft_versions(load), legs, DATED_AIRCRAFT_RULES, PLACEHOLDER_AIRCRAFT
    )
    return load.append(DIM_AIRCRAFT, placeholders)


def complete_placeholder_aircraft(
    load: LoadTransaction,
    aircraft: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    history: DataFrame | None = None,
) -> None:
    """Backfill placeholder rows for aircraft that have since been registered, without creating a new version."""
    versions = _read_aircraft_versions(load, history)
    source_df = _prepare_incoming_aircraft(aircraft)
    backfilled_df = scd.complete_placeholders(
        versions, source_df, DATED_AIRCRAFT_RULES, is_placeholder()
    )
    _write_merged_dimension(load, DIM_AIRCRAFT, with_age_band(backfilled_df, calendar))


def preview_aircraft_merge(versions: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Dry-run an effective-dated merge, returning each source aircraft's change type and changed columns."""
    return scd.classify_changes(
        versions, to_aircraft_members(aircraft), DATED_AIRCRAFT_RULES, is_placeholder()
    )


def is_placeholder() -> Column:
    return col("manufacturer") == PLACEHOLDER_AIRCRAFT["manufacturer"]


def _get_latest_records(df: DataFrame, business_key: str) -> DataFrame:
    """Return the latest record for each non-null business key.

    When `updated_date` is tied or missing, the remaining columns break the tie so the result is deterministic.
    """
    order_cols = sorted(
        df.drop(business_key).columns, key=lambda col_name: col_name != "updated_date"
    )
    return latest_per_key(df.dropna(subset=business_key), [business_key], order_cols)


def _prepare_incoming_aircraft(aircraft: DataFrame) -> DataFrame:
    return to_aircraft_members(_get_latest_records(aircraft, "tail_number"))


def _read_aircraft_versions(
    load: LoadTransaction, history: DataFrame | None = None
) -> DataFrame:
    if history is not None and not has_members(load, DIM_AIRCRAFT):
        return conform_to_schema(history, DIM_AIRCRAFT.fields)
    return without_unknown_member(load.read(DIM_AIRCRAFT), DIM_AIRCRAFT)


def _merge_reference_dimension(
    load: LoadTransaction, dimension: Table, source_df: DataFrame, rules: scd.MergeRules
) -> None:
    source_df = rules.admitted(source_df)
    if rules.key in source_df.columns and not has_members(load, dimension):
        # The initial load reuses the source ids as surrogate keys.
        merged_df = source_df.withColumn(scd.CHANGE, lit(scd.INSERTED))
    else:
        target_df = without_unknown_member(load.read(dimension), dimension)
        merged_df = scd.merge_type1(target_df, source_df.drop(rules.key), rules)
    _write_merged_dimension(load, dimension, merged_df)


def _write_merged_dimension(
    load: LoadTransaction, dimension: Table, merged_df: DataFrame
) -> None:
    previous_audit_key = (
        col("update_audit_key") if "update_audit_key" in merged_df.columns else None
    )
    update_audit_key = when(
        col(scd.CHANGE) == scd.UPDATED, load.audit_key(dimension)
    ).otherwise(previous_audit_key)
    store_dimension(
        load, dimension, merged_df.withColumn("update_audit_key", update_audit_key)
    )
