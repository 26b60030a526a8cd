"""Build the flight fact table: one row per leg, with dimension keys, delays and the estimated loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when, year

from flightmart.folders import materialize
from flightmart.functions.clocks import clock_to_time_key
from flightmart.functions.dates import date_key, flight_date_text
from flightmart.functions.rules import (
    airport_code,
    dated_flight_key,
    financial_loss,
    is_delayed,
    service_key,
    whole_minutes,
)
from flightmart.operators.frames import with_columns_once
from flightmart.operators.lookups import lookup
from flightmart.plans.dimensions import Dimensions, AircraftVersionPolicy
from flightmart.plans.legs import with_flight_date, is_in_calendar
from flightmart.schema.star import UNKNOWN_KEY

# Maps each duration measure (in minutes) to its source column.
MINUTE_MEASURES = {
    "air_time_mins": "air_time",
    "dep_delay_mins": "departure_delay",
    "arr_delay_mins": "arrival_delay",
    "weather_delay_mins": "weather_delay",
    "carrier_delay_mins": "airline_delay",
    "nas_delay_mins": "air_system_delay",
    "security_delay_mins": "security_delay",
    "late_aircraft_delay_mins": "late_aircraft_delay",
}

# Source columns required to build the fact table.
SOURCE_COLUMNS = [
    *"""flight_id flight_year flight_month flight_day airline_code flight_number tail_number origin_airport
    destination_airport scheduled_departure scheduled_arrival distance cancelled cancellation_reason
    updated_date""".split(),
    *MINUTE_MEASURES.values(),
]

# Lookup checks a leg must pass to be included in the fact table, in the order failures are reported.
_ROUTE_LOOKUP_CHECKS = {
    "date": "in_calendar",
    "origin": "origin_airport_key IS NOT NULL",
    "destination": "dest_airport_key IS NOT NULL",
    "airline": "airline_key IS NOT NULL",
}
_LOOKUP_CHECKS = {**_ROUTE_LOOKUP_CHECKS, "aircraft": "aircraft_key IS NOT NULL"}
HAS_ROUTE_KEYS = " AND ".join(_ROUTE_LOOKUP_CHECKS.values())
IS_FACT_LEG = " AND ".join(_LOOKUP_CHECKS.values())


def project_flights(flights: DataFrame) -> DataFrame:
    """Add the lookup input columns: the flight date, the dated business key and both airport codes."""
    return with_flight_date(flights).withColumns(
        {
            "bk_flight_dated": dated_flight_key(),
            "origin_code": airport_code("origin_airport"),
            "destination_code": airport_code("destination_airport"),
        }
    )


def add_route_keys(flights: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add foreign keys for the small dimensions: date, both airports and airline."""
    legs = project_flights(flights).withColumn(
        "in_calendar", is_in_calendar(dimensions.calendar)
    )
    legs = legs.withColumn(
        "date_key", when(col("in_calendar"), date_key("flight_date"))
    )
    legs = dimensions.with_airport_key(
        legs, "origin_code", "origin_airport_key", spread_by="flight_id"
    )
    legs = dimensions.with_airport_key(
        legs, "destination_code", "dest_airport_key", spread_by="flight_id"
    )
    return dimensions.with_airline_key(legs, "airline_code", spread_by="flight_id")


def add_flight_keys(
    flights: DataFrame,
    dimensions: Dimensions,
    version_policy: AircraftVersionPolicy = AircraftVersionPolicy.FIRST,
) -> DataFrame:
    """Add all dimension keys, keeping one row per leg. A key is null if its lookup finds no match."""
    return dimensions.with_aircraft_key(
        add_route_keys(flights, dimensions), version_policy, spread_by="flight_id"
    )


def flight_fact(keyed_legs: DataFrame, keep_misses: bool = False) -> DataFrame:
    """Add the fact columns to legs that already have their dimension keys.

    Legs with a failed lookup are dropped, or assigned to the dimension's unknown member if `keep_misses` is set.
    """
    key_columns = [
        "date_key",
        "origin_airport_key",
        "dest_airport_key",
        "airline_key",
        "aircraft_key",
    ]
    legs = (
        keyed_legs.fillna(UNKNOWN_KEY, key_columns)
        if keep_misses
        else keyed_legs.filter(IS_FACT_LEG)
    )
    return _cast_distance_to_int(legs).withColumns(_fact_columns())


def get_rejected_legs(keyed_legs: DataFrame) -> DataFrame:
    """Return the legs excluded from the fact table, each with its first failed check and the offending value."""
    return with_lookup_failures(keyed_legs.filter(f"NOT ({IS_FACT_LEG})"))


def build_fact_and_rejected_rows(keyed_legs: DataFrame) -> DataFrame:
    """Return the rows of both `flight_fact` and `get_rejected_legs`. Only rejected rows have a `reason`."""
    return with_columns_once(
        with_lookup_failures(_cast_distance_to_int(keyed_legs)), _fact_columns()
    )


def with_lookup_failures(keyed_legs: DataFrame) -> DataFrame:
    """Add each leg's number of failed lookup checks, and the `reason` and value of the first failure, if any."""
    checked_columns = [
        "origin_airport",
        "destination_airport",
        "airline_code",
        "tail_number",
    ]
    failures = [expr(f"NOT ({check})") for check in _LOOKUP_CHECKS.values()]
    return keyed_legs.withColumns(
        {
            "reason": coalesce(*map(when, failures, _LOOKUP_CHECKS)),
            "failed_value": coalesce(
                *map(when, failures, [flight_date_text(), *map(col, checked_columns)])
            ),
            "failed_tests": sum(failure.cast("int") for failure in failures),
        }
    )


def lookup_keys_or_unknown(flights: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each leg's dimension keys, including the first, current and as-of aircraft keys.

    Failed lookups get the unknown key. Aircraft keys are resolved once per tail number and date, regardless of year.
    This avoids skew in those lookups and adds all three keys to the legs in a single join.
    """
    join_key = struct("tail_number", "flight_date").alias("tail_day")
    tail_dates = materialize(
        with_flight_date(flights).select("tail_number", "flight_date").distinct()
    )
    tail_years = tail_dates.select("tail_number", year("flight_date"))
    tail_dates = dimensions.with_aircraft_as_of(
        lookup(tail_dates, dimensions.aircraft_keys(), "tail_number"), years=tail_years
    )
    aircraft_keys = tail_dates.select(
        join_key, "first_aircraft_key", "current_aircraft_key", "aircraft_key"
    )
    legs = add_route_keys(flights, dimensions).select("*", join_key)
    leg_keys = lookup(
        legs, aircraft_keys, "tail_day", spread_by="flight_id"
    ).selectExpr(
        "flight_id",
        "date_key",
        "origin_airport_key",
        "dest_airport_key",
        "airline_key",
        "first_aircraft_key",
        "current_aircraft_key",
        "aircraft_key AS as_of_aircraft_key",
    )
    return leg_keys.fillna(UNKNOWN_KEY)


def _fact_columns() -> dict[str, Column]:
    return {
        "bk_flight_id": service_key(),
        "dep_time_key": clock_to_time_key("scheduled_departure"),
        "arr_time_key": clock_to_time_key("scheduled_arrival"),
        **{
            measure: whole_minutes(source)
            for measure, source in MINUTE_MEASURES.items()
        },
        "is_delayed": is_delayed(),
        "is_cancelled": col("cancelled"),
        "has_arrived": expr("NOT cancelled AND arrival_delay IS NOT NULL"),
        "cancellation_code": col("cancellation_reason"),
        "estimated_loss_usd": financial_loss(),
    }


def _cast_distance_to_int(legs: DataFrame) -> DataFrame:
    return legs.withColumn("distance", expr("int(distance)"))
