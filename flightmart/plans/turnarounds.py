"""Pair arrivals with departures to build the turnaround fact table.

An arrival pairs with every departure of the same tail number from the same airport that has a higher HHMM time on the
same flight date, or any time on the next. Times are combined with their leg's flight date without adjusting for
overnight flights. For the actual ground stops between consecutive legs, see `rotations`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    day,
    explode,
    expr,
    isnotnull,
    month,
    sequence,
    to_date,
    year,
)

from flightmart.functions.clocks import clock_to_timestamp, time_key
from flightmart.functions.dates import Calendar, date_key
from flightmart.functions.rules import dated_flight_key, turnaround_metrics
from flightmart.operators.frames import with_columns_once
from flightmart.operators.joins import many_to_many_join
from flightmart.plans.dimensions import Dimensions, AircraftVersionPolicy
from flightmart.plans.legs import with_flight_date
from flightmart.schema.star import UNKNOWN_KEY

# An arrival and a departure must match on these keys to pair. `day` is the departing leg's flight date.
PAIRING_JOIN_KEYS = ["tail_number", "airport_code", "day"]

# Source columns required to build turnarounds.
PAIRING_COLUMNS = """flight_id flight_year flight_month flight_day airline_code flight_number tail_number origin_airport
    destination_airport departure_time arrival_time cancelled""".split()

# Date bucket size for the pairing join. Only arrivals on a bucket's last day have to be copied to the next bucket.
_DAYS_PER_BUCKET = 4

PartitionStrategy = Callable[[DataFrame], DataFrame]

# Maps each dimension role determined by the arrival to the column its key is derived from.
ARRIVAL_COLUMNS = {
    "arrival_date": "arrival_ts",
    "arrival_time": "arrival_ts",
    "airport": "airport_code",
    "airline": "airline_code",
    "aircraft": "tail_number",
}


def get_pairable_legs(flights: DataFrame, include_cancelled: bool = False) -> DataFrame:
    """Return the legs that have a tail number and a valid date, adding the flight date and business key."""
    legs = with_flight_date(flights).withColumn("bk_flight_dated", dated_flight_key())
    legs = legs.filter("tail_number IS NOT NULL AND flight_date IS NOT NULL")
    return legs if include_cancelled else legs.filter("NOT cancelled")


def turnaround_pairs(
    inbound: DataFrame,
    outbound: DataFrame,
    calendar: Calendar | None = None,
    passthrough_columns: Sequence[str] = (),
    partition_strategy: PartitionStrategy | None = None,
) -> DataFrame:
    """Join two sets of pairable legs into turnarounds. If `calendar` is given, both times must be within its range.

    The join key is the tail number, airport and a date bucket of a few days. This distributes a hot tail number or hub
    across buckets, and any bucket that is still skewed is salted. `passthrough_columns` lists additional inbound
    columns to keep. Business keys are added if both inputs include flight numbers.

    Timestamps and business keys are larger than their source columns, so they are computed only after the join and
    after `partition_strategy`, which may repartition the pairs by their flight IDs and `arrival_date_key`.
    """
    arrivals = _explode_date_buckets(
        _select_arrivals(inbound, calendar, passthrough_columns)
    )
    departures = (
        _select_departures(outbound, calendar)
        .withColumn("span", _date_bucket("departure_day"))
        .hint("merge")
    )
    departs_after_arrival = expr(
        "departure_time > CASE datediff(departure_day, day) WHEN 0 THEN arrival_time WHEN 1 THEN -1 END"
    )
    id_columns = ["inbound_flight_id", "outbound_flight_id"]
    pairs = many_to_many_join(
        arrivals,
        departures,
        ["tail_number", "airport_code", "span"],
        *id_columns,
        departs_after_arrival,
    )
    derived_columns = {
        "arrival_ts": clock_to_timestamp("day", "arrival_time"),
        "departure_ts": clock_to_timestamp("departure_day", "departure_time"),
    }
    if {"flight_number", "outbound_number"} <= set(pairs.columns):
        derived_columns["bk_inbound"] = _business_key(
            "airline_code", "flight_number", "day"
        )
        derived_columns["bk_outbound"] = _business_key(
            "outbound_airline", "outbound_number", "departure_day"
        )
    if partition_strategy:
        dated_pairs = with_columns_once(
            pairs, {"arrival_date": to_date(derived_columns["arrival_ts"])}
        )
        pairs = partition_strategy(
            dated_pairs.withColumn("arrival_date_key", date_key("arrival_date"))
        )
    output_columns = [
        *id_columns,
        "tail_number",
        "airline_code",
        "airport_code",
        *derived_columns,
        *passthrough_columns,
    ]
    return with_columns_once(pairs, derived_columns).select(*output_columns)


def build_pairs_with_aircraft(
    inbound: DataFrame,
    outbound: DataFrame,
    dimensions: Dimensions,
    partition_strategy: PartitionStrategy | None = None,
) -> DataFrame:
    """Build the turnarounds in the calendar range, looking up aircraft keys first as there are fewer legs than pairs."""
    keyed_inbound = dimensions.with_aircraft_key(
        inbound, AircraftVersionPolicy.CURRENT, spread_by="flight_id"
    )
    return turnaround_pairs(
        keyed_inbound,
        outbound,
        dimensions.calendar,
        ["aircraft_key"],
        partition_strategy,
    )


def add_arrival_keys(
    stops: DataFrame,
    dimensions: Dimensions,
    version_policy: AircraftVersionPolicy = AircraftVersionPolicy.CURRENT,
    spread_by: str | None = None,
) -> DataFrame:
    """Add dimension keys for the `ARRIVAL_COLUMNS` present in `stops`. Failed lookups get the unknown key.

    An existing `aircraft_key` column is preserved.
    """
    keyed_stops = stops
    if "arrival_ts" in stops.columns:
        keyed_stops = keyed_stops.withColumns(
            {
                "arrival_date": to_date("arrival_ts"),
                "arrival_date_key": date_key("arrival_ts"),
                "arrival_time_key": time_key("arrival_ts"),
            }
        )
    if "airport_code" in stops.columns:
        keyed_stops = dimensions.with_airport_key(
            keyed_stops, "airport_code", "airport_key", spread_by
        )
    if "airline_code" in stops.columns:
        keyed_stops = dimensions.with_airline_key(
            keyed_stops, "airline_code", spread_by
        )
    if "tail_number" in stops.columns and "aircraft_key" not in stops.columns:
        keyed_stops = dimensions.with_aircraft_key(
            keyed_stops, version_policy, "arrival_date", spread_by
        )
    return keyed_stops.fillna(
        UNKNOWN_KEY, [name for name in keyed_stops.columns if name.endswith("_key")]
    )


def build_turnaround_fact(
    pairs: DataFrame,
    dimensions: Dimensions,
    version_policy: AircraftVersionPolicy = AircraftVersionPolicy.CURRENT,
) -> DataFrame:
    """Filter turnarounds from any pairing method to the calendar range and add the fact keys and measures."""
    pairs = pairs.filter(
        dimensions.calendar.covers("arrival_ts")
        & dimensions.calendar.covers("departure_ts")
    )
    departure_keys = {
        "departure_date_key": date_key("departure_ts"),
        "departure_time_key": time_key("departure_ts"),
    }
    keyed_pairs = add_arrival_keys(
        pairs, dimensions, version_policy, spread_by="inbound_flight_id"
    )
    return keyed_pairs.withColumns({**departure_keys, **turnaround_metrics()})


def _select_arrivals(
    legs: DataFrame, calendar: Calendar | None, passthrough_columns: Sequence[str]
) -> DataFrame:
    aliases = {
        "destination_airport": "airport_code",
        "flight_date": "day",
        "flight_id": "inbound_flight_id",
    }
    return _select_events(
        legs,
        "arrival_time",
        calendar,
        aliases | dict(zip(passthrough_columns, passthrough_columns)),
    )


def _select_departures(legs: DataFrame, calendar: Calendar | None) -> DataFrame:
    aliases = {
        "origin_airport": "airport_code",
        "flight_date": "departure_day",
        "flight_id": "outbound_flight_id",
        "airline_code": "outbound_airline",
        "flight_number": "outbound_number",
    }
    return _select_events(legs, "departure_time", calendar, aliases)


def _select_events(
    legs: DataFrame,
    time_column: str,
    calendar: Calendar | None,
    aliases: dict[str, str],
) -> DataFrame:
    """Select the tail number, airline, flight number, time and aliased columns where `time_column` is not null."""
    events = legs.filter(isnotnull(time_column))
    if calendar:
        events = with_columns_once(
            events, {"moment": clock_to_timestamp("flight_date", time_column)}
        )
        events = events.filter(calendar.covers("moment"))
    selected_columns = {
        "tail_number",
        "airline_code",
        "flight_number",
        time_column,
        *aliases,
    }
    return events.selectExpr(
        *(
            f"{name} AS {aliases.get(name, name)}"
            for name in legs.columns
            if name in selected_columns
        )
    )


def _explode_date_buckets(arrivals: DataFrame) -> DataFrame:
    """Explode each arrival into the date buckets covering its flight date and the next day."""
    return arrivals.withColumn(
        "span", explode(sequence(_date_bucket("day"), _date_bucket("day + 1")))
    )


def _date_bucket(date_expr: str) -> Column:
    return expr(f"unix_date({date_expr}) div {_DAYS_PER_BUCKET}")


def _business_key(
    airline_column: str, flight_number_column: str, date_column: str
) -> Column:
    """Build the `dated_flight_key` for a leg with a valid date."""
    return concat_ws(
        "-",
        airline_column,
        flight_number_column,
        year(date_column),
        month(date_column),
        day(date_column),
    )
