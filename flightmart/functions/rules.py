"""Business rules for delay thresholds, delay costs, and the classification of aircraft and ground stops."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from flightmart.functions.clocks import minutes_between
from flightmart.functions.dates import DATE_PARTS
from flightmart.schema.star import UNKNOWN

DELAY_THRESHOLD_MINS = 15

# Loss estimates in US dollars. The delay-only rate is for the alternative cost model, which charges only delayed legs.
LOSS_PER_MINUTE = 75
LOSS_PER_CANCELLATION = 5000
DELAY_ONLY_LOSS_PER_MINUTE = Decimal("74.24")

# A ground stop is a bottleneck when it exceeds the planned duration by more than the tolerance.
PLANNED_GROUND_MINS = 45
BOTTLENECK_TOLERANCE_MINS = 30

# Engine type codes used by the aircraft registry.
ENGINE_TYPES = {
    "1": "Reciprocating",
    "2": "Turbo-prop",
    "3": "Turbo-shaft",
    "4": "Turbo-jet",
    "5": "Turbo-fan",
}
OTHER_ENGINE_TYPE = "Other"

AIRPORT_CODE_LENGTH = 3


def whole_minutes(minutes_col: str) -> Column:
    """Truncate a duration to whole minutes, treating null as 0."""
    return expr(f"coalesce(CAST({minutes_col} AS int), 0)")


def minutes_to_hours(minutes: Column) -> Column:
    """Convert minutes to hours, rounded to two decimal places."""
    return (minutes.cast("decimal(20,0)") / 60).cast("decimal(18,2)")


def is_delayed(threshold_mins: int = DELAY_THRESHOLD_MINS) -> Column:
    """Return whether a leg's arrival delay is at least the threshold, treating a null delay as 0."""
    return expr(f"coalesce(arrival_delay, 0) >= {threshold_mins}")


def is_technical_incident() -> Column:
    """Flag any carrier delay as a technical incident, since it is the source's only indicator of a technical fault."""
    return expr("coalesce(airline_delay, 0) > 0")


def financial_loss(
    per_minute: int = LOSS_PER_MINUTE, per_cancellation: int = LOSS_PER_CANCELLATION
) -> Column:
    """Estimate a leg's financial loss to the nearest cent. Early arrivals produce a negative loss."""
    # Casting double to decimal is slow, so only do it for delays with fractional minutes.
    integer_delay_loss, fractional_delay_loss = (
        expr(
            f"CAST({delay_expr} * {per_minute} + if(cancelled, {per_cancellation}, 0) AS decimal(12,2))"
        )
        for delay_expr in (
            "coalesce(CAST(arrival_delay AS bigint), 0)",
            "CAST(arrival_delay AS decimal(24,15))",
        )
    )
    return when(
        expr("arrival_delay <> rint(arrival_delay)"), fractional_delay_loss
    ).otherwise(integer_delay_loss)


def delay_only_loss(per_minute: Decimal = DELAY_ONLY_LOSS_PER_MINUTE) -> Column:
    """Estimate the loss for a flight fact row, charging only delayed legs."""
    return expr(
        f"CAST(if(is_delayed, arr_delay_mins, 0) * {per_minute} AS decimal(18,2))"
    )


def airport_code(airport_col: str) -> Column:
    """Extract the lookup key from a flight's airport column. Numeric airport ids are longer and get truncated."""
    return expr(f"substring({airport_col}, 1, {AIRPORT_CODE_LENGTH})")


def service_key() -> Column:
    """Build the 'airline-number' business key, which identifies a service across dates."""
    return concat_ws("-", "airline_code", "flight_number")


def dated_flight_key() -> Column:
    """Build the unpadded 'airline-number-year-month-day' business key, shared by all legs of a through flight."""
    return concat_ws("-", "airline_code", "flight_number", *DATE_PARTS)


def decode_engine_type(code_col: str) -> Column:
    engine_type_map = map_from_arrays(
        lit(list(ENGINE_TYPES)), lit(list(ENGINE_TYPES.values()))
    )
    return coalesce(try_element_at(engine_type_map, code_col), lit(OTHER_ENGINE_TYPE))


def age_band(year_manufactured_col: str, as_of_year: int) -> Column:
    """Return an aircraft's age band in `as_of_year`, or unknown if its manufacture year is null or later than that."""
    age = f"{as_of_year} - {year_manufactured_col}"
    return expr(
        f"CASE WHEN {age} > 15 THEN '>15' WHEN {age} >= 5 THEN '5-15' WHEN {age} >= 0 THEN '<5' ELSE '{UNKNOWN}' END"
    )


def turnaround_metrics(
    planned_mins: int = PLANNED_GROUND_MINS,
    tolerance_mins: int = BOTTLENECK_TOLERANCE_MINS,
) -> dict[str, Column]:
    """Return the metric columns for a ground stop from `arrival_ts` to `departure_ts`.

    An open stop has a null actual duration and variance, and is not flagged as a bottleneck.
    """
    actual_mins = minutes_between("arrival_ts", "departure_ts")
    return {
        "planned_mins": lit(planned_mins),
        "actual_mins": actual_mins,
        "variance_mins": actual_mins - planned_mins,
        "is_bottleneck": coalesce(
            actual_mins > planned_mins + tolerance_mins, lit(False)
        ),
    }
