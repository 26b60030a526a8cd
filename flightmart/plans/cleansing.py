"""Data quality rules for flight records: repair known defects and reject invalid legs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from flightmart.functions.dates import Calendar
from flightmart.operators.frames import ValidationResult, split_by_reason
from flightmart.operators.lookups import lookup
from flightmart.plans.legs import with_flight_date

INCONSISTENT = "inconsistent"
OUTSIDE_CALENDAR = "outside calendar"

# Column name -> (defect condition, replacement value), as SQL expressions.
REPAIRS = {
    "tail_number": ("tail_number RLIKE '^[0-9]'", "concat('N', tail_number)"),
    "departure_time": ("departure_time = 0", "NULL"),
    "airline_delay": ("airline_delay < 0", "0"),
    "departure_delay": ("departure_delay IS NULL", "0"),
    "arrival_delay": ("arrival_delay IS NULL", "0"),
}


def repair_flights(flights: DataFrame) -> DataFrame:
    """Fix missing tail number prefixes, zero departure times, negative carrier delays and null delays.

    `repairs` counts the columns changed in each row. The repair rules are idempotent.
    """
    repaired_columns = {
        name: expr(f"if({condition}, {fix}, {name})")
        for name, (condition, fix) in REPAIRS.items()
    }
    repair_count = expr(
        " + ".join(f"if({condition}, 1, 0)" for condition, _ in REPAIRS.values())
    )
    return flights.withColumns({**repaired_columns, "repairs": repair_count})


def split_inconsistent(
    flights: DataFrame, calendar: Calendar | None = None
) -> ValidationResult:
    """Reject cancelled legs that have an arrival time and, if `calendar` is given, legs dated outside it."""
    reason = when(expr("cancelled AND arrival_time IS NOT NULL"), INCONSISTENT)
    if calendar is None:
        return split_by_reason(flights.withColumn("reason", reason))
    reason = reason.when(~calendar.covers("flight_date"), OUTSIDE_CALENDAR)
    return split_by_reason(
        with_flight_date(flights).withColumn("reason", reason).drop("flight_date")
    )


def recode_airports(flights: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Map origin and destination airports from `numeric_id` to `airport_code`, leaving unmapped values unchanged."""
    for airport_column in ("origin_airport", "destination_airport"):
        replacements = code_mapping.selectExpr(
            f"numeric_id AS {airport_column}", "airport_code AS replacement"
        )
        joined = lookup(flights, replacements, airport_column, spread_by="flight_id")
        flights = joined.withColumn(
            airport_column, coalesce("replacement", airport_column)
        ).drop("replacement")
    return flights
