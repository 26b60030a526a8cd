"""Column expressions for local clock times, which the source stores as hhmm integers with no date or time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, timestamp_add, when

from flightmart.schema.star import UNKNOWN_KEY

MINUTES_PER_DAY = 1440

# The four periods of the day, in order starting at midnight.
TIME_PERIODS = ("Night", "Morning", "Afternoon", "Evening")
HOURS_PER_PERIOD = 6


def clock_to_minutes(hhmm_col: str) -> Column:
    """Convert hhmm to minutes since midnight, without validation: 2400 is the next midnight and 1275 is 13:15."""
    return expr(f"int({hhmm_col} div 100) * 60 + {hhmm_col} % 100")


def is_valid_clock(hhmm_col: str) -> Column:
    return expr(f"{hhmm_col} BETWEEN 0 AND 2400 AND {hhmm_col} % 100 < 60")


def clock_to_time_key(hhmm_col: str) -> Column:
    """Convert hhmm to a time dimension key. 2400 maps to midnight; null or invalid values map to the unknown key."""
    return (
        when(is_valid_clock(hhmm_col), expr(f"{hhmm_col} % 2400"))
        .otherwise(UNKNOWN_KEY)
        .cast("smallint")
    )


def format_clock(hhmm_col: str) -> Column:
    return expr(f"format_string('%02d:%02d', {hhmm_col} div 100, {hhmm_col} % 100)")


def clock_to_timestamp(date_col: str, hhmm_col: str) -> Column:
    """Build a timestamp from an hhmm time and the date part of a date or timestamp column."""
    return timestamp_add(
        "MINUTE",
        clock_to_minutes(hhmm_col),
        expr(f"CAST(to_date({date_col}) AS timestamp_ntz)"),
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, avoiding the time zone conversion that `lit` applies."""
    return expr(f"TIMESTAMP_NTZ'{timestamp.replace(tzinfo=None)}'")


def time_key(timestamp_col: str) -> Column:
    """Return the hhmm time key of a timestamp."""
    return expr(f"smallint(hour({timestamp_col}) * 100 + minute({timestamp_col}))")


def time_period(hour: Column) -> Column:
    """Return the name of the time period that contains an hour from 0 to 23."""
    return get(lit(list(TIME_PERIODS)), (hour / HOURS_PER_PERIOD).cast("int"))


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the wall-clock minutes between two timestamps.

    Uses subtraction because `timestampdiff` would apply the session time zone's daylight saving rules.
    """
    return expr(f"CAST(CAST({end_col} - {start_col} AS INTERVAL MINUTE) AS bigint)")
