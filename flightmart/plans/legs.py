"""Derive the flight date for each leg, the first step of most plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flightmart.functions.dates import DATE_PARTS, Calendar, date_from_parts
from flightmart.operators.frames import with_columns_once


def with_flight_date(flights: DataFrame) -> DataFrame:
    """Add each leg's scheduled `flight_date`, which is null if the date is invalid."""
    return with_columns_once(flights, {"flight_date": date_from_parts(*DATE_PARTS)})


def filter_legs_to_calendar(flights: DataFrame, calendar: Calendar) -> DataFrame:
    """Add `flight_date` and keep only the legs within the calendar's date range."""
    return with_flight_date(flights).filter(is_in_calendar(calendar))


def is_in_calendar(calendar: Calendar) -> Column:
    """Return whether `flight_date` is in the calendar range. The `flight_year` predicate enables file skipping."""
    in_year_range = expr(
        f"flight_year BETWEEN {calendar.first_day.year} AND {calendar.last_day.year}"
    )
    return in_year_range & calendar.covers("flight_date")
