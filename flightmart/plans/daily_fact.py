"""Daily aircraft snapshot fact: legs, air time, carrier delay, incidents and cumulative hours per version and day.

Legs are first aggregated to one row per tail number and day. This caps each tail number at one row per calendar day,
so the running total and the version lookup are unaffected by skew in the number of legs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from flightmart.functions.dates import DATE_PARTS, Calendar, date_key
from flightmart.functions.rules import (
    minutes_to_hours,
    is_technical_incident,
    whole_minutes,
)
from flightmart.operators.frames import sum_columns
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.legs import filter_legs_to_calendar
from flightmart.schema.star import UNKNOWN_KEY

# Additive measures per tail number and day, mapped to their column names in the snapshot.
ACTIVITY_MEASURES = {
    "flight_count": "daily_flight_count",
    "air_time_mins": "daily_air_time",
    "carrier_delay_mins": "daily_delay_mins_total",
    "tech_incident_count": "tech_incident_count",
}


def leg_activity(legs: DataFrame) -> DataFrame:
    """Add each leg's contribution to the daily activity measures. Cancelled legs are included."""
    return legs.withColumns(
        {
            "flight_count": lit(1),
            "air_time_mins": whole_minutes("air_time"),
            "carrier_delay_mins": whole_minutes("airline_delay"),
            "tech_incident_count": is_technical_incident().cast("int"),
        }
    )


def daily_activity(
    flights: DataFrame, calendar: Calendar, by: Sequence[str] = ("tail_number",)
) -> DataFrame:
    """Aggregate activity by calendar day and, by default, tail number. Null tail numbers form one row per day."""
    totals = (
        leg_activity(flights)
        .groupBy(*by, *DATE_PARTS)
        .agg(*sum_columns(ACTIVITY_MEASURES))
    )
    return filter_legs_to_calendar(totals, calendar).select(
        *by, "flight_date", *ACTIVITY_MEASURES
    )


def cumulative_days_window() -> WindowSpec:
    """Return a window over each tail number's days, up to and including the current row."""
    window = Window.partitionBy("tail_number").orderBy("flight_date")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_total(measure: str) -> Column:
    return F.sum(measure).over(cumulative_days_window())


def add_activity_keys(activity: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add running air time per tail number, the as-of aircraft key and the airline key of that version's owner."""
    enriched = activity.withColumn("running_air_time", running_total("air_time_mins"))
    enriched = dimensions.with_aircraft_as_of(enriched, attributes=["airline_owner"])
    return dimensions.with_airline_key(enriched, "airline_owner").fillna(
        UNKNOWN_KEY, ["aircraft_key", "airline_key"]
    )


def build_daily_fact(keyed_activity: DataFrame) -> DataFrame:
    """Build the snapshot. Aircraft with no valid version share one unknown row per day, with zero cumulative hours."""
    cumulative_air_time = expr(
        f"max(if(aircraft_key = {UNKNOWN_KEY}, 0, running_air_time))"
    )
    grouped = keyed_activity.groupBy(
        "aircraft_key", date_key("flight_date").alias("date_key"), "airline_key"
    )
    return grouped.agg(
        *(
            expr(f"sum({measure}) AS {name}")
            for measure, name in ACTIVITY_MEASURES.items()
        ),
        minutes_to_hours(cumulative_air_time).alias("cumulative_flight_hours"),
    )
