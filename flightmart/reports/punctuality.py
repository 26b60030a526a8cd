"""Reports on the frequency, severity and causes of flight delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    lit,
    quarter,
    struct,
    when,
)

from flightmart.functions.dates import Calendar
from flightmart.functions.statistics import pearson, percentiles
from flightmart.operators.totals import sum_measures
from flightmart.plans.daily_fact import daily_activity
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.flight_fact import flight_fact, add_flight_keys
from flightmart.plans.rotations import flown_legs, rotations
from flightmart.plans.star import Star
from flightmart.schema.star import FACT_FLIGHT

# Causes included in the delay breakdown. Security delay is too rare to include.
REPORTED_CAUSES = ("weather", "carrier", "nas", "late_aircraft")

# Causes that can start a delay chain, mapped to their source columns. Ties resolve to the first entry.
ROOT_CAUSES = {
    "carrier": "airline_delay",
    "weather": "weather_delay",
    "nas": "air_system_delay",
    "security": "security_delay",
}

FULL_YEAR_QUARTER = 0


def on_time_performance(star: Star) -> DataFrame:
    """Return on-time and cancellation rates per airline and per origin. On time means neither delayed nor cancelled."""
    measures = ["row_count", "delayed_legs", "cancelled_legs", "on_time_legs"]
    airline_origin_counts = star.query(
        FACT_FLIGHT,
        measures,
        by={"airline": "airline.airline_code", "airport": "origin.airport_code"},
    )
    unpivoted = airline_origin_counts.unpivot(
        measures, ["airline", "airport"], "dimension", "code"
    )
    return sum_measures(unpivoted, ["dimension", "code"], measures).selectExpr(
        "dimension",
        "code",
        "row_count AS legs",
        "delayed_legs",
        "cancelled_legs",
        "on_time_legs / row_count AS on_time_rate",
        "cancelled_legs / row_count AS cancellation_rate",
    )


def weekday_punctuality(star: Star) -> DataFrame:
    """Return the on-time rate and mean arrival delay per day of week and scheduled arrival period.

    The mean covers only uncancelled legs with a non-null arrival delay, and is null if there are none.
    """
    by = [
        "date.day_of_week",
        "date.day_name",
        "date.is_weekend",
        "arrival_time.time_period",
    ]
    measures = ["row_count", "on_time_legs", "arrived_legs", "arrived_delay_mins"]
    return star.query(FACT_FLIGHT, measures, by).selectExpr(
        f"* EXCEPT ({', '.join(measures)})",
        "row_count AS legs",
        "on_time_legs / row_count AS on_time_rate",
        "try_divide(arrived_delay_mins, arrived_legs) AS mean_arr_delay_mins",
    )


def delay_causes_by_airline(star: Star) -> DataFrame:
    """Return delay minutes per airline and cause, with each cause's share of the four reported causes."""
    measures = {cause: f"{cause}_delay_mins" for cause in REPORTED_CAUSES}
    return (
        star.query(
            FACT_FLIGHT, measures, by=["airline.airline_code", "airline.airline_name"]
        )
        .withColumn("total", expr(" + ".join(REPORTED_CAUSES)))
        .unpivot(
            ["airline_code", "airline_name", "total"],
            list(REPORTED_CAUSES),
            "cause",
            "delay_mins",
        )
        .selectExpr(
            "airline_code",
            "cause",
            "airline_name",
            "delay_mins",
            "try_divide(delay_mins, total) AS share",
        )
    )


def delay_percentiles(flights: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return approximate p50, p90 and p95 arrival delays per airline and origin.

    Uses the source legs because the fact table stores a missing delay as 0, which would bias the percentiles downward.
    """
    arrived = flights.filter("NOT cancelled AND arrival_delay IS NOT NULL")
    grouped = flight_fact(add_flight_keys(arrived, dimensions)).groupBy(
        "airline_code", "origin_code"
    )
    return grouped.agg(
        count("*").alias("legs"), *percentiles("arr_delay_mins", 50, 90, 95)
    )


def volume_delay_correlation(flights: DataFrame, calendar: Calendar) -> DataFrame:
    """Correlate daily leg count with carrier delay, per quarter and over all days (reported as quarter 0)."""
    daily_totals = daily_activity(flights, calendar, by=())
    with_quarter = daily_totals.withColumn(
        "quarter", explode(array(lit(FULL_YEAR_QUARTER), quarter("flight_date")))
    )
    return with_quarter.groupBy("quarter").agg(
        count("*").alias("days"),
        F.sum("flight_count").alias("legs"),
        F.sum("carrier_delay_mins").alias("delay_mins"),
        pearson("flight_count", "carrier_delay_mins").alias("correlation"),
    )


def knock_on_delays(flights: DataFrame) -> DataFrame:
    """Trace each knock-on delay back to its originating leg and root cause.

    A leg has a knock-on delay when it reports late-aircraft delay and the aircraft's previous leg arrived late at its
    origin. The root of a chain is the latest preceding leg without one, so chains of any length resolve in one pass.
    """
    legs = flown_legs(
        flights.withColumn("root_cause", _largest_root_cause()),
        ["arrival_delay", "late_aircraft_delay", "root_cause"],
    )
    is_knock_on = expr("""(late_aircraft_delay > 0 AND previous.arrival_delay > 0
            AND previous.destination_airport = origin_airport) IS TRUE""")
    return (
        rotations(legs)
        .with_position("position")
        .with_previous("previous", ["destination_airport", "arrival_delay"])
        .with_earlier_max(
            "root", when(~is_knock_on, struct("position", "flight_id", "root_cause"))
        )
        .rows()
        .filter(is_knock_on)
        .selectExpr(
            "flight_id",
            "tail_number",
            "root.flight_id AS root_flight_id",
            "int(position - root.position) AS depth",
            "int(late_aircraft_delay) AS inherited_mins",
            "root.root_cause AS root_cause",
        )
    )


def summarize_knock_on_delays(knock_on_legs: DataFrame) -> DataFrame:
    """Return the chain count, affected legs, longest chain and total knock-on delay minutes per root cause."""
    by_root_cause = knock_on_legs.groupBy("root_cause")
    return by_root_cause.agg(
        expr("count_if(depth = 1) AS chains"),
        count("*").alias("inheriting_legs"),
        F.max("depth").alias("longest_chain"),
        F.sum("inherited_mins").alias("inherited_mins"),
    )


def _largest_root_cause() -> Column:
    max_delay = f"greatest({', '.join(ROOT_CAUSES.values())})"
    when_clauses = " ".join(
        f"WHEN {column} > 0 AND {column} = {max_delay} THEN '{cause}'"
        for cause, column in ROOT_CAUSES.items()
    )
    return expr(f"CASE {when_clauses} ELSE 'none' END")
