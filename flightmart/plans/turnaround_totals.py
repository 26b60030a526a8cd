"""Aggregate turnaround measures without materializing arrival-departure pairs.

An arrival pairs with all later departures. Running sums over a day's departures in descending order therefore give
each arrival's pair count and total time. The work is linear in the number of legs, whereas the number of pairs can be
quadratic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, desc, expr

from flightmart.functions.clocks import (
    HOURS_PER_PERIOD,
    MINUTES_PER_DAY,
    TIME_PERIODS,
    clock_to_minutes,
)
from flightmart.functions.dates import Calendar
from flightmart.functions.rules import BOTTLENECK_TOLERANCE_MINS, PLANNED_GROUND_MINS
from flightmart.operators.sizing import find_hot_keys
from flightmart.plans.turnarounds import PAIRING_JOIN_KEYS


def aggregate_turnarounds(
    legs: DataFrame, calendar: Calendar, by_departure_period: bool = False
) -> DataFrame:
    """Sum the additive turnaround measures of pairable legs per arrival.

    With `by_departure_period`, return one row per arrival and period, with the period's start as `departure_time_key`.
    """
    num_periods = len(TIME_PERIODS) if by_departure_period else 1
    period_expr = f"if(is_arrival, NULL, minute % {MINUTES_PER_DAY} div {MINUTES_PER_DAY // num_periods})"
    # Even an invalid HHMM value is at most 39 minutes later than a higher one, so departures this late always pair.
    bottleneck_threshold = (
        f"minute + if(is_arrival, {PLANNED_GROUND_MINS + BOTTLENECK_TOLERANCE_MINS}, 0)"
    )

    def sum_later_departures(order_column: str, value_expr: str) -> Column:
        """Sum `value_expr` per period over departures whose `order_column` is strictly greater than this row's."""
        descending_window = Window.partitionBy(*PAIRING_JOIN_KEYS).orderBy(
            desc(order_column), desc("is_arrival")
        )
        running_window = descending_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return array(
            *(
                expr(f"sum(if(period = {n}, {value_expr}, 0))").over(running_window)
                for n in range(num_periods)
            )
        )

    return (
        _build_daily_events(legs, calendar)
        .selectExpr(
            "*",
            f"{period_expr} AS period",
            f"{bottleneck_threshold} AS bottleneck_from",
        )
        .withColumns(
            {
                "partners": sum_later_departures("clock", "count"),
                "partner_minutes": sum_later_departures("clock", "count * minute"),
                "late_partners": sum_later_departures("bottleneck_from", "count"),
            }
        )
        .filter("is_arrival")
        .selectExpr("*", "posexplode(partners) AS (n, pairs)")
        .filter("pairs > 0")
        .selectExpr(
            "tail_number",
            "airline_code",
            "airport_code",
            "timestampadd(MINUTE, minute, CAST(day AS timestamp_ntz)) AS arrival_ts",
            *(
                [f"smallint(n * {HOURS_PER_PERIOD * 100}) AS departure_time_key"]
                if by_departure_period
                else []
            ),
            "count * pairs AS row_count",
            f"count * pairs * {PLANNED_GROUND_MINS} AS planned_mins",
            "count * (partner_minutes[n] - pairs * minute) AS actual_mins",
            "count * late_partners[n] AS bottlenecks",
        )
        .withColumn("variance_mins", expr("actual_mins - planned_mins"))
    )


def _build_daily_events(legs: DataFrame, calendar: Calendar) -> DataFrame:
    """Unpivot legs into arrival and departure events per `day`, with their `minute` since midnight and `count`.

    Each arrival is also copied to the next day, with `clock` set to -1 so that it precedes all of that day's departures.
    """
    unpivot_expr = """stack(2,
        true, destination_airport, arrival_time, airline_code,
        false, origin_airport, departure_time, NULL) AS (is_arrival, airport_code, clock, airline_code)"""
    events = (
        legs.selectExpr("tail_number", "flight_date AS day", unpivot_expr)
        .withColumn("minute", clock_to_minutes("clock"))
        .filter(calendar.covers(f"day + int(minute div {MINUTES_PER_DAY})"))
    )
    # Pre-aggregating costs a shuffle, but bounds a hot tail number's window size by distinct times instead of legs.
    is_skewed = bool(find_hot_keys(legs, "tail_number"))
    event_counts = (
        events.groupBy(*events.columns).count()
        if is_skewed
        else events.selectExpr("*", "1L AS count")
    )
    return event_counts.selectExpr(
        "*", "explode(if(is_arrival, array(0, 1), array(0))) AS days_later"
    ).withColumns(
        {
            "day": expr("day + days_later"),
            "clock": expr("if(days_later = 0, clock, -1)"),
            "minute": expr(f"minute - days_later * {MINUTES_PER_DAY}"),
        }
    )
