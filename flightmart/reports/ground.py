"""Reports on actual versus planned aircraft ground time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, hour

from flightmart.functions.clocks import time_period
from flightmart.functions.dates import date_key
from flightmart.functions.statistics import percentiles
from flightmart.operators.frames import top_rows
from flightmart.operators.totals import combine_measures
from flightmart.plans.star import Filters, OutputSpec, Star
from flightmart.plans.turnarounds import build_turnaround_fact
from flightmart.schema.star import FACT_TURNAROUND, GROUND_STOPS, UNKNOWN, UNKNOWN_KEY


def top_turnaround_cities(star: Star, count: int = 10) -> DataFrame:
    """Return the top cities by ground time over plan. Same-named cities in different states are ranked separately."""
    measures = {"turnarounds": "row_count", "variance_mins": "variance_mins"}
    city_totals = star.query(
        FACT_TURNAROUND, measures, by=["airport.city", "airport.state"]
    )
    ranked = top_rows(
        city_totals, count, [desc("variance_mins"), "city", "state"], "city_rank"
    )
    return ranked.select("city_rank", *city_totals.columns)


def hub_bottlenecks(star: Star) -> DataFrame:
    """Return the turnaround count, mean ground time and bottleneck share per airport."""
    airport_totals = star.query(
        FACT_TURNAROUND,
        ["row_count", "actual_mins", "bottlenecks"],
        by=["airport.airport_code"],
    )
    return airport_totals.selectExpr(
        "airport_code",
        "row_count AS turnarounds",
        "actual_mins / row_count AS mean_ground_mins",
        "bottlenecks",
        "bottlenecks / row_count AS bottleneck_share",
    )


def aggregate_ground_stops(
    star: Star, by: OutputSpec, where: Filters | None = None
) -> DataFrame:
    """Aggregate stored ground stops by any attributes.

    Actual minutes and variance are null for groups that contain only open stops.
    """
    measures = [
        "open_stops",
        "bottlenecks",
        "planned_mins",
        "actual_mins",
        "variance_mins",
    ]
    totals = star.query(
        GROUND_STOPS, {"stops": "row_count", **dict(zip(measures, measures))}, by, where
    )
    return totals.withColumns(
        {name: expr(f"if(stops > open_stops, {name}, NULL)") for name in measures[-2:]}
    )


def stops_by_departure(stops: DataFrame) -> DataFrame:
    """Ground stops per departure date and period. Those still open appear under the unknown member."""
    departures = stops.withColumns(
        {
            "departure_date_key": date_key("departure_ts"),
            "departure_period": time_period(hour("departure_ts")),
        }
    )
    return (
        departures.fillna(
            {"departure_date_key": UNKNOWN_KEY, "departure_period": UNKNOWN}
        )
        .groupBy("departure_date_key", "departure_period")
        .agg(
            F.count("*").alias("turnarounds"), F.sum("actual_mins").alias("actual_mins")
        )
    )


def compare_pairings(star: Star, stops: DataFrame) -> DataFrame:
    """Compare the count and mean duration per airport between the turnaround fact and actual consecutive stops.

    The fact pairs an arrival with all departures up to the next day, so it overstates both wherever aircraft return.
    """
    by = ["airport.airport_code"]
    consecutive_fact = build_turnaround_fact(stops, star.dimensions)
    pair_totals = star.query(
        FACT_TURNAROUND, {"pairs": "row_count", "pair_mins": "actual_mins"}, by
    )
    stop_totals = Star(star.dimensions, lambda *_: consecutive_fact).query(
        FACT_TURNAROUND, {"stops": "row_count", "stop_mins": "actual_mins"}, by
    )
    return combine_measures([pair_totals, stop_totals], ["airport_code"]).selectExpr(
        "airport_code",
        "coalesce(pairs, 0) AS pairs",
        "coalesce(stops, 0) AS stops",
        "pair_mins / pairs AS mean_pair_mins",
        "stop_mins / stops AS mean_stop_mins",
    )


def ground_time_percentiles(stops: DataFrame) -> DataFrame:
    """Return approximate duration percentiles of completed ground stops per airport."""
    by_airport = stops.filter("actual_mins IS NOT NULL").groupBy("airport_code")
    return by_airport.agg(
        F.count("*").alias("stops"), *percentiles("actual_mins", 10, 50, 90)
    )
