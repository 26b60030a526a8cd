"""Reports on fleet utilization and on how utilization and aircraft age correlate with technical incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, zeroifnull

from flightmart.functions.statistics import pearson
from flightmart.operators.frames import alias_columns, sum_columns
from flightmart.operators.lookups import lookup
from flightmart.operators.totals import sum_measures
from flightmart.plans.daily_fact import (
    ACTIVITY_MEASURES,
    cumulative_days_window,
    leg_activity,
    running_total,
)
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.legs import filter_legs_to_calendar
from flightmart.plans.star import Star
from flightmart.schema.star import (
    DIM_AIRCRAFT,
    FACT_AIRCRAFT_DAILY,
    UNKNOWN,
    UNKNOWN_KEY,
)


def monthly_fleet_activity(star: Star) -> DataFrame:
    """Return flight volume, carrier delay and air time per month."""
    measures = {
        "snapshot_rows": "row_count",
        "legs": "daily_flight_count",
        "delay_mins": "daily_delay_mins_total",
        "air_time_mins": "daily_air_time",
    }
    return star.query(
        FACT_AIRCRAFT_DAILY,
        measures,
        by=["date.year", "date.month_number", "date.month_name"],
    )


def measures_by_owner(star: Star) -> DataFrame:
    """Aggregate the daily snapshot by owning airline and month.

    Cumulative hours are semi-additive (summable across aircraft, not days), so only each aircraft's last value is used.
    """
    attributes = {
        "owner_code": "airline.airline_code",
        "year": "date.year",
        "month_number": "date.month_number",
    }
    daily_snapshot = star.rows(
        FACT_AIRCRAFT_DAILY, {**attributes, "tail_number": "aircraft.tail_number"}
    )
    measures = {
        "snapshot_rows": count("*"),
        "legs": F.sum("daily_flight_count"),
        "air_time_mins": F.sum("daily_air_time"),
        "delay_mins": F.sum("daily_delay_mins_total"),
        "incidents": F.sum("tech_incident_count"),
        "closing_hours": max_by("cumulative_flight_hours", "date_key"),
    }
    aircraft_totals = daily_snapshot.groupBy(
        *attributes, "tail_number", col("aircraft_key") == UNKNOWN_KEY
    ).agg(*alias_columns(measures))
    return sum_measures(aircraft_totals, list(attributes), measures)


def incidents_by_age_band(
    daily_activity: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return incident rates by aircraft age band and engine type as of the flight date.

    Uses the activity per tail number and day because the snapshot groups all unknown aircraft under one key.
    """
    group_cols = ["age_band", "engine_type"]
    enriched = dimensions.with_aircraft_as_of(
        daily_activity, attributes=group_cols
    ).fillna(UNKNOWN, group_cols)
    aircraft_totals = enriched.groupBy(*group_cols, "tail_number").agg(
        *sum_columns(ACTIVITY_MEASURES)
    )
    return aircraft_totals.groupBy(*group_cols).agg(
        expr("count(tail_number) AS tails"),
        expr("sum(flight_count) AS legs"),
        expr("sum(tech_incident_count) AS incidents"),
        expr("sum(air_time_mins) / 60 AS flight_hours"),
        expr("sum(tech_incident_count) / sum(flight_count) AS incident_rate"),
    )


def aircraft_health(flights: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return age, flight hours and incidents per flown aircraft whose latest version has a valid manufacture year."""
    reference_year = dimensions.calendar.last_day.year
    latest_versions = (
        dimensions.members(DIM_AIRCRAFT)
        .groupBy("tail_number")
        .agg(
            expr(
                "max_by(struct(manufacturer, year_manufactured), aircraft_key) AS version"
            )
        )
        .filter(f"version.year_manufactured <= {reference_year}")
    )
    by_aircraft = leg_activity(
        filter_legs_to_calendar(flights, dimensions.calendar)
    ).groupBy("tail_number")
    return lookup(
        by_aircraft.agg(*sum_columns(ACTIVITY_MEASURES)),
        latest_versions,
        "tail_number",
        "inner",
    ).selectExpr(
        "tail_number",
        "version.manufacturer",
        f"int({reference_year} - version.year_manufactured) AS age",
        "air_time_mins / 60 AS flight_hours",
        "tech_incident_count AS incidents",
        "tech_incident_count / flight_count AS incident_rate",
    )


def incident_correlations(health_metrics: DataFrame) -> DataFrame:
    """Correlate aircraft age and flight hours with incidents, per manufacturer and for the whole fleet."""
    correlations = health_metrics.rollup("manufacturer").agg(
        expr("if(grouping(manufacturer) = 1, 'fleet', 'manufacturer') AS scope"),
        count("*").alias("tails"),
        pearson("age", "incident_rate").alias("age_rate_corr"),
        pearson("flight_hours", "incident_rate").alias("hours_rate_corr"),
        pearson("flight_hours", "incidents").alias("hours_incidents_corr"),
    )
    return correlations.selectExpr("scope", "* EXCEPT (scope)")


def flight_hour_milestones(
    daily_activity: DataFrame, interval_hours: int = 100
) -> DataFrame:
    """Return the date and running totals when each aircraft first reaches each multiple of a maintenance interval."""
    completed_intervals = expr(f"greatest(air_time_mins div {interval_hours * 60}, 0)")
    preceding_days_window = cumulative_days_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        daily_activity.filter("tail_number IS NOT NULL")
        .withColumns({measure: running_total(measure) for measure in ACTIVITY_MEASURES})
        .withColumns(
            {
                "reached": completed_intervals,
                "reached_before": zeroifnull(
                    F.max(completed_intervals).over(preceding_days_window)
                ),
            }
        )
        .filter("reached > reached_before")
        .withColumn("intervals", expr("explode(sequence(reached_before + 1, reached))"))
        .selectExpr(
            "tail_number",
            f"int(intervals * {interval_hours}) AS milestone_hours",
            "flight_date AS reached_on",
            "air_time_mins",
            "flight_count AS legs",
            "tech_incident_count AS incidents",
        )
    )
