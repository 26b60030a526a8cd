"""OLAP slices, rollups and materialized summaries over the three fact tables."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.jobs import summaries
from flightmart.jobs.upserts import as_deliveries
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.flight_fact import MINUTE_MEASURES
from flightmart.plans.star import Star
from flightmart.reports import cost, fleet
from flightmart.schema.source import FLIGHT_UPDATES, FLIGHTS
from flightmart.schema.star import FACT_AIRCRAFT_DAILY, FACT_FLIGHT, FACT_TURNAROUND
from flightmart.sources.tables import Sources
from flightmart.sources.warehouse import Warehouse


def star_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Q2-Q3 afternoon and evening flight loss by origin and destination state, airline and engine type."""
    return _build_star(spark, data_dir).query(
        FACT_FLIGHT,
        cost.LOSS_MEASURES,
        by={
            "origin_state": "origin.state",
            "dest_state": "destination.state",
            "airline_name": "airline.airline_name",
            "engine_type": "aircraft.engine_type",
        },
        where={
            "date.quarter": [2, 3],
            "departure_time.time_period": ["Afternoon", "Evening"],
        },
    )


def flight_measures_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all eleven flight measures by origin and destination airport."""
    sum_measures = {name: name for name in ("distance", *MINUTE_MEASURES)}
    return _build_star(spark, data_dir).query(
        FACT_FLIGHT,
        {"legs": "row_count", **sum_measures, "loss_usd": "estimated_loss_usd"},
        by={
            "origin_code": "origin.airport_code",
            "dest_code": "destination.airport_code",
        },
    )


def daily_measures_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily snapshot measures by owning airline and month, using the period-end value for flight hours."""
    return fleet.measures_by_owner(_build_star(spark, data_dir)).drop("year")


def turnaround_measures_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four turnaround measures by airline, arrival period and departure period."""
    sum_measures = {
        name: name for name in ("planned_mins", "actual_mins", "variance_mins")
    }
    return _build_star(spark, data_dir).query(
        FACT_TURNAROUND,
        {"turnarounds": "row_count", **sum_measures},
        by={
            "airline_code": "airline.airline_code",
            "arrival_period": "arrival_time.time_period",
            "departure_period": "departure_time.time_period",
        },
    )


def rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leg count, arrival delay and loss by year, quarter, month and day."""
    return _build_star(spark, data_dir).rollup(FACT_FLIGHT, "date", cost.LOSS_MEASURES)


def rollup_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leg count and delays by period, hour and minute of scheduled departure."""
    measures = {
        "legs": "row_count",
        "dep_delay_mins": "dep_delay_mins",
        "arr_delay_mins": "arr_delay_mins",
    }
    return _build_star(spark, data_dir).rollup(FACT_FLIGHT, "departure_time", measures)


def rollup_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leg count, arrival delay and loss by state, city and airport for both origin and destination."""
    return cost.loss_by_geography(_build_star(spark, data_dir))


def rollup_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leg count, air time and carrier delay by manufacturer, engine type and aircraft."""
    measures = {
        "legs": "row_count",
        "air_time_mins": "air_time_mins",
        "carrier_delay_mins": "carrier_delay_mins",
    }
    return _build_star(spark, data_dir).rollup(FACT_FLIGHT, "aircraft", measures)


def cross_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of leg count, arrival delay and loss over airline, origin state and quarter."""
    group_by = {
        "airline_code": "airline.airline_code",
        "origin_state": "origin.state",
        "quarter": "date.quarter",
    }
    return _build_star(spark, data_dir).cross_totals(
        FACT_FLIGHT, cost.LOSS_MEASURES, group_by
    )


def drill_across_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill across the three fact tables, returning two measures from each by airline and tail number."""
    measures_by_fact = {
        FACT_FLIGHT: {"fact_legs": "row_count", "loss_usd": "estimated_loss_usd"},
        FACT_AIRCRAFT_DAILY: {
            "snapshot_legs": "daily_flight_count",
            "incidents": "tech_incident_count",
        },
        FACT_TURNAROUND: {"turnarounds": "row_count", "variance_mins": "variance_mins"},
    }
    return _build_star(spark, data_dir).drill_across(
        measures_by_fact, by=["airline.airline_key", "aircraft.tail_number"]
    )


def process_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly summaries, then aggregate all 21 base measures from them by quarter and airline."""
    with Warehouse.temporary(spark).load() as load:
        summaries.process_cube(load, _build_star(spark, data_dir))
    return summaries.cube_totals(load, "quarter", "airline_key")


def maintain_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary by airline and origin, then apply flight updates incrementally."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dimensions = Dimensions.of_sources(sources)
    for table in (FLIGHTS, FLIGHT_UPDATES):
        with warehouse.load() as load:
            batch = as_deliveries(
                sources.read(table), is_update=table is FLIGHT_UPDATES
            )
            summaries.update_monthly_summary(load, batch, dimensions)
    return warehouse.read(summaries.MONTHLY_SUMMARY).drop("year")


def _build_star(spark: SparkSession, data_dir: str) -> Star:
    return Star.of_sources(Sources(spark, data_dir))
