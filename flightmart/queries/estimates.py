"""Sketch-based approximate aggregations and machine learning queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightmart.folders import materialize
from flightmart.functions.dates import DEFAULT_CALENDAR
from flightmart.jobs import summaries
from flightmart.models import airport_clusters, delays
from flightmart.models.incidents import IncidentModel
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.rotations import flown_legs, ground_stops
from flightmart.quality.profiling import approx_profile_columns
from flightmart.reports import fleet, ground, punctuality
from flightmart.schema.source import AIRPORTS, FLIGHTS
from flightmart.sources.tables import Sources
from flightmart.sources.warehouse import Warehouse


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact missing counts and approximate distinct counts for every column of the flight table."""
    return approx_profile_columns(Sources(spark, data_dir).read(FLIGHTS))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 95th percentiles of arrival delay by airline and origin."""
    sources = Sources(spark, data_dir)
    return punctuality.delay_percentiles(
        sources.read(FLIGHTS), Dimensions.of_sources(sources)
    )


def approx_turnaround_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of ground time between consecutive legs by airport."""
    return ground.ground_time_percentiles(
        ground_stops(flown_legs(Sources(spark, data_dir).read(FLIGHTS)))
    )


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches, then estimate each airline's distinct active aircraft by month, quarter and year."""
    with Warehouse.temporary(spark).load() as load:
        summaries.store_fleet_sketches(
            load, Sources(spark, data_dir).read(FLIGHTS), DEFAULT_CALENDAR
        )
    return summaries.active_fleet(load).drop("year")


def fit_incident_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on age and flight hours and return each aircraft's observed and expected incident rates."""
    sources = Sources(spark, data_dir)
    health_metrics = materialize(
        fleet.aircraft_health(sources.read(FLIGHTS), Dimensions.of_sources(sources))
    )
    model = IncidentModel.fit(health_metrics)
    with Warehouse.temporary(spark).load() as load:
        model.store(load)
    return health_metrics.withColumn("expected_rate", model.expected_rate()).drop(
        "manufacturer", "incidents"
    )


def predict_delayed_legs(
    spark: SparkSession, data_dir: str, first_scored_day: date = date(2015, 10, 1)
) -> DataFrame:
    """Train on legs before `first_scored_day` and predict late-arrival probability for legs on or after it."""
    labelled_legs = delays.labelled_legs(
        Sources(spark, data_dir).read(FLIGHTS), DEFAULT_CALENDAR
    )
    with Warehouse.temporary(spark).load() as load:
        delays.train_and_score(
            load, labelled_legs, first_scored_day, f"{load.location}/delay_model"
        )
    return load.read(delays.DELAY_SCORES)


def cluster_airport_delay_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their distribution of delay causes."""
    sources = Sources(spark, data_dir)
    profiles = airport_clusters.delay_profiles(
        sources.read(FLIGHTS), sources.read(AIRPORTS).select("iata_code")
    )
    return airport_clusters.cluster_profiles(profiles)
