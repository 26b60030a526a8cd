"""Reports on cost, punctuality, ground time, the fleet and the route network."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.functions.dates import DEFAULT_CALENDAR
from flightmart.plans.daily_fact import daily_activity
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.rotations import consecutive_turnarounds, flown_legs, ground_stops
from flightmart.plans.star import Star
from flightmart.reports import cost, fleet, ground, network, punctuality
from flightmart.schema.source import AIRPORTS, FLIGHTS
from flightmart.sources.tables import Sources


def loss_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank origin states by estimated loss."""
    return cost.loss_by_state(Star.of_sources(Sources(spark, data_dir)))


def compare_loss_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the flight fact's estimated loss with the delay-only formula by airline and month."""
    return cost.compare_loss_formulas(Star.of_sources(Sources(spark, data_dir))).drop(
        "year"
    )


def cancellations_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellation counts and costs by airline and reason."""
    return cost.cancellations_by_reason(Star.of_sources(Sources(spark, data_dir)))


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time and cancellation rates for every airline and origin airport."""
    return punctuality.on_time_performance(Star.of_sources(Sources(spark, data_dir)))


def weekday_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate and mean delay by day of week and scheduled arrival period."""
    return punctuality.weekday_punctuality(Star.of_sources(Sources(spark, data_dir)))


def delay_causes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's delay minutes by cause: weather, carrier, air system and late aircraft."""
    return punctuality.delay_causes_by_airline(
        Star.of_sources(Sources(spark, data_dir))
    )


def volume_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily flight volume with carrier delay, per quarter and for the full year."""
    return punctuality.volume_delay_correlation(
        Sources(spark, data_dir).read(FLIGHTS), DEFAULT_CALENDAR
    )


def trace_knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each propagated delay to its originating leg and root cause."""
    return punctuality.knock_on_delays(Sources(spark, data_dir).read(FLIGHTS))


def knock_on_delays_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late-aircraft delay minutes by root cause."""
    return punctuality.summarize_knock_on_delays(trace_knock_on_delays(spark, data_dir))


def top_turnaround_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by ground time in excess of the planned time."""
    return ground.top_turnaround_cities(Star.of_sources(Sources(spark, data_dir)))


def hub_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround count, mean ground time and bottleneck rate by airport."""
    return ground.hub_bottlenecks(Star.of_sources(Sources(spark, data_dir)))


def open_turnarounds_by_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ground stops by departure date and period, grouping open stops under Unknown."""
    return ground.stops_by_departure(
        ground_stops(flown_legs(Sources(spark, data_dir).read(FLIGHTS)))
    )


def compare_turnaround_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the turnaround fact overstates each airport's ground stops versus consecutive-leg pairing."""
    sources = Sources(spark, data_dir)
    return ground.compare_pairings(
        Star.of_sources(sources), consecutive_turnarounds(sources.read(FLIGHTS))
    )


def daily_aircraft_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate legs, air time, carrier delay and incidents by tail number and day, including unregistered aircraft."""
    return daily_activity(Sources(spark, data_dir).read(FLIGHTS), DEFAULT_CALENDAR)


def monthly_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight volume and delay minutes by month."""
    return fleet.monthly_fleet_activity(Star.of_sources(Sources(spark, data_dir))).drop(
        "year"
    )


def incidents_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute technical incident rates by aircraft age band and engine type."""
    sources = Sources(spark, data_dir)
    activity = daily_activity(sources.read(FLIGHTS), DEFAULT_CALENDAR)
    return fleet.incidents_by_age_band(activity, Dimensions.of_sources(sources))


def incident_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate aircraft age and flight hours with incidents, per manufacturer and fleet-wide."""
    sources = Sources(spark, data_dir)
    return fleet.incident_correlations(
        fleet.aircraft_health(sources.read(FLIGHTS), Dimensions.of_sources(sources))
    )


def flight_hour_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each aircraft's cumulative flight hours cross a multiple of 100."""
    return fleet.flight_hour_milestones(
        daily_activity(Sources(spark, data_dir).read(FLIGHTS), DEFAULT_CALENDAR)
    )


def rank_hub_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's weighted PageRank in the route network."""
    sources = Sources(spark, data_dir)
    return network.rank_hubs(
        sources.read(FLIGHTS), sources.read(AIRPORTS).select("iata_code")
    )


def connections_from_main_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each carrier's main hub to the airports in its network."""
    sources = Sources(spark, data_dir)
    return network.connections_from_main_hub(
        sources.read(FLIGHTS), sources.read(AIRPORTS).select("iata_code")
    )


def resolve_numeric_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each numeric airport ID to its most likely IATA code."""
    sources = Sources(spark, data_dir)
    return network.resolve_numeric_airports(
        sources.read(FLIGHTS), sources.read(AIRPORTS).select("iata_code")
    )
