"""Data quality checks for source tables and dimensions. Findings are returned as rows rather than raised as errors."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.frames import union_all
from flightmart.plans.dimensions import Dimensions
from flightmart.quality import constraints, history, profiling, reconciliation
from flightmart.schema import source
from flightmart.sources.tables import Sources


def profile_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, distinct count and missing count of each business column in the flight table."""
    return profiling.profile_columns(
        Sources(spark, data_dir)
        .read(source.FLIGHTS)
        .drop("flight_id", *source.TIMESTAMP_FIELDS)
    )


def find_repeated_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dated business keys shared by multiple legs, distinguishing duplicate loads from through flights."""
    return reconciliation.repeated_legs(Sources(spark, data_dir).read(source.FLIGHTS))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the flight legs that have no matching dimension member."""
    sources = Sources(spark, data_dir)
    return constraints.find_unmatched_leg_values(
        sources.read(source.FLIGHTS), Dimensions.of_sources(sources)
    )


def check_staging_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged aircraft and flight updates against the key and not-null constraints of their target tables."""
    sources = Sources(spark, data_dir)
    aircraft_results = constraints.check_constraints(
        sources.read(source.AIRCRAFT_STAGING),
        source.AIRCRAFT_STAGING.name,
        not_null=["tail_number", "manufacturer", "model_name", "engine_type"],
        unique=[["stage_id"], ["tail_number"]],
    )
    flight_update_results = constraints.check_constraints(
        sources.read(source.FLIGHT_UPDATES),
        source.FLIGHT_UPDATES.name,
        unique=[source.FLIGHTS.key],
    )
    return aircraft_results.unionByName(flight_update_results)


def check_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four typed source tables against their declared key, unique and not-null constraints."""
    sources = Sources(spark, data_dir)
    tables = (source.FLIGHTS, source.AIRPORTS, source.AIRLINES, source.AIRCRAFT)
    return union_all(
        constraints.check_table(sources.read(table), table) for table in tables
    )


def check_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities, engine types and tail numbers that have more than one parent in their hierarchy."""
    sources = Sources(spark, data_dir)
    airports = sources.read(source.AIRPORTS)
    versions = sources.read(source.AIRCRAFT_VERSIONS)
    return union_all(
        [
            constraints.check_hierarchy(airports, "city_state", "city", "state"),
            constraints.check_hierarchy(
                versions, "engine_manufacturer", "engine_type", "manufacturer"
            ),
            constraints.check_hierarchy(
                versions, "tail_engine", "tail_number", "engine_type"
            ),
        ]
    )


def check_aircraft_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft whose SCD Type 2 history has invalid active flags, reversed date ranges, overlaps or gaps."""
    return history.check_versions(
        Sources(spark, data_dir).read(source.AIRCRAFT_VERSIONS)
    )


def aircraft_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft version with its version number and changed attributes."""
    return history.build_version_history(
        Sources(spark, data_dir).read(source.AIRCRAFT_VERSIONS)
    )


def latest_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports, airlines and aircraft versions with the most recently assigned surrogate keys."""
    return history.get_latest_members(Dimensions.of_sources(Sources(spark, data_dir)))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and business keys in the file, staging and dimension layers against the source tables."""
    read = Sources(spark, data_dir).read
    file_keys = reconciliation.file_keys
    layers_by_entity = {
        "airport": {
            "file": file_keys(read(source.AIRPORT_LINES)),
            "source": read(source.AIRPORTS).select("iata_code"),
        },
        "airline": {
            "file": file_keys(read(source.AIRLINE_LINES)),
            "source": read(source.AIRLINES).select("iata_code"),
        },
        "aircraft": {
            "source": read(source.AIRCRAFT).select("tail_number"),
            "staging": read(source.AIRCRAFT_STAGING).select("tail_number"),
            "dimension": read(source.AIRCRAFT_VERSIONS).select("tail_number"),
        },
    }
    return union_all(
        reconciliation.reconcile_layers(entity, layers)
        for entity, layers in layers_by_entity.items()
    )


def reconcile_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily differences in leg counts between the flight fact and the daily snapshot by cause."""
    sources = Sources(spark, data_dir)
    return reconciliation.reconcile_fact_totals(
        sources.read(source.FLIGHTS), Dimensions.of_sources(sources)
    )
