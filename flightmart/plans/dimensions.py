"""Builders for the five dimensions, and surrogate key lookups for facts."""

from collections.abc import Callable, Iterable, Mapping
from enum import Enum
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flightmart.functions.clocks import MINUTES_PER_DAY, format_clock, time_period
from flightmart.functions.dates import DEFAULT_CALENDAR, Calendar, date_key
from flightmart.functions.rules import age_band
from flightmart.operators.frames import conform_to_schema, literal_rows, union_all
from flightmart.operators.lookups import lookup, lookup_as_of
from flightmart.operators.sizing import fits_broadcast, materialize_if_large
from flightmart.schema.source import AIRCRAFT_VERSIONS, AIRLINES, AIRPORTS
from flightmart.schema.star import (
    DIM_AIRCRAFT,
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_TIME,
    UNKNOWN_KEY,
    UNKNOWN_MEMBERS,
)
from flightmart.schema.table import Table
from flightmart.sources.tables import TableReader


class AircraftVersionPolicy(Enum):
    """Policy for choosing which aircraft version a fact row references."""

    FIRST = "the one with the lowest key"
    CURRENT = "the active one with the highest key"
    AS_OF = "the one with the highest key that is valid on the row's date"


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    offsets = spark.range(
        (calendar.last_day - calendar.first_day).days + 1, numPartitions=1
    )
    dates = offsets.selectExpr(
        f"date_add(DATE'{calendar.first_day}', int(id)) AS full_date"
    )
    return dates.withColumn("date_key", date_key("full_date")).selectExpr(
        "date_key",
        "full_date",
        "dayofweek(full_date) AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "day(full_date) AS day_of_month",
        "month(full_date) AS month_number",
        "date_format(full_date, 'MMMM') AS month_name",
        "quarter(full_date) AS quarter",
        "year(full_date) AS year",
        "dayofweek(full_date) IN (1, 7) AS is_weekend",
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    minutes = spark.range(MINUTES_PER_DAY, numPartitions=1).selectExpr(
        "smallint(id div 60 * 100 + id % 60) AS time_key",
        "int(id div 60) AS hour",
        "int(id % 60) AS minute",
    )
    return minutes.withColumns(
        {
            "time_value": format_clock("time_key"),
            "time_period": time_period(col("hour")),
        }
    )


def to_airport_members(airports: DataFrame) -> DataFrame:
    """Conform airport rows to the dimension schema. The source id, if present, becomes the key."""
    return _conform_to_dimension(
        airports,
        DIM_AIRPORT,
        {"airport_id": "airport_key", "iata_code": "airport_code"},
    )


def to_airline_members(airlines: DataFrame) -> DataFrame:
    """Conform airline rows to the dimension schema. The source id, if present, becomes the key."""
    return _conform_to_dimension(
        airlines,
        DIM_AIRLINE,
        {"airline_id": "airline_key", "iata_code": "airline_code"},
    )


def to_aircraft_members(aircraft: DataFrame) -> DataFrame:
    """Conform aircraft rows to the dimension schema, using its defaults for a missing manufacturer, model or engine."""
    return _conform_to_dimension(aircraft, DIM_AIRCRAFT, {})


def with_age_band(versions: DataFrame, calendar: Calendar) -> DataFrame:
    """Add each aircraft's age band as of the calendar's last year."""
    return versions.withColumn(
        "age_band", age_band("year_manufactured", calendar.last_day.year)
    )


def without_unknown_member(members: DataFrame, dimension: Table) -> DataFrame:
    return members.filter(f"{dimension.key[0]} <> {UNKNOWN_KEY}")


def with_unknown_member(members: DataFrame, dimension: Table) -> DataFrame:
    """The members and exactly one unknown member, however many they had."""
    unknown_values = {
        name: field.default for name, field in dimension.fields.items()
    } | UNKNOWN_MEMBERS[dimension]
    unknown_row = literal_rows(members.sparkSession, dimension.ddl, [unknown_values])
    return union_all([without_unknown_member(members, dimension), unknown_row])


def has_members(tables: TableReader, dimension: Table) -> bool:
    """Whether a stored dimension holds more than its unknown member."""
    return (
        tables.has(dimension)
        and not without_unknown_member(tables.read(dimension), dimension).isEmpty()
    )


def read_stored_calendar(tables: TableReader) -> Calendar | None:
    """Return the date range of the stored date dimension, or None if it has no dates."""
    dates = without_unknown_member(tables.read(DIM_DATE), DIM_DATE)
    first_day, last_day = dates.agg(F.min("full_date"), F.max("full_date")).first()
    return first_day and Calendar(first_day, last_day)


def _conform_to_dimension(
    df: DataFrame, dimension: Table, column_mapping: Mapping[str, str]
) -> DataFrame:
    renamed = df.withColumnsRenamed(dict(column_mapping))
    return conform_to_schema(
        renamed,
        {
            name: field
            for name, field in dimension.fields.items()
            if name in renamed.columns
        },
    )


class Dimensions:
    """Lazily loads the known members of each dimension. Key lookups return null for unmatched rows."""

    def __init__(
        self,
        load_members: Callable[[Table], DataFrame],
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> None:
        self.members = cache(load_members)
        self.calendar = calendar

    @classmethod
    def stored(
        cls, tables: TableReader, calendar: Calendar = DEFAULT_CALENDAR
    ) -> "Dimensions":
        """Read the dimensions from the warehouse."""
        return cls(
            lambda dimension: without_unknown_member(tables.read(dimension), dimension),
            calendar,
        )

    @classmethod
    def of_sources(
        cls, sources: TableReader, calendar: Calendar = DEFAULT_CALENDAR
    ) -> "Dimensions":
        """Build the dimensions directly from the source tables and aircraft history, without a warehouse load."""
        builders = {
            DIM_DATE: lambda: build_date_dimension(sources.spark, calendar),
            DIM_TIME: lambda: build_time_dimension(sources.spark),
            DIM_AIRPORT: lambda: materialize_if_large(
                to_airport_members(sources.read(AIRPORTS))
            ),
            DIM_AIRLINE: lambda: materialize_if_large(
                to_airline_members(sources.read(AIRLINES))
            ),
            DIM_AIRCRAFT: lambda: with_age_band(
                sources.read(AIRCRAFT_VERSIONS), calendar
            ),
        }
        return cls(lambda dimension: builders[dimension](), calendar)

    def with_stored(self, tables: TableReader, dimension: Table) -> "Dimensions":
        """Return a copy that reads the given dimension from the warehouse."""
        stored = Dimensions.stored(tables, self.calendar)
        return Dimensions(
            lambda table: (stored if table is dimension else self).members(table),
            self.calendar,
        )

    def with_listed_unknowns(self, sources: TableReader) -> "Dimensions":
        """Return a copy that includes the unknown airport and airline members if their codes appear in the sources."""
        source_tables = {DIM_AIRPORT: AIRPORTS, DIM_AIRLINE: AIRLINES}

        def load_members(dimension: Table) -> DataFrame:
            known_members = self.members(dimension)
            if dimension not in source_tables:
                return known_members
            unknown_code = UNKNOWN_MEMBERS[dimension][dimension.unique[0]]
            is_unlisted = (
                sources.read(source_tables[dimension])
                .filter(col("iata_code") == unknown_code)
                .isEmpty()
            )
            return (
                known_members
                if is_unlisted
                else with_unknown_member(known_members, dimension)
            )

        return Dimensions(load_members, self.calendar)

    def keeps_in_place(self, policy: AircraftVersionPolicy | None = None) -> bool:
        """Return whether airport, airline and, given a policy, aircraft key lookups are guaranteed not to shuffle."""
        lookup_dfs = [
            self.members(table).select(*table.key, *table.unique)
            for table in (DIM_AIRPORT, DIM_AIRLINE)
        ]
        if policy is not None:
            lookup_dfs.append(
                self.aircraft_keys().select("tail_number", "first_aircraft_key")
            )
        return policy is not AircraftVersionPolicy.AS_OF and all(
            map(fits_broadcast, lookup_dfs)
        )

    def with_airport_key(
        self, df: DataFrame, code_col: str, key_col: str, spread_by: str | None = None
    ) -> DataFrame:
        """Look up `code_col` in the role-playing airport dimension and add its surrogate key as `key_col`."""
        airports = self.members(DIM_AIRPORT).selectExpr(
            f"airport_code AS {code_col}", f"airport_key AS {key_col}"
        )
        return lookup(df, airports, code_col, spread_by=spread_by)

    def with_airline_key(
        self, df: DataFrame, code_col: str, spread_by: str | None = None
    ) -> DataFrame:
        airlines = self.members(DIM_AIRLINE).selectExpr(
            f"airline_code AS {code_col}", "airline_key"
        )
        return lookup(df, airlines, code_col, spread_by=spread_by)

    def with_aircraft_key(
        self,
        df: DataFrame,
        policy: AircraftVersionPolicy,
        date_col: str = "flight_date",
        spread_by: str | None = None,
    ) -> DataFrame:
        if policy is AircraftVersionPolicy.AS_OF:
            return self.with_aircraft_as_of(df, date_col, spread_by=spread_by)
        key_col = (
            "first_aircraft_key"
            if policy is AircraftVersionPolicy.FIRST
            else "current_aircraft_key"
        )
        keys = self.aircraft_keys().selectExpr(
            "tail_number", f"{key_col} AS aircraft_key"
        )
        return lookup(df, keys, "tail_number", spread_by=spread_by)

    def with_first_aircraft(
        self, df: DataFrame, attributes: Mapping[str, str], spread_by: str
    ) -> DataFrame:
        """Add the key and `attributes` (alias -> column) of each tail number's first version in a single join."""
        agg_exprs = [
            expr(f"min_by({column}, aircraft_key) AS {alias}")
            for alias, column in attributes.items()
        ]
        by_tail_number = self.members(DIM_AIRCRAFT).groupBy("tail_number")
        first_versions = by_tail_number.agg(
            F.min("aircraft_key").alias("aircraft_key"), *agg_exprs
        )
        return lookup(df, first_versions, "tail_number", spread_by=spread_by)

    def with_aircraft_as_of(
        self,
        df: DataFrame,
        date_col: str = "flight_date",
        attributes: Iterable[str] = (),
        years: Iterable[int] | DataFrame | None = None,
        spread_by: str | None = None,
    ) -> DataFrame:
        """Add the key and `attributes` of the version valid on each row's date. `years` defaults to the calendar's."""
        years = self.calendar.years if years is None else years
        columns = ["aircraft_key", *attributes]
        return lookup_as_of(
            df,
            self.members(DIM_AIRCRAFT),
            "tail_number",
            date_col,
            years,
            columns,
            spread_by,
        )

    def aircraft_keys(self) -> DataFrame:
        """Return one row per tail number with the surrogate keys of its first and current versions."""
        by_tail_number = self.members(DIM_AIRCRAFT).groupBy("tail_number")
        return by_tail_number.agg(
            expr("min(aircraft_key) AS first_aircraft_key"),
            expr("max(if(is_active, aircraft_key, NULL)) AS current_aircraft_key"),
        )
