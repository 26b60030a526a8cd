"""Facts derived on demand from the source legs, using the cheapest plan that satisfies the query."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightmart.operators.totals import sum_measures
from flightmart.plans.daily_fact import (
    daily_activity,
    build_daily_fact,
    add_activity_keys,
)
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.flight_fact import flight_fact, add_route_keys
from flightmart.plans.measures import get_measure_names
from flightmart.plans.turnaround_totals import aggregate_turnarounds
from flightmart.plans.turnarounds import (
    ARRIVAL_COLUMNS,
    add_arrival_keys,
    get_pairable_legs,
    build_pairs_with_aircraft,
    build_turnaround_fact,
)
from flightmart.schema.star import (
    FACT_AIRCRAFT_DAILY,
    FACT_FLIGHT,
    FACT_TURNAROUND,
    Attribute,
)
from flightmart.schema.table import Table

_DEPARTURE_PERIOD = Attribute("departure_time", "time_period")


def derive_fact(
    flights: DataFrame,
    dimensions: Dimensions,
    fact: Table,
    attributes: Collection[Attribute],
    months: Collection[int] | None,
) -> DataFrame:
    """Derive the rows of a fact table according to the `Star.read_fact` contract."""
    if fact is FACT_FLIGHT:
        if months is not None:
            flights = flights.filter(
                col("flight_month").isin(sorted({month % 100 for month in months}))
            )
        aircraft_columns = {
            attr.column: attr.name for attr in attributes if attr.role == "aircraft"
        }
        return flight_fact(
            dimensions.with_first_aircraft(
                add_route_keys(flights, dimensions), aircraft_columns, "flight_id"
            )
        )
    if fact is FACT_AIRCRAFT_DAILY:
        return build_daily_fact(
            add_activity_keys(daily_activity(flights, dimensions.calendar), dimensions)
        )
    return _derive_turnarounds(get_pairable_legs(flights), dimensions, attributes)


def _derive_turnarounds(
    legs: DataFrame, dimensions: Dimensions, attributes: Collection[Attribute]
) -> DataFrame:
    """Build leg pairs only if the query needs departure attributes beyond the time period; otherwise use aggregates."""
    roles = {attr.role for attr in attributes if attr != _DEPARTURE_PERIOD}
    if not roles <= ARRIVAL_COLUMNS.keys():
        return build_turnaround_fact(
            build_pairs_with_aircraft(legs, legs, dimensions), dimensions
        )

    unused_columns = set(ARRIVAL_COLUMNS.values()) - {
        ARRIVAL_COLUMNS[role] for role in roles
    }
    totals = aggregate_turnarounds(
        legs, dimensions.calendar, _DEPARTURE_PERIOD in attributes
    ).drop(*unused_columns)
    if "aircraft" in roles:
        # The aircraft lookup may shuffle, so pre-aggregate to reduce skew from hot tail numbers.
        measures = get_measure_names(FACT_TURNAROUND)
        totals = sum_measures(
            totals, [name for name in totals.columns if name not in measures], measures
        )
    return add_arrival_keys(totals, dimensions)
