"""Measure definitions for each fact table. All are sums, so query results can be re-aggregated."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from flightmart.functions.rules import delay_only_loss
from flightmart.plans.daily_fact import ACTIVITY_MEASURES
from flightmart.plans.flight_fact import MINUTE_MEASURES
from flightmart.schema.star import (
    FACT_AIRCRAFT_DAILY,
    FACT_FLIGHT,
    FACT_TURNAROUND,
    GROUND_STOPS,
)
from flightmart.schema.table import Table

# The 21 base measures: each fact table's row count and the sums of the listed columns.
BASE_MEASURES = {
    FACT_FLIGHT: ("row_count", "distance", *MINUTE_MEASURES, "estimated_loss_usd"),
    FACT_AIRCRAFT_DAILY: (
        "row_count",
        *ACTIVITY_MEASURES.values(),
        "cumulative_flight_hours",
    ),
    FACT_TURNAROUND: ("row_count", "planned_mins", "actual_mins", "variance_mins"),
}

# Each derived measure maps to a function that builds the row-level expression to sum.
DERIVED_MEASURES = {
    FACT_FLIGHT: {
        "delayed_legs": partial(expr, "int(is_delayed)"),
        "cancelled_legs": partial(expr, "int(is_cancelled)"),
        "on_time_legs": partial(expr, "int(NOT (is_delayed OR is_cancelled))"),
        "arrived_legs": partial(expr, "int(has_arrived)"),
        "arrived_delay_mins": partial(expr, "if(has_arrived, arr_delay_mins, 0)"),
        "delay_only_loss_usd": delay_only_loss,
    },
    FACT_AIRCRAFT_DAILY: {},
    FACT_TURNAROUND: {"bottlenecks": partial(expr, "int(is_bottleneck)")},
    GROUND_STOPS: {
        "bottlenecks": partial(expr, "int(is_bottleneck)"),
        "open_stops": partial(expr, "int(outbound_flight_id IS NULL)"),
    },
}


def get_measure_names(fact: Table) -> list[str]:
    return [
        *BASE_MEASURES[FACT_TURNAROUND if fact is GROUND_STOPS else fact],
        *DERIVED_MEASURES[fact],
    ]


def with_measures(
    fact_df: DataFrame, fact: Table, measures: Collection[str]
) -> DataFrame:
    """Add a column for each requested measure that is not already present."""
    unknown_measures = sorted(set(measures) - set(get_measure_names(fact)))
    if unknown_measures:
        raise ValueError(
            f"{fact.name} has no measure {', '.join(unknown_measures)}; it has {', '.join(get_measure_names(fact))}"
        )
    expr_builders = {"row_count": partial(lit, 1), **DERIVED_MEASURES[fact]}
    return fact_df.withColumns(
        {
            name: expr_builders[name]()
            for name in measures
            if name not in fact_df.columns
        }
    )
