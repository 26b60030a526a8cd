"""Streaming job that pairs inbound and outbound flight legs into turnarounds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from flightmart.functions.dates import DEFAULT_CALENDAR, Calendar
from flightmart.functions.rules import turnaround_metrics
from flightmart.plans.turnarounds import get_pairable_legs, turnaround_pairs
from flightmart.schema.table import (
    Table,
    month_partition_expr_from_date,
    optional,
    required,
)
from flightmart.session import run_concurrently
from flightmart.sources.warehouse import LoadTransaction, Warehouse
from flightmart.streaming.runner import start_stream

SEEN_LEGS = Table(
    "turnaround_stream_legs",
    "The legs seen so far, kept so that a partner can arrive at any later time.",
    {
        "flight_id": required("bigint"),
        "bk_flight_dated": required("string"),
        "tail_number": required("string"),
        "flight_date": required("date"),
        "airline_code": required("string"),
        "origin_airport": required("string"),
        "destination_airport": required("string"),
        "departure_time": optional("int"),
        "arrival_time": optional("int"),
    },
    key=("flight_id",),
    month=month_partition_expr_from_date("flight_date"),
    hash_slices="tail_number",
)

TURNAROUND_PAIRS = Table(
    "turnaround_pairs",
    "Turnarounds whose two legs have both arrived.",
    {
        "inbound_flight_id": required("bigint"),
        "outbound_flight_id": required("bigint"),
        "tail_number": required("string"),
        "airport_code": required("string"),
        "arrival_ts": required("timestamp_ntz"),
        "departure_ts": required("timestamp_ntz"),
        "variance_mins": required("int"),
        "is_bottleneck": required("boolean"),
    },
    key=("inbound_flight_id", "outbound_flight_id"),
    month=month_partition_expr_from_date("arrival_ts"),
)


def stream_turnaround_pairs(
    warehouse: Warehouse,
    flights: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each turnaround once, in the micro-batch that completes its pair of legs.

    A stream-stream join without a watermark would keep every leg in the state store. Instead, each micro-batch looks
    up stored legs with the same tail number and a flight date within one day.
    """

    def append_pairs(
        load: LoadTransaction, new_legs: DataFrame, seen_legs: DataFrame
    ) -> None:
        seen_legs = load.stage(seen_legs)
        pairs = turnaround_pairs(
            new_legs, new_legs.unionByName(seen_legs), calendar
        ).union(turnaround_pairs(seen_legs, new_legs, calendar))
        load.append(TURNAROUND_PAIRS, pairs.withColumns(turnaround_metrics()))

    def process_batch(load: LoadTransaction, new_legs: DataFrame) -> None:
        lookup_dates = expr(
            "explode(array(flight_date - 1, flight_date, flight_date + 1)) AS flight_date"
        )
        seen_legs = load.matching(
            SEEN_LEGS, new_legs.select("tail_number", lookup_dates).distinct()
        )
        run_concurrently(
            load.spark,
            lambda: append_pairs(load, new_legs, seen_legs),
            lambda: load.append(SEEN_LEGS, new_legs),
        )

    legs = get_pairable_legs(flights).selectExpr(*SEEN_LEGS.columns)
    return start_stream(warehouse, "turnaround_pairs", legs, process_batch, every)
