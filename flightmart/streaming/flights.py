"""Streaming jobs for raw flight lines, new legs and corrections."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.streaming import StreamingQuery

from flightmart.jobs.upserts import maintain_totals, upsert_legs
from flightmart.operators.delimited import MALFORMED
from flightmart.plans.daily_fact import leg_activity
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.flight_fact import add_flight_keys, build_fact_and_rejected_rows
from flightmart.plans.ingest import parse_flights
from flightmart.plans.legs import with_flight_date
from flightmart.schema.files import FLIGHT_FILE_FIELDS
from flightmart.schema.source import FLIGHTS, LINE_FIELDS
from flightmart.schema.star import FACT_FLIGHT
from flightmart.schema.table import Table, month_partition_expr_from_date, required
from flightmart.schema.working import (
    ACTIVITY_FIELDS,
    DAILY_FACT_LEDGER,
    REJECTED_LEGS,
    TAIL_DAY_KEY,
)
from flightmart.sources.tables import TableReader
from flightmart.sources.warehouse import LoadTransaction, Warehouse
from flightmart.streaming.runner import start_stream

STREAMED_LEGS = Table(
    "streamed_legs",
    "The typed fields of the flight lines that a stream loaded, with where they came from.",
    {
        "file_name": required("string"),
        "line_no": required("bigint"),
        **FLIGHT_FILE_FIELDS,
    },
)

STREAM_QUARANTINE = Table(
    "quarantined_streamed_lines",
    "The flight lines that a stream did not load. The outcome is 'malformed' or 'rejected'.",
    {**LINE_FIELDS, "outcome": required("string"), "reason": required("string")},
)

DAILY_ACTIVITY = Table(
    "daily_activity",
    "Current activity per tail and day, for dates of any year.",
    ACTIVITY_FIELDS,
    key=TAIL_DAY_KEY,
    month=month_partition_expr_from_date("flight_date"),
    hash_slices="tail_number",
)

DAILY_ACTIVITY_LEDGER = replace(DAILY_FACT_LEDGER, name="daily_activity_ledger")


def stream_flight_lines(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Parse raw lines into the typed table and quarantine invalid ones.

    No error threshold applies, because the stream never treats a file as complete.
    """

    def process_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        outcome = when(col("reason") == MALFORMED, MALFORMED).otherwise("rejected")
        load.append_screened(
            parse_flights(batch_df).withColumn("outcome", outcome),
            STREAMED_LEGS,
            STREAM_QUARANTINE,
        )

    return start_stream(warehouse, "flight_lines", lines, process_batch, every)


def count_line_outcomes(warehouse: TableReader) -> DataFrame:
    """Count the stream's loaded, malformed and rejected lines per file."""
    loaded_df = warehouse.read(STREAMED_LEGS).selectExpr(
        "file_name", "'loaded' AS outcome"
    )
    lines = loaded_df.unionByName(
        warehouse.read(STREAM_QUARANTINE).select("file_name", "outcome")
    )
    return lines.groupBy("file_name", "outcome").agg(count("*").alias("line_count"))


def stream_flight_fact(
    warehouse: Warehouse,
    flights: DataFrame,
    dimensions: Callable[[LoadTransaction], Dimensions] = Dimensions.stored,
    every: str | None = None,
) -> StreamingQuery:
    """Append new legs to the flight fact or the rejected legs table, using the same rules as the batch load.

    The dimensions are fetched for every batch, by default from the warehouse, so a running stream sees new members.
    """

    def process_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        load.append_screened(
            build_fact_and_rejected_rows(add_flight_keys(batch_df, dimensions(load))),
            FACT_FLIGHT,
            REJECTED_LEGS,
        )

    return start_stream(warehouse, "flight_fact", flights, process_batch, every)


def stream_flight_corrections(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert corrected and late-arriving legs into the flight table. An older row never overwrites a newer one."""
    return start_stream(
        warehouse,
        "flight_corrections",
        updates,
        lambda load, batch_df: upsert_legs(load, FLIGHTS, batch_df),
        every,
    )


def stream_daily_activity(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per tail number and day from a change feed. Legs without a valid date are not counted."""
    activity_df = leg_activity(with_flight_date(feed)).withColumn(
        "flight_count", expr("int(flight_date IS NOT NULL)")
    )
    return start_stream(
        warehouse,
        "daily_activity",
        activity_df.select("flight_id", "updated_date", "is_update", *ACTIVITY_FIELDS),
        lambda load, batch_df: maintain_totals(
            load, DAILY_ACTIVITY, DAILY_ACTIVITY_LEDGER, batch_df
        ),
        every,
    )
