"""Streaming aggregation of departures, delays and cancellations per airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, window
from pyspark.sql.streaming import StreamingQuery

from flightmart.functions.clocks import clock_to_timestamp, is_valid_clock
from flightmart.functions.rules import is_delayed
from flightmart.plans.legs import with_flight_date
from flightmart.schema.table import (
    Table,
    month_partition_expr_from_date,
    optional,
    required,
)
from flightmart.sources.warehouse import LoadTransaction, Warehouse
from flightmart.streaming.runner import start_stream

AIRPORT_PUNCTUALITY = Table(
    "airport_punctuality",
    "Scheduled departures per airport over three-hour spans that start on every hour.",
    {
        "origin_airport": required("string"),
        "span_start": required("timestamp_ntz"),
        "legs": required("bigint"),
        "delayed_legs": required("bigint"),
        "cancelled_legs": required("bigint"),
        "worst_departure_delay": optional("int"),
    },
    key=("origin_airport", "span_start"),
    month=month_partition_expr_from_date("span_start"),
)


def aggregate_punctuality_windows(flights: DataFrame) -> DataFrame:
    """Aggregate a batch or stream of legs by origin airport over three-hour windows that slide hourly.

    Legs without a valid date or scheduled departure time are ignored.
    """
    scheduled_df = (
        with_flight_date(flights)
        .filter(isnotnull("flight_date") & is_valid_clock("scheduled_departure"))
        .withColumn(
            "scheduled_ts", clock_to_timestamp("flight_date", "scheduled_departure")
        )
    )
    windowed_df = scheduled_df.groupBy(
        "origin_airport", window("scheduled_ts", "3 hours", "1 hour")
    ).agg(
        count("*").alias("legs"),
        count_if(is_delayed()).alias("delayed_legs"),
        count_if("cancelled").alias("cancelled_legs"),
        F.max("departure_delay").alias("worst_departure_delay"),
    )
    return windowed_df.withColumn("span_start", col("window.start")).drop("window")


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a dedicated session for the stream, with shuffle partitions capped at the number of cores.

    The state holds one row per airport and hour regardless of input volume, and each state store partition writes a
    file in every micro-batch.
    """
    config_key = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    session.conf.set(
        config_key,
        min(int(spark.conf.get(config_key)), spark.sparkContext.defaultParallelism),
    )
    return session


def stream_airport_punctuality(
    warehouse: Warehouse, flights: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the windows updated by each micro-batch.

    Prefer reading `flights` in a session from `create_streaming_session`.
    """

    def process_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        updates_df = load.stage(batch_df)
        load.merge(
            AIRPORT_PUNCTUALITY, updates_df, updates_df.select(*AIRPORT_PUNCTUALITY.key)
        )

    return start_stream(
        warehouse,
        "airport_punctuality",
        aggregate_punctuality_windows(flights),
        process_batch,
        every,
    )
