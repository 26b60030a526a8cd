"""Helpers for reading file streams and applying each micro-batch to a warehouse exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightmart.folders import Folder, ScratchDir
from flightmart.schema.table import Table
from flightmart.sources.tables import read_table
from flightmart.sources.warehouse import LoadTransaction, Warehouse

_MIN_ROWS_PER_REPLAYED_FILE = 20_000


def read_parquet_stream(
    spark: SparkSession,
    table: Table,
    input_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_dir`, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(input_dir)


def replay_as_stream(
    spark: SparkSession, table: Table, path: str, batches: int = 3
) -> DataFrame:
    """Replay all rows of a Parquet table unchanged, in at least `batches` micro-batches, for a backfill.

    A table with enough files is streamed in place. Otherwise its rows are first copied into smaller files.
    """
    df = read_table(spark, table, path)
    num_files = len(df.inputFiles())
    if num_files < batches:
        rows_per_batch = math.ceil(df.count() / batches)
        rows_per_core = max(
            rows_per_batch // spark.sparkContext.defaultParallelism,
            _MIN_ROWS_PER_REPLAYED_FILE,
        )
        path = f"{ScratchDir(spark).path}/{table.name}"
        df.write.option(
            "maxRecordsPerFile", min(rows_per_batch, rows_per_core)
        ).parquet(path)
        num_files = Folder(spark, path).count("*.parquet")
    max_files_per_batch = (num_files - 1) // max(
        batches - 1, 1
    )  # Leave at least one file for the last batch.
    return read_parquet_stream(
        spark,
        table,
        path,
        max(min(math.ceil(num_files / batches), max_files_per_batch), 1),
    )


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[LoadTransaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch in its own load transaction.

    The batch ID is committed with the load, so a batch that Spark replays after a restart is detected and skipped.
    The query runs at `trigger_interval`, such as '5 minutes'; if unset, it processes the available data and stops.
    Restarting with the same `stream_name` resumes from its checkpoint.
    """

    def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.load() as load:
            last_batch_id = load.last_batch(stream_name)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint of {stream_name} is older than its tables, which hold batch {last_batch_id}"
                )
            if batch_id == last_batch_id:
                # A stateful query commits its state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(load, batch_df)
            load.set_last_batch(stream_name, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_batch_idempotently
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=f"{warehouse.location}/_streams/{stream_name}"
    )
