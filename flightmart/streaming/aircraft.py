"""SCD Type 2 aircraft history from a stream of staged extracts, where changes may arrive late or out of order."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, last, lead, struct, to_date, trim, upper
from pyspark.sql.streaming import StreamingQuery

from flightmart.operators.changes import latest_per_key
from flightmart.schema.source import AIRCRAFT_STAGING
from flightmart.schema.star import OPEN_END, OPEN_START, UNKNOWN
from flightmart.schema.table import Table, optional, required
from flightmart.session import run_concurrently
from flightmart.sources.warehouse import LoadTransaction, Warehouse
from flightmart.streaming.runner import start_stream

_ATTRIBUTE_FIELDS = {
    "engine_type": required("string"),
    "airline_owner": optional("string"),
    "manufacturer": optional("string"),
    "model_name": optional("string"),
}

AIRCRAFT_STATES = Table(
    "aircraft_states",
    "The last extract per tail and day of every batch. It is only appended to, so a day can occur more than once.",
    {
        "tail_number": required("string"),
        "day": required("date"),
        "staging_date": required("timestamp_ntz"),
        "stage_id": required("bigint"),
        **_ATTRIBUTE_FIELDS,
    },
    key=("stage_id",),
    hash_slices="tail_number",
)

AIRCRAFT_HISTORY = Table(
    "aircraft_history",
    "One row per period in which a tail kept its engine type and owner.",
    {
        "tail_number": required("string"),
        "valid_from": required("date"),
        "valid_to": required("date"),
        "is_active": required("boolean"),
        **_ATTRIBUTE_FIELDS,
    },
    key=("tail_number", "valid_from"),
    hash_slices="tail_number",
)

EXTRACTS_WITHOUT_TAIL = replace(
    AIRCRAFT_STAGING,
    name="quarantined_aircraft_extracts",
    description="Staged aircraft rows that name no tail.",
)

_HAS_TAIL = "(trim(tail_number) <> '') IS TRUE"


def build_aircraft_states(extracts: DataFrame) -> DataFrame:
    """Normalize tail numbers and return the latest extract per tail number and day."""
    normalized_df = extracts.filter(_HAS_TAIL).withColumns(
        {"tail_number": upper(trim("tail_number")), "day": to_date("staging_date")}
    )
    return _get_latest_daily_states(
        normalized_df.fillna(UNKNOWN, ["engine_type"]).select(*AIRCRAFT_STATES.columns)
    )


def aircraft_history(states_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from aircraft states, tracking changes to engine type and owner.

    Manufacturer and model come from each tail number's latest state (Type 1). States are deduplicated first, so the
    windows process at most one row per day, however many extracts a tail number has.
    """
    tail_window = Window.partitionBy("tail_number").orderBy("day")
    unbounded_window = tail_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_attributes = struct("engine_type", "airline_owner")
    latest_attributes = {
        name: last(name).over(unbounded_window)
        for name in ("manufacturer", "model_name")
    }
    version_starts_df = (
        _get_latest_daily_states(states_df)
        .withColumns(
            {**latest_attributes, "before": lag(tracked_attributes).over(tail_window)}
        )
        .filter(~tracked_attributes.eqNullSafe(col("before")))
        .withColumn("next_opening", lead("day").over(tail_window))
    )
    return version_starts_df.selectExpr(
        "tail_number",
        f"if(before IS NULL, DATE'{OPEN_START}', day) AS valid_from",
        f"coalesce(next_opening - 1, DATE'{OPEN_END}') AS valid_to",
        "next_opening IS NULL AS is_active",
        *_ATTRIBUTE_FIELDS,
    )


def stream_aircraft_history(
    warehouse: Warehouse, extracts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Rebuild the history of the tail numbers in each micro-batch from their stored and incoming states."""

    def process_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        states_df = load.stage(build_aircraft_states(batch_df))
        tail_numbers_df = states_df.select("tail_number").distinct()
        history_df = aircraft_history(
            load.matching(AIRCRAFT_STATES, tail_numbers_df).unionByName(states_df)
        )
        run_concurrently(
            load.spark,
            lambda: load.merge(AIRCRAFT_HISTORY, history_df, tail_numbers_df),
            lambda: load.append(AIRCRAFT_STATES, states_df),
            lambda: load.append(
                EXTRACTS_WITHOUT_TAIL, batch_df.filter(f"NOT {_HAS_TAIL}")
            ),
        )

    return start_stream(warehouse, "aircraft_history", extracts, process_batch, every)


def _get_latest_daily_states(states_df: DataFrame) -> DataFrame:
    return latest_per_key(
        states_df, ["tail_number", "day"], ["staging_date", "stage_id"]
    )
