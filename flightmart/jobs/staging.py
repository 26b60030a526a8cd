"""Load source rows into staging tables and convert staged text back to typed rows."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.changes import extract_since
from flightmart.operators.conversion import convert_strict, stage_as_text
from flightmart.plans.flight_fact import project_flights
from flightmart.quality.constraints import require_no_violations
from flightmart.schema.source import (
    AIRCRAFT,
    AIRCRAFT_ATTRIBUTES,
    AIRCRAFT_STAGING,
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    TIMESTAMP_FIELDS,
)
from flightmart.schema.table import Table, optional, required
from flightmart.session import run_concurrently
from flightmart.sources.tables import TableReader
from flightmart.sources.warehouse import LoadTransaction


def staged_columns(source: Table) -> list[str]:
    """Return the source columns to stage, excluding the key and audit timestamps."""
    return [
        name for name in source.columns if name not in (*source.key, *TIMESTAMP_FIELDS)
    ]


STAGING_TABLES = {
    source: Table(
        f"stg_{source.name}",
        f"The latest extract of {source.name}, as text.",
        {
            **dict.fromkeys(staged_columns(source), optional("string")),
            "staging_date": required("timestamp_ntz"),
        },
    )
    for source in (AIRPORTS, AIRLINES, AIRCRAFT)
}

FLIGHT_EXTRACT = Table(
    "stg_flights",
    "The flight rows that changed after a mark, with the columns that lookups start from.",
    {
        **FLIGHTS.fields,
        "flight_date": optional("date"),
        "bk_flight_dated": required("string"),
        "origin_code": required("string"),
        "destination_code": required("string"),
    },
)

CONVERTED_AIRCRAFT = Table(
    "converted_aircraft",
    "Staged aircraft rows in their own types. A value that failed is null and is named in bad_columns.",
    {
        "stage_id": required("bigint"),
        **{name: optional(field.type) for name, field in AIRCRAFT_ATTRIBUTES.items()},
        "bad_columns": optional("string"),
    },
    key=("stage_id",),
)

UNCONVERTIBLE_AIRCRAFT = Table(
    "unconvertible_aircraft",
    "The staged aircraft rows in which a value failed, with their original text.",
    {**AIRCRAFT_STAGING.fields, "bad_columns": required("string")},
    key=("stage_id",),
)


def stage_source_table(
    load: LoadTransaction, sources: TableReader, source: Table, staged_at: datetime
) -> DataFrame:
    """Overwrite a source's text staging table and return the staged rows."""
    load.replace(
        STAGING_TABLES[source],
        stage_as_text(sources.read(source), staged_columns(source), staged_at),
    )
    return load.read(STAGING_TABLES[source])


def stage_source_tables(
    load: LoadTransaction, sources: TableReader, staged_at: datetime
) -> None:
    tasks = [
        partial(stage_source_table, load, sources, table, staged_at)
        for table in STAGING_TABLES
    ]
    run_concurrently(load.spark, *tasks)


def extract_changed_flights(
    load: LoadTransaction, flights: DataFrame, watermark: datetime
) -> datetime:
    """Stage the flight legs updated after the watermark and return the new watermark.

    The new watermark is computed from the staged rows. Re-querying the source could skip rows written in the meantime.
    """
    load.replace(FLIGHT_EXTRACT, project_flights(extract_since(flights, watermark)))
    next_watermark = (
        load.read(FLIGHT_EXTRACT).agg(F.max("updated_date")).first()[0] or watermark
    )
    load.set_mark(FLIGHT_EXTRACT, next_watermark)
    return next_watermark


def convert_staged_aircraft(
    load: LoadTransaction, staged: DataFrame, strict: bool = False
) -> None:
    """Cast staged aircraft rows to their target types and write the converted and failed rows.

    If `strict` is set, any conversion failure raises before anything is written.
    """
    converted = convert_strict(staged, AIRCRAFT_ATTRIBUTES)
    failed = converted.filter("bad_columns IS NOT NULL").select(
        "stage_id", "original.*", "staging_date", "bad_columns"
    )
    if strict:
        require_no_violations(
            failed.select("stage_id", "bad_columns"),
            "staged aircraft rows cannot be converted",
        )
    run_concurrently(
        load.spark,
        lambda: load.replace(CONVERTED_AIRCRAFT, converted),
        lambda: load.replace(UNCONVERTIBLE_AIRCRAFT, failed),
    )
