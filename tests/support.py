"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from flightmart.schema import source
from flightmart.schema.files import FLIGHT_FILE_FIELDS
from flightmart.schema.star import OPEN_END, OPEN_START
from flightmart.schema.table import Table

Row = dict[str, Any]

SOURCE_TABLES = [table for table in vars(source).values() if isinstance(table, Table)]
DEFAULT_TIMESTAMP = datetime(2015, 1, 1)

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(9,6)": pa.decimal128(9, 6),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def make_leg(flight_id: int, day: str = "2015-01-01", **overrides: Any) -> Row:
    year, month, day_of_month = map(int, day.split("-"))
    return {
        "flight_id": flight_id,
        "flight_year": year,
        "flight_month": month,
        "flight_day": day_of_month,
        "day_of_week": 1,
        "airline_code": "AA",
        "flight_number": flight_id,
        "tail_number": "N101",
        "origin_airport": "ATL",
        "destination_airport": "ORD",
        "diverted": False,
        "cancelled": False,
        "created_date": DEFAULT_TIMESTAMP,
        "updated_date": DEFAULT_TIMESTAMP,
        **overrides,
    }


def make_airport(
    airport_id: int,
    code: str,
    city: str = "Atlanta",
    state: str = "GA",
    **overrides: Any,
) -> Row:
    attributes = {
        "iata_code": code,
        "airport_name": f"{city} Field",
        "city": city,
        "state": state,
        "country": "USA",
    }
    return {
        "airport_id": airport_id,
        **attributes,
        "created_date": DEFAULT_TIMESTAMP,
        "updated_date": DEFAULT_TIMESTAMP,
        **overrides,
    }


def make_airline(airline_id: int, code: str, name: str | None = None) -> Row:
    attributes = {"iata_code": code, "airline_name": name or f"{code} Air"}
    return {
        "airline_id": airline_id,
        **attributes,
        "created_date": DEFAULT_TIMESTAMP,
        "updated_date": DEFAULT_TIMESTAMP,
    }


def make_aircraft(row_id: int, tail: str, **overrides: Any) -> Row:
    """Build a row usable as both a source aircraft and its only SCD Type 2 version, with unbounded validity."""
    return {
        "aircraft_id": row_id,
        "aircraft_key": row_id,
        "tail_number": tail,
        "manufacturer": "ACME",
        "model_name": "A-1",
        "year_manufactured": 2005,
        "engine_type": "Turbo-jet",
        "airline_owner": "AA",
        "valid_from": OPEN_START,
        "valid_to": OPEN_END,
        "is_active": True,
        "created_date": DEFAULT_TIMESTAMP,
        "updated_date": DEFAULT_TIMESTAMP,
        **overrides,
    }


def make_flight_line(**overrides: Any) -> str:
    values = make_leg(1, diverted=0, cancelled=0) | overrides
    return ",".join(str(values.get(name, "")) for name in FLIGHT_FILE_FIELDS)


def make_registry_line(
    registration_number: str, model_code: str = "007", engine_code: str = "5"
) -> str:
    values_by_position = {
        1: registration_number,
        3: model_code,
        5: "2004",
        20: engine_code,
    }
    return "".join(
        f"{values_by_position.get(position, ''):8}," for position in range(1, 35)
    )


def make_model_line() -> str:
    return "007  ,ACME  ,A-1  , , , , ,02,150, , , , ,"


def make_line_rows(files: Mapping[str, Iterable[str]]) -> list[Row]:
    """Build one numbered row per line, prepending a header line to each file."""
    numbered_lines = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(["header", *lines], 1)
    ]
    return [
        dict(zip(source.LINE_FIELDS, (n, *line)))
        for n, line in enumerate(numbered_lines, 1)
    ]


def make_arrow_table(table: Table, rows: Sequence[Row]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def make_df(spark: SparkSession, table: Table, rows: Sequence[Row]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_file(path: Path, table: Table, rows: Sequence[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_tables(data_dir: Path, tables: Mapping[Table, Sequence[Row]]) -> str:
    """Write all source tables to a directory as Parquet. Tables missing from `tables` are written empty."""
    for table in SOURCE_TABLES:
        write_file(data_dir / f"{table.name}.parquet", table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match on the columns of `expected`, ignoring row order and tolerating floating-point error."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows = rows(actual, *columns)
    expected_rows = rows(expected, *columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"{columns}: {actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
