"""Test end-to-end warehouse loads through the library and the CLI."""

from datetime import datetime

import pytest
from flightmart.quality.constraints import DataQualityError
from flightmart.schema.source import (
    AIRCRAFT,
    AIRLINES,
    AIRPORTS,
    FLIGHT_UPDATES,
    FLIGHTS,
)
from tests.datasets import small_airline_tables
from tests.support import make_leg, rows, write_tables

RUN_AT = datetime(2016, 1, 1)


def test_cli_refreshes_updates_and_queries_warehouse(command, tmp_path):
    # The correction's timestamp is at or before the refresh watermark, but the refresh has not processed it.
    correction = make_leg(1, "2015-02-01", arrival_delay=100)
    sources = write_tables(
        tmp_path / "sources", small_airline_tables() | {FLIGHT_UPDATES: [correction]}
    )
    with pytest.raises(SystemExit, match="no warehouse"):
        command("ask", "fact_flight")
    with pytest.raises(DataQualityError):
        command("update", "--sources", sources)
    command("refresh", "--sources", sources)
    command("update", "--sources", sources)

    assert command("report", "loss_by_state", "--rows", 1) == [
        ["GA", "4", "114", "13550.00", "1"]
    ]
    query_args = "fact_flight --measures arr_delay_mins --by date.month_name --where origin.state=GA date.quarter=1,2"
    assert command("ask", *query_args.split()) == [
        ["February", "100"],
        ["January", "14"],
    ]
    assert command(
        "sql",
        "SELECT daily_flight_count FROM fact_aircraft_daily WHERE date_key = 20150201",
    ) == [["1"]]


@pytest.mark.parametrize(
    "name",
    "flight_lines flight_corrections daily_activity turnaround_pairs aircraft_history airport_punctuality".split(),
)
def test_stream_starts_with_empty_input_directory(command, tmp_path, name):
    (tmp_path / "inbox").mkdir()
    assert command("stream", name, "--inbox", tmp_path / "inbox") == []


def test_builtin_query_writes_to_output_directory(
    command, spark, small_airline, tmp_path
):
    command(
        "query",
        "loss_by_state",
        "--sources",
        small_airline.folder,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
