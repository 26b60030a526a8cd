"""Test that each stream processes a first batch, crashes on a second, recovers, and handles a replay of that batch."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from flightmart.plans.dimensions import Dimensions
from flightmart.schema.source import AIRCRAFT_STAGING, FLIGHT_LINES, FLIGHTS
from flightmart.schema.star import FACT_FLIGHT, OPEN_END, OPEN_START
from flightmart.schema.working import REJECTED_LEGS
from flightmart.sources.warehouse import Warehouse
from flightmart.streaming import aircraft, flights, punctuality, turnarounds
from flightmart.streaming.runner import (
    read_parquet_stream,
    replay_as_stream,
    start_stream,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_flight_line,
    make_leg,
    make_line_rows,
    rows,
    write_file,
)

EARLY = datetime(2015, 6, 1)
LATE = datetime(2015, 7, 1)


@pytest.fixture
def deliver(spark, warehouse, tmp_path, stop_after_writing, monkeypatch):
    def run(job, source, target, first_batch, second_batch):
        def run_stream():
            job(
                warehouse, read_parquet_stream(spark, source, str(tmp_path / "inbox"))
            ).awaitTermination()

        def publish_then_crash(*args):
            original_publish(*args)
            raise SimulatedCrash

        write_file(tmp_path / "inbox" / "first.parquet", source, first_batch)
        run_stream()
        rows_after_first_batch = rows(warehouse.read(target))

        write_file(tmp_path / "inbox" / "second.parquet", source, second_batch)
        with stop_after_writing(target, StreamingQueryException):
            run_stream()
        assert rows(warehouse.read(target)) == rows_after_first_batch

        original_publish = Warehouse._publish
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Warehouse, "_publish", publish_then_crash)
            run_stream()
        published_entries = warehouse.snapshot().entries
        run_stream()
        assert warehouse.snapshot().entries == published_entries
        return warehouse.read(target)

    return run


def test_each_line_has_exactly_one_outcome(deliver, warehouse):
    # The invalid lines are synthetic test data.
    line_rows = make_line_rows(
        {
            "day.csv": [
                make_flight_line(),
                "",
                make_flight_line(),
                make_flight_line(diverted="no"),
                make_flight_line(),
            ]
        }
    )
    deliver(
        flights.stream_flight_lines,
        FLIGHT_LINES,
        flights.STREAMED_LEGS,
        line_rows[:3],
        line_rows[3:],
    )
    outcomes = rows(flights.count_line_outcomes(warehouse), "outcome", "line_count")
    assert outcomes == [("loaded", 3), ("malformed", 1), ("rejected", 1)]


def test_each_leg_is_loaded_or_rejected_exactly_once(deliver, warehouse, small_airline):
    def job(warehouse, legs):
        return flights.stream_flight_fact(
            warehouse, legs, lambda _: Dimensions.of_sources(small_airline)
        )

    fact_df = deliver(
        job,
        FLIGHTS,
        FACT_FLIGHT,
        [make_leg(1, "2015-12-31")],
        [make_leg(2), make_leg(3, tail_number=None)],
    )
    assert (
        rows(fact_df, "flight_id"),
        rows(warehouse.read(REJECTED_LEGS), "flight_id"),
    ) == ([(1,), (2,)], [(3,)])


def test_older_correction_does_not_overwrite_newer_one(deliver):
    first_batch = [
        make_leg(1, arrival_delay=9, updated_date=LATE),
        make_leg(2, arrival_delay=1, updated_date=EARLY),
    ]
    second_batch = [
        make_leg(1, arrival_delay=1, updated_date=EARLY),
        make_leg(2, "2015-02-01", updated_date=LATE),
        make_leg(3),
    ]
    flights_df = deliver(
        flights.stream_flight_corrections, FLIGHTS, FLIGHTS, first_batch, second_batch
    )
    assert rows(flights_df, "flight_id", "flight_month", "arrival_delay") == [
        (1, 1, 9),
        (2, 2, None),
        (3, 1, None),
    ]


def test_out_of_order_legs_are_paired(deliver):
    first_leg = make_leg(1, "2015-01-31", departure_time=2000, arrival_time=2200)
    second_leg = make_leg(
        2,
        "2015-02-01",
        origin_airport="ORD",
        destination_airport="ATL",
        departure_time=600,
        arrival_time=800,
    )
    third_leg = make_leg(3, "2015-02-01", departure_time=900, arrival_time=1100)
    pairs_df = deliver(
        turnarounds.stream_turnaround_pairs,
        FLIGHTS,
        turnarounds.TURNAROUND_PAIRS,
        [second_leg],
        [first_leg, third_leg],
    )
    assert rows(
        pairs_df, "inbound_flight_id", "outbound_flight_id", "variance_mins"
    ) == [(1, 2, 435), (2, 3, 15)]


def test_late_arriving_extract_is_inserted_mid_history(deliver, warehouse):
    def make_extract(stage_id, day, owner, tail_number=" n1"):
        staging_date = datetime(2016, 1, day)
        return {
            "stage_id": stage_id,
            "tail_number": tail_number,
            "airline_owner": owner,
            "staging_date": staging_date,
        }

    first_batch = [make_extract(1, 1, "AA"), make_extract(2, 20, "AA")]
    second_batch = [
        make_extract(3, 10, "BB"),
        make_extract(4, 10, "CC"),
        make_extract(5, 10, "DD", tail_number=" "),
    ]
    history_df = deliver(
        aircraft.stream_aircraft_history,
        AIRCRAFT_STAGING,
        aircraft.AIRCRAFT_HISTORY,
        first_batch,
        second_batch,
    )
    assert rows(
        history_df,
        "tail_number",
        "valid_from",
        "valid_to",
        "is_active",
        "airline_owner",
    ) == [
        ("N1", OPEN_START, date(2016, 1, 9), False, "AA"),
        ("N1", date(2016, 1, 10), date(2016, 1, 19), False, "CC"),
        ("N1", date(2016, 1, 20), OPEN_END, True, "AA"),
    ]
    assert rows(warehouse.read(aircraft.EXTRACTS_WITHOUT_TAIL), "stage_id") == [(5,)]


def test_leg_received_a_year_late_still_updates_its_windows(deliver):
    first_batch = [
        make_leg(1, scheduled_departure=2359, departure_delay=-3),
        make_leg(2, "2016-06-01", scheduled_departure=100),
    ]
    second_batch = [
        make_leg(3, scheduled_departure=2400, arrival_delay=15),
        make_leg(4, scheduled_departure=1275),
    ]
    windows_df = deliver(
        punctuality.stream_airport_punctuality,
        FLIGHTS,
        punctuality.AIRPORT_PUNCTUALITY,
        first_batch,
        second_batch,
    )
    columns = ("span_start", "legs", "delayed_legs", "worst_departure_delay")
    assert rows(windows_df.filter("year(span_start) = 2015"), *columns) == [
        (datetime(2015, 1, 1, 21), 1, 0, -3),
        (datetime(2015, 1, 1, 22), 2, 1, -3),
        (datetime(2015, 1, 1, 23), 2, 1, -3),
        (datetime(2015, 1, 2, 0), 1, 1, None),
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, messy, warehouse, tmp_path, files
):
    messy.read(FLIGHTS).repartition(files).write.parquet(str(tmp_path / "stored"))
    stream = replay_as_stream(spark, FLIGHTS, str(tmp_path / "stored"), batches=3)
    start_stream(
        warehouse, "copy", stream, lambda load, batch_df: load.append(FLIGHTS, batch_df)
    ).awaitTermination()
    assert_same_rows(warehouse.read(FLIGHTS), messy.read(FLIGHTS))
    assert len(list(Path(warehouse.location, FLIGHTS.name).iterdir())) == 3
