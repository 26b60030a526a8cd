"""Test full fact table loads against hand-computed values for the twelve legs in the `small_airline` fixture."""

from decimal import Decimal

import pytest

from flightmart.functions.dates import DEFAULT_CALENDAR
from flightmart.jobs import facts
from flightmart.plans.cleansing import repair_flights
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.turnarounds import get_pairable_legs, turnaround_pairs
from flightmart.quality.constraints import check_table
from flightmart.schema.source import FLIGHTS
from flightmart.schema.star import FACT_AIRCRAFT_DAILY, FACT_FLIGHT, FACT_TURNAROUND
from flightmart.schema.working import QUARANTINED_LEGS, REJECTED_LEGS, VALID_LEGS
from flightmart.sources.warehouse import INITIAL_WATERMARK
from tests.support import DEFAULT_TIMESTAMP, assert_same_rows, rows


@pytest.fixture
def flights(small_airline):
    return small_airline.read(FLIGHTS)


@pytest.fixture
def dimensions(small_airline):
    return Dimensions.of_sources(small_airline)


def test_loads_flight_fact(warehouse, flights, dimensions):
    with warehouse.load() as load:
        facts.load_flight_fact(load, flights, dimensions)
    fact_df = warehouse.read(FACT_FLIGHT)
    expected_losses = {
        1: 1125,
        2: -750,
        3: 1050,
        4: 0,
        5: 2250,
        6: 5000,
        7: 0,
        11: 0,
        12: 375,
    }
    assert dict(rows(fact_df, "flight_id", "estimated_loss_usd")) == expected_losses
    assert rows(
        fact_df.filter("is_delayed"), "bk_flight_dated", "insert_audit_key"
    ) == [
        ("AA-1-2015-1-1", -1),
        ("AA-5-2015-1-3", -1),
    ]
    assert rows(
        warehouse.read(REJECTED_LEGS),
        "flight_id",
        "reason",
        "failed_value",
        "failed_tests",
    ) == [
        (8, "aircraft", "303", 1),
        (9, "aircraft", None, 1),
        (10, "origin", "10397", 2),
    ]
    assert rows(warehouse.read(FACT_FLIGHT, months=[201512]), "flight_id") == [
        (11,),
        (12,),
    ]
    assert rows(check_table(fact_df, FACT_FLIGHT).filter("NOT passed")) == []
    assert warehouse.snapshot().mark(FACT_FLIGHT) == DEFAULT_TIMESTAMP


@pytest.mark.parametrize(
    "job, fact",
    [
        (facts.load_flight_fact, FACT_FLIGHT),
        (facts.load_daily_fact, FACT_AIRCRAFT_DAILY),
    ],
)
def test_interrupted_load_does_not_advance_watermark(
    warehouse, flights, dimensions, stop_after_writing, job, fact
):
    with stop_after_writing(fact), warehouse.load() as load:
        job(load, flights, dimensions)
    assert warehouse.snapshot().mark(fact) == INITIAL_WATERMARK


def test_repaired_load_quarantines_only_the_inconsistent_leg(
    warehouse, flights, dimensions
):
    with warehouse.load() as load:
        facts.load_repaired_flight_fact(load, flights, dimensions)
    loaded_rows = rows(
        warehouse.read(FACT_FLIGHT),
        "flight_id",
        "aircraft_key",
        "origin_airport_key",
        "carrier_delay_mins",
    )
    assert len(loaded_rows) == 11
    assert loaded_rows[5:9] == [
        (7, 2, 4, 0),
        (8, 3, 1, 20),
        (9, -1, 1, 0),
        (10, 2, -1, 0),
    ]
    assert rows(warehouse.read(QUARANTINED_LEGS), "flight_id", "reason") == [
        (6, "inconsistent")
    ]


def test_repair_flights_is_idempotent(messy):
    repaired_df = repair_flights(messy.read(FLIGHTS)).drop("repairs")
    assert_same_rows(repair_flights(repaired_df).filter("repairs = 0"), repaired_df)


def test_union_of_valid_and_quarantined_legs_equals_source(warehouse, messy):
    with warehouse.load() as load:
        facts.quarantine_inconsistent_legs(load, messy.read(FLIGHTS))
    assert_same_rows(
        load.read(VALID_LEGS).union(load.read(QUARANTINED_LEGS).drop("reason")),
        messy.read(FLIGHTS),
    )


def test_loads_daily_fact(warehouse, flights, dimensions):
    with warehouse.load() as load:
        facts.load_daily_fact(load, flights, dimensions)
    assert rows(warehouse.read(FACT_AIRCRAFT_DAILY).drop("insert_audit_key")) == [
        (-1, 20150101, -1, 2, 120, 20, 1, Decimal("0")),
        (1, 20150101, 1, 3, 310, 15, 1, Decimal("5.17")),
        (1, 20150102, 1, 1, 200, 0, 0, Decimal("8.5")),
        (1, 20150103, 1, 1, 300, 20, 1, Decimal("13.5")),
        (2, 20150101, 2, 2, 100, -5, 0, Decimal("1.67")),
        (2, 20151001, 2, 1, 100, 0, 0, Decimal("3.33")),
        (2, 20151231, 2, 2, 200, 0, 0, Decimal("6.67")),
    ]


def test_turnaround_fact_is_overwritten_by_every_load(warehouse, flights, dimensions):
    legs_df = get_pairable_legs(flights)
    for _ in range(2):
        with warehouse.load() as load:
            pairs_df = facts.stage_turnaround_pairs(
                load, turnaround_pairs(legs_df, legs_df, DEFAULT_CALENDAR)
            )
            facts.load_turnaround_fact(load, pairs_df, dimensions)
    columns = (
        "inbound_flight_id",
        "outbound_flight_id",
        "actual_mins",
        "is_bottleneck",
    )
    assert rows(warehouse.read(FACT_TURNAROUND), *columns) == [
        (1, 2, 75, False),
        (1, 4, 2265, True),
        (2, 3, 76, True),
        (3, 4, 1876, True),
        (4, 5, 1770, True),
        (12, 11, 1080, True),
    ]


def test_candidate_pairs_include_cancelled_legs_and_other_years(flights):
    legs_df = get_pairable_legs(flights, include_cancelled=True)
    pairs = rows(
        turnaround_pairs(legs_df, legs_df), "inbound_flight_id", "outbound_flight_id"
    )
    assert len(pairs) == 8 and {(6, 7), (11, 12)} < set(pairs)
