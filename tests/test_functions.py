from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, hll_sketch_estimate

from flightmart.functions import clocks, rules
from flightmart.functions.dates import Calendar, date_from_parts, date_key
from flightmart.functions.statistics import distinct_sketch, pearson, value_hash
from flightmart.operators.frames import literal_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's expected output for each input value of column `x`."""

    def assert_outputs(type_name, expression, cases):
        input_df = literal_rows(
            spark, f"x {type_name}", [{"x": value} for value in cases]
        )
        assert (
            dict(zip(cases, (row[0] for row in input_df.select(expression).collect())))
            == cases
        )

    return assert_outputs


def test_invalid_dates_are_null(check):
    cases = {
        (2015, 2, 28): date(2015, 2, 28),
        (2016, 2, 29): date(2016, 2, 29),
        (2000, 2, 29): date(2000, 2, 29),
        **dict.fromkeys(
            [
                (2015, 2, 29),
                (1900, 2, 29),
                (2015, 4, 31),
                (2015, 13, 1),
                (2015, 1, 0),
                (0, 1, 1),
            ]
        ),
        (-32768, -32768, -32768): None,
    }
    check("array<smallint>", date_from_parts("x[0]", "x[1]", "x[2]"), cases)


@pytest.mark.parametrize("last", [10, 11, 12])
def test_calendar_bounds_are_inclusive(check, last):
    cases = {datetime(2015, 3, day, 23, 59): 10 <= day <= last for day in range(8, 15)}
    check(
        "timestamp_ntz",
        Calendar(date(2015, 3, 10), date(2015, 3, last)).covers("x"),
        cases | {None: False},
    )


def test_calendar_rejects_end_before_start():
    with pytest.raises(ValueError):
        Calendar(date(2015, 1, 2), date(2015, 1, 1))


def test_date_and_time_keys(check):
    check("date", date_key("x"), {date(2015, 1, 2): 20150102, None: None})
    check(
        "int",
        clocks.clock_to_time_key("x"),
        {0: 0, 5: 5, 2359: 2359, 2400: 0, 1275: -1, 2401: -1, -5: -1, None: -1},
    )
    check("int", clocks.format_clock("x"), {5: "00:05", 1530: "15:30"})


def test_wall_clock_arithmetic_ignores_dst_transition(check):
    cases = {
        230: datetime(2015, 3, 8, 2, 30),
        1275: datetime(2015, 3, 8, 13, 15),
        2400: datetime(2015, 3, 9),
    }
    check("int", clocks.clock_to_timestamp("DATE'2015-03-08'", "x"), cases)
    minutes_since_1am = clocks.minutes_between(
        "TIMESTAMP_NTZ'2015-03-08 01:00:00'", "x"
    )
    check(
        "timestamp_ntz",
        minutes_since_1am,
        {datetime(2015, 3, 8, 2, 30): 90, datetime(2015, 3, 7, 23): -120},
    )


def test_maps_hours_to_time_periods(check):
    cases = {
        0: "Night",
        5: "Night",
        6: "Morning",
        11: "Morning",
        12: "Afternoon",
        18: "Evening",
        23: "Evening",
    }
    check("int", clocks.time_period(col("x")), cases)


def test_aircraft_age_bands_and_engine_types(check):
    age_bands = {
        2016: "Unknown",
        2015: "<5",
        2011: "<5",
        2010: "5-15",
        2000: "5-15",
        1999: ">15",
        None: "Unknown",
    }
    check("smallint", rules.age_band("x", 2015), age_bands)
    engine_types = {
        "1": "Reciprocating",
        "5": "Turbo-fan",
        "05": "Other",
        "7": "Other",
        None: "Other",
    }
    check("string", rules.decode_engine_type("x"), engine_types)


def test_minutes_to_hours_rounds_to_two_decimals(check):
    check(
        "bigint",
        rules.minutes_to_hours(col("x")),
        {310: Decimal("5.17"), 200: Decimal("3.33"), -1: Decimal("-0.02")},
    )


def test_correlation_is_null_for_constant_column(spark):
    points_df = spark.range(5).selectExpr(
        "id", "-3 * id AS falling", "0.1d AS constant", "abs(id - 2) AS symmetric"
    )
    correlations = points_df.agg(
        *(pearson("id", column) for column in ("falling", "constant", "symmetric"))
    ).first()
    assert list(correlations) == [pytest.approx(-1), None, 0]
    assert points_df.limit(1).agg(pearson("id", "falling")).first()[0] is None


def test_hll_sketch_is_accurate_at_high_cardinality(spark):
    sketch = distinct_sketch(value_hash("string(id % 700000)"))
    estimate = spark.range(2_000_000).agg(hll_sketch_estimate(sketch)).first()[0]
    assert estimate == pytest.approx(700_000, rel=0.03)
