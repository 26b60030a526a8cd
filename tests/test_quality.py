from datetime import date
from decimal import Decimal

import pytest

from flightmart.quality import constraints, history, profiling
from flightmart.schema.source import AIRCRAFT_VERSIONS, AIRPORTS, FLIGHTS
from tests.support import make_df, make_aircraft, rows


def test_unique_constraint_ignores_composite_keys_containing_null(spark):
    df = spark.sql(
        "VALUES (1, 1), (1, 1), (1, 1), (1, 2), (2, NULL), (2, NULL) AS (a, b)"
    )
    assert rows(
        constraints.check_constraints(
            df, "pairs", not_null=["a", "b"], unique=[["a", "b"]]
        )
    ) == [
        ("pairs", "not_null", "a", 6, 0, 0, True),
        ("pairs", "not_null", "b", 6, 2, 0, False),
        ("pairs", "unique", "a,b", 6, 3, 1, False),
    ]


def test_hierarchy_check_reports_city_in_multiple_states(small_airline):
    violations = constraints.check_hierarchy(
        small_airline.read(AIRPORTS), "city_state", "city", "state"
    )
    assert rows(violations) == [("city_state", "Portland", 2, "ME", "OR", 2)]


def test_missing_unknown_members_raise_data_quality_error(warehouse):
    with pytest.raises(constraints.DataQualityError, match="unknown member"):
        constraints.require_unknown_members(warehouse)


def test_version_check_ignores_gaps_covered_by_overlapping_version(spark):
    def make_version(key, first, last):
        return make_aircraft(
            key,
            "N1",
            valid_from=date(2015, 1, first),
            valid_to=date(2015, 1, last),
            is_active=False,
        )

    versions = [
        make_version(1, 1, 20),
        make_version(2, 2, 3),
        make_version(3, 9, 10),
        make_version(4, 21, 22),
        make_version(5, 24, 25),
    ]
    violations = history.check_versions(
        make_df(spark, AIRCRAFT_VERSIONS, [*versions, make_version(6, 30, 23)])
    )
    assert dict(rows(violations, "problem", "affected_rows")) == {
        "overlap": 2,
        "gap": 1,
        "reversed": 1,
        "no_active": 6,
    }


def test_profiling_supports_arbitrary_column_names_and_types(spark):
    df = spark.sql("""VALUES (9007199254740992L, 0d, '', DATE'2015-01-01', int(NULL)),
                  (9007199254740993L, -0d, NULL, DATE'2015-01-01', NULL),
                  (9007199254740993L, 1d, NULL, DATE'2015-01-02', NULL)
           AS (`a large.id`, b, c, d, e)""")
    assert rows(profiling.profile_columns(df)) == [
        ("a large.id", "bigint", 2, 0, 0),
        ("b", "double", 2, 0, 0),
        ("c", "string", 2, 2, Decimal("66.67")),
        ("d", "date", 2, 0, 0),
        ("e", "int", 1, 3, 100),
    ]
    approx_profile = rows(profiling.approx_profile_columns(df))
    assert approx_profile == [
        ("a large.id", 0, 2),
        ("b", 0, 2),
        ("c", 2, 1),
        ("d", 0, 2),
        ("e", 3, 0),
    ]
