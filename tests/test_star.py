import pytest
from flightmart.plans.measures import BASE_MEASURES
from flightmart.plans.star import Star
from flightmart.quality.constraints import DataQualityError
from flightmart.schema.star import FACT_AIRCRAFT_DAILY, FACT_FLIGHT, FACTS
from tests.support import rows


@pytest.fixture(scope="module")
def derived(small_airline):
    return Star.of_sources(small_airline)


@pytest.fixture(params=["derived", "stored"])
def star(request):
    return request.getfixturevalue(request.param)


def test_base_measure_count():
    assert sum(map(len, BASE_MEASURES.values())) == 21


def test_query_rejects_roles_and_measures_not_defined_for_fact(derived):
    with pytest.raises(ValueError, match="no role origin"):
        derived.query(FACT_AIRCRAFT_DAILY, ["row_count"], by=["origin.state"])
    with pytest.raises(ValueError, match="no role airport"):
        derived.query(FACT_FLIGHT, ["row_count"], where={"airport.state": ["GA"]})
    with pytest.raises(ValueError, match="no measure flight_id"):
        derived.query(FACT_FLIGHT, ["flight_id"])


def test_duplicate_output_column_names_are_rejected(derived):
    with pytest.raises(ValueError, match="not distinct"):
        derived.query(
            FACT_FLIGHT, ["row_count"], by=["origin.state", "destination.state"]
        )
    with pytest.raises(ValueError, match="not distinct"):
        derived.drill_across(
            dict.fromkeys(FACTS, ["row_count"]), by=["airline.airline_code"]
        )
