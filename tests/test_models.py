from datetime import date
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, zeroifnull

from flightmart.functions.dates import DEFAULT_CALENDAR
from flightmart.models import airport_clusters, delays
from flightmart.models.incidents import IncidentModel
from flightmart.schema.source import FLIGHTS
from flightmart.sources.tables import Sources
from tests.support import make_df, make_leg, rows

OCTOBER = date(2015, 10, 1)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delay_model_beats_departure_time_baseline_on_holdout(
    spark, data_root, warehouse, tmp_path, scale
):
    legs = delays.labelled_legs(
        Sources(spark, str(data_root / scale)).read(FLIGHTS), DEFAULT_CALENDAR
    )
    with warehouse.load() as load:
        delays.train_and_score(load, legs, OCTOBER, str(tmp_path / "model"))
    baseline_df = legs.select(
        "flight_id", zeroifnull("scheduled_departure").alias("clock")
    )
    scored = (
        warehouse.read(delays.DELAY_SCORES)
        .join(baseline_df, "flight_id")
        .toArrow()
        .to_pandas()
    )
    train_delay_rate = (
        legs.where(col("flight_date") < OCTOBER)
        .selectExpr("avg(int(is_delayed))")
        .first()[0]
    )

    auc = area_under_roc(scored.delay_probability, scored.is_delayed)
    assert auc > area_under_roc(scored.clock, scored.is_delayed)
    assert scored.delay_probability.mean() == pytest.approx(train_delay_rate, abs=0.02)
    metrics = warehouse.read(delays.DELAY_MODEL_QUALITY).first()
    assert (metrics.legs, metrics.area_under_roc) == (
        len(scored),
        pytest.approx(auc, abs=0.001),
    )


def test_delay_model_has_minute_resolution_and_scores_unseen_codes_equally(spark):
    rng = Random(0)

    def make_departure(flight_id, month, **overrides):
        minute = flight_id % 120
        delay = 20 * (rng.random() < 0.1 + 0.8 * minute / 119)
        day = f"2015-{month}-{rng.randint(1, 28)}"
        hhmm = 800 + minute // 60 * 100 + minute % 60
        return make_leg(
            flight_id,
            day,
            **({"scheduled_departure": hhmm, "arrival_delay": delay} | overrides),
        )

    rare_legs = [
        make_departure(n, 1, origin_airport="RAR", arrival_delay=20)
        for n in range(9000, 9010)
    ]
    probes = [
        make_leg(
            n, "2015-11-01", origin_airport=f"X{n}" if n else "RAR", arrival_delay=0
        )
        for n in range(-2000, 1)
    ]
    records = [
        *(make_departure(n, 1 if n <= 3000 else 10) for n in range(1, 6001)),
        *rare_legs,
        *probes,
    ]
    legs = delays.labelled_legs(
        make_df(spark, FLIGHTS, records).fillna(900, ["scheduled_departure"]),
        DEFAULT_CALENDAR,
    )
    scored = (
        delays.score(delays.train(legs.where("flight_month = 1")), legs)
        .toArrow()
        .to_pandas()
    )

    holdout = scored[scored.flight_month == 10]
    baseline_auc = area_under_roc(holdout.scheduled_departure, holdout.is_delayed)
    assert (
        area_under_roc(holdout.delay_probability, holdout.is_delayed)
        >= baseline_auc - 0.02
    )
    (unseen_score,) = set(scored[scored.flight_id < 0].delay_probability)
    assert (
        unseen_score
        < scored[scored.flight_id == 0].delay_probability.item()
        < unseen_score + 0.05
    )


def test_delay_model_falls_back_to_departure_time_baseline_when_better(
    spark, monkeypatch
):
    monkeypatch.setattr(delays, "_clock_does_better", lambda _: True)
    records = [
        make_leg(n, airline_code=f"A{n}", scheduled_departure=n % 2, arrival_delay=n)
        for n in range(1, 30)
    ]
    legs = delays.labelled_legs(make_df(spark, FLIGHTS, records), DEFAULT_CALENDAR)
    assert (
        len(
            set(
                rows(
                    delays.score(delays.train(legs), legs),
                    "scheduled_departure",
                    "delay_probability",
                )
            )
        )
        == 2
    )


def test_duplicate_legs_shift_probabilities_but_preserve_ranking(spark):
    def make_departures(first_id, hhmm, n_late):
        return [
            make_leg(
                first_id + n, scheduled_departure=hhmm, arrival_delay=20 * (n < n_late)
            )
            for n in range(100)
        ]

    morning = make_departures(1, 600, n_late=10)
    evening = make_departures(101, 2000, n_late=40)
    duplicates = [
        morning[0] | {"flight_id": flight_id} for flight_id in range(201, 301)
    ]
    legs = delays.labelled_legs(
        make_df(spark, FLIGHTS, [*morning, *evening, *duplicates]), DEFAULT_CALENDAR
    )
    score_by_time = dict(
        rows(
            delays.score(delays.train(legs), legs),
            "scheduled_departure",
            "delay_probability",
        )
    )
    assert 0.2 < score_by_time[600] < 0.5 < score_by_time[2000]


def test_delay_model_handles_empty_or_single_class_training_data(spark):
    on_time_legs = [
        make_leg(n, arrival_delay=0, scheduled_departure=n if n % 9 else None)
        for n in range(1, 100)
    ]
    legs = delays.labelled_legs(make_df(spark, FLIGHTS, on_time_legs), DEFAULT_CALENDAR)
    assert set(
        rows(delays.score(delays.train(legs.limit(0)), legs), "delay_probability")
    ) == {(0.5,)}
    assert (
        delays.score(delays.train(legs), legs).agg(avg("delay_probability")).first()[0]
        < 0.05
    )


@pytest.mark.parametrize(
    "age, flight_hours",
    [("id", "1e6 + id * id"), ("7", "id / 3"), ("id", "id / 3 + 1")],
    ids=["independent", "constant age", "collinear"],
)
def test_incident_model_recovers_linear_rate(spark, warehouse, age, flight_hours):
    health_df = spark.range(20).selectExpr(
        f"{age} AS age", f"{flight_hours} AS flight_hours"
    )
    health_df = health_df.withColumn(
        "incident_rate", expr("0.1d + 0.01d * age + 1e-7 * flight_hours")
    )
    with warehouse.load() as load:
        IncidentModel.fit(health_df).store(load)
    error = F.abs(
        IncidentModel.stored(warehouse).expected_rate() - col("incident_rate")
    )
    assert health_df.agg(F.max(error)).first()[0] < 1e-12


@pytest.mark.parametrize("distinct_profiles", [1, 3, 4])
def test_few_distinct_profiles_get_separate_clusters(spark, distinct_profiles):
    shares = [
        f"double(id % {distinct_profiles} = {n}) AS {name}"
        for n, name in enumerate(airport_clusters.SHARES)
    ]
    profiles = spark.range(9).selectExpr("string(id) AS airport_code", *shares)
    clustered = rows(
        airport_clusters.cluster_profiles(profiles), "airport_code", "cluster"
    )
    assert clustered == [(str(n), n % distinct_profiles + 1) for n in range(9)]


def test_clustering_is_not_converged_when_airport_is_closer_to_another_centroid(spark):
    points = spark.range(4).selectExpr(
        "id", *(f"double(id) AS {name}" for name in airport_clusters.SHARES)
    )
    clusterings = [
        points.withColumn("prediction", expr(f"int({rule})"))
        for rule in ("id > 1", "id % 2", "0")
    ]
    assert [
        airport_clusters._has_converged(clustering, 2) for clustering in clusterings
    ] == [True, False, False]
