"""Test the query plan properties that determine scalability on a cluster."""

import re
import uuid

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from flightmart.folders import materialize
from flightmart.functions.dates import DEFAULT_CALENDAR
from flightmart.jobs import facts, summaries
from flightmart.operators.frames import conform_to_schema
from flightmart.operators.lookups import rows_with_keys, rows_without_keys
from flightmart.operators.sizing import BROADCAST_BYTES_SETTING
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.flight_fact import lookup_keys_or_unknown
from flightmart.plans.star import Star
from flightmart.plans.turnaround_totals import aggregate_turnarounds
from flightmart.plans.turnarounds import get_pairable_legs, turnaround_pairs
from flightmart.queries.cube import star_slice
from flightmart.reports import punctuality
from flightmart.schema.source import AIRCRAFT_VERSIONS, FLIGHT_LINES, FLIGHTS
from flightmart.schema.star import FACTS
from flightmart.sources.layout import MAX_SLICES_SETTING, SLICE_IDS_SETTING
from flightmart.sources.tables import Sources
from flightmart.sources.warehouse import Warehouse
from flightmart.streaming.aircraft import AIRCRAFT_HISTORY
from tests.datasets import small_airline_tables
from tests.support import make_df, make_leg, make_aircraft, rows, write_tables

JIT_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def get_plan_text(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet."""
    written_dfs = []
    write_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that runs an action and counts the shuffle write records of its jobs."""
    sc = spark.sparkContext

    def count_shuffle_records(action):
        group_id = uuid.uuid4().hex
        tracker = sc.statusTracker()
        scala_context = sc._jsc.sc()
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        scala_context.listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
        executed = filter(tracker.getStageInfo, stages)
        return sum(
            scala_context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in executed
        )

    return count_shuffle_records


@pytest.fixture
def sliced_warehouse(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SLICE_IDS_SETTING, 10)
    session.conf.set(MAX_SLICES_SETTING, 1280)
    return Warehouse(session, str(tmp_path))


def get_tail_number_joins(plan):
    return [
        line for line in plan.splitlines() if re.search(r"Join \[tail_number", line)
    ]


def create_flight_legs(spark, num_legs, **overrides):
    """Create legs that default to one tail number, one date and the same origin and destination airport."""
    defaults = {
        "flight_id": "id + 1",
        **{
            "flight_year": 2015,
            "flight_month": 1,
            "flight_day": 1,
            "day_of_week": 4,
            "flight_number": 1,
        },
        **{
            "airline_code": "'AA'",
            "tail_number": "'N1'",
            "origin_airport": "'ATL'",
            "destination_airport": "'ATL'",
        },
        **{
            "departure_time": 1000,
            "arrival_time": 900,
            "diverted": False,
            "cancelled": False,
        },
        **dict.fromkeys(["created_date", "updated_date"], "'2015-01-01'"),
    }
    exprs = [f"{value} AS {name}" for name, value in (defaults | overrides).items()]
    return conform_to_schema(
        spark.range(num_legs, numPartitions=8).selectExpr(*exprs), FLIGHTS.fields
    )


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.name)
def test_fact_plans_avoid_cross_joins_python_udfs_and_single_partitions(
    any_spark, messy, explain, fact
):
    plan = explain(Star.of_sources(Sources(any_spark, messy.folder)).rows(fact))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.name)
def test_tables_above_threshold_are_not_broadcast(cramped_spark, messy, explain, fact):
    assert "Broadcast" not in explain(
        Star.of_sources(Sources(cramped_spark, messy.folder)).rows(fact)
    )


def test_aggregate_turnarounds_counts_a_trillion_pairs_without_materializing_them(
    spark,
):
    totals = aggregate_turnarounds(
        get_pairable_legs(create_flight_legs(spark, 10**6)), DEFAULT_CALENDAR
    )
    assert rows(totals, "row_count", "actual_mins", "bottlenecks") == [
        (10**12, 60 * 10**12, 0)
    ]


@pytest.mark.parametrize("arrivals, departures", [(5000, 2), (2, 5000), (500, 500)])
def test_turnaround_pairing_distributes_skewed_day_across_partitions(
    cramped_spark, arrivals, departures
):
    inbound, outbound = (
        get_pairable_legs(create_flight_legs(cramped_spark, n))
        for n in (arrivals, departures)
    )
    partition_sizes = (
        turnaround_pairs(inbound, outbound).groupBy(spark_partition_id()).count()
    )
    num_pairs, max_partition_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert num_pairs == arrivals * departures and max_partition_size < num_pairs / 2


def test_knock_on_delays_are_traced_across_partitions(spark):
    chain_df = create_flight_legs(
        spark, 200_000, arrival_delay=5, late_aircraft_delay=5, weather_delay=1
    )
    traced_df = punctuality.knock_on_delays(chain_df)
    assert (
        traced_df.filter(
            "root_flight_id = 1 AND depth = flight_id - 1 AND root_cause = 'weather'"
        ).count()
        == 199_999
    )


def test_single_key_merge_rewrites_one_slice_without_shuffling_unchanged_rows(
    sliced_warehouse, written, explain
):
    versions = make_df(
        sliced_warehouse.spark,
        AIRCRAFT_VERSIONS,
        [make_aircraft(n, f"N{n}") for n in range(200)],
    )
    with sliced_warehouse.load() as load:
        load.replace(AIRCRAFT_HISTORY, versions)
        paths_before = set(load.folders(AIRCRAFT_HISTORY))
        updates_df = versions.filter("tail_number = 'N7'")
        load.merge(AIRCRAFT_HISTORY, updates_df, updates_df.select("tail_number"))
        assert explain(written[-1], "simple").count("Exchange hash") == 1
    assert (
        len(paths_before),
        len(paths_before - set(load.folders(AIRCRAFT_HISTORY))),
    ) == (20, 1)
    assert load.read(AIRCRAFT_HISTORY).count() == 200


def test_outlier_years_add_segments_only_for_affected_tail_numbers(
    spark, tmp_path, written
):
    outlier_legs = [
        make_leg(year, f"{year}-01-01", tail_number="N1") for year in range(1800, 2300)
    ]
    fleet = [make_aircraft(n, f"N{n}") for n in range(1, 99)]
    tables = {
        FLIGHTS: [*outlier_legs, make_leg(1, tail_number="N2")],
        AIRCRAFT_VERSIONS: fleet,
    }
    sources = Sources(spark, write_tables(tmp_path, small_airline_tables() | tables))
    keys = lookup_keys_or_unknown(sources.read(FLIGHTS), Dimensions.of_sources(sources))
    expected = [
        (1, 2),
        *((year, 1 if year >= 1900 else -1) for year in range(1800, 2300)),
    ]
    assert rows(keys, "flight_id", "as_of_aircraft_key") == expected
    assert rows(written[-1].groupBy("tail_number").count()) == [("N1", 400), ("N2", 1)]


def test_full_loads_join_aircraft_once_and_never_to_pairs(
    cramped_spark, small_airline, tmp_path, written, explain
):
    sources = Sources(cramped_spark, small_airline.folder)
    flights = sources.read(FLIGHTS)
    dimensions = Dimensions.of_sources(sources)
    with Warehouse(cramped_spark, str(tmp_path)).load() as load:
        facts.load_flight_fact(load, flights, dimensions)
        assert (
            sum(len(get_tail_number_joins(explain(df, "simple"))) for df in written)
            == 1
        )
        facts.rebuild_turnaround_fact(load, flights, dimensions, staged=True)
    (pair_join, upstream_join), downstream_joins = (
        get_tail_number_joins(explain(df, "simple")) for df in written[-2:]
    )
    assert (
        "airport_code" in pair_join
        and "airport_code" not in upstream_join
        and not downstream_joins
    )


def test_process_cube_derives_each_fact_once(small_airline, warehouse):
    star, reads = Star.of_sources(small_airline), []
    spy_star = Star(
        star.dimensions,
        lambda fact, *args: reads.append(fact.name) or star.read_fact(fact, *args),
    )
    with warehouse.load() as load:
        summaries.process_cube(load, spy_star)
    assert sorted(reads) == sorted(fact.name for fact in FACTS)


def test_star_slice_pushes_time_filter_below_single_aircraft_join(
    cramped_spark, small_airline, explain
):
    plan = explain(star_slice(cramped_spark, small_airline.folder), "simple")
    (join,) = get_tail_number_joins(plan)
    assert re.search(r"Filter .*scheduled_departure.*INSET", plan.partition(join)[2])
    assert "Join [aircraft_key" not in plan


@pytest.mark.parametrize("spread_by", [None, "other"])
@pytest.mark.parametrize(
    "match, count", [(rows_with_keys, 300_000), (rows_without_keys, 100_000)]
)
def test_large_key_set_in_small_file_is_not_broadcast(
    spark, explain, match, count, spread_by
):
    keys = materialize(spark.range(300_000))
    actual = match(
        spark.range(400_000).selectExpr("id", "-id AS other"), keys, spread_by
    )
    assert not re.search(
        r"BroadcastHashJoin.*Left(Semi|Anti)", explain(actual, "simple")
    )
    assert actual.count() == count


@pytest.mark.parametrize(
    "limit", [16, 200, 10_000], ids=["no filter", "crowded filter", "roomy filter"]
)
def test_large_key_set_matches_exactly_with_nulls_duplicates_and_narrower_types(
    spark, limit
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, limit)
    df = session.range(2000).selectExpr(
        "id", "nullif(id div 2, 0) AS a", "if(id % 4 < 2, NULL, 'x') AS b"
    )
    keys = df.filter("id div 2 % 3 = 0").selectExpr("int(a) AS a", "b")
    assert rows(rows_with_keys(df, keys, "id")) == rows(df.filter("id div 2 % 3 = 0"))
    assert rows(rows_without_keys(df, keys)) == rows(df.filter("id div 2 % 3 <> 0"))


def test_merge_with_large_key_set_shuffles_small_fraction_of_table(
    spark, tmp_path, shuffled_rows
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, 2000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    updates_df = create_flight_legs(
        session, 500, flight_id="id * 100 + 1", arrival_delay=1
    )
    with Warehouse(session, str(tmp_path)).load() as load:
        load.replace(FLIGHTS, create_flight_legs(session, 50_000))
        assert (
            shuffled_rows(
                lambda: load.merge(FLIGHTS, updates_df, updates_df.select("flight_id"))
            )
            < 10_000
        )
    assert rows(load.read(FLIGHTS).selectExpr("count(*)", "sum(arrival_delay)")) == [
        (50_000, 500)
    ]
