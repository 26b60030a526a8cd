"""Test each built-in query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from flightmart.queries.catalog import get_all_queries
from flightmart.queries.statements import (
    load_complete_statements,
    load_partial_statements,
    prepend_view_definitions,
)
from tests.support import rows, run_sql, write_tables

QUERIES = get_all_queries()
COMPLETE = load_complete_statements()
PARTIAL = load_partial_statements()
DATASETS = ["sample", "messy", "empty"]

# Together, these queries cover every code path for hot keys and for tables too large to broadcast.
SHUFFLED_QUERIES = """load_repaired_flight_fact flight_keys_with_unknowns load_aircraft_dimension_dated star_slice
    drill_across_facts ingest_aircraft_registry accumulate_turnarounds trace_knock_on_delays aircraft_version_history
    check_aircraft_versions load_daily_fact_incremental stream_turnaround_pairs refresh_warehouse
    update_warehouse""".split()


@pytest.fixture(scope="module")
def folders(data_root, messy, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": str(data_root / "sf0.001"),
        "messy": messy.folder,
        "shuffled": messy.folder,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def runs(request, spark, cramped_spark, folders):
    """Run each selected query once per dataset, concurrently, since one small job leaves most cores idle."""

    def run_query(dataset, name):
        return QUERIES[name](
            cramped_spark if dataset == "shuffled" else spark, folders[dataset]
        ).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys((p["dataset"], p["name"]) for p in test_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, dataset, name):
    return runs[dataset, name].result()


@pytest.fixture
def sql(folders, dataset):
    return lambda statement: rows(
        run_sql(folders[dataset], prepend_view_definitions(statement))
    )


@pytest.mark.parametrize("dataset", DATASETS)
class TestColumnsThatSqlCannotState:
    @pytest.mark.parametrize(
        "name, key",
        [
            ("load_airport_dimension", "airport_key"),
            ("load_airline_dimension", "airline_key"),
            ("load_aircraft_dimension", "aircraft_key"),
            ("load_aircraft_dimension_dated", "aircraft_key"),
        ],
    )
    def test_existing_keys_are_preserved_and_new_keys_are_higher(self, result, key):
        keys = rows(result, "prior_key", key)
        max_prior_key = max([0, *(prior for prior, _ in keys if prior)])
        assert all(
            new == prior if prior else new > max_prior_key for prior, new in keys
        )
        assert len({new for _, new in keys}) == len(keys)

    @pytest.mark.parametrize("name", ["add_placeholder_aircraft"])
    def test_placeholders_get_unique_new_keys(self, result, sql):
        keys = rows(result, "aircraft_key")
        assert len(set(keys)) == len(keys)
        assert all(
            key > sql("SELECT max(aircraft_key) FROM aircraft_versions")[0]
            for key in keys[:1]
        )

    @pytest.mark.parametrize("name", ["load_repaired_flight_fact"])
    def test_repaired_legs_share_one_placeholder_per_tail_number(self, result):
        legs = rows(
            result, "aircraft_match", "tail_number", "version_key", "aircraft_key"
        )
        placeholders = {
            (tail, key) for match, tail, _, key in legs if match == "placeholder"
        }
        assert (
            len(placeholders)
            == len(dict(placeholders))
            == len({key for _, key in placeholders})
        )
        assert all(
            key == (version or -1)
            for match, _, version, key in legs
            if match != "placeholder"
        )

    @pytest.mark.parametrize("name", ["ingest_flight_files"])
    def test_ingested_legs_get_unique_positive_ids(self, result):
        ids = result["flight_id"].to_pylist()
        assert len({flight_id for flight_id in ids if flight_id > 0}) == len(ids)

    @pytest.mark.parametrize(
        "name, keys, estimate, exact",
        [
            (
                "approx_column_profile",
                ["column_name"],
                "approx_distinct",
                "count(DISTINCT value) FROM flight_cells",
            ),
            (
                "approx_active_fleet",
                ["airline_code", "grain", "period"],
                "approx_tails",
                """count(DISTINCT tail_number) FROM (
                    SELECT *, unnest(['month', 'quarter', 'year']) AS grain,
                           unnest([flight_month, quarter(flight_date), 2015]) AS period
                    FROM calendar_legs WHERE NOT cancelled)""",
            ),
        ],
        ids=["columns", "fleet"],
    )
    def test_distinct_counts_are_within_five_percent(
        self, result, sql, keys, estimate, exact
    ):
        exact_counts = {
            row[:-1]: row[-1]
            for row in sql(f"SELECT {', '.join(keys)}, {exact} GROUP BY ALL")
        }
        for row in rows(result, *keys, estimate):
            assert row[-1] == pytest.approx(exact_counts[row[:-1]], rel=0.05)

    @pytest.mark.parametrize(
        "name, keys, percents, values",
        [
            (
                "approx_delay_percentiles",
                ["airline_code", "origin_code"],
                [50, 90, 95],
                "list(arrival_delay) FROM fact_legs WHERE NOT cancelled AND arrival_delay IS NOT NULL",
            ),
            (
                "approx_turnaround_percentiles",
                ["airport_code"],
                [10, 50, 90],
                "list(actual_mins) FROM ground_stops WHERE actual_mins IS NOT NULL",
            ),
        ],
        ids=["delays", "ground times"],
    )
    def test_percentile_rank_error_is_within_one_percent(
        self, result, sql, keys, percents, values
    ):
        groups = {
            row[:-1]: np.array(row[-1])
            for row in sql(f"SELECT {', '.join(keys)}, {values} GROUP BY ALL")
        }
        for percentile in percents:
            for *key, estimate in rows(result, *keys, f"p{percentile}"):
                group = groups[tuple(key)]
                assert estimate in group
                assert (
                    100 * np.mean(group < estimate) - 1
                    <= percentile
                    <= 100 * np.mean(group <= estimate) + 1
                )

    @pytest.mark.parametrize("name", ["fit_incident_model"])
    def test_expected_rates_match_least_squares_fit(self, result):
        features = np.column_stack(
            [np.ones(result.num_rows), result["age"], result["flight_hours"]]
        )
        coefficients = np.linalg.lstsq(features, result["incident_rate"].to_numpy())[0]
        assert result["expected_rate"].to_numpy() == pytest.approx(
            features @ coefficients, abs=1e-9
        )

    @pytest.mark.parametrize("name", ["cluster_airport_delay_profiles"])
    def test_each_airport_is_assigned_to_nearest_centroid(self, result):
        airports = result.to_pandas().set_index("airport_code").sort_index()
        clusters = airports.pop("cluster")
        assert list(clusters.unique()) == list(
            range(1, min(4, len(airports.drop_duplicates())) + 1)
        )
        centroids = airports.groupby(clusters).mean()
        for code, shares in airports.iterrows():
            distances = np.sqrt(((centroids - shares) ** 2).sum(axis=1))
            assert distances[clusters[code]] <= distances.min() + 0.01

    @pytest.mark.parametrize("name", ["predict_delayed_legs"])
    def test_every_leg_has_valid_delay_probability(self, result):
        assert all(
            0 <= probability <= 1
            for probability in result["delay_probability"].to_pylist()
        )
