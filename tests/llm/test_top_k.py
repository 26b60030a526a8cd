import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.llm import top_k
from flightmart.llm.top_k import read_sorted_lists, search_top_k, top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows


def table(spark, vectors):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in vectors], schema)
    )


def brute_force_top_k(vectors, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(0, 2**32),
    st.integers(1, 40),
    st.integers(1, 5),
    st.integers(1, 6),
    st.sampled_from([1, 3, 100]),
)
def test_bounds_hold_and_search_returns_exact_top_k(
    seed, n_vectors, dimensions, k, spread
):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-spread, spread + 1, (n, dimensions)).astype(float)
        for n in (n_vectors, 7)
    )
    assert all(
        (lower <= vectors).all() and (vectors <= upper).all()
        for lower, upper in read_sorted_lists(vectors)
    )
    top_k_by_query = {
        query: set(top_indices)
        for batch in search_top_k(vectors, queries, np.full(7, -1), k)
        for query, top_indices in zip(*batch)
    }
    assert top_k_by_query == dict(
        enumerate(map(set, np.argsort(-queries @ vectors.T, kind="stable")[:, :k]))
    )


def test_search_terminates_early_once_top_k_is_final(monkeypatch):
    vectors = np.random.default_rng(0).integers(-5, 6, (1000, 4)).astype(float)
    vectors[7] = [100, -100, 100, -100]
    bounds_iter = read_sorted_lists(vectors)
    monkeypatch.setattr(top_k, "read_sorted_lists", lambda _: bounds_iter)
    assert [
        top_indices.tolist()
        for _, top_indices in search_top_k(vectors, vectors[[7]], np.array([-1]), 1)
    ] == [[[7]]]
    assert len(list(bounds_iter)) == len(list(read_sorted_lists(vectors))) - 1


@pytest.mark.parametrize("spread", [2, 10**9])
def test_matches_brute_force_across_shards_and_blocks(spark, spread):
    vectors = list(
        enumerate(
            np.random.default_rng(0).integers(-spread, spread, (300, 6)).tolist(), -20
        )
    )
    vectors += [(vec_id, vectors[0][1]) for vec_id in range(1000, 1150)]
    queries = [*vectors[::17], (5000, [1] * 6)]
    result_df = top_inner_products(
        table(spark, vectors), table(spark, queries), k=5, shard_rows=40, block_rows=8
    )
    assert rows(result_df) == brute_force_top_k(vectors, queries, 5)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [(1, [2, 1]), (2, [3]), (3, []), (4, [-1, 5, 9])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None]), (1, [2, 1]), (2, [1, 9])]
    vectors_df = with_conflicting_columns(
        table(spark, valid_rows + invalid_rows), "query_id", "score", "block"
    )
    assert rows(
        top_inner_products(vectors_df, vectors_df, k=5, shard_rows=1)
    ) == brute_force_top_k(valid_rows, valid_rows, 5)
    assert top_inner_products(vectors_df, table(spark, []), k=5).collect() == []
