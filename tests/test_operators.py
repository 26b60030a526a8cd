"""Test the generic operators against brute-force results, with and without broadcasts and hot keys."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from flightmart.operators.changes import latest_per_key, ledger_entries
from flightmart.operators.frames import (
    conform_to_schema,
    literal_rows,
    top_rows,
    update_where,
)
from flightmart.operators.graphs import page_rank, shortest_hops
from flightmart.operators.keys import assign_surrogate_keys
from flightmart.operators.lookups import (
    key_ranges,
    lookup,
    lookup_as_of,
    rows_with_keys,
    rows_without_keys,
)
from flightmart.operators.sequences import Sequences
from flightmart.operators.sizing import fits_broadcast, find_hot_keys
from flightmart.schema.table import optional, required
from tests.support import assert_same_rows, rows


def make_skewed_df(spark, num_rows):
    """Build a skewed DataFrame where a third of the rows have the key 'hot' and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 50) END AS key"
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id", key_expr, "hash(id) % 7 AS value"
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_keys_are_detected_only_in_large_skewed_inputs(spark):
    assert set(find_hot_keys(make_skewed_df(spark, 300_000), "key")) == {"hot", None}
    assert find_hot_keys(make_skewed_df(spark, 3000), "key") == []
    assert (
        find_hot_keys(spark.range(3_000_000).selectExpr("id % 100 AS key"), "key") == []
    )


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(1000), copies=10_000)
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_matches_plain_join(any_spark, how):
    fact_df = make_skewed_df(any_spark, 600)
    dim_df = literal_rows(
        any_spark,
        "key string, label int",
        [{"key": k, "label": 1} for k in ("hot", "7", None)],
    )
    actual = lookup(fact_df, dim_df, "key", how, spread_by="id")
    expected = fact_df.join(dim_df, "key", how)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual, expected)


def test_shuffled_lookup_distributes_hot_key_across_partitions(cramped_spark):
    fact_df = cramped_spark.range(4000).selectExpr(
        "id", "if(id < 3900, 'hot', string(id)) AS key"
    )
    dim_df = fact_df.select("key").distinct().withColumn("label", lit(1))
    joined_df = lookup(fact_df, dim_df, "key", "inner", spread_by="id")
    assert largest_task_share(lookup(fact_df, dim_df, "key", "inner")) > 0.95
    assert largest_task_share(joined_df) < 0.55


def test_lookup_as_of_returns_highest_valid_version(any_spark):
    rng = Random(3)
    days = [date(2014, 12, 20) + timedelta(days=n) for n in range(25)]
    versions = [
        {
            "version": n,
            "key": rng.choice("aab"),
            "valid_from": start,
            "valid_to": start + timedelta(days=length),
        }
        for n in range(25)
        for start, length in [(rng.choice(days), rng.randint(-2, 5))]
    ]
    facts = [
        {"key": key, "day": day}
        for key in ("a", "a", "a", "b", "c", None)
        for day in [*days, None]
    ]

    def get_expected_version(key, day):
        valid = [
            v["version"]
            for v in versions
            if v["key"] == key and day and v["valid_from"] <= day <= v["valid_to"]
        ]
        return max(valid, default=None)

    actual = lookup_as_of(
        literal_rows(any_spark, "key string, day date", facts),
        literal_rows(
            any_spark,
            "version int, key string, valid_from date, valid_to date",
            versions,
        ),
        on="key",
        day="day",
        years=[2014, 2015],
        take=["version"],
        spread_by="day",
    ).collect()
    assert len(actual) == len(facts)
    assert [row.asDict() for row in actual] == [
        {
            "key": row.key,
            "day": row.day,
            "version": get_expected_version(row.key, row.day),
        }
        for row in actual
    ]


def test_key_matching_is_null_safe(any_spark):
    df = make_skewed_df(any_spark, 30)
    keys = df.filter("id IN (2, 4)").select("key", "id")
    assert rows(rows_with_keys(df, keys), "id") == [(2,), (4,)]
    assert rows(df.filter(key_ranges(keys)), "id") == [(2,), (4,)]
    assert rows_without_keys(df, keys).count() == 28


def test_shuffled_key_matching_distributes_hot_keys_including_null(cramped_spark):
    df = make_skewed_df(cramped_spark, 3000)
    keys = cramped_spark.sql("VALUES (string(NULL)), (NULL), ('x') AS (key)")
    matched_df = rows_with_keys(df, keys, spread_by="id")
    assert (
        matched_df.count(),
        rows_without_keys(df, keys, spread_by="id").count(),
    ) == (1000, 2000)
    assert largest_task_share(matched_df) < 0.55


def test_sequences_match_window_functions(any_spark):
    df = make_skewed_df(any_spark, 900)
    sparse_id = when(col("position") % 130 == 5, col("id"))
    sequences = Sequences.of(df, "key", ["value", "id"])
    actual = (
        sequences.with_position("position")
        .with_length("length")
        .with_previous("previous", ["id"])
        .with_next("next", ["id"])
        .with_earlier_max("highest", sparse_id)
        .rows()
    )
    window = Window.partitionBy("key").orderBy("value", "id")
    expected = df.withColumn("position", row_number().over(window)).withColumns(
        {
            "length": count("*").over(Window.partitionBy("key")),
            "previous": lag("id").over(window),
            "next": lead("id").over(window),
            "highest": F.max(sparse_id).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    assert_same_rows(
        actual.withColumns({"previous": col("previous.id"), "next": col("next.id")}),
        expected,
    )


def test_hot_key_is_split_evenly_when_only_ids_differ(cramped_spark):
    skewed_df = cramped_spark.range(4000).selectExpr("id", "'hot' AS key", "0 AS value")
    sizes = rows(
        Sequences.of(skewed_df, "key", ["value", "id"])
        .pieces.groupBy("_piece")
        .count(),
        "count",
    )
    assert len(sizes) >= 4 and max(sizes) < (1300,)


def test_surrogate_keys_are_unique_deterministic_and_above_existing_keys(spark):
    new_df = spark.range(1000).selectExpr("string(id) AS code")
    existing_df = spark.range(-1, 51).toDF("key")
    keyed_rows = rows(assign_surrogate_keys(new_df, "key", "code", existing_df))
    keys = {key for _, key in keyed_rows}
    assert len(keys) == 1000 and min(keys) == 51 and max(keys) < 1400
    assert (
        rows(assign_surrogate_keys(new_df.repartition(3), "key", "code", existing_df))
        == keyed_rows
    )
    assert min(
        rows(
            assign_surrogate_keys(new_df, "key", "code", existing_df.filter("key < 0")),
            "key",
        )
    ) == (1,)


def test_latest_per_key_preserves_nulls(spark):
    df = literal_rows(
        spark,
        "id int, at int, value int",
        [{"id": 1, "at": 1, "value": 5}, {"id": 1, "at": 2}],
    )
    assert rows(latest_per_key(df, ["id"], ["at"])) == [(1, 2, None)]


def test_ledger_entries_reverse_only_superseded_records(spark):
    posted_df = spark.sql(
        "VALUES (1, 4, 9), (1, 5, 10), (2, 5, 20), (3, 5, 30) AS (id, at, value)"
    )
    incoming_df = spark.sql(
        "VALUES (1, 6, 11), (1, 7, 12), (2, 4, 21), (3, 5, 30), (4, 1, 40) AS (id, at, value)"
    )
    entries = ledger_entries(posted_df, incoming_df, "id", ["at"])
    assert rows(entries, "id", "sign", "value") == [(1, -1, 10), (1, 1, 12), (4, 1, 40)]


def test_conform_to_schema_casts_fills_defaults_and_enforces_required_columns(spark):
    fields = {
        "id": required("int"),
        "mins": required("int", default=0),
        "note": optional("string"),
    }
    input_df = spark.sql("SELECT 'x' AS extra, '7' AS id, double(NULL) AS mins")
    assert conform_to_schema(input_df, fields).dtypes == [
        ("id", "int"),
        ("mins", "int"),
        ("note", "string"),
    ]
    assert rows(conform_to_schema(input_df, fields, {"note": "none"})) == [
        (7, 0, "none")
    ]
    with pytest.raises(ValueError, match="id"):
        conform_to_schema(input_df.drop("id"), fields)


def test_update_where_assigns_from_original_values(spark):
    df = spark.sql("VALUES (1, 2), (3, 4), (NULL, 5) AS (a, b)")
    swapped_df = update_where(df, col("a") > 1, {"a": col("b"), "b": col("a")})
    assert rows(swapped_df) == [(None, 5), (1, 2), (4, 3)]


def test_top_rows_are_ranked(spark):
    assert rows(top_rows(spark.range(100), 2, [desc("id")], "rank")) == [
        (98, 2),
        (99, 1),
    ]


def test_page_rank_redistributes_dangling_node_scores(spark):
    weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "c"): 2,
        ("c", "a"): 1,
        ("c", "end"): 5,
        ("start", "a"): 1,
    }
    nodes = sorted({node for edge in weights for node in edge})
    out_weight = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    transition = {
        (a, b): (
            weights.get((a, b), 0) / out_weight[a] if out_weight[a] else 1 / len(nodes)
        )
        for a in nodes
        for b in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        scores = {
            b: 0.15 / len(nodes)
            + 0.85 * sum(scores[a] * transition[a, b] for a in nodes)
            for b in nodes
        }

    edges = [
        {"source": a, "target": b, "weight": weight}
        for (a, b), weight in weights.items()
    ]
    ranked_df = page_rank(
        literal_rows(spark, "source string, target string, weight bigint", edges),
        7,
        0.85,
    )
    assert dict(rows(ranked_df, "node", "score")) == pytest.approx(scores)


def test_shortest_hops_traverses_long_directed_path_per_graph(spark):
    chain = spark.range(12).selectExpr(
        "'long' AS graph", "id AS source", "id + 1 AS target"
    )
    edges = chain.union(spark.sql("VALUES ('short', 1L, 12L)"))
    start_nodes = spark.sql("VALUES ('long', 1L), ('short', 1L) AS (graph, node)")
    expected = [
        *(("long", node, node - 1) for node in range(1, 13)),
        ("short", 1, 0),
        ("short", 12, 1),
    ]
    assert rows(shortest_hops(edges, start_nodes, "graph")) == expected
