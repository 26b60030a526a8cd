import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from flightmart.folders import ScratchDir
from flightmart.llm.graphs import connected_components, find_tree_roots
from flightmart.llm.skew import many_to_one_join, with_group_aggregates
from tests.support import rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(9000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def max_partition_size(df):
    return max(Counter(rows(df.select(spark_partition_id()))).values())


def test_group_aggregates_keep_hot_key_spread_across_partitions(skewed):
    result_df = with_group_aggregates(
        skewed, ["key"], {"size": count("*"), "last": F.max("id")}
    )
    assert rows(result_df) == [
        (n, 0, 3000, 8997) if n % 3 == 0 else (n, n, 1, n) for n in range(9000)
    ]
    assert max_partition_size(result_df.filter("size > 1")) < 400


def test_many_to_one_join_keeps_hot_key_spread_across_partitions(spark, skewed):
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "id + 1 AS value")
    joined_df = many_to_one_join(skewed, lookup_df, ["key"], "left")
    assert rows(joined_df, "id", "value") == rows(
        skewed.join(lookup_df, "key", "left"), "id", "value"
    )
    assert max_partition_size(joined_df.filter("value = 1")) < 400


def test_connected_components_handles_shuffled_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (61, 60),
        (60, 61),
    ]
    with ScratchDir(spark) as scratch:
        roots = rows(
            connected_components(
                spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"])), scratch
            )
        )
    assert roots == [
        *((n, 0) for n in range(1, 20)),
        (61, 60),
        *((n, 100) for n in [*range(101, 400), 999]),
    ]


def test_finds_roots_and_depths_in_deep_tree_with_high_degree_parent(spark):
    parents_df = spark.range(1, 400).selectExpr(
        "id AS node", "least(id - 1, 11) AS parent"
    )
    with ScratchDir(spark) as scratch:
        assert rows(find_tree_roots(parents_df, scratch)) == [
            (n, 0, min(n, 12)) for n in range(1, 400)
        ]
