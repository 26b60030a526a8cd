"""Size estimation and hot key detection, used to choose join and window strategies."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, grouping, isnull, when

from flightmart.folders import materialize

BROADCAST_BYTES_SETTING = "spark.flightmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024

HOT_KEY_ROWS_SETTING = "spark.flightmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and ignores filter selectivity. Triggers no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def file_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's input files and other sources, ignoring column pruning. Triggers no job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Return whether the estimated size, multiplied by `copies`, is within the broadcast threshold."""
    return estimated_bytes(df) * copies <= broadcast_limit(df)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame if its estimated size exceeds the broadcast threshold.

    Use this where Spark overestimates the size, such as for a database table or the result of a selective filter.
    Otherwise, a large table would be shuffled just to join a few rows.
    """
    return df if fits_broadcast(df) else materialize(df)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the keys, including null, whose row count meets the hot key threshold and exceeds the per-task average.

    Triggers a job over a sample of the key column. Hot keys only affect how work is distributed, never query results.
    """
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample = df.select(key).sample(fraction, seed=1)
    counts = sample.rollup(key).agg(count("*").alias("n"), grouping(key).alias("all"))
    # At most `num_tasks` keys can exceed the per-task average.
    num_tasks = shuffle_partitions(df)
    top_counts = (
        counts.filter(f"n >= {min_rows * fraction}")
        .orderBy(desc("n"), desc("all"))
        .take(num_tasks + 1)
    )
    if not top_counts:
        return []
    grand_total, *key_counts = top_counts
    avg_rows_per_task = grand_total["n"] / num_tasks
    return [row[0] for row in key_counts if row["n"] > avg_rows_per_task]


def null_safe_isin(key: str, values: list[Any]) -> Column:
    """Build an `isin` predicate in which null matches None. The result is never null."""
    in_values = col(key).isin([value for value in values if value is not None])
    return when(isnull(key), None in values).otherwise(in_values)
