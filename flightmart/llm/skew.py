"""Skew-aware window aggregates and joins that avoid shuffling the rows of hot keys.

A key is hot if it has more than half the rows of an average shuffle partition. There are therefore at most about twice
as many hot keys as shuffle partitions, regardless of data size, so one row per hot key can be broadcast.
Both functions scan their inputs more than once, so the inputs should be materialized.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, xxhash64

from flightmart.operators.frames import alias_columns
from flightmart.operators.joins import equi_join
from flightmart.operators.sizing import shuffle_partitions

_MIN_HOT_KEY_ROWS = 100
_SAMPLED_ROWS_PER_HOT_KEY = 50


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates over all rows with the same keys, which must not be null."""

    def add_window_aggregates(subset: DataFrame) -> DataFrame:
        return subset.withColumns(
            {
                name: agg.over(Window.partitionBy(*keys))
                for name, agg in aggregates.items()
            }
        )

    is_hot = _hot_key_condition(df, keys)
    if is_hot is None:
        return add_window_aggregates(df)
    hot_rows = df.filter(is_hot)
    hot_aggregates = broadcast(hot_rows.groupBy(*keys).agg(*alias_columns(aggregates)))
    return add_window_aggregates(df.filter(~is_hot)).unionByName(
        equi_join(hot_rows, hot_aggregates, keys, "inner")
    )


def many_to_one_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    residual: Column | None = None,
) -> DataFrame:
    """Sort-merge join `df` to a lookup table with one row per key. `how` is inner, left, left_semi or left_anti."""
    is_hot = _hot_key_condition(df, keys)
    if is_hot is None:
        return equi_join(df, lookup.hint("merge"), keys, how, residual)
    merge_joined = equi_join(
        df.filter(~is_hot), lookup.hint("merge"), keys, how, residual
    )
    return merge_joined.unionByName(
        equi_join(
            df.filter(is_hot), broadcast(lookup.filter(is_hot)), keys, how, residual
        )
    )


def _hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for hot keys, or None if none are found. Detection uses sampling but never affects results."""
    threshold = max(df.count() / (2 * shuffle_partitions(df)), _MIN_HOT_KEY_ROWS)
    key_hash = xxhash64(*keys)
    sample = df.select(key_hash.alias("key")).sample(
        _SAMPLED_ROWS_PER_HOT_KEY / threshold, seed=1
    )
    hot_keys = (
        sample.groupBy("key")
        .count()
        .filter(col("count") > _SAMPLED_ROWS_PER_HOT_KEY)
        .collect()
    )
    return key_hash.isin([row["key"] for row in hot_keys]) if hot_keys else None
