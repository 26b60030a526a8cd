"""Surrogate key generation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, pmod, row_number, xxhash64

from flightmart.operators.sizing import shuffle_partitions


def highest_key(df: DataFrame, key: str) -> Column:
    """Return the maximum key, floored at 0, as a scalar subquery."""
    return df.agg(expr(f"greatest(max({key}), 0L)")).scalar()


def assign_surrogate_keys(
    df: DataFrame, key: str, business_key: str, existing: DataFrame | None = None
) -> DataFrame:
    """Assign unique positive surrogate keys, above all keys in `existing`, to rows with distinct business keys.

    Rows are hashed into as many buckets as there are shuffle partitions, and each of the n buckets takes every n-th
    key. This needs a single parallel pass, is deterministic across task retries, and leaves gaps only near the top
    of the key range.
    """
    num_buckets = shuffle_partitions(df)
    bucket = pmod(xxhash64(business_key), lit(num_buckets))
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(business_key))
        .cast("bigint")
        - 1
    )
    with_keys = df.withColumn(key, row_index * num_buckets + bucket + 1)
    return (
        with_keys
        if existing is None
        else with_keys.withColumn(key, col(key) + highest_key(existing, key))
    )
