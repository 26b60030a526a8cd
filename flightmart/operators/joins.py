"""Equi-joins that use salting to stay parallel when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, when

from flightmart.operators.frames import union_all
from flightmart.operators.sizing import find_hot_keys, shuffle_partitions

# Salts are hash-partitioned, so with too few of them they could all land in the same partition.
_MIN_SALTS = 64


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    residual: Column | None = None,
) -> DataFrame:
    """Join on `keys` and an optional residual predicate, keeping only the key columns from `left`."""
    right_keys = {key: f"_other_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"{key} = {right_key}" for key, right_key in right_keys.items())
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys),
        keys_match if residual is None else keys_match & residual,
        how,
    )
    return joined.drop(*right_keys.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: str,
    residual: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti `equi_join`, distributing the hot keys of `left` across all tasks.

    Rows with a hot key are salted with a hash of the `salt_by` column, so task retries are deterministic. Only the
    matching rows of `right` are replicated for every salt.
    """
    hot_hashes = _find_hot_key_hashes(keys, left)
    if not hot_hashes:
        return equi_join(left, right, keys, how, residual)
    num_salts = when(
        _key_hash(keys, side=0).isin(hot_hashes), _salt_count(left)
    ).otherwise(1)
    left, right = _add_salt(left, right, "_salt", salt_by, num_salts)
    return equi_join(left, right, [*keys, "_salt"], how, residual).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    residual: Column | None = None,
) -> DataFrame:
    """Run a salted inner join that handles skew on either side. Keys that are hot on both use a 2D grid of salts."""
    hot_hashes = _find_hot_key_hashes(keys, left, right)
    if not hot_hashes:
        return equi_join(left, right, keys, "inner", residual)
    is_hot_left, is_hot_right = (
        _key_hash(keys, side).isin(hot_hashes) for side in (0, 1)
    )
    num_salts = when(
        is_hot_left & is_hot_right, math.isqrt(_salt_count(left))
    ).otherwise(_salt_count(left))
    left, right = _add_salt(
        left, right, "_row", left_id, when(is_hot_left, num_salts).otherwise(1)
    )
    right, left = _add_salt(
        right, left, "_column", right_id, when(is_hot_right, num_salts).otherwise(1)
    )
    return equi_join(left, right, [*keys, "_row", "_column"], "inner", residual).drop(
        "_row", "_column"
    )


def _key_hash(keys: Sequence[str], side: int) -> Column:
    """Hash `side` and the join keys, cast to strings so that both inputs agree even if one uses a wider type."""
    return expr(f"xxhash64({side}, {', '.join(f'string({key})' for key in keys)})")


def _find_hot_key_hashes(keys: Sequence[str], *dfs: DataFrame) -> list[int]:
    return find_hot_keys(
        union_all(
            df.select(_key_hash(keys, side).alias("key")) for side, df in enumerate(dfs)
        ),
        "key",
    )


def _salt_count(df: DataFrame) -> int:
    return max(shuffle_partitions(df), _MIN_SALTS)


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    salt_col: str,
    salt_by: str,
    num_salts: Column,
) -> tuple[DataFrame, DataFrame]:
    row_salt = pmod(F.hash(salt_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return skewed.withColumn(salt_col, row_salt), replicated.withColumn(
        salt_col, all_salts
    )
