"""Rollups, cubes and combined totals of additive measures. Inputs are expected to be pre-aggregated."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flightmart.operators.frames import union_all


def sum_measures(
    df: DataFrame, group_by: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    return df.groupBy(*group_by).agg(*_sum_expressions(df, measures))


def subtotals(
    df: DataFrame,
    levels: Sequence[str],
    measures: Iterable[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Roll up measures over every prefix of `levels`. `depth` is the prefix length; deeper levels are null."""
    grouping_sets = [[*group_by, *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    totals = df.groupingSets(grouping_sets, *group_by, *levels).agg(
        depth, *_sum_expressions(df, measures)
    )
    return totals.select(*group_by, "depth", *levels, *measures)


def cross_totals(
    df: DataFrame, axes: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Cube measures over `axes`. `totalled` is a bitmask of the aggregated axes; the first axis is the highest bit."""
    totals = df.cube(*axes).agg(
        expr("int(grouping_id()) AS totalled"), *_sum_expressions(df, measures)
    )
    return totals.select("totalled", *axes, *measures)


def combine_measures(dfs: Iterable[DataFrame], group_by: Sequence[str]) -> DataFrame:
    """Combine the measures of several DataFrames on shared columns, like a full outer join but in a single shuffle."""
    unioned = union_all(dfs)
    return sum_measures(
        unioned, group_by, [name for name in unioned.columns if name not in group_by]
    )


def _sum_expressions(df: DataFrame, measures: Iterable[str]) -> list[Column]:
    """Build sum expressions, casting decimals to a fixed type because Spark widens them with every aggregation."""
    decimal_columns = {name for name, dtype in df.dtypes if dtype.startswith("decimal")}
    return [
        expr(
            f"CAST(sum({name}) AS decimal(20,2)) AS {name}"
            if name in decimal_columns
            else f"sum({name}) AS {name}"
        )
        for name in measures
    ]
