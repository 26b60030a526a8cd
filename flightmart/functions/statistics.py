"""Statistical aggregates: correlations that handle degenerate groups safely, and fixed-size sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hll_sketch_agg, percentile_approx, when

FLOATING_POINT_NOISE = 1e-9

# 2^14 registers take 16 KB and give a standard error of 0.8 percent.
_SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def zero_if_negligible(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with 0."""
    return when(F.abs(value) < FLOATING_POINT_NOISE, 0.0).otherwise(value)


def pearson(x_col: str, y_col: str) -> Column:
    """Return a group's Pearson correlation, or null if either column is constant (where `corr` would raise)."""
    has_variance = expr(f"min({x_col}) < max({x_col}) AND min({y_col}) < max({y_col})")
    correlation = expr(
        f"try_divide(covar_pop({x_col}, {y_col}), stddev_pop({x_col}) * stddev_pop({y_col}))"
    )
    return when(has_variance, zero_if_negligible(correlation))


def value_hash(col_name: str) -> Column:
    """Hash non-null values for a sketch, since sketches support few input types and skip empty strings."""
    return expr(f"if({col_name} IS NULL, NULL, xxhash64({col_name}))")


def distinct_sketch(hash_col: Column | str) -> Column:
    """Aggregate a group's `value_hash` values into a HyperLogLog sketch."""
    return hll_sketch_agg(hash_col, _SKETCH_BITS)


def percentiles(col_name: str, *percents: int) -> list[Column]:
    """Return approximate percentiles, aliased as p50 etc. They share one sketch, and each is a value in the group."""
    estimates = percentile_approx(
        col_name, [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]
