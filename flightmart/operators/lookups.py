"""Lookup joins against a dimension or a key set."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, isnull, lit, year

from flightmart.folders import materialize
from flightmart.operators.frames import union_all
from flightmart.operators.joins import equi_join, salted_join
from flightmart.operators.key_sets import KeySet
from flightmart.operators.sizing import fits_broadcast


def lookup(
    rows: DataFrame,
    dim_df: DataFrame,
    on: str,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join rows to a dimension that is unique on the join key `on`. By default, unmatched rows get nulls.

    The dimension is broadcast if it is small enough, and shuffled otherwise. If the join key may be skewed, set
    `spread_by` to a high-cardinality column of `rows`: a shuffle join then salts each hot key across all tasks.
    """
    return _join_members(rows, dim_df, [on], how, spread_by, fits_broadcast(dim_df))


def lookup_as_of(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    day: str,
    years: Iterable[int] | DataFrame,
    take: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Add the `take` columns of the version valid on each row's `day` (`valid_from` to `valid_to`, inclusive).

    If versions overlap, the one with the highest value in the first `take` column is used. Rows without a valid
    version, and rows dated outside `years`, get nulls. `years` is either an iterable that applies to all keys, or a
    DataFrame of (key, year) pairs.
    """
    versions = versions.select(on, "valid_from", "valid_to", *take)
    if isinstance(years, DataFrame):
        years_by_key = (
            years.toDF(on, "year")
            .groupBy(on)
            .agg(expr("collect_set(int(year)) AS _years"))
        )
        intervals = materialize(
            _build_disjoint_intervals(
                lookup(versions, years_by_key, on, "inner", spread_by=take[0]), on, take
            )
        )
        use_broadcast = fits_broadcast(intervals)
    else:
        years = list(years)
        intervals = _build_disjoint_intervals(
            versions.withColumn("_years", lit(years).cast("array<int>")), on, take
        )
        # Each version adds at most two intervals per year.
        use_broadcast = fits_broadcast(versions, copies=2 * len(years))
    in_interval = expr(f"{day} >= _start AND {day} < _end")
    rows_with_year = rows.withColumn("_year", year(day))
    joined = _join_members(
        rows_with_year,
        intervals,
        [on, "_year"],
        "left",
        spread_by,
        use_broadcast,
        in_interval,
    )
    return joined.drop("_year", "_start", "_end")


def rows_with_keys(
    rows: DataFrame, keys: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Return the rows that match `keys` on all its columns (null-safe semi join). See `lookup` for `spread_by`."""
    return KeySet.of(keys).matches(rows, spread_by)


def rows_without_keys(
    rows: DataFrame, keys: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Return the rows with no match in `keys` (null-safe anti join), the complement of `rows_with_keys`."""
    return union_all(KeySet.of(keys).misses(rows, spread_by))


def key_ranges(keys: DataFrame) -> Column:
    """Build a min/max range predicate that can be pushed down to a scan and keeps every row matching `keys`."""
    dtypes = dict(keys.dtypes)
    bounds = keys.selectExpr(
        *(
            f"array(string(min({name})), string(max({name}))) AS {name}"
            for name in dtypes
        )
    ).first()
    predicate = lit(True)
    for name, dtype in dtypes.items():
        lower, upper = (lit(bound).cast(dtype) for bound in bounds[name])
        predicate &= isnull(name) | col(name).between(lower, upper)
    return predicate


def _join_members(
    rows: DataFrame,
    dim_df: DataFrame,
    keys: list[str],
    how: str,
    spread_by: str | None,
    use_broadcast: bool,
    residual: Column | None = None,
) -> DataFrame:
    if use_broadcast:
        return equi_join(rows, broadcast(dim_df), keys, how, residual)
    if spread_by:
        return salted_join(rows, dim_df, keys, how, spread_by, residual)
    return equi_join(rows, dim_df, keys, how, residual)


def _build_disjoint_intervals(
    versions: DataFrame, on: str, take: Sequence[str]
) -> DataFrame:
    """Flatten overlapping versions into disjoint [`_start`, `_end`) intervals per key and `_year`.

    Versions are clipped to a year and deduplicated by date range before `collect_list`. Regardless of a key's history
    length, its array therefore holds at most one entry per pair of days in the year and yields at most 366 intervals.
    """
    spans = (
        versions.withColumn("_year", explode("_years"))
        .selectExpr(
            on,
            "_year",
            "greatest(valid_from, make_date(_year, 1, 1)) AS first_day",
            "least(valid_to, make_date(_year, 12, 31)) AS last_day",
            f"struct({', '.join(take)}) AS version",
        )
        .filter("first_day <= last_day")
        .groupBy(on, "_year", "first_day", "last_day")
        .agg(expr("max(version) AS version"))
        .groupBy(on, "_year")
        .agg(
            expr(
                "collect_list(struct(version, first_day, date_add(last_day, 1) AS next_day)) AS spans"
            )
        )
    )
    # The selected version can only change at a span boundary, and each interval runs from one change to the next.
    boundary_versions_sql = """transform(sort_array(array_union(spans.first_day, spans.next_day)), edge -> struct(
        edge AS day,
        array_max(filter(spans, span -> edge >= span.first_day AND edge < span.next_day)).version AS version))"""
    changes_sql = "filter(winners, (winner, n) -> winner.version IS DISTINCT FROM get(winners, n - 1).version)"
    intervals_sql = """transform(changes, (change, n) -> struct(
        change.day AS _start, get(changes, n + 1).day AS _end, change.version AS version))"""
    return (
        spans.selectExpr(on, "_year", f"{boundary_versions_sql} AS winners")
        .selectExpr(on, "_year", f"{changes_sql} AS changes")
        .selectExpr(on, "_year", f"inline({intervals_sql})")
        .filter("version IS NOT NULL")
        .select(on, "_year", "_start", "_end", "version.*")
    )
