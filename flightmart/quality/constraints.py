"""Checks for constraints that Parquet does not enforce: unique keys, NOT NULL, foreign keys and hierarchies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from flightmart.functions.dates import flight_date_text
from flightmart.operators.frames import stack_values, union_all
from flightmart.operators.lookups import rows_without_keys
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.legs import with_flight_date
from flightmart.schema.star import (
    DIM_AIRCRAFT,
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIMENSIONS,
    ROLES,
    UNKNOWN_KEY,
)
from flightmart.schema.table import Table
from flightmart.sources.tables import TableReader

_MAX_ERROR_EXAMPLES = 5


class DataQualityError(ValueError):
    """Raised when a data quality check required for a load finds violations."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )


def check_constraints(
    df: DataFrame,
    table_name: str,
    not_null: Sequence[str] = (),
    unique: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Return one pass/fail row per constraint. Each `unique` entry is a key; rows with a null in that key are exempt."""
    results = [_check_unique(df, key) for key in unique]
    if not_null:
        null_counts = {name: count_if(isnull(name)) for name in not_null}
        counts = df.agg(
            count("*").alias("checked_rows"),
            stack_values(null_counts, "column_name", "violating_rows"),
        )
        results.append(
            counts.selectExpr("*", "'not_null' AS rule", "0L AS repeated_values")
        )
    return union_all(results).select(
        lit(table_name).alias("table_name"),
        "rule",
        "column_name",
        "checked_rows",
        "violating_rows",
        "repeated_values",
        expr("violating_rows = 0 AS passed"),
    )


def check_table(df: DataFrame, table: Table) -> DataFrame:
    """Check a DataFrame against all constraints declared in its table definition."""
    keys = [key for key in (table.key, *([name] for name in table.unique)) if key]
    return check_constraints(
        df,
        table.name,
        [name for name, field in table.fields.items() if not field.nullable],
        keys,
    )


def check_hierarchy(
    members: DataFrame, relationship: str, child_column: str, parent_column: str
) -> DataFrame:
    """Return child values that have more than one parent, which would make drill-down totals ambiguous."""
    grouped_by_child = (
        members.groupBy(child_column, parent_column)
        .count()
        .groupBy(col(child_column).alias("child"))
    )
    parent_stats = grouped_by_child.agg(
        count(parent_column).alias("parents"),
        F.min(parent_column).alias("first_parent"),
        F.max(parent_column).alias("last_parent"),
        F.sum("count").alias("member_rows"),
    )
    return parent_stats.filter("parents > 1").select(
        lit(relationship).alias("link"), "*"
    )


def find_unmatched_leg_values(flights: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return source values that match no dimension member, with the number of affected legs.

    Values are compared as stored: airport codes are not truncated and 2400 is not treated as midnight. A single scan
    reduces all seven relationships to their distinct values before any lookup.
    """
    invalid_time_template = (
        "if({0} BETWEEN 0 AND 2359 AND {0} % 100 < 60, NULL, string({0}))"
    )
    value_exprs = {
        "date": when(~dimensions.calendar.covers("flight_date"), flight_date_text()),
        "departure_time": expr(invalid_time_template.format("scheduled_departure")),
        "arrival_time": expr(invalid_time_template.format("scheduled_arrival")),
        "origin": col("origin_airport"),
        "destination": col("destination_airport"),
        "airline": col("airline_code"),
        "aircraft": col("tail_number"),
    }
    referenced_values = (
        with_flight_date(flights)
        .select("flight_id", stack_values(value_exprs, "relationship", "missing_value"))
        .dropna(subset="missing_value")
        .groupBy("relationship", "missing_value")
        .agg(count("*").alias("legs"), F.min("flight_id").alias("first_flight_id"))
    )
    members = {
        "origin": dimensions.members(DIM_AIRPORT).select("airport_code"),
        "destination": dimensions.members(DIM_AIRPORT).select("airport_code"),
        "airline": dimensions.members(DIM_AIRLINE).select("airline_code"),
        "aircraft": dimensions.members(DIM_AIRCRAFT).select("tail_number").distinct(),
    }
    return rows_without_keys(
        referenced_values,
        _union_with_labels(members).toDF("relationship", "missing_value"),
    )


def find_orphan_keys(
    fact_df: DataFrame, fact: Table, dimensions: Dimensions
) -> DataFrame:
    """Return foreign keys that match no dimension member, with their row counts. Null and unknown keys are ignored."""
    roles = {
        name: role
        for name, role in ROLES[fact].items()
        if role.column in fact_df.columns
    }
    foreign_keys = {
        name: expr(f"bigint({role.column})") for name, role in roles.items()
    }
    referenced_keys = (
        fact_df.select(stack_values(foreign_keys, "role", "member_key"))
        .filter(f"member_key <> {UNKNOWN_KEY}")
        .groupBy("role", "member_key")
        .agg(count("*").alias("fact_rows"))
    )
    members = {
        name: dimensions.members(role.dimension).selectExpr(
            f"bigint({role.dimension.key[0]})"
        )
        for name, role in roles.items()
    }
    return rows_without_keys(
        referenced_keys, _union_with_labels(members).toDF("role", "member_key")
    )


def require_referential_integrity(
    fact_df: DataFrame, fact: Table, dimensions: Dimensions
) -> None:
    require_no_violations(
        find_orphan_keys(fact_df, fact, dimensions),
        f"{fact.name} has keys without a dimension member",
    )


def count_unknown_members(reader: TableReader) -> DataFrame:
    """Each stored dimension with its number of members and of unknown members, which should be 1."""
    return union_all(
        reader.read(dimension).selectExpr(
            f"'{dimension.name}' AS dimension",
            "count(*) AS members",
            f"count_if({dimension.key[0]} = {UNKNOWN_KEY}) AS unknown_members",
        )
        for dimension in DIMENSIONS
    )


def require_unknown_members(reader: TableReader) -> None:
    require_no_violations(
        count_unknown_members(reader).filter("unknown_members <> 1"),
        "a dimension needs one unknown member",
    )


def _check_unique(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    is_duplicate = " AND ".join(
        ["count > 1", *(f"{name} IS NOT NULL" for name in key_columns)]
    )
    counts = df.groupBy(*key_columns).count()
    return counts.selectExpr(
        "'unique' AS rule",
        f"'{','.join(key_columns)}' AS column_name",
        "coalesce(sum(count), 0) AS checked_rows",
        f"coalesce(sum(count) FILTER (WHERE {is_duplicate}), 0) AS violating_rows",
        f"count_if({is_duplicate}) AS repeated_values",
    )


def _union_with_labels(dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(label), "*").toDF("label", "value")
        for label, df in dfs_by_label.items()
    )
