"""General-purpose DataFrame transformation helpers."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    expr,
    from_json,
    inline,
    lit,
    nullif,
    row_number,
    stack,
    struct,
    when,
)

from flightmart.schema.table import Field


class ValidationResult(NamedTuple):
    """The rows that passed validation, and the rejected rows with their `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def split_by_reason(df: DataFrame) -> ValidationResult:
    """Split rows into accepted (null `reason`) and rejected (non-null `reason`)."""
    return ValidationResult(
        df.filter("reason IS NULL").drop("reason"), df.filter("reason IS NOT NULL")
    )


def literal_rows(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, it needs no Python worker at execution time."""
    parsed = from_json(lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>")
    return (
        spark.range(1, numPartitions=1).filter(lit(bool(rows))).select(inline(parsed))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a single-row generator, which acts as an optimizer barrier.

    Spark would otherwise inline their expressions into every downstream filter. Whole-stage codegen would also emit a
    single Java method, which the JVM does not JIT-compile beyond 8,000 bytes, making the stage several times slower.
    """
    return df.select("*", inline(array(struct(*alias_columns(columns)))))


def stack_values(
    values: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator expression that unpivots `values` into one (`label_col`, `value_col`) row per entry."""
    stack_args = [arg for name, column in values.items() for arg in (lit(name), column)]
    return stack(lit(len(values)), *stack_args).alias(label_col, value_col)


def conform_to_schema(
    df: DataFrame,
    fields: Mapping[str, Field],
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Select exactly the declared columns, cast to their declared types.

    Nulls and missing columns are filled from `defaults`, falling back to the field's own default. Raises `ValueError`
    if a required column is missing and has no default.
    """
    dtypes = dict(df.dtypes)
    updates = {}
    for name, field in fields.items():
        default = (defaults or {}).get(name, field.default)
        if name not in dtypes and default is None and not field.nullable:
            raise ValueError(f"the required column {name} is missing")
        if default is not None:
            value = coalesce(name, lit(default)) if name in dtypes else lit(default)
            updates[name] = value.cast(field.type)
        elif dtypes.get(name) != field.type:
            updates[name] = expr(
                f"CAST({name if name in dtypes else 'NULL'} AS {field.type})"
            )
    return df.withColumns(updates).selectExpr(*fields)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` to the rows matching `condition`. All expressions use the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(df[name])
            for name, value in assignments.items()
        }
    )


def top_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the first `n` rows by `order_by`, ranked from 1 in `rank_col`. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or null if there are none."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))
