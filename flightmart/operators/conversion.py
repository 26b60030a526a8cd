"""Conversion between typed rows and the all-string schema of staging tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct

from flightmart.functions.clocks import timestamp_literal
from flightmart.functions.parsing import parse_value
from flightmart.operators.frames import names_where
from flightmart.schema.table import Field


def stage_as_text(
    df: DataFrame, columns: Sequence[str], staged_at: datetime
) -> DataFrame:
    """Select `columns` cast to strings and add a `staging_date` timestamp."""
    as_strings = df.selectExpr(*(f"string({name}) AS {name}" for name in columns))
    return as_strings.withColumn("staging_date", timestamp_literal(staged_at))


def convert_strict(staged: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Convert string columns to their declared types without truncating or rounding.

    Values that are too long or fail to parse as the declared type become null, and their columns are listed in
    `bad_columns`. The `original` struct preserves the raw values.
    """
    values, failures = {}, {}
    for name, field in fields.items():
        if field.type != "string":
            values[name] = parse_value(name, field)
            failures[name] = expr(f"trim({name}) <> ''") & isnull(values[name])
        elif field.max_length:
            values[name] = expr(
                f"if(length({name}) > {field.max_length}, NULL, {name})"
            )
            failures[name] = expr(f"length({name}) > {field.max_length}")
    return staged.withColumns(
        {**values, "bad_columns": names_where(failures), "original": struct(*fields)}
    )
