"""Running Python over the texts of documents, and bringing results back to their rows.

A table of documents has an integer `doc_id`, a `text`, and any other columns. Operators that return documents pass
those through, except that a column they add replaces one of the same name.
"""

import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# The columns that tell rows apart even where an id is null or stands for several texts.
ROW_KEY = ("doc_id", "text_hash")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python a few megabytes at a time, unless the session has a limit of its own.

    Spark's default suits short rows. With whole documents it costs each task several hundred megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def text_bytes() -> Column:
    """The text in UTF-8, with null as empty. Python's `bytes` methods split and lower-case by ASCII rules."""
    return coalesce("text", lit("")).cast("binary")


def row_key() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def batched_udf(function: Callable[..., Any], returns: str) -> Callable[..., Column]:
    """Make a column function of a Python function. Rows travel in Arrow batches, and lists may be NumPy arrays."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(function, *map(_values, columns))), arrow_type)

    apply.__name__ = function.__name__
    return arrow_udf(apply, spark_type)


def temp_column_name() -> str:
    """A name for a working column that no input has."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(documents: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = temp_column_name()
    packed = documents.withColumn(name, struct)
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def join_annotations(
    documents: DataFrame, notes: DataFrame, name: str, strategy: str = "merge"
) -> DataFrame:
    """Add as `name` the `note` that `notes` holds under a row's key, or null. `strategy` is a join hint."""
    packed = notes.select(F.struct(*ROW_KEY, "note").alias(name)).hint(strategy)
    other = col(name)
    same_row = col("doc_id").eqNullSafe(other["doc_id"]) & (
        xxhash64("text") == other["text_hash"]
    )
    return documents.join(packed, same_row, "left").withColumn(name, other["note"])


def _values(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return list(column.to_numpy(zero_copy_only=False))
    return column.to_pylist()
