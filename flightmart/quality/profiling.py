"""Column profiling: distinct and null counts for each column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from flightmart.functions.statistics import distinct_sketch, value_hash
from flightmart.operators.frames import literal_rows, stack_values, with_columns_once

# Values are unpivoted into three typed columns, so numbers are compared numerically and never cast to strings.
_STORAGE_TYPES = {
    **dict.fromkeys(["boolean", "tinyint", "smallint", "int", "bigint"], "bigint"),
    **dict.fromkeys(["float", "double"], "double"),
}
_SKETCH_MERGE_TASKS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact distinct and null counts for every column in one scan. Null counts as a distinct value."""

    def build_stack_row(position: int, name: str, data_type: str) -> str:
        storage_type = _STORAGE_TYPES.get(data_type, "string")
        cast_exprs = [
            f"CAST({name if target_type == storage_type else 'NULL'} AS {target_type})"
            for target_type in ("bigint", "double", "string")
        ]
        return ", ".join([str(position), *cast_exprs])

    renamed_df = _with_safe_column_names(df)
    stack_args = ", ".join(
        build_stack_row(position, *column)
        for position, column in enumerate(renamed_df.dtypes)
    )
    counts = (
        renamed_df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, whole, fraction, text)"
        )
        .groupBy("position", "whole", "fraction", "text")
        .count()
        .groupBy("position")
        .agg(
            expr("count(*) AS distinct_values"),
            expr(
                "sum(if(whole IS NULL AND fraction IS NULL AND text IS NULL, count, 0)) AS missing_count"
            ),
            expr("sum(count) AS row_count"),
        )
    )
    column_metadata = [
        {"position": n, "column_name": name, "data_type": data_type}
        for n, (name, data_type) in enumerate(df.dtypes)
    ]
    metadata_df = literal_rows(
        df.sparkSession,
        "position int, column_name string, data_type string",
        column_metadata,
    )
    return metadata_df.join(counts, "position", "left").selectExpr(
        "column_name",
        "data_type",
        "coalesce(distinct_values, 0) AS distinct_values",
        "coalesce(missing_count, 0) AS missing_count",
        # Round half up to hundredths of a percent with integer arithmetic to avoid double rounding.
        "CAST((missing_count * 20000 + row_count) div (2 * row_count) * 0.01 AS decimal(5,2)) AS missing_pct",
    )


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts, shuffling fixed-size HLL sketches instead of values.

    The sketches are merged in two stages, since a large table has too many input partitions for one task to merge.
    """
    renamed_df = _with_safe_column_names(df)
    hashed_df = with_columns_once(
        renamed_df, {f"hash_{name}": value_hash(name) for name in renamed_df.columns}
    )
    sketches = hashed_df.groupBy(spark_partition_id() % _SKETCH_MERGE_TASKS).agg(
        *(
            expr(f"count(*) - count(hash_{name}) AS missing_{name}")
            for name in renamed_df.columns
        ),
        *(
            distinct_sketch(f"hash_{name}").alias(f"sketch_{name}")
            for name in renamed_df.columns
        ),
    )
    profiles = {
        original_name: expr(
            f"struct(sum(missing_{name}) AS missing, hll_union_agg(sketch_{name}) AS sketch)"
        )
        for original_name, name in zip(df.columns, renamed_df.columns)
    }
    return sketches.agg(stack_values(profiles, "column_name", "profile")).selectExpr(
        "column_name",
        "coalesce(profile.missing, 0) AS missing_count",
        "hll_sketch_estimate(profile.sketch) AS approx_distinct",
    )


def _with_safe_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to `c0`, `c1`, etc., since an arbitrary table's column names may need quoting in SQL."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))
