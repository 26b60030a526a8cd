"""Table partitioning: by month, and by ID range or hash slice to limit how much data a merge rewrites."""

import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, spark_partition_id, struct

from flightmart.operators.sizing import shuffle_partitions
from flightmart.schema.table import MONTH_KEY, SLICE_KEY, Table

# Number of consecutive IDs per slice.
SLICE_IDS_SETTING = "spark.flightmart.sliceIds"
DEFAULT_SLICE_IDS = 1_000_000

# Maximum number of slices before IDs wrap around, so sparse IDs cannot create one partition per row. Defaults to the
# number of shuffle partitions, which scales with data volume.
MAX_SLICES_SETTING = "spark.flightmart.maxSlices"

# Hash-partitioned tables need far fewer slices: their grain is tail and day, not leg, and every month has every slice.
_ID_SLICES_PER_HASH_SLICE = 64

# Table partitions are hashed to shuffle partitions. With fewer than this, several months would share a task.
_MIN_WRITE_PARTITIONS = 64

# Even well-clustered input occasionally crosses a partition boundary or contains outlier dates.
_EXTRA_FILES_PER_TASK = 4

# Parquet v2 data pages use delta encoding.
_COMPACT_FILES = {"compression": "zstd", "parquet.writer.version": "v2"}

# Maps each partition column to the SQL expression that computes it.
PartitionSpec = Mapping[str, str]


def build_partition_spec(spark: SparkSession, table: Table) -> PartitionSpec:
    """Build the partition spec for a new or fully overwritten table."""
    max_slices = int(
        spark.conf.get(
            MAX_SLICES_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
    )
    ids_per_slice = int(spark.conf.get(SLICE_IDS_SETTING, str(DEFAULT_SLICE_IDS)))
    partition_exprs = {MONTH_KEY: table.month}
    if table.id_slices:
        partition_exprs[SLICE_KEY] = (
            f"pmod({table.id_slices} div {ids_per_slice}, {max_slices})"
        )
    if table.hash_slices:
        num_buckets = max(max_slices // _ID_SLICES_PER_HASH_SLICE, 1)
        partition_exprs[SLICE_KEY] = (
            f"pmod(xxhash64(string({table.hash_slices})), {num_buckets})"
        )
    return {name: f"int({sql})" for name, sql in partition_exprs.items() if sql}


def with_partition_columns(rows: DataFrame, layout: PartitionSpec) -> DataFrame:
    return rows.withColumns({name: expr(sql) for name, sql in layout.items()})


def rebalance_by_partition(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance on the partition columns to avoid small files while splitting large partitions across tasks."""
    return (
        rows.hint(
            "rebalance",
            max(shuffle_partitions(rows), _MIN_WRITE_PARTITIONS),
            *partition_cols,
        )
        if partition_cols
        else rows
    )


def by_folder(rows: DataFrame, layout: PartitionSpec) -> DataFrame:
    return rebalance_by_partition(with_partition_columns(rows, layout), *layout)


def is_clustered_by_partition(rows: DataFrame, layout: PartitionSpec) -> bool:
    """Return whether tasks span few enough table partitions to write without a shuffle.

    Triggers a Spark job over the partition columns. The result affects only the output file count, never the data.
    """
    task_partitions_df = with_partition_columns(rows, layout).select(
        spark_partition_id().alias("task"), struct(*layout).alias("folder")
    )
    counts_df = task_partitions_df.distinct().selectExpr(
        "count(*)", "count(DISTINCT task)", "count(DISTINCT folder)"
    )
    num_files, num_tasks, num_partitions = counts_df.first()
    return num_files <= num_partitions + _EXTRA_FILES_PER_TASK * num_tasks


def create_partitioned_writer(
    rows: DataFrame, partition_cols: Collection[str], sort_cols: Collection[str]
) -> DataFrameWriter:
    """Create a writer. Partitioned tables are large, so they are sorted by key to compress IDs and timestamps well."""
    if not partition_cols:
        return rows.write
    return (
        rows.sortWithinPartitions(*partition_cols, *sort_cols)
        .write.options(**_COMPACT_FILES)
        .partitionBy(*partition_cols)
    )


def parse_partition_value(partition_dir: str, partition_col: str) -> int | None:
    match = re.search(rf"{partition_col}=(-?\d+)", partition_dir)
    return int(match[1]) if match else None


def prune_partitions(
    partition_dirs: Iterable[str], partition_col: str, values: Collection[int]
) -> list[str]:
    """Return the directories that may contain rows whose `partition_col` is in `values`."""
    allowed_values = {None, *values}
    return [
        path
        for path in partition_dirs
        if parse_partition_value(path, partition_col) in allowed_values
    ]


def get_derivable_partition_spec(
    layout: PartitionSpec, table: Table, columns: Collection[str]
) -> PartitionSpec:
    """Return the subset of the partition spec that can be computed from `columns` alone."""
    missing_cols = table.fields.keys() - set(columns)
    return {
        name: sql
        for name, sql in layout.items()
        if missing_cols.isdisjoint(re.findall(r"\w+", sql))
    }
