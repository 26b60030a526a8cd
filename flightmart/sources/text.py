"""Reader that loads raw text files as numbered lines, the input format for all file parsers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flightmart.folders import materialize
from flightmart.operators.lookups import lookup


@dataclass(frozen=True)
class TextFiles:
    """A source of UTF-8 files with LF line endings. `path` is a file, a directory or a glob."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Return `line_id`, `file_name`, `line_no` and `line_text` for every line, including empty lines.

        Large files are read in parallel blocks. A first pass counts the lines per block to compute each block's line
        offset, so no file has to go through a single task. IDs are generated directly on the scan, whose order is
        deterministic, so they are stable across later passes and task retries.
        """
        lines_df = spark.read.text(self.path, lineSep="\n").selectExpr(
            "monotonically_increasing_id() + 1 AS line_id",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block_start",
            "concat_ws(' ', _metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS block",
            "value AS line_text",
        )
        blocks_df = lines_df.groupBy("file_name", "block_start", "block").agg(
            F.min("line_id").alias("first_id"), F.max("line_id").alias("last_id")
        )
        last_line_no = expr("sum(last_id - first_id + 1)").over(
            Window.partitionBy("file_name").orderBy("block_start")
        )
        block_offsets_df = materialize(
            blocks_df.select(
                "block", "first_id", "last_id", last_line_no.alias("last_no")
            )
        )
        line_no_expr = """if(line_id BETWEEN first_id AND last_id, last_no - (last_id - line_id),
            raise_error('the files were split differently while they were being read')) AS line_no"""
        return lookup(lines_df, block_offsets_df, "block").selectExpr(
            "line_id", "file_name", line_no_expr, "line_text"
        )
