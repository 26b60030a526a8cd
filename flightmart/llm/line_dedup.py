"""Boilerplate line removal using leveled sorted runs of line hashes. Runs entirely in the JVM.

A run is a table of line keys, each with its document count and the ID of the document that retains the line. Runs are
bucketed and sorted by key, so they can be sort-merge joined with a batch, or merged together, without being shuffled.
"""

import json
import string
import uuid
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from flightmart.folders import Folder, ScratchDir, materialize
from flightmart.llm.documents import (
    ROW_KEY,
    row_key,
    temp_column_name,
    join_annotations,
)
from flightmart.llm.skew import many_to_one_join
from flightmart.operators.frames import literal_rows, union_all, with_columns_once
from flightmart.operators.joins import equi_join
from flightmart.operators.sizing import shuffle_partitions

_RUN_SCHEMA = "key binary, n_documents bigint, keeper bigint"


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a line as boilerplate.

    A line is boilerplate if its key has at least `min_length` code points and occurs in at least `min_documents`
    documents. The key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased.
    """

    min_length: int = 20
    min_documents: int = 3

    def hash_lines(self, documents: DataFrame) -> DataFrame:
        """Return one row per line: the row key, a zero-based `line_no` and a 128-bit `key` (null for short lines)."""
        stripped = btrim("line", lit(string.whitespace)).alias("line")
        lines = documents.select(*row_key(), _split_lines().alias("lines"))
        lines = lines.select(
            *ROW_KEY, posexplode("lines").alias("line_no", "line")
        ).withColumn("line", stripped)
        # On ASCII input, `lower` is equivalent to `translate` and many times faster.
        lowercased = when(
            length("line") == octet_length("line"), lower("line")
        ).otherwise(translate("line", string.ascii_uppercase, string.ascii_lowercase))
        key = when(
            length("line") >= self.min_length,
            unhex(substring(sha2(lowercased, 256), 1, 32)),
        )
        return lines.select(*ROW_KEY, "line_no", key.alias("key"))


class LineIndex:
    """Persistent index of the lines in all ingested batches. Supports only one writer application at a time.

    Each batch adds a level-0 run, and `fan_in` runs at one level are compacted into one run at the next. A small state
    file listing the active runs is committed last, so an interrupted batch has no effect and can be retried. Choose
    `buckets` for the eventual index size; it defaults to the shuffle partition count and cannot be changed later.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rule: BoilerplateRule = BoilerplateRule(),
        fan_in: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("a compaction needs at least two runs")
        self.spark = spark
        self.location = location.rstrip("/")
        self.rule = rule
        self.fan_in = fan_in
        self._states = Folder(spark, f"{self.location}/_states")
        self._no_keys = literal_rows(spark, _RUN_SCHEMA, [])
        latest_file = self._states.last("*.json")
        initial_state = {
            "rule": asdict(rule),
            "buckets": buckets or shuffle_partitions(self._no_keys),
            "batch": -1,
            "runs": {},
        }
        self._state: dict[str, Any] = (
            json.loads(self._states.read_text(latest_file))
            if latest_file
            else initial_state
        )
        if self._state["rule"] != asdict(rule):
            raise ValueError(f"the index was built for {self._state['rule']}")

    @property
    def levels(self) -> dict[str, int]:
        """The level of each active run, keyed by folder name. All other run folders can be cleaned up."""
        return dict(self._state["runs"])

    def deduplicate(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of new documents and clean it as `remove_boilerplate` would, given all documents seen so far.

        Batch IDs must increase. Replaying a batch leaves the index unchanged, so this is safe in `foreachBatch`.
        """
        with ScratchDir(self.spark) as scratch:
            lines = scratch.materialize(self.rule.hash_lines(batch))
            self.add(lines, batch_id)
            return self.clean(batch, lines)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Write the keys of hashed `lines` as a new run, skipping known boilerplate whose `keeper` is unchanged."""
        if batch_id <= self._state["batch"]:
            return
        key_counts = (
            lines.filter("key IS NOT NULL AND doc_id IS NOT NULL")
            .groupBy("key")
            .agg(
                count_distinct("doc_id").alias("n_documents"),
                F.max("doc_id").cast("bigint").alias("keeper"),
            )
        )
        key_counts = key_counts.repartition(self._state["buckets"], "key")
        updates = equi_join(
            key_counts,
            self._boilerplate().hint("merge"),
            ["key"],
            "left_anti",
            expr("keeper <= holder"),
        )
        runs, level = {**self.levels, self._write_run(updates): 0}, 0
        while (
            len(level_runs := [run for run in runs if runs[run] == level])
            >= self.fan_in
        ):
            level += 1
            runs = {run: runs[run] for run in runs if run not in level_runs} | {
                self._write_run(self._merge(level_runs)): level
            }
        state = {**self._state, "batch": batch_id, "runs": runs}
        self._states.create_text(f"{batch_id:020d}.json", json.dumps(state))
        self._state = state

    def clean(self, documents: DataFrame, lines: DataFrame) -> DataFrame:
        """Rebuild documents from their materialized, hashed `lines`, dropping those indexed as boilerplate."""
        keyed_lines = lines.filter("key IS NOT NULL")
        retained_lines = many_to_one_join(
            keyed_lines,
            self._boilerplate(),
            ["key"],
            "left_anti",
            expr("NOT doc_id <=> holder"),
        )
        retained_lines = retained_lines.unionByName(lines.filter("key IS NULL"))
        annotations = materialize(
            retained_lines.groupBy(*ROW_KEY).agg(
                expr("sort_array(collect_set(line_no)) AS note")
            )
        )

        annotation_col = temp_column_name()
        lines_col = temp_column_name()
        annotated = with_columns_once(
            join_annotations(documents, annotations, annotation_col),
            {lines_col: _split_lines()},
        )
        retained_indices = coalesce(annotation_col, array().cast("array<int>"))
        text = array_join(
            transform(retained_indices, lambda line_no: col(lines_col)[line_no]), "\n"
        )
        counts = {
            "n_lines": size(lines_col).cast("bigint"),
            "n_dropped": (size(lines_col) - size(retained_indices)).cast("bigint"),
        }
        return annotated.withColumns(
            {"text": when(isnotnull("text"), text), **counts}
        ).drop(annotation_col, lines_col)

    def _boilerplate(self) -> DataFrame:
        keys = self._merge(list(self.levels)) if self.levels else self._no_keys
        return keys.filter(col("n_documents") >= self.rule.min_documents).selectExpr(
            "key", "keeper AS holder"
        )

    def _merge(self, runs: list[str]) -> DataFrame:
        # The filter is always true but required: in Spark 4.1, a union of unfiltered scans reports its buckets as
        # aligned when they are not.
        combined = union_all(
            self._read_run(run).filter("n_documents > 0") for run in runs
        )
        return combined.groupBy("key").agg(
            F.sum("n_documents").alias("n_documents"), F.max("keeper").alias("keeper")
        )

    # Spark supports bucketing only through its catalog. The tables are external, so dropping one keeps its files.

    def _write_run(self, keys: DataFrame) -> str:
        run = f"line_run_{uuid.uuid4().hex}"
        buckets = self._state["buckets"]
        writer = (
            keys.repartition(buckets, "key")
            .write.bucketBy(buckets, "key")
            .sortBy("key")
        )
        writer.saveAsTable(run, format="parquet", path=f"{self.location}/{run}")
        self.spark.sql(f"DROP TABLE {run}")
        return run

    def _read_run(self, run: str) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        path = f"{self.location}/{run}".replace("'", r"\'")
        bucket_spec = (
            f"CLUSTERED BY (key) SORTED BY (key) INTO {self._state['buckets']} BUCKETS"
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{path}'"
        )
        keys = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return keys


def remove_boilerplate(
    documents: DataFrame, rule: BoilerplateRule = BoilerplateRule(), batches: int = 4
) -> DataFrame:
    """Remove each boilerplate line from `text`, retaining it only in the highest doc_id that contains it.

    The corpus is loaded into a temporary `LineIndex` in `batches` batches and cleaned after the last one, so the result
    does not depend on the batch count. All rows are returned, with `n_lines` (before removal) and `n_dropped`.

    A null or empty text counts as one empty line and is unchanged; long texts are never truncated. Rows that share an
    ID count as one document. Rows with a null ID are not counted but still have boilerplate removed. Other columns
    are preserved unless an added column has the same name. Empty input returns no rows.
    """
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch:
        hashed_lines = rule.hash_lines(documents).withColumn(
            "batch", pmod(F.hash("doc_id"), lit(batches))
        )
        hashed_lines.write.partitionBy("batch").parquet(f"{scratch.path}/lines")
        lines = spark.read.schema(hashed_lines.schema).parquet(f"{scratch.path}/lines")
        index = LineIndex(spark, f"{scratch.path}/index", rule)
        for batch_id in range(batches):
            index.add(lines.filter(col("batch") == batch_id), batch_id)
        return index.clean(documents, lines)


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")
