"""A warehouse of Parquet tables with atomic, multi-table loads.

Parquet has no transactions, so a load writes to new directories and then commits a small manifest that lists
each table's current directories and its watermark:

    <location>/fact_flight/load_id=<id>/month_key=201503/slice_key=17/part-*.parquet
    <location>/_manifests/00000007.json

Readers use the latest manifest. An interrupted load commits nothing and is safe to retry.
Table data files are never overwritten or deleted.
"""

import json
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, isnull, lit, regexp_extract

from flightmart.folders import Folder, ScratchDir
from flightmart.operators.frames import (
    conform_to_schema,
    literal_rows,
    union_all,
    with_columns_once,
)
from flightmart.operators.key_sets import KeySet
from flightmart.operators.lookups import key_ranges, rows_with_keys
from flightmart.operators.sizing import fits_broadcast
from flightmart.schema.star import WATERMARKS, UNKNOWN_KEY
from flightmart.schema.table import MONTH_KEY, SLICE_KEY, Table
from flightmart.sources.layout import (
    PartitionSpec,
    by_folder,
    create_partitioned_writer,
    prune_partitions,
    rebalance_by_partition,
    parse_partition_value,
    get_derivable_partition_spec,
    build_partition_spec,
    with_partition_columns,
)

INITIAL_WATERMARK = datetime(1900, 1, 1)

_LOAD_ID = "load_id"
_WATERMARK_PREFIX = "mark:"
_PUBLISH_LOCK = threading.Lock()


class ConcurrentLoadError(RuntimeError):
    """Raised when another load changed the same table first. Nothing was committed, so the load is safe to retry."""


class Snapshot:
    """A point-in-time view of the warehouse tables."""

    def __init__(self, warehouse: "Warehouse", entries: Mapping[str, Any]) -> None:
        self.spark = warehouse.spark
        self.location = warehouse.location
        self.entries = dict(entries)

    def has(self, table: Table) -> bool:
        """Return whether the table has any data directories."""
        return bool(self.folders(table))

    def folders(self, table: Table) -> list[str]:
        return self.entries.get(table.name, {}).get("folders", [])

    def types(self, table: Table) -> dict[str, str]:
        """Return the stored column types, which may differ from the declared schema until the table is migrated."""
        return self.entries.get(table.name, {}).get("types", table.types)

    def layout(self, table: Table) -> PartitionSpec:
        """Return the table's partition spec, which is fixed until the table is replaced."""
        stored_layout = (
            self.entries[table.name].get("layout") if self.has(table) else None
        )
        return stored_layout or build_partition_spec(self.spark, table)

    def mark(self, table: Table) -> datetime:
        """Return the table's watermark: the timestamp of the latest source change it reflects."""
        return datetime.fromisoformat(
            self.entries.get(
                _WATERMARK_PREFIX + table.name, INITIAL_WATERMARK.isoformat()
            )
        )

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of the last micro-batch the stream applied, or -1 if there is none."""
        return self.entries.get(f"batch:{stream_name}", -1)

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to `months` (yyyymm). A table that was never loaded is empty."""
        if table is WATERMARKS:
            watermarks = {
                name.removeprefix(_WATERMARK_PREFIX): watermark
                for name, watermark in self.entries.items()
                if name.startswith(_WATERMARK_PREFIX)
            }
            return literal_rows(
                self.spark,
                table.ddl,
                [dict(zip(table.columns, row)) for row in watermarks.items()],
            )
        partition_dirs = self.folders(table)
        return self._scan(
            table,
            (
                partition_dirs
                if months is None
                else prune_partitions(partition_dirs, MONTH_KEY, months)
            ),
        )

    def _scan(self, table: Table, partition_dirs: Collection[str]) -> DataFrame:
        schema = ", ".join(
            f"{name} {type_name}" for name, type_name in self.types(table).items()
        )
        if not partition_dirs:
            return literal_rows(self.spark, schema, [])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{table.name}/{path}" for path in partition_dirs)
        )


class LoadTransaction(Snapshot):
    """An open load transaction. It reads its own writes, which are invisible to other readers until commit.

    Different tables may be written from different threads. `changes` holds the inserted, updated and deleted row
    counts that jobs report for each table, for the audit trail.
    """

    def __init__(
        self,
        warehouse: "Warehouse",
        entries: Mapping[str, Any],
        audit_keys: Mapping[Table, int],
    ) -> None:
        super().__init__(warehouse, entries)
        self.scratch = ScratchDir(self.spark)
        self.audit_keys = dict(audit_keys)
        self.changes: dict[Table, Counter[str]] = defaultdict(Counter)

    def audit_key(self, table: Table) -> int:
        return self.audit_keys.get(table, UNKNOWN_KEY)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` for reuse by later steps. The staged data is discarded when the load ends."""
        return self.scratch.materialize(rows)

    def set_mark(self, table: Table, watermark: datetime) -> None:
        self.entries[_WATERMARK_PREFIX + table.name] = watermark.isoformat()

    def set_last_batch(self, stream_name: str, batch_id: int) -> None:
        self.entries[f"batch:{stream_name}"] = batch_id

    def declare(
        self,
        table: Table,
        partition_dirs: Collection[str] = (),
        layout: PartitionSpec | None = None,
    ) -> None:
        """Set the table's manifest entry to the given directories and its declared schema."""
        defaults = {
            name: str(field.default)
            for name, field in table.fields.items()
            if field.default is not None
        }
        self.entries[table.name] = {
            "description": table.description,
            "types": table.types,
            "defaults": defaults,
            "layout": layout or self.layout(table),
            "folders": sorted(partition_dirs),
        }

    def clear(self, table: Table) -> None:
        """Truncate the table and reset its watermark."""
        self.declare(table)
        if self.mark(table) != INITIAL_WATERMARK:
            self.set_mark(table, INITIAL_WATERMARK)

    def replace(self, table: Table, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the table. Pass `gather=False` to skip the shuffle if `rows` is already clustered by partition."""
        layout = build_partition_spec(self.spark, table)
        self.declare(
            table,
            self._write(table, self._arranged(table, rows, layout, gather), layout),
            layout,
        )

    def append(self, table: Table, rows: DataFrame, gather: bool = True) -> DataFrame:
        """Append `rows` and return them as read back from storage."""
        self._require_migrated(table)
        layout = self.layout(table)
        new_dirs = self._write(
            table, self._arranged(table, rows, layout, gather), layout
        )
        self.declare(table, [*self.folders(table), *new_dirs])
        return self._scan(table, new_dirs)

    def append_screened(
        self,
        rows: DataFrame,
        accepted_table: Table,
        rejected_table: Table,
        gather: bool = True,
    ) -> None:
        """Append rows with a null `reason` to `accepted_table` and the rest to `rejected_table`, in a single pass."""
        tables = {"true": accepted_table, "false": rejected_table}
        for table in tables.values():
            self._require_migrated(table)
        rows = conform_to_schema(
            rows,
            {**rejected_table.fields, **accepted_table.fields},
            {"insert_audit_key": self.audit_key(accepted_table)},
        )
        rows = with_columns_once(rows, {"passes": isnull("reason")})

        def select_by_outcome(
            accepted_expr: str | None, rejected_expr: str | None, default_expr: str
        ) -> Column:
            return expr(
                f"if(passes, {accepted_expr or default_expr}, {rejected_expr or default_expr})"
            )

        accepted_layout = self.layout(accepted_table)
        rejected_layout = self.layout(rejected_table)
        partition_cols = {
            name: select_by_outcome(
                accepted_layout.get(name), rejected_layout.get(name), "0"
            )
            for name in {**accepted_layout, **rejected_layout}
        }
        table_specific_cols = {
            name: select_by_outcome(
                *(name if name in table.fields else None for table in tables.values()),
                "NULL",
            )
            for name in accepted_table.fields.keys() ^ rejected_table.fields.keys()
        }
        rows = rows.withColumns(partition_cols).withColumns(table_specific_cols)
        with ScratchDir(self.spark, f"{self.location}/_incoming") as staging_dir:
            rows = (
                rebalance_by_partition(rows, "passes", *partition_cols)
                if partition_cols and gather
                else rows
            )
            writer = create_partitioned_writer(
                rows, ["passes", *partition_cols], accepted_table.key
            )
            writer.parquet(f"{staging_dir.path}/rows")
            for outcome_dir in staging_dir.names("rows/passes=*"):
                table, load_dir = (
                    tables[outcome_dir.rpartition("=")[2]],
                    _new_load_dir_name(),
                )
                staging_dir.hand_over(
                    outcome_dir, f"{self.location}/{table.name}/{load_dir}"
                )
                self.declare(
                    table,
                    [
                        *self.folders(table),
                        *self._written_folders(table, load_dir, partition_cols),
                    ],
                )

    def matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys_df` on all of its columns (a semi join)."""
        partition_dirs, range_filter, keys_df = self._narrow_search(table, keys_df)
        return rows_with_keys(
            self._scan(table, partition_dirs).filter(range_filter),
            keys_df,
            _get_salt_column(table, keys_df),
        )

    def candidates(self, table: Table, keys_df: DataFrame) -> tuple[DataFrame, KeySet]:
        """Return a superset of the `matching` rows without a shuffle, and the `KeySet` to remove false positives."""
        partition_dirs, range_filter, keys_df = self._narrow_search(table, keys_df)
        key_set = KeySet.of(keys_df, self.stage)
        return (
            key_set.candidates(self._scan(table, partition_dirs).filter(range_filter)),
            key_set,
        )

    def merge(self, table: Table, rows: DataFrame, delete_keys_df: DataFrame) -> None:
        """Delete the stored rows that match `delete_keys_df` and insert `rows`.

        Only directories that contain a matching row are rewritten. Their remaining rows are copied without a shuffle,
        except for false positives from the filter of a large `KeySet`.
        """
        self._require_migrated(table)
        layout, affected_dirs = self.layout(table), set()
        rows = self._arranged(table, rows, layout)
        partition_dirs, range_filter, delete_keys_df = self._narrow_search(
            table, delete_keys_df
        )
        if partition_dirs:
            key_set = KeySet.of(delete_keys_df, self.stage)
            salt_col = _get_salt_column(table, delete_keys_df)
            candidates_df = (
                self._scan(table, partition_dirs)
                .selectExpr("*", "_metadata.file_path AS file")
                .filter(range_filter)
            )
            matched_df = key_set.matches(candidates_df, salt_col)
            affected_dirs = set(
                matched_df.agg(
                    collect_set(regexp_extract("file", f".*/({_LOAD_ID}=.*)/", 1))
                ).first()[0]
            )
            unshuffled_df, shuffled_df = (
                with_partition_columns(df, layout)
                for df in key_set.misses(self._scan(table, affected_dirs), salt_col)
            )
            rows = union_all(
                [unshuffled_df, rows]
                if key_set.is_small
                else [unshuffled_df, rebalance_by_partition(shuffled_df, *layout), rows]
            )
        self.declare(
            table,
            [
                *set(self.folders(table)) - affected_dirs,
                *self._write(table, rows, layout),
            ],
        )

    def _narrow_search(
        self, table: Table, keys_df: DataFrame
    ) -> tuple[list[str], Column, DataFrame]:
        """Return the directories to scan for a key lookup, a row filter, and the keys (staged if needed).

        For a large or sliced table the keys are staged, because their actual size is needed to choose a broadcast.
        The staged keys then drive partition pruning, and their min/max range enables Parquet data skipping.
        """
        partition_dirs = self.folders(table)
        is_sliced = (
            len({parse_partition_value(path, SLICE_KEY) for path in partition_dirs}) > 1
        )
        if not partition_dirs or (
            not is_sliced and fits_broadcast(self._scan(table, partition_dirs))
        ):
            return partition_dirs, lit(True), keys_df
        keys_df = self.stage(keys_df)
        for partition_col, sql in get_derivable_partition_spec(
            self.layout(table), table, keys_df.columns
        ).items():
            partition_dirs = prune_partitions(
                partition_dirs,
                partition_col,
                keys_df.selectExpr(f"collect_set({sql})").first()[0],
            )
        return partition_dirs, key_ranges(keys_df), keys_df

    def _require_migrated(self, table: Table) -> None:
        if self.types(table) != table.types:
            raise ValueError(
                f"{table.name} is stored under another schema; migrate it first"
            )

    def _arranged(
        self, table: Table, rows: DataFrame, layout: PartitionSpec, gather: bool = True
    ) -> DataFrame:
        rows = conform_to_schema(
            rows, table.fields, defaults={"insert_audit_key": self.audit_key(table)}
        )
        return (
            by_folder(rows, layout) if gather else with_partition_columns(rows, layout)
        )

    def _write(
        self, table: Table, rows: DataFrame, partition_cols: Collection[str]
    ) -> list[str]:
        load_dir = _new_load_dir_name()
        create_partitioned_writer(rows, partition_cols, table.key).parquet(
            f"{self.location}/{table.name}/{load_dir}"
        )
        return self._written_folders(table, load_dir, partition_cols)

    def _written_folders(
        self, table: Table, load_dir: str, partition_cols: Collection[str]
    ) -> list[str]:
        pattern = "/".join([load_dir, *(f"{name}=*" for name in partition_cols)])
        return Folder(self.spark, f"{self.location}/{table.name}").names(pattern)


class Warehouse:
    """Tables stored under one root location. Supports one writing application at a time and any number of readers."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._manifests = Folder(spark, f"{self.location}/_manifests")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that lasts until the application ends."""
        return cls(spark, ScratchDir(spark).path)

    def snapshot(self) -> Snapshot:
        return Snapshot(self, self._newest_manifest()[1])

    def has(self, table: Table) -> bool:
        return self.snapshot().has(table)

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        return self.snapshot().read(table, months)

    @contextmanager
    def load(
        self, audit_keys: Mapping[Table, int] | None = None
    ) -> Iterator[LoadTransaction]:
        """Open a load transaction, and commit its tables and watermarks atomically if the block succeeds.

        Rows added to a table are stamped with its entry in `audit_keys`, or with `UNKNOWN_KEY` if it has none.
        """
        _, base_entries = self._newest_manifest()
        load = LoadTransaction(self, base_entries, audit_keys or {})
        try:
            yield load
            changes = {
                name: entry
                for name, entry in load.entries.items()
                if entry != base_entries.get(name)
            }
            if changes:
                self._publish(base_entries, changes)
        finally:
            load.scratch.discard()

    def _newest_manifest(self) -> tuple[int, dict[str, Any]]:
        name = self._manifests.last("*.json")
        return (
            (
                int(name.removesuffix(".json")),
                json.loads(self._manifests.read_text(name)),
            )
            if name
            else (0, {})
        )

    def _publish(
        self, base_entries: Mapping[str, Any], changes: Mapping[str, Any]
    ) -> None:
        with _PUBLISH_LOCK:
            version, latest_entries = self._newest_manifest()
            conflicts = [
                name
                for name in changes
                if latest_entries.get(name) != base_entries.get(name)
            ]
            if conflicts:
                raise ConcurrentLoadError(
                    f"changed by another load: {', '.join(conflicts)}"
                )
            self._manifests.create_text(
                f"{version + 1:08d}.json",
                json.dumps({**latest_entries, **changes}, indent=1),
            )


def _new_load_dir_name() -> str:
    return f"{_LOAD_ID}={uuid.uuid4().hex}"


def _get_salt_column(table: Table, keys_df: DataFrame) -> str | None:
    """Return the first table key column not in `keys_df`, if any, for salting rows that share a join key."""
    return next((name for name in table.key if name not in keys_df.columns), None)
