"""Ordered window functions that stay parallel when the partition key is skewed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from flightmart.folders import materialize
from flightmart.operators.sizing import (
    find_hot_keys,
    null_safe_isin,
    shuffle_partitions,
)

_CHUNK_COLUMN = "_piece"


@dataclass(frozen=True)
class Sequences:
    """A chainable builder that adds window columns over the ordered rows of each key.

    A standard window sends all rows of a key to one task. Here that only applies to non-skewed keys (`ordinary`). Rows
    of hot keys are range-partitioned into evenly sized chunks (`pieces`). Each chunk is windowed independently, then
    combined with a carry-over value computed from one summary row per chunk. The results match a standard window.
    """

    key: str
    order: tuple[str, ...]
    ordinary: DataFrame
    pieces: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> "Sequences":
        """Create sequences partitioned by `key`. The `order` columns must uniquely order the rows within a key."""
        hot_keys = find_hot_keys(df, key)
        if not hot_keys:
            return cls(key, tuple(order), df)
        is_hot = null_safe_isin(key, hot_keys)
        # Range boundaries are resampled on every execution of a plan, so materialize to keep the chunks stable.
        chunks = df.filter(is_hot).repartitionByRange(
            shuffle_partitions(df), key, *order
        )
        return cls(
            key,
            tuple(order),
            df.filter(~is_hot),
            materialize(chunks.withColumn(_CHUNK_COLUMN, spark_partition_id())),
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.pieces is None
            else self.ordinary.unionByName(self.pieces.drop(_CHUNK_COLUMN))
        )

    def with_previous(self, name: str, columns: Sequence[str]) -> "Sequences":
        """Add a struct of `columns` from the previous row (lag), or null for a key's first row."""
        return self._with_neighbour(name, columns, lag, max_by)

    def with_next(self, name: str, columns: Sequence[str]) -> "Sequences":
        """Add a struct of `columns` from the next row (lead), or null for a key's last row."""
        return self._with_neighbour(name, columns, lead, min_by)

    def with_position(self, name: str) -> "Sequences":
        """Add the 1-based row number within each key."""
        return self._with(
            name,
            within_piece=lambda window: count("*").over(
                _cumulative_window(window, Window.currentRow)
            ),
            summary=count("*"),
            carry=lambda counts, window: F.sum(counts).over(
                _cumulative_window(window, Window.currentRow)
            )
            - counts,
            combine=lambda row_number, offset: row_number + offset,
        )

    def with_length(self, name: str) -> "Sequences":
        """Add the total row count of each key."""
        return self._with(
            name,
            within_piece=lambda window: count("*").over(
                _cumulative_window(window, Window.unboundedFollowing)
            ),
            summary=count("*"),
            carry=lambda counts, window: F.sum(counts).over(
                _cumulative_window(window, Window.unboundedFollowing)
            ),
            combine=lambda partial_count, total_count: total_count,
        )

    def with_earlier_max(self, name: str, value: Column) -> "Sequences":
        """Add the maximum non-null value over the key's preceding rows, excluding the current row."""
        return self._with(
            name,
            within_piece=lambda window: F.max(value).over(
                _cumulative_window(window, -1)
            ),
            summary=F.max(value),
            carry=lambda chunk_max, window: F.max(chunk_max).over(
                _cumulative_window(window, -1)
            ),
            combine=greatest,
        )

    def _with_neighbour(
        self,
        name: str,
        columns: Sequence[str],
        shift_fn: Callable,
        boundary_fn: Callable,
    ) -> "Sequences":
        row = struct(*columns)
        return self._with(
            name,
            within_piece=lambda window: shift_fn(row).over(window),
            summary=boundary_fn(row, struct(*self.order)),
            carry=lambda boundary_row, window: shift_fn(boundary_row).over(window),
            combine=coalesce,
        )

    def _with(
        self,
        name: str,
        within_piece: Callable[[WindowSpec], Column],
        summary: Column,
        carry: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Sequences":
        non_skewed = self.ordinary.withColumn(
            name, within_piece(Window.partitionBy(self.key).orderBy(*self.order))
        )
        if self.pieces is None:
            return replace(self, ordinary=non_skewed)

        chunk_summaries = self.pieces.groupBy(self.key, _CHUNK_COLUMN).agg(
            summary.alias("_summary")
        )
        carry_values = chunk_summaries.select(
            struct(self.key, _CHUNK_COLUMN).alias("_into"),
            carry(
                col("_summary"), Window.partitionBy(self.key).orderBy(_CHUNK_COLUMN)
            ).alias("_carried"),
        )
        partials = self.pieces.withColumn(
            name,
            within_piece(
                Window.partitionBy(self.key, _CHUNK_COLUMN).orderBy(*self.order)
            ),
        )
        # Safe to broadcast: the chunk count is at most shuffle partitions plus hot keys, regardless of data size.
        joined = partials.join(
            broadcast(carry_values), struct(self.key, _CHUNK_COLUMN) == col("_into")
        )
        chunks = joined.withColumn(name, combine(col(name), col("_carried"))).drop(
            "_into", "_carried"
        )
        return replace(self, ordinary=non_skewed, pieces=chunks)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
