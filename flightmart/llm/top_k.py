"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into shards and queries into blocks, and each (shard, block) pair is searched in a task of
bounded size. The task scans the shard as one sorted list per dimension until the score bounds determine the top k.
Each task emits only its local top k, which Spark merges into the global result for each query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from flightmart.folders import materialize

_QUERY_BATCH_SIZE = 128
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector` of floor(scale * x) per x in `embedding`. Non-finite x becomes null."""

    def quantize_component(component: Column) -> Column:
        return when(
            F.abs(component) < math.inf, floor(component.cast("double") * scale)
        )

    return embeddings.select(
        "vec_id", transform("embedding", quantize_component).alias("vector")
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 4096,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. A query never matches the vector with its own id, ties go to
    the lower id, and all candidates are returned if there are fewer than `k`. Rows with a null id, vector or component
    are dropped, and shorter vectors are zero-padded. Ids are deduplicated by keeping the vector that sorts last.
    The result is empty if either input is empty. Other columns are ignored. Scores must fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = (
            _search_shard(shard.sort_by("vec_id"), block, k)
            if len(shard) and len(block)
            else ()
        )
        return pa.Table.from_batches(hits, _HITS_SCHEMA)

    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    num_shards = vectors.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1
    by_shard = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    by_block = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    hits = by_shard.cogroup(by_block).applyInArrow(
        search_cogroup, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def read_sorted_lists(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan each dimension's sorted list from both ends, yielding lower and upper bounds for every component.

    Both ends are needed because positive weights score highest at one end and negative weights at the other. An unread
    entry is bounded by the values at its list's two cursors. Each step reads half of the remaining entries.
    """
    sorted_indices = np.argsort(vectors, axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, sorted_indices, axis=0)
    known = np.zeros_like(vectors)
    is_read = np.zeros(vectors.shape, bool)
    start, end = 0, len(vectors)
    while start < end:
        step = (end - start + 3) // 4
        for chunk in (slice(start, start + step), slice(end - step, end)):
            np.put_along_axis(
                known, sorted_indices[chunk], sorted_values[chunk], axis=0
            )
            np.put_along_axis(is_read, sorted_indices[chunk], True, axis=0)
        start, end = start + step, end - step
        yield np.where(is_read, known, sorted_values[start - 1]), np.where(
            is_read, known, sorted_values[end]
        )


def search_top_k(
    vectors: np.ndarray, queries: np.ndarray, excluded_rows: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices and the row indices of their top `k` vectors as soon as the bounds rule out all others.

    `excluded_rows` holds each query's self-match row, or -1. That row ranks last, so it is returned if all rows are.
    """
    num_vectors = len(vectors)
    k = min(k, len(vectors))
    pending = np.arange(len(queries))
    for low, high in read_sorted_lists(vectors):
        # Scale the bounds up and subtract the row index to break ties in favour of the earlier row.
        midpoint = ((high + low) * num_vectors).T
        radius = ((high - low) * num_vectors).T
        unresolved = []
        for batch in np.array_split(
            pending, math.ceil(len(pending) / _QUERY_BATCH_SIZE)
        ):
            estimate = queries[batch] @ midpoint - np.arange(num_vectors)
            margin = abs(queries[batch]) @ radius
            with_exclusion = np.flatnonzero(excluded_rows[batch] >= 0)
            estimate[with_exclusion, excluded_rows[batch[with_exclusion]]] = -math.inf
            lower = estimate - margin
            upper = estimate + margin
            top_k_rows = np.argpartition(lower, -k, axis=1)[:, -k:]
            np.put_along_axis(upper, top_k_rows, -math.inf, axis=1)
            is_resolved = upper.max(axis=1) <= np.take_along_axis(
                lower, top_k_rows, axis=1
            ).min(axis=1)
            yield batch[is_resolved], top_k_rows[is_resolved]
            unresolved.append(batch[~is_resolved])
        pending = np.concatenate(unresolved)
        if not len(pending):
            return


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    vector_ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    matrix = _to_matrix(
        pa.concat_arrays([*shard["vector"].chunks, *block["vector"].chunks])
    )
    # Doubles multiply fastest and are exact up to 2^53. Beyond that, fall back to arbitrary-precision Python integers.
    max_bound = (
        8 * len(shard) * matrix.shape[1] * np.abs(matrix.astype(float)).max() ** 2
    )
    vectors, queries = np.split(
        matrix.astype(float if max_bound < 2**53 else object), [len(shard)]
    )
    excluded_rows = np.where(
        np.isin(query_ids, vector_ids), np.searchsorted(vector_ids, query_ids), -1
    )
    for resolved_queries, top_k_rows in search_top_k(
        vectors, queries, excluded_rows, k
    ):
        query_rows, vector_rows = (
            np.repeat(resolved_queries, top_k_rows.shape[1]),
            top_k_rows.ravel(),
        )
        query_rows, vector_rows = (
            rows[vector_rows != excluded_rows[query_rows]]
            for rows in (query_rows, vector_rows)
        )
        scores = (
            (queries[query_rows] * vectors[vector_rows]).sum(axis=1).astype(np.int64)
        )
        yield pa.record_batch(
            [query_ids[query_rows], vector_ids[vector_rows], scores], _HITS_SCHEMA
        )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _prepare_vectors(table: DataFrame) -> DataFrame:
    typed = table.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid = typed.filter(
        "vec_id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )
    return materialize(valid.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _partition_and_replicate(
    table: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row into a bucket and replicate it once for every bucket of the other input."""
    bucketed = table.withColumn(
        bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
    )
    return bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )
