"""Find connected members within each group, without materializing all pairs or sending a large group to one task.

A group that fits in one block is compared in a single task. In a larger group, each member is first compared with the
most central member, the pivot, without colocating the group. Members that match it (`followers`) are already connected,
so a group of near-duplicates costs one comparison per member. Only the remaining outliers (`strays`) are compared with
all other members, one tile (pair of blocks) at a time. The cost is linear in group size as long as outliers are few.
A group with thousands of outliers (a `loose` group) can be returned to the caller to be split further.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched as in_batches
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    when,
)

from flightmart.folders import ScratchDir
from flightmart.llm.documents import batched_udf
from flightmart.operators.lookups import lookup
from flightmart.operators.sizing import shuffle_partitions

Comparison = Callable[[Sequence[bytes]], np.ndarray]

# The block size is the average bytes per shuffle partition, clamped to these limits. Each member counts as at least
# _MEMBER_BYTES, which caps the members per block and therefore the size of the comparison matrix.
_MIN_BLOCK_BYTES = 256 << 10
_MAX_BLOCK_BYTES = 4 << 20
_MEMBER_BYTES = 4 << 10

# Each member is compared with all outliers, so this caps the work per member. Groups whose outliers exceed it are loose.
_MAX_STRAY_BYTES = 4 * _MAX_BLOCK_BYTES

_LINKS_PER_BATCH = 50_000


class LinkResult(NamedTuple):
    """`links` holds (`doc_id`, `hub`) edges; `loose` holds the `doc_id` of every member of an unresolved group."""

    links: DataFrame
    loose: DataFrame


def write_group_members(items: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Explode `groups` and materialize one row per item and group.

    Each item has a `doc_id`, a binary `payload` to compare, and a `centrality` that is highest for the best pivot.
    """
    weight = greatest(length("payload"), lit(_MEMBER_BYTES)).alias("weight")
    group = explode("groups").alias("group")
    return scratch.materialize(
        items.select(group, "doc_id", "centrality", "payload", weight)
    )


def link_within_groups(
    members: DataFrame, compare: Comparison, scratch: ScratchDir, finish_loose: bool
) -> LinkResult:
    """Link documents to representatives (hubs) so that any two matching members of a group share a hub.

    `members` is the output of `write_group_members`, and `compare` returns the pairwise match matrix for a sequence of
    payloads. A document is transitively connected to each of its hubs, and every hub links to itself. If `finish_loose`
    is false, a group with too many outliers is compared only with its pivot and all its members are returned in `loose`.
    """
    bytes_per_partition = (
        members.agg(F.sum("weight")).first()[0] or 0
    ) // shuffle_partitions(members)
    block_bytes = min(max(bytes_per_partition, _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES)

    sizes = members.groupBy("group").agg(
        expr("sum(weight) AS total"), expr("max_by(doc_id, centrality) AS pivot")
    )
    large_groups = scratch.materialize(
        sizes.filter(col("total") > block_bytes).drop("total")
    )
    members = lookup(members, large_groups, "group", spread_by="doc_id")
    tiles = members.filter("pivot IS NULL").selectExpr(
        "group", "0L AS tile", "true AS stray", "doc_id", "payload"
    )
    if large_groups.isEmpty():
        return LinkResult(
            _link_tiles(tiles, compare), members.select("doc_id").filter(lit(False))
        )

    flagged = scratch.materialize(
        _compare_to_pivots(members.filter("pivot IS NOT NULL"), compare, scratch)
    )
    pivot_links = flagged.filter("NOT stray").selectExpr("doc_id", "pivot AS hub")
    counted = lookup(
        flagged,
        scratch.materialize(_block_counts(flagged, block_bytes)),
        "group",
        "inner",
        spread_by="doc_id",
    )
    is_tiled = lit(finish_loose) | (col("strays") * block_bytes <= _MAX_STRAY_BYTES)
    links = _link_tiles(
        tiles.unionByName(_stray_tiles(counted.filter(is_tiled))), compare
    )
    return LinkResult(
        links.unionByName(pivot_links), counted.filter(~is_tiled).select("doc_id")
    )


def _compare_to_pivots(
    members: DataFrame, compare: Comparison, scratch: ScratchDir
) -> DataFrame:
    def is_outlier(payload: bytes, pivot_payload: bytes) -> bool:
        return not compare([payload, pivot_payload])[0, 1]

    pivots = (
        members.filter("doc_id = pivot")
        .groupBy("group")
        .agg(F.max("payload").alias("pivot_payload"))
    )
    pairs = lookup(members, scratch.materialize(pivots), "group", spread_by="doc_id")
    return pairs.withColumn(
        "stray", batched_udf(is_outlier, "boolean")("payload", "pivot_payload")
    ).drop("pivot_payload")


def _block_counts(members: DataFrame, block_bytes: int) -> DataFrame:
    """For each group with outliers, count the blocks needed for outliers (`strays`) and pivot matches (`followers`)."""

    def count_blocks(condition: Column) -> Column:
        return least(
            ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_bytes),
            count_if(condition),
        )

    is_outlier = col("stray")
    counts = members.groupBy("group").agg(
        count_blocks(is_outlier).alias("strays"),
        count_blocks(~is_outlier).alias("followers"),
    )
    return counts.filter("strays > 0")


def _stray_tiles(counted: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its block. Members that match the pivot use the pivot's id."""
    block_id_expr = """if(stray, pmod(xxhash64(doc_id, payload), strays),
        strays + pmod(xxhash64(doc_id, payload), followers)) AS own"""
    return (
        counted.selectExpr("*", block_id_expr)
        .selectExpr(
            "*",
            "explode(sequence(0L, if(stray, strays + followers, strays) - 1)) AS other",
        )
        .filter("other != own")
        .selectExpr(
            "group",
            "least(own, other) * (strays + followers) + greatest(own, other) AS tile",
            "stray",
            "if(stray, doc_id, pivot) AS doc_id",
            "payload",
        )
    )


def _link_tiles(tiles: DataFrame, compare: Comparison) -> DataFrame:
    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        links = (
            link
            for _, tile in groupby(rows, itemgetter(0, 1))
            for link in _spanning_links(
                list(dict.fromkeys(row[-2:] for row in tile)), compare
            )
        )
        for link_batch in in_batches(links, _LINKS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(ids, pa.int64()) for ids in zip(*link_batch)],
                names=["doc_id", "hub"],
            )

    # Sort pivot matches first so that the pivot becomes the hub of every outlier connected to one of them.
    sorted_tiles = tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "stray", "doc_id"
    )
    return sorted_tiles.mapInArrow(link_tiles, "doc_id bigint, hub bigint")


def _spanning_links(
    members: list[tuple[int, bytes]], compare: Comparison
) -> set[tuple[int, int]]:
    """Link each member to the first member of its connected component, skipping singletons."""
    ids, payloads = zip(*members)
    matches = compare(payloads)
    hubs = matches.argmax(axis=1).astype(np.int32)
    while hubs.any():
        min_hubs = np.where(matches, hubs, len(ids)).min(axis=1)
        if np.array_equal(min_hubs, hubs):
            break
        hubs = min_hubs[min_hubs]
    links = [(member, hub) for member, hub in enumerate(hubs.tolist()) if member != hub]
    return {(ids[node], ids[hub]) for member, hub in links for node in (member, hub)}
