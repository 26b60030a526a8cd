"""Generate blocking keys from rare shingles to split large groups of similar texts, such as pages from one template.

This is prefix and positional filtering (Xiao et al., 2008), which has no false negatives. Shingles are ordered
globally, rarest first. Two sets share nothing before their first common shingle, so both must have enough shingles
from that position on to reach the similarity threshold.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, row_number, size

from flightmart.folders import ScratchDir
from flightmart.llm.documents import ROW_KEY, batched_udf, row_key, text_bytes
from flightmart.llm.odd_sketches import ShingleSimilarity
from flightmart.llm.skew import with_group_aggregates


def rare_shingle_keys(
    documents: DataFrame, similarity: ShingleSimilarity, scratch: ScratchDir
) -> DataFrame:
    """Return `doc_id` and blocking `key` rows such that any two similar documents share at least one key."""

    def hash_shingles(text: bytes) -> np.ndarray:
        return np.frombuffer(similarity.shingle_set(text), np.int64)

    deduped = documents.select(*row_key(), "text").dropDuplicates(list(ROW_KEY))
    sets = scratch.materialize(
        deduped.select(
            *ROW_KEY,
            batched_udf(hash_shingles, "array<bigint>")(text_bytes()).alias("set"),
        )
    )
    shingles = sets.select(*ROW_KEY, size("set").cast("bigint").alias("size"), "set")
    shingles = shingles.select(*ROW_KEY, "size", explode("set").alias("key"))

    # `room` is the size of the largest set that can still match if this is the first shared shingle.
    min_percent = similarity.min_percent
    by_frequency = Window.partitionBy(*ROW_KEY).orderBy(desc("holders"), "key")
    prefix_shingles = (
        with_group_aggregates(shingles, ["key"], {"holders": count("*")})
        .filter("holders > 1")
        .withColumn("remaining", row_number().over(by_frequency).cast("bigint"))
        .filter(f"100 * remaining >= {min_percent} * size")
        .selectExpr(
            "doc_id",
            "key",
            "size",
            f"{100 + min_percent} * remaining div {min_percent} - size AS room",
        )
    )
    size_bounds = {"least_size": F.min("size"), "most_room": F.max("room")}
    with_bounds = with_group_aggregates(
        scratch.materialize(prefix_shingles), ["key"], size_bounds
    )
    return scratch.materialize(
        with_bounds.filter("least_size <= room AND size <= most_room").select(
            "doc_id", "key"
        )
    )
