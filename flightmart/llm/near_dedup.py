"""Near-duplicate detection: find candidates with MinHash LSH, filter by odd sketch, then verify on full shingle sets.

A long passage shared by many texts fills LSH buckets with false positives. To avoid an all-pairs comparison, the search
is repeated on those documents using rare shingles instead of bands as the blocking keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    row_number,
    xxhash64,
)

from flightmart.folders import ScratchDir, materialize
from flightmart.llm.documents import batched_udf, temp_column_name, text_bytes
from flightmart.llm.graphs import connected_components
from flightmart.llm.group_links import (
    LinkResult,
    link_within_groups,
    write_group_members,
)
from flightmart.llm.odd_sketches import ShingleSimilarity
from flightmart.llm.rare_shingles import rare_shingle_keys
from flightmart.llm.skew import many_to_one_join, with_group_aggregates
from flightmart.operators.lookups import lookup

_FINGERPRINT_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
)


def near_duplicate_groups(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return one row per doc_id with `n_shingles`, `component_id` (the lowest connected ID) and a `kept` flag.

    Every link is verified on full shingle sets. Texts that are null or have no words get no shingles or links; long
    texts are never truncated. Rows that share an ID count as one document, with the links of all its texts and the size
    of the largest set. Rows with a null ID are excluded. Other columns are ignored. Empty input returns no rows.
    """
    fingerprint_udf = batched_udf(similarity.fingerprint, _FINGERPRINT_SCHEMA)
    texts = documents.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint").alias("doc_id"), "text"
    )
    with ScratchDir(documents.sparkSession) as scratch:
        fingerprints = texts.select(
            "doc_id", fingerprint_udf(text_bytes()).alias("print")
        ).select("doc_id", "print.*")
        fingerprints = scratch.materialize(fingerprints)

        # Among documents with identical shingle sets, search only the lowest ID and link the rest directly to it.
        non_empty = fingerprints.filter("n_shingles > 0")
        representatives = scratch.materialize(_deduplicate_by_digest(non_empty))
        digest_hubs = representatives.selectExpr("digest", "doc_id AS hub")
        exact_links = many_to_one_join(
            non_empty.select("doc_id", "digest"), digest_hubs, ["digest"], "inner"
        ).drop("digest")

        components = connected_components(
            _find_verified_links(
                texts, representatives, similarity, scratch
            ).unionByName(exact_links),
            scratch,
        )
        shingle_counts = fingerprints.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        groups = shingle_counts.join(
            components.withColumnRenamed("node", "doc_id").hint("merge"),
            "doc_id",
            "left",
        )
        return materialize(
            groups.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(root, doc_id) AS component_id",
                "root IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the document with the lowest ID in each group of `near_duplicate_groups`, with all its columns.

    Among rows that share an ID, the one whose text sorts last is kept. All rows with a null ID are kept.
    """
    duplicate_id_col = temp_column_name()
    rank_col = temp_column_name()
    duplicates = (
        near_duplicate_groups(documents, similarity)
        .filter("NOT kept")
        .selectExpr(f"doc_id AS {duplicate_id_col}")
    )
    return (
        documents.filter(isnotnull("doc_id"))
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy("doc_id").orderBy(desc("text"))),
        )
        .filter(col(rank_col) == 1)
        .drop(rank_col)
        .join(
            duplicates.hint("merge"),
            col("doc_id") == col(duplicate_id_col),
            "left_anti",
        )
        .union(documents.filter(isnull("doc_id")))
    )


def _deduplicate_by_digest(fingerprints: DataFrame) -> DataFrame:
    shared_cols = [first(name).alias(name) for name in ("bands", "sketch")]
    return fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *shared_cols
    )


def _find_verified_links(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: ShingleSimilarity,
    scratch: ScratchDir,
) -> DataFrame:
    """Return enough verified links to connect all representatives that are near-duplicates of each other."""
    shingle_set_udf = batched_udf(similarity.shingle_set, "binary")

    def find_links(keys: DataFrame, exhaustive: bool) -> LinkResult:
        candidates = write_group_members(
            _build_candidate_buckets(keys, representatives), scratch
        )
        sketch_result = link_within_groups(
            candidates, similarity.compare_sketches, scratch, exhaustive
        )
        to_verify = lookup(
            texts,
            _build_verification_groups(candidates, sketch_result.links, scratch),
            "doc_id",
            "inner",
        )
        to_verify = write_group_members(
            to_verify.withColumn("payload", shingle_set_udf(text_bytes())), scratch
        )
        verified_result = link_within_groups(
            to_verify, similarity.compare_sets, scratch, exhaustive
        )
        return LinkResult(
            verified_result.links,
            sketch_result.loose.unionByName(verified_result.loose),
        )

    lsh_result = find_links(
        representatives.select("doc_id", explode("bands").alias("key")),
        exhaustive=False,
    )
    unresolved = scratch.materialize(lsh_result.loose.distinct())
    if unresolved.isEmpty():
        return lsh_result.links
    keys = rare_shingle_keys(
        lookup(texts, unresolved, "doc_id", "inner"), similarity, scratch
    )
    return lsh_result.links.unionByName(find_links(keys, exhaustive=True).links)


def _build_candidate_buckets(keys: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return documents that share a `key` with another, with their buckets as `groups` and their sketch as `payload`.

    A bucket's ID is a hash of its members, so the same documents colliding on many keys are compared only once. The
    document with the most collisions has the highest `centrality`.
    """
    buckets = with_group_aggregates(
        keys, ["key"], {"size": count("*"), "bucket": bit_xor(xxhash64("doc_id"))}
    )
    return (
        buckets.filter("size > 1")
        .groupBy("doc_id")
        .agg(collect_set("bucket").alias("groups"), F.sum("size").alias("centrality"))
        .join(
            representatives.selectExpr("doc_id", "sketch AS payload").hint("merge"),
            "doc_id",
        )
    )


def _build_verification_groups(
    candidates: DataFrame, sketch_links: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Assign each document a few `groups`, such that any pair whose sketches match in a bucket shares a group.

    Hubs from different bands mostly represent the same documents. Each hub is therefore merged into the lowest hub it
    is linked to, so that a full shingle set is shuffled roughly once instead of once per band.
    """
    distinct_links = scratch.materialize(sketch_links.distinct())
    hub_groups = (
        distinct_links.groupBy("doc_id")
        .agg(F.min("hub").alias("group"))
        .withColumnRenamed("doc_id", "hub")
    )
    regrouped = many_to_one_join(distinct_links, hub_groups, ["hub"], "inner")
    groups = regrouped.groupBy("doc_id").agg(collect_set("group").alias("groups"))
    return scratch.materialize(
        groups.join(candidates.select("doc_id", "centrality").distinct(), "doc_id")
    )
