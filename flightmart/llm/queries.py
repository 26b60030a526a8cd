"""Predefined corpus queries with the signature `(spark, data_dir)`, and the corpus preparation settings.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, quality) and
`embeddings.parquet` (vec_id, embedding).
"""

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size

from flightmart.folders import materialize
from flightmart.llm.byte_network import ByteNetwork
from flightmart.llm.documents import batched_udf, use_small_batches
from flightmart.llm.licenses import scan_licenses
from flightmart.llm.line_dedup import remove_boilerplate
from flightmart.llm.mixing import TemperatureTarget, mix, with_tokens_and_topic
from flightmart.llm.near_dedup import near_duplicate_groups
from flightmart.llm.odd_sketches import ShingleSimilarity
from flightmart.llm.quality_classifier import (
    is_held_out,
    score_quality,
    train_quality_classifier,
)
from flightmart.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    rule_ablations,
    evaluate_rules,
)
from flightmart.llm.repeated_spans import remove_repeated_spans
from flightmart.llm.tokenization import (
    Vocabulary,
    decode_tokens,
    encode_texts,
    load_vocabulary,
)
from flightmart.llm.top_k import quantize, top_inner_products

MIN_QUALITY_SCORE = 0.3
MIXTURE_TARGETS = {
    "source": TemperatureTarget(0.5),
    "lang": TemperatureTarget(0.7),
    "topic": TemperatureTarget(0.5),
}
MIXTURE_TOKEN_SHARE = 0.6
VOCABULARY_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labels outside the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_classifier(read_corpus_table(spark, data_dir), labels)


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and return every document with its removed spans."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_removed_words", "removed_spans")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the documents, downweighting large sources, languages and topics."""
    return mix(
        with_tokens_and_topic(read_corpus_table(spark, data_dir)),
        MIXTURE_TARGETS,
        MIXTURE_TOKEN_SHARE,
    )


def boilerplate_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, dropped boilerplate line count and the SHA-256 of its remaining text."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share at least 80% of four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), ShingleSimilarity(shingle_words=4)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact license name matches (the baseline), all license labels, best score and spans."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.withColumn(
        "names", expr("filter(license_spans, span -> span.exact)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(license_labels, ',') AS labels",
        "license_score AS score",
        "license_spans",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails the base policy and whether the current policy keeps it."""
    decisions = apply_policy(
        materialize(evaluate_rules(read_corpus_table(spark, data_dir)))
    )
    base_failed = (~BASE_POLICY.keeps(col("failed_bits"))).alias("base_failed")
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_columns = ("failed_bits", "failed_rules", "policy_version")
    return decisions.select(
        "doc_id", *metric_columns, base_failed, "kept", *reason_columns
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, count the failing documents and how much more the current policy would keep without it."""
    return rule_ablations(evaluate_rules(read_corpus_table(spark, data_dir)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top five other vectors by quantized inner product."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    scored = score_quality(
        read_corpus_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    score = col("quality_score")
    predicted = (score >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_corpus_vocabulary(tokenizer_dir)
    decoded = decode_tokens(
        encode_texts(read_corpus_table(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        batched_udf(_digest_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def _digest_ids(ids: np.ndarray) -> str:
    return hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()
