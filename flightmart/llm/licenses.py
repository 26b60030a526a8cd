"""Detect license text in documents using n-gram matching and diagonal voting.

Each document's word n-grams are joined to the template n-grams. A hit at word p of a document and word q of a template
votes for the diagonal p - q, the template's implied start offset. Insertions and deletions shift later hits to nearby
diagonals, so those are merged. Each region with enough votes is then aligned with its template.
"""

from collections.abc import Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    posexplode_outer,
    struct,
)

from flightmart.folders import materialize
from flightmart.llm.documents import (
    ROW_KEY,
    batched_udf,
    row_key,
    temp_column_name,
    text_bytes,
    with_struct_fields,
    join_annotations,
)
from flightmart.llm.hashing import gram_hashes, word_hashes
from flightmart.llm.license_texts import NAMES, NOTICES, Template
from flightmart.operators.frames import literal_rows
from flightmart.operators.sizing import fits_broadcast

# Template n-grams are broadcast, so their total count is capped.
MAX_TEMPLATE_GRAMS = 1_000_000

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_SCAN_RESULT_SCHEMA = """n_words bigint, license_spans array<struct<
    first_word: bigint, last_word: bigint, label: string, exact: boolean, similarity: double, matched_words: int>>"""


class Span(NamedTuple):
    first_word: int
    last_word: int
    label: str
    exact: bool
    similarity: float
    matched_words: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = NAMES + NOTICES,
    ngram_size: int = 3,
    max_gap: int = 6,
) -> DataFrame:
    """Add `n_words`, the verified `license_spans`, their sorted distinct `license_labels` and the best `license_score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Diagonals up to `max_gap` apart
    are merged. Every occurrence of an exact template is reported. Overlaps between other spans are resolved by highest
    similarity, then longest match, then earliest position.

    Null and empty texts have no spans and a score of 0. Long texts are never truncated. Each row's result depends only
    on its text, even with null ids or duplicate rows. Other columns pass through unless an added column has the same
    name. An empty input returns no rows.
    """
    template_tokens = [
        tokenize_license_text(template.text.encode()) for template in templates
    ]
    if (
        not template_tokens
        or not all(template_tokens)
        or sum(map(len, template_tokens)) > MAX_TEMPLATE_GRAMS
    ):
        raise ValueError(
            f"every template needs a word, and together they may have {MAX_TEMPLATE_GRAMS} at most"
        )

    def verify(text: bytes, candidates: list[dict] | None) -> tuple[int, list[Span]]:
        words = tokenize_license_text(text)
        spans = (
            _align(
                templates[region["template"]],
                template_tokens[region["template"]],
                words,
                region["start"],
                region["end"],
            )
            for region in candidates or ()
        )
        return len(words), _resolve_overlapping_spans({span for span in spans if span})

    votes = _count_gram_hits(documents, template_tokens, ngram_size)
    regions = materialize(
        _find_candidate_regions(votes, templates, template_tokens, ngram_size, max_gap)
    )
    temp_col = temp_column_name()
    df = join_annotations(
        documents,
        regions,
        temp_col,
        "broadcast" if fits_broadcast(regions) else "merge",
    )
    summary = {
        "license_labels": expr("sort_array(array_distinct(license_spans.label))"),
        "license_score": expr("coalesce(array_max(license_spans.similarity), 0d)"),
    }
    return (
        with_struct_fields(
            df, batched_udf(verify, _SCAN_RESULT_SCHEMA)(text_bytes(), temp_col)
        )
        .drop(temp_col)
        .withColumns(summary)
    )


def tokenize_license_text(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _count_gram_hits(
    documents: DataFrame, template_tokens: list[list[bytes]], ngram_size: int
) -> DataFrame:
    """Count n-gram hits per row key, `template` and `diagonal`. A template shorter than `ngram_size` is one n-gram."""
    sizes = sorted({min(ngram_size, len(tokens)) for tokens in template_tokens})

    def hash_ngrams(text: bytes) -> np.ndarray:
        hashed_words = word_hashes(tokenize_license_text(text))
        ngrams = np.zeros((len(hashed_words), len(sizes)), np.uint64)
        for column, size in enumerate(sizes):
            hashes = gram_hashes(hashed_words, size)
            ngrams[: len(hashes), column] = hashes
        return ngrams.ravel().view(np.int64)

    hashed = documents.select(
        *row_key(),
        batched_udf(hash_ngrams, "array<bigint>")(text_bytes()).alias("grams"),
    )
    # With a non-outer explode, Spark would hash each text a second time to filter out empty arrays.
    ngrams = hashed.select(*ROW_KEY, posexplode_outer("grams").alias("slot", "gram"))
    hits = ngrams.join(
        broadcast(_template_grams(documents.sparkSession, template_tokens, ngram_size)),
        "gram",
    )
    diagonal = expr(f"int(slot div {len(sizes)}) - offset AS diagonal")
    return hits.groupBy(*ROW_KEY, "template", diagonal).agg(
        count_distinct("offset").alias("votes")
    )


def _template_grams(
    spark: SparkSession, template_tokens: list[list[bytes]], ngram_size: int
) -> DataFrame:
    rows = []
    for index, tokens in enumerate(template_tokens):
        ngrams = gram_hashes(word_hashes(tokens), min(ngram_size, len(tokens))).view(
            np.int64
        )
        rows += [
            {"gram": ngram, "template": index, "offset": offset}
            for offset, ngram in enumerate(ngrams.tolist())
        ]
    return literal_rows(spark, "gram bigint, template int, offset int", rows)


def _find_candidate_regions(
    votes: DataFrame,
    templates: Sequence[Template],
    template_tokens: list[list[bytes]],
    ngram_size: int,
    max_gap: int,
) -> DataFrame:
    """Merge nearby diagonals and collect each row's candidate word ranges for alignment."""
    lengths = [len(tokens) for tokens in template_tokens]
    ngram_counts = [max(length - ngram_size + 1, 1) for length in lengths]
    # Each mismatched word can invalidate up to `ngram_size` n-grams.
    max_misses = [
        ngram_size * int(n / template.min_similarity - n + 1e-9)
        for template, n in zip(templates, lengths)
    ]
    length, tolerance, min_votes = (
        lit(values)[col("template")]
        for values in (
            lengths,
            [min(max_gap, n - 1) for n in ngram_counts],
            [n - m for n, m in zip(ngram_counts, max_misses)],
        )
    )
    window = Window.partitionBy(*ROW_KEY, "template").orderBy("diagonal")
    is_new_cluster = col("diagonal") - lag("diagonal").over(window) > tolerance
    return (
        votes.repartition(*ROW_KEY)
        .withColumn("apart", is_new_cluster)
        .withColumn("cluster", count_if("apart").over(window))
        .groupBy(*ROW_KEY, "template", "cluster")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("start"),
            (F.max("diagonal") + length).alias("end"),
        )
        .filter(col("votes") >= min_votes)
        .withColumns(
            {
                "start": greatest(col("start") - tolerance, lit(0)),
                "end": col("end") + tolerance,
            }
        )
        .groupBy(*ROW_KEY)
        .agg(collect_list(struct("template", "start", "end")).alias("note"))
    )


def _align(
    template: Template, pattern: list[bytes], words: list[bytes], start: int, end: int
) -> Span | None:
    """Return the span in `words[start:end]` that best matches the template, or None if it fails the match criteria."""
    blocks = SequenceMatcher(
        None, pattern, words[start:end], autojunk=False
    ).get_matching_blocks()[:-1]
    matched = [
        word for block in blocks for word in pattern[block.a : block.a + block.size]
    ]
    if not matched or not set(tokenize_license_text(template.required.encode())) <= set(
        matched
    ):
        return None
    first = start + blocks[0].b
    last = start + blocks[-1].b + blocks[-1].size - 1
    similarity = len(matched) / max(len(pattern), last - first + 1)
    if similarity < template.min_similarity:
        return None
    return Span(first, last, template.label, template.exact, similarity, len(matched))


def _resolve_overlapping_spans(spans: set[Span]) -> list[Span]:
    selected = [span for span in spans if span.exact]
    covered_positions = set()
    for span in sorted(
        spans.difference(selected),
        key=lambda span: (-span.similarity, -span.matched_words, span),
    ):
        positions = range(span.first_word, span.last_word + 1)
        if 2 * len(covered_positions.intersection(positions)) <= len(positions):
            selected.append(span)
            covered_positions.update(positions)
    return sorted(selected)
