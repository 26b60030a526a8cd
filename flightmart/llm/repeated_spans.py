"""Deduplicate passages across the corpus using sliding windows of sentences."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, isnotnull, struct, when
from xxhash import xxh3_128_digest

from flightmart.folders import ScratchDir, materialize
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
from flightmart.llm.skew import with_group_aggregates

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))

# Spans are identified by a 96-bit hash, which keeps collisions unlikely across a trillion spans.
_SPAN_HASH_DTYPE = np.dtype([("hash", "<i8"), ("check", "<i4"), ("unused", "<i4")])

_REMOVAL_RESULT_SCHEMA = "text string, removed_spans array<struct<start: int, end: int>>, n_removed_words bigint"


@dataclass(frozen=True)
class SpanRule:
    """Settings for splitting text into overlapping spans.

    A span is the shortest run of at least `sentences` sentences and `min_words` words that starts or ends at a given
    sentence. A sentence ends at a line break or with a word ending in . ! or ?. Copied passages often begin and end
    mid-sentence, so sentences longer than `max_sentence_words` words are split at their lowest bigram hashes, which
    gives the same boundaries in every copy. With the defaults, every repeated passage of 49 or more words therefore
    contains a full span, and its spans miss at most 12 words at each end. Set `max_sentence_words` to None to disable
    splitting. Text with fewer than `min_words` words has no spans.
    """

    sentences: int = 3
    min_words: int = 25
    max_sentence_words: int | None = 12

    def hash_spans(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """Return each span's two-part hash and the byte offsets of its first word and of the word after the span."""
        words = word_hashes(text.lower().split())
        if len(words) < max(self.min_words, 1):
            return []
        offsets, is_sentence_end = _find_word_boundaries(text)
        bounds = self._sentence_bounds(words, is_sentence_end)
        starts, ends = self._runs(bounds)
        view = memoryview(words)
        digests = [
            xxh3_128_digest(view[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        hashes = np.frombuffer(b"".join(digests), _SPAN_HASH_DTYPE)
        return list(
            zip(
                *(
                    part.tolist()
                    for part in (
                        hashes["hash"],
                        hashes["check"],
                        offsets[starts],
                        offsets[ends],
                    )
                )
            )
        )

    def _runs(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) word indices of each span."""
        count = len(bounds)
        indices = np.arange(len(bounds))
        ends = np.maximum(
            np.searchsorted(bounds, bounds + self.min_words), indices + self.sentences
        )
        # Also include the spans ending at each sentence; otherwise a passage's last sentences might not be covered.
        starts = np.minimum(
            np.searchsorted(bounds, bounds - self.min_words, "right") - 1,
            indices - self.sentences,
        )
        packed_spans = np.union1d(
            (indices * count + ends)[ends < count],
            (starts * count + indices)[starts >= 0],
        )
        return bounds[packed_spans // count], bounds[packed_spans % count]

    def _sentence_bounds(
        self, words: np.ndarray, is_sentence_end: np.ndarray
    ) -> np.ndarray:
        """Return the index of each sentence's first word, followed by the total word count."""
        breaks = is_sentence_end[:-1].copy()
        if self.max_sentence_words and len(breaks) >= self.max_sentence_words:
            priorities = np.where(breaks, np.uint64(0), gram_hashes(words, 2))
            min_indices = sliding_window_view(
                priorities, self.max_sentence_words
            ).argmin(axis=1)
            breaks[min_indices + np.arange(len(min_indices))] = True
        return np.concatenate([[0], np.flatnonzero(breaks) + 1, [len(words)]])


def find_repeated_spans(
    documents: DataFrame, span_rule: SpanRule = SpanRule()
) -> DataFrame:
    """Find duplicates of earlier spans. Return the row key and a `note` array of UTF-8 `start` and `end` byte offsets.

    Spans are compared by their words, ignoring whitespace and ASCII case. The first occurrence is the one with the
    lowest doc_id and, within a document, the lowest start offset.
    """
    hash_spans_udf = batched_udf(
        span_rule.hash_spans,
        "array<struct<hash: bigint, check: int, start: int, end: int>>",
    )
    with ScratchDir(documents.sparkSession) as scratch:
        hashed = scratch.materialize(
            documents.select(*row_key(), hash_spans_udf(text_bytes()).alias("spans"))
        )
        spans = hashed.select(*ROW_KEY, inline("spans"))
        locations = spans.select(
            "hash", "check", struct(*ROW_KEY, "start", "end").alias("place")
        )
        repeats = with_group_aggregates(
            locations, ["hash", "check"], {"first": F.min("place")}
        ).filter("place != first")
        sorted_ranges = expr("sort_array(collect_set(struct(start, end))) AS note")
        return materialize(
            repeats.select("place.*").groupBy(*ROW_KEY).agg(sorted_ranges)
        )


def remove_repeated_spans(
    documents: DataFrame, span_rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence from `text` that is part of a duplicate of an earlier span.

    Returns all rows, adding `removed_spans` (`start` and `end` byte offsets in the original UTF-8 text) and
    `n_removed_words`. Null, empty and short texts are unchanged, and long texts are processed in full. A null doc_id
    sorts first. Rows with the same id and text are treated as one document and get the same result; different texts
    with the same id are ordered by hash. Other columns pass through unless an added column has the same name.
    Empty input returns no rows.
    """
    remove_udf = batched_udf(_cut_out, _REMOVAL_RESULT_SCHEMA)
    spans_col = temp_column_name()
    annotated = join_annotations(
        documents, find_repeated_spans(documents, span_rule), spans_col
    )
    # Only send texts with spans to remove to the Python worker.
    result = remove_udf(
        when(isnotnull(spans_col), text_bytes()),
        col(spans_col)["start"],
        col(spans_col)["end"],
    )
    return with_struct_fields(
        annotated, result.withField("text", coalesce(result["text"], col("text")))
    ).drop(spans_col)


def _find_word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the word start offsets followed by the text length, and a mask of the words that end a sentence."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = _IS_SPACE.take(data)
    edges = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts, last_bytes = edges[::2], edges[1::2]
    is_sentence_end = _IS_SENTENCE_TERMINATOR[data[last_bytes]] | (
        _IS_CLOSING_PUNCTUATION[data[last_bytes]]
        & _IS_SENTENCE_TERMINATOR[data[last_bytes - 1]]
    )
    is_sentence_end[
        np.searchsorted(starts, np.flatnonzero(data[1:] == ord("\n"))) - 1
    ] = True
    return np.append(starts, len(text)), is_sentence_end


def _cut_out(
    text: bytes | None, starts: np.ndarray, ends: np.ndarray
) -> tuple[str | None, list, int]:
    if text is None:
        return None, [], 0
    has_gap = starts[1:] > ends[:-1]
    merged_spans = list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )
    segments, position = [], 0
    for start, end in merged_spans:
        before = text[position:start]
        removed = text[start:end]
        # Preserve a line break if the removed span had one, so the surrounding lines are not joined.
        if before and b"\n" in removed and b"\n" not in before[len(before.rstrip()) :]:
            before = before.rstrip() + b"\n"
        segments.append(before if end < len(text) else before.rstrip())
        position = end
    cleaned_text = b"".join([*segments, text[position:]]).decode(errors="replace")
    return (
        cleaned_text,
        merged_spans,
        sum(len(text[start:end].split()) for start, end in merged_spans),
    )
