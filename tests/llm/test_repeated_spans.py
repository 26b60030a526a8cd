"""All texts in this module are synthetic test data."""

import random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.llm.queries import documents_without_repeats
from flightmart.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import rows

PASSAGE = prose(30, "passage")


def reference_span_dedup(texts: dict[int, list[str]], span_size: int) -> dict[int, str]:
    seen, cleaned = set(), {}
    for doc_id, sentences in sorted(texts.items()):
        duplicate_indices = set()
        for start in range(len(sentences) - span_size + 1):
            span = tuple(sentences[start : start + span_size])
            duplicate_indices.update(
                range(start, start + span_size) if span in seen else ()
            )
            seen.add(span)
        cleaned[doc_id] = " ".join(
            sentence
            for n, sentence in enumerate(sentences)
            if n not in duplicate_indices
        )
    return cleaned


def test_sentence_removal_matches_brute_force(spark):
    rng = random.Random(0)
    sentence_pool = [
        f"{' '.join(words(rng.randint(1, 20), n))}{rng.choice('.!?')}" for n in range(9)
    ]
    texts = {
        doc_id: rng.choices(sentence_pool, k=rng.randint(0, 12))
        for doc_id in rng.sample(range(999), 200)
    }
    texts |= {
        doc_id: [*sentence_pool[:3], f"Own {doc_id}."] for doc_id in range(1000, 1300)
    }
    docs_df = make_documents_df(
        spark, {doc_id: " ".join(sentences) for doc_id, sentences in texts.items()}
    )
    cleaned_df = remove_repeated_spans(
        docs_df, SpanRule(sentences=3, min_words=1, max_sentence_words=None)
    )
    assert dict(rows(cleaned_df, "doc_id", "text")) == reference_span_dedup(texts, 3)


@settings(deadline=None, database=None)
@given(
    st.integers(),
    st.integers(1, 80),
    st.lists(st.integers(0, 30), min_size=4, max_size=4),
)
def test_49_word_duplicates_share_a_span_hash_at_any_offset(
    seed, sentence_words, padding_lengths
):
    passage = prose(49, seed, sentence_words)
    padding = [prose(count, (seed, n)) for n, count in enumerate(padding_lengths)]
    left_spans, right_spans = (
        SpanRule().hash_spans(f" {passage} ".join(context).encode())
        for context in (padding[:2], padding[2:])
    )
    assert {span[:2] for span in left_spans} & {span[:2] for span in right_spans}


def test_removal_preserves_line_breaks_and_ignores_case_and_whitespace(spark):
    reformatted = PASSAGE.encode().upper().decode().replace(" ", " \t")
    texts = {
        1: PASSAGE,
        2: f"Before. {PASSAGE} After.",
        3: f"Left. {PASSAGE}\nBelow.",
        4: f"Top.\n{reformatted}\nBottom.",
        5: f'Ünder "quotes." {PASSAGE}\n',
        6: PASSAGE,
        7: "Yes. No. Maybe. Yes. No. Maybe.",
    }
    cleaned = remove_repeated_spans(make_documents_df(spark, texts)).toArrow()
    assert rows(cleaned, "doc_id", "text", "n_removed_words") == [
        (1, PASSAGE, 0),
        (2, "Before. After.", 30),
        (3, "Left.\nBelow.", 30),
        (4, "Top.\nBottom.", 30),
        (5, 'Ünder "quotes."', 30),
        (6, "", 30),
        (7, texts[7], 0),
    ]
    assert dict(rows(cleaned, "doc_id", "removed_spans"))[2] == [
        {"start": 8, "end": 9 + len(PASSAGE.encode())}
    ]


def test_removes_short_trailing_sentences_of_duplicate_passage(spark):
    passage = f"{PASSAGE} Thanks. Bye."
    cleaned_df = remove_repeated_spans(
        make_documents_df(
            spark, {1: passage, 2: passage, 3: f"Before. {passage} After."}
        )
    )
    assert rows(cleaned_df, "doc_id", "text") == [
        (1, passage),
        (2, ""),
        (3, "Before. After."),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(100_000, "long")
    duplicate_text = prose(30, "twice")
    texts = [
        (None, PASSAGE),
        (1, PASSAGE),
        (1, "Other."),
        (2, None),
        (3, ""),
        (4, duplicate_text),
        (4, duplicate_text),
    ]
    texts.append((5, f"{long_text} {long_text}"))
    cleaned_df = remove_repeated_spans(
        with_conflicting_columns(make_documents_df(spark, texts), "n_removed_words")
    )
    assert rows(cleaned_df, "doc_id", "text") == [
        texts[0],
        (1, ""),
        *texts[2:-1],
        (5, long_text),
    ]
    assert_preserves_extra_columns(cleaned_df)


def test_trims_sample_documents_with_50_word_repeats_and_preserves_originals(
    spark, sample
):
    removed_counts = dict(
        rows(documents_without_repeats(spark, sample), "doc_id", "n_removed_words")
    )
    seen_by_size = {25: set(), 50: set()}
    for doc_id, text in rows(
        pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text"
    ):
        tokens, has_repeat = text.encode().lower().split(), {}
        for size, seen in seen_by_size.items():
            ngram_hashes = [
                hash(tuple(tokens[n : n + size])) for n in range(len(tokens) - size + 1)
            ]
            has_repeat[size] = len(set(ngram_hashes) - seen) < len(ngram_hashes)
            seen.update(ngram_hashes)
        assert has_repeat[50] <= (removed_counts[doc_id] > 0) <= has_repeat[25]
