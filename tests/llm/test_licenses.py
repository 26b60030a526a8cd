"""Tests for license detection. The text around the notices and the edits to their wording are synthetic."""

import pytest

from flightmart.llm.license_texts import NOTICES, Template
from flightmart.llm.licenses import tokenize_license_text, scan_licenses
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import rows


def collect_inexact_spans(scanned_df):
    def summarize_span(span):
        return (
            span["label"],
            span["first_word"],
            span["last_word"],
            round(span["similarity"], 3),
        )

    doc_spans = rows(scanned_df, "doc_id", "license_spans")
    return {
        doc_id: [summarize_span(span) for span in spans if not span["exact"]]
        for doc_id, spans in doc_spans
    }


def test_every_notice_is_located_and_distinguished_from_similar_licenses(any_spark):
    texts = {
        n: f"{prose(n, n)}\n# {notice.text.upper()}\n{prose(9, 0)}"
        for n, notice in enumerate(NOTICES)
    }
    assert collect_inexact_spans(
        scan_licenses(make_documents_df(any_spark, texts))
    ) == {
        n: [
            (
                notice.label,
                n,
                n + len(tokenize_license_text(notice.text.encode())) - 1,
                1,
            )
        ]
        for n, notice in enumerate(NOTICES)
    }


def test_fuzzy_match_tolerates_word_edits_down_to_min_similarity(spark):
    template_words = words(40, "terms")
    words_by_doc = {
        1: [
            *template_words[:13],
            "x",
            "y",
            *template_words[13:26],
            "z",
            *template_words[26:],
        ],
        2: template_words[:13] + template_words[17:],
        3: ["x" if n % 5 == 3 else word for n, word in enumerate(template_words)],
        4: template_words[8:],
        5: template_words[9:],
        6: template_words[20:] + template_words[:20],
        7: template_words * 2,
        8: [*template_words[:20], *words(30, "gap"), *template_words[20:]],
    }
    docs_df = make_documents_df(
        spark,
        {doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_doc.items()},
    )
    assert collect_inexact_spans(
        scan_licenses(docs_df, [Template("own", " ".join(template_words))])
    ) == {
        1: [("own", 0, 42, round(40 / 43, 3))],
        2: [("own", 0, 35, 0.9)],
        3: [("own", 0, 39, 0.8)],
        4: [("own", 0, 31, 0.8)],
        5: [],
        6: [],
        7: [("own", 0, 39, 1), ("own", 40, 79, 1)],
        8: [],
    }


def test_handles_edge_case_rows_near_misses_and_conflicting_columns(spark):
    texts = [
        (None, "MIT license"),
        (None, "none"),
        (1, None),
        (2, ""),
        (3, "all rights reserved"),
        (3, "free"),
    ]
    texts += [(4, "mit license " * 3)] * 2
    texts += [
        (5, f"{prose(100_000, 'long')} apache-license"),
        (6, "Released under the Artistic License"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, texts), "n_words", "license_spans"
        )
    )
    assert rows(
        scanned_df.selectExpr(
            "doc_id",
            "n_words",
            "size(license_spans)",
            "license_labels",
            "license_score",
        )
    ) == [
        (None, 1, 0, [], 0),
        (None, 2, 1, ["mit"], 1),
        (1, 0, 0, [], 0),
        (2, 0, 0, [], 0),
        (3, 1, 0, [], 0),
        (3, 3, 1, ["all-rights-reserved"], 1),
        *[(4, 6, 3, ["mit"], 1)] * 2,
        (5, 100_002, 1, ["apache"], 1),
        (6, 5, 0, [], 0),
    ]
    assert_preserves_extra_columns(scanned_df)


@pytest.mark.parametrize("templates", [[], [Template("blank", "...")]])
def test_rejects_missing_or_empty_templates(spark, templates):
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), templates)
