"""All texts and labels in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from flightmart.folders import materialize
from flightmart.llm.queries import read_corpus_table
from tests.llm.corpora import junk, prose, with_conflicting_columns, write_corpus
from tests.support import rows

FOOTER = prose(10, "footer")
LONG = prose(50_000, "long")

# Edge-case (doc_id, text) rows and the expected output of each stage, except for sampling.
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (4, LONG),
]
EXPECTED_ROWS_BY_STAGE = {
    "quality_classifier": EDGE_CASE_ROWS,
    "line_dedup": EDGE_CASE_ROWS,
    "near_dedup": list(dict.fromkeys(EDGE_CASE_ROWS)),
}


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    clean_texts = {n: prose(100, n) for n in range(200)}
    texts = (
        clean_texts
        | {n: f"{clean_texts[n]}\n{FOOTER}" for n in (1, 2, 199)}
        | {-1: FOOTER, 200: f"{clean_texts[5]} more"}
    )
    texts |= {n: junk(100, n) for n in range(300, 360)}
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "en", "web" if n % 5 else "books", len(text))
            for n, text in texts.items()
        ],
        labels=[(n, int(n < 300)) for n in range(0, 360, 2)],
    )
    outputs = {}

    def capture_output(name, stage):
        return name, lambda *args: outputs.setdefault(name, materialize(stage(*args)))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [capture_output(*stage) for stage in STAGES]
    )
    tokenized_df = corpus_pipeline.run(spark, corpus_dir)

    *stage_dfs, _ = outputs.values()
    filtered, line_deduped, near_deduped, sampled = (
        dict(rows(df, "doc_id", "text")) for df in stage_dfs
    )
    assert all(
        df.dtypes == read_corpus_table(spark, corpus_dir).dtypes for df in stage_dfs
    )
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in stage_dfs)
    assert filtered == {n: text for n, text in texts.items() if n < 300}
    assert line_deduped == clean_texts | {199: texts[199], 200: texts[200]}
    assert near_deduped == clean_texts | {199: texts[199]}
    assert (
        sampled.items() < near_deduped.items()
        and 105 < len(sampled) < 135
        and sum(n % 5 == 0 for n in sampled) > 35
    )
    assert rows(tokenized_df, "doc_id", "round_trips") == [(n, True) for n in sampled]


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path, name, stage):
    corpus_dir = write_corpus(tmp_path, documents=EDGE_CASE_ROWS)
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir),
        "quality_score",
        "n_dropped",
        "topic",
        "token_ids",
    )
    result_df = stage(spark, docs_df, corpus_dir)
    if name == "bpe_encoding":
        encoded_rows = rows(
            result_df.select("doc_id", col("n_tokens") > 0, "round_trips")
        )
        assert encoded_rows == [
            (doc_id, bool(text), True) for doc_id, text in EDGE_CASE_ROWS
        ]
    else:
        actual_rows = rows(result_df, "doc_id", "text")
        assert result_df.columns == list(DOCUMENT_COLUMNS)
        assert (
            actual_rows == EXPECTED_ROWS_BY_STAGE[name]
            if name in EXPECTED_ROWS_BY_STAGE
            else all(row in EDGE_CASE_ROWS and row[1] for row in actual_rows)
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
