"""Tests for line-level deduplication. All texts are synthetic."""

import random
import re

import pytest

from flightmart.llm.line_dedup import BoilerplateRule, LineIndex, remove_boilerplate
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import SimulatedCrash, rows

FOOTER = "All prices include tax and postage"


def reference_line_dedup(texts: dict[int, str]) -> dict[int, str]:
    doc_ids_by_line = {}
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line.setdefault(line, set()).add(doc_id)
    drop_ids_by_line = {
        line: ids - {max(ids)}
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    return {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if doc_id not in drop_ids_by_line.get(line, ())
        )
        for doc_id, text in texts.items()
    }


def test_deduplicates_each_batch_against_full_history_across_compactions(
    spark, tmp_path
):
    rng, seen_texts, levels = random.Random(0), {}, []
    line_pool = [prose(rng.randint(1, 8), n) for n in range(150)]
    doc_ids = rng.sample(range(1000), 100)
    for batch_id in range(4):
        batch = {
            doc_id: "\n".join(rng.choices(line_pool, k=5))
            for doc_id in doc_ids[batch_id::4]
        }
        seen_texts |= batch
        index = LineIndex(spark, str(tmp_path), fan_in=2, buckets=3 + batch_id)
        cleaned_texts = dict(
            rows(
                index.deduplicate(make_documents_df(spark, batch), batch_id),
                "doc_id",
                "text",
            )
        )
        assert cleaned_texts == {
            doc_id: text
            for doc_id, text in reference_line_dedup(seen_texts).items()
            if doc_id in batch
        }
        levels.append(sorted(index.levels.values()))
    assert levels == [[0], [1], [0, 1], [2]]


def test_crashed_or_replayed_batch_is_indexed_exactly_once(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    batch_df = make_documents_df(spark, {1: FOOTER, 2: FOOTER})
    index = LineIndex(spark, str(tmp_path))
    line_hashes_df = index.rule.hash_lines(batch_df)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("flightmart.folders.Folder.create_text", simulate_crash)
        index.add(line_hashes_df, 7)
    index.add(line_hashes_df, 7)
    assert (
        rows(LineIndex(spark, str(tmp_path)).deduplicate(batch_df, 7), "text")
        == [(FOOTER,)] * 2
    )
    with pytest.raises(ValueError, match="built for"):
        LineIndex(spark, str(tmp_path), BoilerplateRule(min_documents=2))


def test_index_merges_runs_without_shuffle_and_uses_no_python_udfs(
    spark, tmp_path, capsys
):
    index = LineIndex(spark, str(tmp_path))
    for batch_id, doc_ids in enumerate([(1, 4), (2, 3)]):
        batch_df = make_documents_df(spark, dict.fromkeys(doc_ids, FOOTER))
        index.add(index.rule.hash_lines(batch_df), batch_id)
    assert rows(index._boilerplate(), "holder") == [(4,)]
    index._boilerplate().explain()
    assert "Exchange" not in capsys.readouterr().out
    index.rule.hash_lines(batch_df).explain()
    index.clean(batch_df, index.rule.hash_lines(batch_df)).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_edge_case_rows_high_frequency_line_and_conflicting_columns(spark):
    long_text = "\n".join(f"this is line number {n:9}" for n in range(50_000))
    rare_line = "a line in two documents only"
    texts = [
        (None, f"{FOOTER}\n{rare_line}"),
        (1, None),
        (2, ""),
        (3, rare_line),
        (3, rare_line),
        (3, FOOTER),
        (4, rare_line),
    ]
    texts += [
        (5, f"{long_text}\n{FOOTER}"),
        *((n, f"{FOOTER}\n{n}\n{FOOTER}") for n in range(10, 5000)),
    ]
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(make_documents_df(spark, texts), "n_lines"), batches=1
    )
    assert rows(cleaned_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, rare_line, 2, 1),
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, "", 1, 1),
        *[(3, rare_line, 1, 0)] * 2,
        (4, rare_line, 1, 0),
        (5, long_text, 50_001, 1),
        *((n, str(n), 3, 2) for n in range(10, 4999)),
        (*texts[-1], 3, 0),
    ]
    assert_preserves_extra_columns(cleaned_df)
