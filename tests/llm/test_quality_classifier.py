"""Texts and labels are synthetic test data unless read from the sample tables."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from flightmart.llm import queries
from flightmart.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    ByteNetwork,
    chunk_starts,
    extract_chunks,
    fit_network,
)
from flightmart.llm.quality_classifier import (
    load_network,
    save_network,
    score_quality,
    train_quality_classifier,
)
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

TEXTS = {n: (prose if n % 2 else junk)(10 + n, n) for n in range(60)}


def all_chunks(text):
    return extract_chunks(text.encode(), chunk_starts(text.encode()))


@pytest.fixture(scope="module")
def network():
    return fit_network(
        [all_chunks(text) for text in TEXTS.values()],
        np.arange(60) % 2,
        steps=100,
        seed=0,
    )


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 5000])
def test_every_filter_window_fits_within_a_chunk(length):
    starts = chunk_starts(b"x" * length)
    covered = {
        start + offset
        for start in starts
        for offset in range(CHUNK_BYTES - FILTER_WIDTH + 1)
    }
    assert len(starts) == len(set(starts)) > 0 and covered >= set(
        range(length - FILTER_WIDTH + 1)
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    model = ByteNetwork(*(rng.normal(0, 0.2, param.shape) for param in network))
    texts = [TEXTS[58][:170], TEXTS[59][:170]]
    labels = np.array([0, 1])

    def log_loss(perturbed_model):
        probabilities = np.array(
            [perturbed_model.probability(text.encode()) for text in texts]
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = model.gradients(
        np.concatenate([all_chunks(text) for text in texts]), labels
    )
    for (name, param), gradient in zip(model._asdict().items(), gradients):
        step = rng.normal(0, 1e-7, param.shape)
        loss_delta = log_loss(model._replace(**{name: param + step})) - log_loss(
            model._replace(**{name: param - step})
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_held_out_sample_meets_minimum_recall(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    scored_df = queries.quality_scores(spark, corpus_dir).join(
        queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    results = scored_df.collect()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in results
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in results
    )
    for label, min_recall in [(1, 0.99), (0, 0.95)]:
        predictions = [
            row["predicted"]
            for row in results
            if row["held_out"] and row["quality"] == label
        ]
        assert predictions.count(label) / len(predictions) >= min_recall


def test_training_excludes_held_out_labels(spark, sample, monkeypatch):
    monkeypatch.setattr(queries, "train_quality_classifier", lambda _, labels: labels)
    folds = {
        zlib.crc32(b"%d" % doc_id) % 5
        for doc_id, in rows(queries.train_quality_model(spark, sample), "doc_id")
    }
    assert folds == {1, 2, 3, 4}


def test_training_is_deterministic_despite_repartitioning_and_invalid_labels(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, TEXTS)
    labels_df = spark.range(60).selectExpr("id AS doc_id", "id % 2 AS quality")
    invalid_labels_df = spark.sql(
        "VALUES (NULL, 1), (1, NULL), (2, 1), (3, 7), (999, 0) AS (doc_id, quality)"
    )
    baseline_model = train_quality_classifier(
        docs_df, labels_df, sample_documents=40, steps=20
    )
    dirty_docs_df = with_conflicting_columns(docs_df.union(docs_df).repartition(5))
    save_network(
        spark,
        train_quality_classifier(
            dirty_docs_df, labels_df.union(invalid_labels_df), 40, steps=20
        ),
        str(tmp_path),
    )
    assert all(map(np.array_equal, baseline_model, load_network(spark, str(tmp_path))))


@pytest.mark.parametrize("labelled, score", [(0, 0.5), (3, 0.8)])
def test_score_is_constant_when_a_class_is_missing(spark, labelled, score):
    labels_df = spark.range(labelled).select(
        col("id").alias("doc_id"), lit(1).alias("quality")
    )
    model = train_quality_classifier(
        make_documents_df(spark, {0: None, 1: "", 2: "text"}), labels_df
    )
    assert [model.probability(text) for text in (b"", b"anything")] == pytest.approx(
        [score] * 2
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, network):
    junk_with_clean_prefix = f"{prose(2000, 'start')} {junk(100_000, 'rest')}"
    texts = [
        (None, TEXTS[59]),
        (1, None),
        (2, ""),
        (3, TEXTS[59]),
        (3, TEXTS[59]),
        (4, junk_with_clean_prefix),
    ]
    scored_df = score_quality(
        with_conflicting_columns(make_documents_df(spark, texts), "quality_score"),
        network,
    )
    null_id, null_text, empty, clean, duplicate, mostly_junk = (
        score for _, score in rows(scored_df, "doc_id", "quality_score")
    )
    assert (
        null_id == clean == duplicate > 0.9
        and 0 <= null_text == empty <= 1
        and mostly_junk < 0.1
    )
    assert_preserves_extra_columns(scored_df)
