from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flightmart.llm.mixing import (
    TemperatureTarget,
    fit_mixture,
    mix,
    rake,
    sample_mixture,
    with_tokens_and_topic,
)
from flightmart.llm.queries import (
    MIXTURE_TARGETS,
    MIXTURE_TOKEN_SHARE,
    mixed_documents,
    read_corpus_table,
)
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

TWO_BY_TWO = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
TARGETS = {
    "source": {"web": 0.4, "books": 0.35},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": TemperatureTarget(0),
}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return an imbalanced corpus that skews towards English and web documents, with longer German documents."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' WHEN id % 10 = 8 THEN 'code' END AS source",
        "if(pmod(hash(id), 10) < if(source = 'web', 8, 5), 'en', 'de') AS lang",
        "least(id % 7, 3) AS topic",
        "id % 11 * if(lang = 'de', 15, 10) AS n_tokens",
    )


def token_shares(df, column):
    token_counts = dict(df.groupBy(column).sum("n_tokens").collect())
    return {
        value: count / sum(token_counts.values())
        for value, count in token_counts.items()
    }


def test_raking_matches_margins_and_preserves_odds_ratio():
    _, fitted_tokens = rake(
        TWO_BY_TWO,
        np.array([400.0, 100, 100, 100]),
        [np.array([0.5, 0.5])] * 2,
        budget=120,
        max_rate=1,
    )
    assert fitted_tokens == pytest.approx([40, 20, 20, 40], rel=1e-4)


@pytest.mark.parametrize(
    "max_rate, expected", [(1, [400, 100]), (2, [300, 200]), (3, [250, 250])]
)
def test_raking_redistributes_budget_when_class_reaches_max_rate(max_rate, expected):
    _, fitted_tokens = rake(
        [np.array([0, 1])],
        np.array([900.0, 100]),
        [np.array([0.5, 0.5])],
        500,
        max_rate,
    )
    assert fitted_tokens == pytest.approx(expected, rel=1e-4)


def test_raking_warns_on_conflicting_targets():
    with pytest.warns(UserWarning, match="cannot all be met"):
        rake(
            [np.array([0, 1])] * 2,
            np.array([500.0, 500]),
            [np.array([0.9, 0.1]), np.array([0.1, 0.9])],
            100,
            1,
        )


@pytest.mark.parametrize("token_share, max_rate", [(0.3, 1), (2, 20)])
def test_sample_matches_all_three_target_margins(lopsided, token_share, max_rate):
    mixture = fit_mixture(lopsided, TARGETS, token_share, max_rate)
    assert all(
        margin.fitted_shares == pytest.approx(margin.target_shares, abs=1e-4)
        for margin in mixture.margins
    )
    sample_df = sample_mixture(lopsided, mixture)
    assert token_shares(sample_df, "source") == pytest.approx(
        TARGETS["source"] | {"code": 0.125, None: 0.125}, abs=0.01
    )
    assert token_shares(sample_df, "lang") == pytest.approx(TARGETS["lang"], abs=0.01)
    assert token_shares(sample_df, "topic") == pytest.approx(
        dict.fromkeys(range(4), 0.25), abs=0.01
    )
    sampled_tokens, total_tokens = (
        df.agg(F.sum("n_tokens")).first()[0] for df in (sample_df, lopsided)
    )
    assert sampled_tokens / total_tokens == pytest.approx(token_share, rel=0.02)
    copies = rows(sample_df, "doc_id", "copy")
    assert (
        len(set(copies)) == len(copies) and max(copy for _, copy in copies) < max_rate
    )


def test_sampling_depends_on_seed_but_not_partitioning(lopsided):
    mixture = fit_mixture(lopsided, {"source": {"web": 1}}, 0.01)
    baseline_rows = rows(sample_mixture(lopsided, mixture), "doc_id", "source")
    assert {source for _, source in baseline_rows} == {"web"}
    assert baseline_rows == rows(
        sample_mixture(lopsided.repartition(3), mixture), "doc_id", "source"
    )
    assert baseline_rows != rows(
        sample_mixture(lopsided, mixture, seed=1), "doc_id", "source"
    )


def test_values_outside_top_k_share_one_class_and_are_still_sampled(lopsided):
    sample_df = mix(lopsided, {"source": TemperatureTarget(0, classes=1)}, 0.5)
    expected = {"web": 0.5, "books": 0.25, "code": 0.125, None: 0.125}
    assert token_shares(sample_df, "source") == pytest.approx(expected, abs=0.01)


def test_high_cardinality_source_column_gets_one_target_per_value(any_spark):
    corpus_df = any_spark.range(999 * 60).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id < 999 * 20, 'hot', string(id % 999)) AS source",
        "'en' AS lang",
        "0 AS topic",
        "10 AS n_tokens",
    )
    sample_df = mix(corpus_df, MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE)
    shares = token_shares(sample_df, "source")
    hot_share = 1 / (1 + (2 * 999) ** 0.5)
    assert shares["hot"] == pytest.approx(hot_share, abs=0.003)
    assert len(shares) == 1000
    small_source_rates = [
        rate
        for (rate,) in rows(
            sample_df.filter("source != 'hot'").select("sampling_rate").distinct()
        )
    ]
    assert np.array(small_source_rates) == pytest.approx(
        MIXTURE_TOKEN_SHARE * (1 - hot_share) * 1.5
    )


@pytest.mark.parametrize(
    "targets, token_share",
    [
        (TARGETS, 0.3),
        ({"source": TemperatureTarget(0)}, 0.7),
        ({"source": {"web": 0.5, "code": 0.4, "absent": 0.1}}, 0.9),
    ],
)
def test_distributed_raking_matches_driver_side_fit(
    lopsided, monkeypatch, targets, token_share
):
    expected = fit_mixture(lopsided, targets, token_share)
    monkeypatch.setattr("flightmart.llm.mixing.DRIVER_CELLS", 0)
    for margin, expected_margin in zip(
        fit_mixture(lopsided, targets, token_share).margins,
        expected.margins,
        strict=True,
    ):
        assert rows(margin.classes) == [
            pytest.approx(row) for row in rows(expected_margin.classes)
        ]


@pytest.mark.parametrize(
    "targets", [{}, {"lang": {"en": 0.7, "de": 0.7}}, {"lang": {"en": -0.1}}]
)
def test_rejects_invalid_target_shares(lopsided, targets):
    with pytest.raises(ValueError):
        fit_mixture(lopsided, targets, 0.5)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "B a A"),
        (3, "B a A"),
        (4, prose(100_000, "long")),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "n_tokens", "topic", "copy", "sampling_rate"
    )
    annotated_df = with_tokens_and_topic(
        docs_df.withColumn("source", lit(None).cast("string"))
    )
    sample_df = mix(
        annotated_df,
        {"source": TemperatureTarget(1), "topic": TemperatureTarget(1)},
        token_share=2,
        max_rate=2,
    )
    sampled_counts = Counter(rows(sample_df, "doc_id", "n_tokens"))
    assert sampled_counts == {(None, 2): 2, (3, 3): 4, (4, 100_000): 2}
    topics = dict(rows(annotated_df, "doc_id", "topic"))
    assert topics[None] == topics[3] and topics[1] is None and topics[2] is None
    assert_preserves_extra_columns(sample_df)


def test_sample_corpus_is_downsampled_to_token_budget(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    corpus_df = with_tokens_and_topic(read_corpus_table(spark, corpus_dir))
    sample_df = mixed_documents(spark, corpus_dir)
    tokens_before, tokens_after = (
        dict(df.groupBy("lang").sum("n_tokens").collect())
        for df in (corpus_df, sample_df)
    )
    scale = (
        MIXTURE_TOKEN_SHARE
        * sum(tokens_before.values())
        / sum(tokens**0.7 for tokens in tokens_before.values())
    )
    assert tokens_after == pytest.approx(
        {lang: scale * tokens**0.7 for lang, tokens in tokens_before.items()}, rel=0.08
    )
