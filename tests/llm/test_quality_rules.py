"""All texts in this module, including the deliberately malformed ones, are synthetic test data."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from flightmart.folders import materialize
from flightmart.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    apply_policy,
    compare_policies,
    measure,
    rule_ablations,
    evaluate_rules,
    rule_mask,
)
from flightmart.llm.queries import read_corpus_table, rule_verdicts
from tests.llm.corpora import (
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import rows

# Each case is (text, failed rules, whether the current policy keeps the text).
CASES = [
    (prose(50, 0), "", True),
    (prose(49, 0), "too_few_words", False),
    (f"{prose(20, 0)} {prose(40, 1)} {prose(20, 0)}", "", True),
    (f"{prose(20, 0)} {prose(39, 1)} {prose(20, 0)}", "repeated_phrases", False),
    (prose(60, 0).replace(" ", " | "), "many_symbols", False),
    (prose(60, 0).upper(), "mostly_capitals", False),
    (junk(60, 0), "many_symbols,mostly_capitals,no_sentences", False),
    (prose(60, 0).replace(" ", "abcdefghijklm "), "odd_word_length", False),
    (f"{prose(60, 0)}\nmenu\nmenu", "repeated_lines", True),
    ("\n".join(f"• {prose(10, n)}" for n in range(6)), "mostly_bullets", True),
    (
        "\n".join(f"• {prose(10, n)}.." for n in range(6)),
        "mostly_bullets,trailing_off",
        False,
    ),
    (prose(60, 0).replace(" ", "1234 "), "many_digits", True),
    (" ".join(words(60, 0)), "no_sentences", True),
    (prose(60, 0).replace("e", "\N{REPLACEMENT CHARACTER}"), "broken_encoding", False),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        evaluate_rules(
            make_documents_df(spark, {n: text for n, (text, _, _) in enumerate(CASES)})
        )
    )


def test_rules_set_failure_bits_and_policy_applies_severity(ledger):
    results = rows(
        apply_policy(ledger), "doc_id", "failed_rules", "kept", "policy_version"
    )
    assert results == [
        (n, failed_rules, is_kept, 2)
        for n, (_, failed_rules, is_kept) in enumerate(CASES)
    ]


def test_metrics_match_hand_computed_values():
    metrics = measure("é b c\né b c\n \n \né b #\té b c".encode())
    assert (metrics.n_words, metrics.word_chars, metrics.n_symbols) == (12, 12, 1)
    assert (metrics.n_lines, metrics.n_dup_lines, metrics.n_repeat_words) == (3, 1, 11)


def test_ablation_matches_policy_without_the_rule(ledger):
    def count_retained(policy):
        return (
            ledger.filter(policy.keeps(col("failed_bits")))
            .agg(count("*"), F.sum("n_words"))
            .first()
        )

    ablations = {row["rule"]: row for row in rule_ablations(ledger).collect()}
    baseline = count_retained(CURRENT_POLICY)
    assert ablations.keys() == RULES.keys()
    for rule, row in ablations.items():
        remaining_rules = {
            severity: tuple(set(getattr(CURRENT_POLICY, severity)) - {rule})
            for severity in ("fatal", "minor")
        }
        ablated = count_retained(replace(CURRENT_POLICY, **remaining_rules))
        assert (row["rescued_documents"], row["rescued_words"]) == (
            ablated[0] - baseline[0],
            ablated[1] - baseline[1],
        )
        assert row["failing_documents"] == sum(
            rule in failed_rules for _, failed_rules, _ in CASES
        )
    assert ablations["trailing_off"]["always_with"] == rule_mask(["mostly_bullets"])


def test_compares_policies_using_stored_bitmasks(ledger):
    changes = rows(
        compare_policies(ledger, BASE_POLICY, CURRENT_POLICY),
        "kept_before",
        "kept_after",
        "documents",
    )
    assert changes == [(False, False, 2), (True, False, 6), (True, True, 6)]


def test_stale_rule_results_support_only_older_policies(ledger):
    stale_df = ledger.withColumn("evaluated_bits", lit(rule_mask(BASE_POLICY.fatal)))
    assert apply_policy(stale_df, BASE_POLICY).filter("kept").count() == 12
    with pytest.raises(PySparkException, match="older than a rule"):
        apply_policy(stale_df).collect()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        (None, prose(50, 0)),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, prose(100_000, "long")),
    ]
    result_df = apply_policy(
        evaluate_rules(
            with_conflicting_columns(
                make_documents_df(spark, texts), "n_words", "failed_bits"
            )
        )
    )
    assert rows(result_df, "doc_id", "n_words", "kept") == [
        (None, 50, True),
        (1, 0, False),
        (2, 0, False),
        *[(3, 1, False)] * 2,
        (4, 100_000, True),
    ]


def test_current_policy_agrees_with_sample_labels(spark, sample):
    eligible_df = rule_verdicts(spark, sample).filter("n_words >= 50")
    labelled_df = eligible_df.join(read_corpus_table(spark, sample, "labels"), "doc_id")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.02
