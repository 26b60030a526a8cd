"""Heuristic quality filtering in a single pass over the text.

The rule results table stores each document's text metrics and a bitmask of the rules it fails. Policy decisions, policy
comparisons and rule ablations are computed from that bitmask, so trying a new policy never rescans the corpus.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    raise_error,
    when,
)

from flightmart.llm.documents import batched_udf, text_bytes
from flightmart.llm.hashing import gram_hashes, word_hashes

_BYTES = np.arange(256)
_BYTE_CLASSES = np.array(
    [
        ~np.isin(_BYTES, list(string.whitespace.encode())) & (_BYTES >> 6 != 0b10),
        *(
            np.isin(_BYTES, list(chars.encode()))
            for chars in ("#*$%&|<>", string.digits, ".!?")
        ),
        *(
            np.isin(_BYTES, list(chars.encode()))
            for chars in (string.ascii_uppercase, string.ascii_lowercase)
        ),
    ],
    dtype=np.int64,
)
_BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•"))
_ELLIPSES = tuple(ellipsis.encode() for ellipsis in ("...", "…"))


class TextMetrics(NamedTuple):
    """Per-document counts. Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_digits: int
    n_stops: int
    n_upper: int
    n_lower: int
    n_lines: int
    n_dup_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_repeat_words: int
    n_broken_chars: int


# Failure condition for each rule. A rule's position determines its bit, so only append rules; never edit or reorder.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "mostly_capitals": "n_upper > n_lower AND 100 * n_upper > 30 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "many_digits": "100 * n_digits > 30 * word_chars",
    "no_sentences": "200 * n_stops < n_words",
    "broken_encoding": "100 * n_broken_chars > word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails none of the `fatal` rules and at most `tolerance` of the `minor` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        minor_failures = bit_count(failed_bits.bitwiseAND(rule_mask(self.minor)))
        return (failed_bits.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerance
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "mostly_capitals",
        "odd_word_length",
        "broken_encoding",
    ),
    minor=(
        "repeated_lines",
        "mostly_bullets",
        "trailing_off",
        "many_digits",
        "no_sentences",
    ),
    tolerance=1,
)


def rule_mask(names: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(name) for name in set(names))


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Return the rule results to persist for each row: `doc_id`, the `TextMetrics`, `failed_bits` and `evaluated_bits`.

    Null text is treated as empty: all its metrics are 0 and it fails `too_few_words`. Text is never truncated.
    Null and duplicate ids pass through, and other columns are ignored. Empty input returns no rows.
    """
    metrics = batched_udf(
        measure, ", ".join(f"{name} bigint" for name in TextMetrics._fields)
    )(text_bytes())
    failed_bits_sql = " | ".join(
        f"if({condition}, {rule_mask([name])}L, 0L)"
        for name, condition in RULES.items()
    )
    return (
        documents.select("doc_id", metrics.alias("measured"))
        .select("doc_id", "measured.*")
        .selectExpr(
            "*",
            f"{failed_bits_sql} AS failed_bits",
            f"{rule_mask(RULES)}L AS evaluated_bits",
        )
    )


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `kept`, `policy_version` and `failed_rules` (comma-separated rule names)."""
    failed_bits = _failed_bits(policy)
    failed_rules = array(
        *(when(failed_bits.bitwiseAND(rule_mask([name])) != 0, name) for name in RULES)
    )
    decision_columns = {
        "kept": policy.keeps(failed_bits),
        "policy_version": lit(policy.version),
    }
    return rule_results.withColumns(
        {**decision_columns, "failed_rules": array_join(failed_rules, ",")}
    )


def rule_ablations(
    rule_results: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """For each `rule`, count the failing documents and the extra documents and words the policy would keep without it.

    `always_with` is a bitmask of the other rules that fail whenever this one does. If it is nonzero, the rule is
    redundant on this corpus. Empty input returns no rows.
    """
    failed_bits = col("failed_bits")
    rule_bit = col("bit")
    rules = array(
        *(
            expr(f"struct('{name}' AS rule, {rule_mask([name])}L AS bit)")
            for name in RULES
        )
    )
    fails_rule = failed_bits.bitwiseAND(rule_bit) != 0
    other_bits = failed_bits.bitwiseAND(bitwise_not(rule_bit))
    is_newly_kept = policy.keeps(other_bits) & ~policy.keeps(failed_bits)
    return (
        _aggregate_failure_patterns(rule_results, policy)
        .select("*", inline(rules))
        .groupBy("rule")
        .agg(
            _sum_where("documents", fails_rule).alias("failing_documents"),
            _sum_where("documents", is_newly_kept).alias("rescued_documents"),
            _sum_where("words", is_newly_kept).alias("rescued_words"),
            bit_and(when(fails_rule, other_bits)).alias("always_with"),
        )
    )


def compare_policies(
    rule_results: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count `documents` and `words` for each observed combination of `kept_before` and `kept_after`."""
    failed_bits = col("failed_bits")
    by_decision = _aggregate_failure_patterns(
        rule_results, old_policy, new_policy
    ).groupBy(
        old_policy.keeps(failed_bits).alias("kept_before"),
        new_policy.keeps(failed_bits).alias("kept_after"),
    )
    return by_decision.agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words")
    )


def measure(text: bytes) -> TextMetrics:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return TextMetrics(
        len(words),
        *(
            _BYTE_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        ).tolist(),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_bullet_lines=sum(line.lstrip().startswith(_BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        n_repeat_words=_count_words_in_repeated_ngrams(words),
        n_broken_chars=text.count("\N{REPLACEMENT CHARACTER}".encode()),
    )


def _count_words_in_repeated_ngrams(words: list[bytes], ngram_size: int = 3) -> int:
    if len(words) < ngram_size:
        return 0
    ngrams = gram_hashes(word_hashes(words), ngram_size)
    _, inverse_indices, counts = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    return int(
        np.count_nonzero(np.convolve(counts[inverse_indices] > 1, np.ones(ngram_size)))
    )


def _failed_bits(*policies: Policy) -> Column:
    """Return `failed_bits`. Rows that predate a rule used by these policies raise an error instead of passing it."""
    mask = rule_mask(
        name for policy in policies for name in policy.fatal + policy.minor
    )
    stale_error = raise_error(
        "the ledger is older than a rule of this policy; build it again"
    )
    return when(
        col("evaluated_bits").bitwiseAND(mask) == mask, col("failed_bits")
    ).otherwise(stale_error)


def _aggregate_failure_patterns(
    rule_results: DataFrame, *policies: Policy
) -> DataFrame:
    by_pattern = rule_results.groupBy(_failed_bits(*policies).alias("failed_bits"))
    return by_pattern.agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_where(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
