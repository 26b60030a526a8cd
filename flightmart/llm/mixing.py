"""Corpus sampling that matches target token shares by source, language and topic simultaneously.

Iterative proportional fitting (raking) finds one factor per source, language and topic. The factors are joined to each
document and multiplied to give its sampling rate. Documents are shuffled only for factor tables too large to broadcast.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from flightmart.folders import ScratchDir, materialize
from flightmart.llm.documents import (
    batched_udf,
    temp_column_name,
    text_bytes,
    with_struct_fields,
)
from flightmart.llm.hashing import word_hashes
from flightmart.llm.skew import many_to_one_join
from flightmart.operators.sizing import fits_broadcast

# Maximum number of cells (class combinations) to rake on the driver. Larger fits are distributed, with the same result.
DRIVER_CELLS = 1_000_000

_MAX_SWEEPS = 2000
_TOLERANCE = 1e-6
_GAP_WARNING_THRESHOLD = 0.005


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to token counts raised to `exponent`: 1 preserves the shares, 0 makes them uniform.

    Every value gets its own target, including null, whose target is 0 if it has no tokens. To pool rare values, set
    `classes`: only that many of the largest keep their own target, and the rest are treated as null.
    """

    exponent: float
    classes: int | None = None


Target = Mapping[str, float] | TemperatureTarget


@dataclass(frozen=True)
class MarginalFit:
    """The fitted marginal distribution of one column.

    `classes` has the `target_share`, `fitted_share` and `log_factor` of each `value`. Null also covers unlisted values.
    """

    column: str
    classes: DataFrame

    @property
    def target_shares(self) -> np.ndarray:
        return self._by_value("target_share")

    @property
    def fitted_shares(self) -> np.ndarray:
        return self._by_value("fitted_share")

    def with_log_factor(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Add the log factor of each document's class."""
        join_key = temp_column_name()
        keyed = documents.withColumn(join_key, col(self.column).cast("string"))
        factors = self.classes.select(
            col("value").alias(join_key), col("log_factor").alias(output_col)
        )
        if fits_broadcast(self.classes):
            joined = keyed.join(broadcast(factors), join_key, "left")
        else:
            joined = many_to_one_join(keyed, factors, [join_key], "left")
        default_factor = self.classes.filter("value IS NULL").first()["log_factor"]
        return joined.withColumn(
            output_col, coalesce(output_col, lit(default_factor))
        ).drop(join_key)

    def _by_value(self, column: str) -> np.ndarray:
        return (
            self.classes.select("value", column)
            .toArrow()
            .sort_by("value")[column]
            .to_numpy()
        )


@dataclass(frozen=True)
class Mixture:
    margins: Sequence[MarginalFit]
    max_rate: float

    def with_rate(self, documents: DataFrame) -> DataFrame:
        """Add `sampling_rate`, the expected number of times each document is sampled."""
        log_factor_cols = [temp_column_name() for _ in self.margins]
        for margin, column in zip(self.margins, log_factor_cols):
            documents = margin.with_log_factor(documents, column)
        return documents.withColumn(
            "sampling_rate", _sampling_rate(log_factor_cols, self.max_rate)
        ).drop(*log_factor_cols)


def fit_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    max_rate: float = 1.0,
) -> Mixture:
    """Fit sampling rates so that a sample has `token_share` of all `n_tokens` and matches each column's target shares.

    A target maps values, compared as strings, to shares. The remainder up to 1 is shared by unlisted values and null.
    Rates are capped at `max_rate`, so 1 disables oversampling. A class too small for its share is sampled at `max_rate`
    and the shortfall is redistributed. Conflicting targets emit a warning and return the last iteration's fit.
    Null token counts are treated as 0.
    """
    if not targets or token_share <= 0 or max_rate <= 0:
        raise ValueError(
            "a mixture needs targets, a positive token share and a positive highest rate"
        )
    targets_by_key = {
        f"value_{axis}": target for axis, target in enumerate(targets.values())
    }
    with ScratchDir(documents.sparkSession) as scratch:
        value_cols = [
            col(column).cast("string").alias(key)
            for column, key in zip(targets, targets_by_key)
        ]
        totals = scratch.materialize(
            documents.groupBy(*value_cols).agg(expr("double(sum(n_tokens)) AS tokens"))
        )
        totals = totals.filter("tokens > 0")
        class_cols = [
            _target_class(totals, key, target).alias(key)
            for key, target in targets_by_key.items()
        ]
        cells = scratch.materialize(
            totals.groupBy(*class_cols).agg(F.sum("tokens").alias("tokens"))
        )
        shares = {
            key: _compute_target_shares(cells, key, target)
            for key, target in targets_by_key.items()
        }
        n_cells, budget = cells.agg(
            count("*"), zeroifnull(F.sum("tokens")) * token_share
        ).first()
        if n_cells <= DRIVER_CELLS:
            fits = _rake_on_driver(cells, shares, budget, max_rate)
        else:
            fits = _rake_distributed(cells, shares, budget, max_rate, scratch)
        return Mixture(
            [
                MarginalFit(column, materialize(fit))
                for column, fit in zip(targets, fits)
            ],
            max_rate,
        )


def sample_mixture(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Sample each document floor(`sampling_rate`) times, plus once more with probability equal to the fractional part.

    Copies are numbered from 0 in `copy`. Sampling hashes the seed, ID and text, so it is deterministic across runs and
    partitionings, and identical rows get the same outcome. Null IDs and null, empty or very long texts are sampled like
    any others. Other columns are preserved unless an added column has the same name.
    """
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 11
    ) / float(2**53)
    with_rates = mixture.with_rate(documents)
    n_copies = ceil(col("sampling_rate") - uniform_draw).cast("int")
    copy_col = temp_column_name()
    sampled = with_rates.withColumn(
        copy_col, explode(when(n_copies > 0, sequence(lit(0), n_copies - 1)))
    )
    return sampled.withColumn("copy", col(copy_col)).drop(copy_col)


def mix(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    max_rate: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Run `fit_mixture` followed by `sample_mixture`. Empty input returns an empty sample."""
    return sample_mixture(
        documents, fit_mixture(documents, targets, token_share, max_rate), seed
    )


def with_tokens_and_topic(documents: DataFrame, topic_bits: int = 3) -> DataFrame:
    """Add proxy columns for an untokenized, unlabeled corpus: the word count as `n_tokens`, and a coarse `topic`.

    The topic is the SimHash of a text's distinct words, so texts with similar vocabularies tend to share one. It is
    null for a text without words.
    """
    bit_positions = np.arange(topic_bits, dtype=np.uint64)

    def profile_text(text: bytes) -> tuple[int, int | None]:
        words = text.lower().split()
        vocabulary = word_hashes(set(words))
        simhash_bits = 2 * (vocabulary >> bit_positions[:, None] & 1).sum(axis=1) > len(
            vocabulary
        )
        return len(words), int(simhash_bits @ (1 << bit_positions)) if words else None

    return with_struct_fields(
        documents, batched_udf(profile_text, "n_tokens bigint, topic int")(text_bytes())
    )


def rake(
    cell_classes: Sequence[np.ndarray],
    tokens: np.ndarray,
    shares: Sequence[np.ndarray],
    budget: float,
    max_rate: float,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Scale each margin to its targets in turn until convergence. Return log factors and sampled tokens per cell.

    `cell_classes` holds, for each margin, the class index of every cell.
    """
    log_factors = [np.where(share > 0, 0.0, -np.inf) for share in shares]

    def expected_tokens() -> np.ndarray:
        log_rates = sum(
            factors[class_ids] for factors, class_ids in zip(log_factors, cell_classes)
        )
        return tokens * np.exp(np.minimum(log_rates, math.log(max_rate)))

    capacity = tokens * max_rate * (expected_tokens() > 0)
    budget = min(budget, capacity.sum())
    allocations = [
        _allocate_budget(share, np.bincount(class_ids, capacity, len(share)), budget)
        for share, class_ids in zip(shares, cell_classes)
    ]
    for _ in range(_MAX_SWEEPS):
        max_gap = 0.0
        for factors, class_ids, allocation in zip(
            log_factors, cell_classes, allocations
        ):
            class_totals = np.bincount(class_ids, expected_tokens(), len(allocation))
            has_tokens = class_totals > 0
            factors[has_tokens] += np.log(allocation[has_tokens]) - np.log(
                class_totals[has_tokens]
            )
            max_gap = max(max_gap, np.abs(class_totals - allocation).max())
        if max_gap <= _TOLERANCE * budget:
            break
    _warn_if_targets_unmet(max_gap, budget)
    return log_factors, expected_tokens()


def _rake_on_driver(
    cells: DataFrame, shares: Mapping[str, DataFrame], budget: float, max_rate: float
) -> list[DataFrame]:
    totals = cells.toArrow()
    margins = [margin.toArrow() for margin in shares.values()]
    cell_classes = [
        pc.index_in(totals[key], margin["value"]).to_numpy()
        for key, margin in zip(shares, margins)
    ]
    target_shares = [margin["target_share"].to_numpy() for margin in margins]
    log_factors, expected_tokens = rake(
        cell_classes, totals["tokens"].to_numpy(), target_shares, budget, max_rate
    )
    fits = []
    for margin, class_ids, factors in zip(margins, cell_classes, log_factors):
        fitted_shares = np.bincount(class_ids, expected_tokens, len(margin)) / (
            expected_tokens.sum() or 1
        )
        fit = margin.append_column(
            "fitted_share", pa.array(fitted_shares)
        ).append_column("log_factor", pa.array(factors))
        fits.append(cells.sparkSession.createDataFrame(fit))
    return fits


def _rake_distributed(
    cells: DataFrame,
    shares: Mapping[str, DataFrame],
    budget: float,
    max_rate: float,
    scratch: ScratchDir,
) -> list[DataFrame]:
    """Distributed version of `rake`. Each step materializes one margin's factors; only aggregates are collected."""
    initial_log_factor = when(col("target_share") > 0, 0.0).otherwise(-math.inf)
    margins = {
        key: scratch.materialize(margin.withColumn("log_factor", initial_log_factor))
        for key, margin in shares.items()
    }
    expected_tokens = col("tokens") * _sampling_rate(
        [f"log_{key}" for key in margins], max_rate
    )

    def with_class_totals(key: str, output_col: str, amount: Column) -> DataFrame:
        joined = cells
        for axis, margin in margins.items():
            factors = margin.selectExpr("value", f"log_factor AS log_{axis}")
            factors = broadcast(factors) if fits_broadcast(margin) else factors
            joined = joined.join(factors, expr(f"{axis} <=> value")).drop("value")
        totals = joined.groupBy(key).agg(F.sum(amount).alias(output_col))
        return (
            margins[key]
            .join(totals, expr(f"{key} <=> value"), "left")
            .drop(key)
            .fillna(0, output_col)
        )

    for key in margins:
        capacities = scratch.materialize(
            with_class_totals(
                key, "supply", when(expected_tokens > 0, col("tokens") * max_rate)
            )
        )
        budget = min(budget, capacities.agg(F.sum("supply")).first()[0])
        margins[key] = capacities.withColumn(
            "goal", _allocate_budget_column(capacities, budget)
        )

    update_expr = "if(reached > 0, log_factor + (ln(goal) - ln(reached)), log_factor) AS log_factor"
    previous_dir = None
    for _ in range(_MAX_SWEEPS):
        max_gap = 0.0
        sweep_dir = ScratchDir(cells.sparkSession, scratch.path)
        for key in margins:
            class_totals = with_class_totals(key, "reached", expected_tokens)
            updated = class_totals.selectExpr(
                "value",
                "target_share",
                "goal",
                update_expr,
                "abs(reached - goal) AS gap",
            )
            margins[key] = sweep_dir.materialize(updated)
            max_gap = max(max_gap, margins[key].agg(F.max("gap")).first()[0])
        if previous_dir:
            previous_dir.discard()
        previous_dir = sweep_dir
        if max_gap <= _TOLERANCE * budget:
            break
    _warn_if_targets_unmet(max_gap, budget)
    fits = [
        _normalise_column(
            scratch.materialize(
                with_class_totals(key, "fitted_share", expected_tokens)
            ),
            "fitted_share",
        )
        for key in margins
    ]
    return [
        fit.select("value", "target_share", "fitted_share", "log_factor")
        for fit in fits
    ]


def _warn_if_targets_unmet(gap: float, budget: float) -> None:
    if gap > _GAP_WARNING_THRESHOLD * budget:
        warnings.warn(
            f"the targets cannot all be met; one is off by {gap / budget:.1%} of the tokens",
            stacklevel=3,
        )


def _allocate_budget(
    shares: np.ndarray, capacity: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget in proportion to shares, redistributing whatever exceeds a class's capacity."""
    allocation = np.zeros(len(shares))
    active_classes = np.flatnonzero(shares > 0)
    saturation_order = active_classes[
        np.argsort(capacity[active_classes] / shares[active_classes])
    ]
    remaining_shares = np.cumsum(shares[saturation_order][::-1])[::-1]
    for index, remaining_share in zip(saturation_order, remaining_shares):
        allocation[index] = min(
            capacity[index], budget * shares[index] / remaining_share
        )
        budget -= allocation[index]
    return allocation


def _allocate_budget_column(classes: DataFrame, budget: float) -> Column:
    """DataFrame version of `_allocate_budget`: raise the tokens per share until no further class reaches capacity."""
    share = col("target_share")
    capacity = col("supply")
    tokens_per_share = 0.0
    while True:
        is_saturated = capacity <= share * tokens_per_share
        allocated, remaining_share = classes.agg(
            F.sum(when(is_saturated, capacity)), F.sum(when(~is_saturated, share))
        ).first()
        next_tokens_per_share = (
            (budget - (allocated or 0)) / remaining_share
            if remaining_share
            else tokens_per_share
        )
        if next_tokens_per_share <= tokens_per_share:
            return least(capacity, share * tokens_per_share)
        tokens_per_share = next_tokens_per_share


def _compute_target_shares(cells: DataFrame, key: str, target: Target) -> DataFrame:
    """Return the `target_share` of each `value`, always including a row for null."""
    spark = cells.sparkSession
    if not isinstance(target, TemperatureTarget):
        if (
            any(share < 0 for share in target.values())
            or sum(target.values()) > 1 + _TOLERANCE
        ):
            raise ValueError(
                "target shares must not be negative or add up to more than 1"
            )
        values = pa.array([*map(str, target), None], pa.string())
        shares = pa.array(
            [*target.values(), max(round(1 - sum(target.values()), 12), 0)],
            pa.float64(),
        )
        return spark.createDataFrame(
            pa.table({"value": values, "target_share": shares})
        )
    token_counts = cells.selectExpr(f"{key} AS value", "tokens").union(
        spark.sql("SELECT string(NULL), 0D")
    )
    weight = when(
        F.sum("tokens") > 0, F.pow(F.sum("tokens"), float(target.exponent))
    ).otherwise(0.0)
    return _normalise_column(
        token_counts.groupBy("value").agg(weight.alias("target_share")), "target_share"
    )


def _target_class(totals: DataFrame, key: str, target: Target) -> Column:
    """Return the value if it has its own target, otherwise null."""
    value = col(key)
    if not isinstance(target, TemperatureTarget):
        return when(value.isin([str(target_value) for target_value in target]), value)
    if target.classes is None:
        return value
    token_counts = (
        totals.filter(value.isNotNull())
        .groupBy(key)
        .agg(F.sum("tokens").alias("tokens"))
    )
    return when(
        value.isin(
            [
                row[key]
                for row in token_counts.orderBy(desc("tokens"), key).take(
                    target.classes
                )
            ]
        ),
        value,
    )


def _normalise_column(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, col(column) / (df.agg(F.sum(column)).first()[0] or 1))


def _sampling_rate(log_factor_cols: Sequence[str], max_rate: float) -> Column:
    return least(exp(sum(map(col, log_factor_cols))), lit(float(max_rate)))
