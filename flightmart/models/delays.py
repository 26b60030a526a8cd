"""Arrival delay prediction from a flight leg's schedule.

The model is a logistic regression on scheduled departure time (delays accumulate over the day), carrier, origin and
weekday. It uses only features that are known before departure.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    pmod,
    when,
    zeroifnull,
)

from flightmart.folders import ScratchDir
from flightmart.functions.clocks import MINUTES_PER_DAY, clock_to_minutes
from flightmart.functions.dates import Calendar
from flightmart.functions.rules import is_delayed
from flightmart.operators.frames import literal_rows, union_all
from flightmart.plans.legs import filter_legs_to_calendar
from flightmart.schema.table import Table, optional, required
from flightmart.session import run_concurrently
from flightmart.sources.warehouse import LoadTransaction

DELAY_SCORES = Table(
    "delay_scores",
    "Each scored leg's predicted probability of arriving late, beside what happened.",
    {
        "flight_id": required("bigint"),
        "is_delayed": required("boolean"),
        "delay_probability": required("double"),
    },
    key=("flight_id",),
)

DELAY_MODEL_QUALITY = Table(
    "delay_model_quality",
    "How well the delay model did on the scored legs.",
    {
        "legs": required("bigint"),
        **dict.fromkeys(
            ["delayed_share", "mean_probability", "brier_score", "area_under_roc"],
            optional("double"),
        ),
    },
)

_NUMERIC_FEATURES = ("minutes_from_noon", "minutes_squared", "lacks_clock")
_CATEGORICAL_FEATURES = {
    "carrier": "airline_code",
    "origin": "origin_airport",
    "weekday": "dayname(flight_date)",
}

# Prior scale of a category's effect on the log odds, which sets the ridge penalty. Categories with fewer legs are
# shrunk more, independently of the size of the training set.
_TYPICAL_EFFECT = 0.1

# Fall back to departure time alone if its validation AUC exceeds the full model's by more than this margin.
_CLOCK_MARGIN = 0.01
_FOLDS = 4


def labelled_legs(flights: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the legs within the calendar that have a known outcome, adding `flight_date` and `is_delayed`."""
    arrived = flights.filter("NOT cancelled AND arrival_delay IS NOT NULL")
    return filter_legs_to_calendar(arrived, calendar).withColumn(
        "is_delayed", is_delayed()
    )


def train(legs: DataFrame) -> PipelineModel:
    """Fit the full model, or a departure-time baseline if that is clearly better on a held-out quarter of the days."""
    full_model, use_baseline = run_concurrently(
        legs.sparkSession, lambda: _fit(legs), lambda: _clock_does_better(legs)
    )
    return _fit(legs, _NUMERIC_FEATURES[:1], ()) if use_baseline else full_model


def score(model: PipelineModel, legs: DataFrame) -> DataFrame:
    """Add `delay_probability` to each leg. Categories not seen in training are treated as average."""
    scored = model.transform(_with_features(legs))
    return scored.select(
        *legs.columns, vector_to_array("probability")[1].alias("delay_probability")
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return a single row of evaluation metrics."""
    return scores.selectExpr(
        "count(*) AS legs",
        "avg(int(is_delayed)) AS delayed_share",
        "avg(delay_probability) AS mean_probability",
        "avg(pow(delay_probability - int(is_delayed), 2)) AS brier_score",
    ).withColumn(
        "area_under_roc", lit(_area_under_roc(scores, col("delay_probability")))
    )


def train_and_score(
    load: LoadTransaction, legs: DataFrame, cutoff_date: date, model_path: str
) -> None:
    """Train on the labelled legs before `cutoff_date`, save the model to a new path, and score the remaining legs."""
    train(legs.filter(col("flight_date") < cutoff_date)).save(model_path)
    test_legs = legs.filter(col("flight_date") >= cutoff_date)
    load.replace(DELAY_SCORES, score(PipelineModel.load(model_path), test_legs))
    load.replace(DELAY_MODEL_QUALITY, quality(load.read(DELAY_SCORES)))


def _clock_does_better(legs: DataFrame) -> bool:
    is_held_out = pmod(F.hash("flight_date"), lit(_FOLDS)) == 0
    held_out = legs.filter(is_held_out)
    baseline_auc = _area_under_roc(held_out, zeroifnull("scheduled_departure"))
    if baseline_auc is None:
        return False
    scored = score(_fit(legs.filter(~is_held_out)), held_out)
    return (
        baseline_auc > _area_under_roc(scored, col("delay_probability")) + _CLOCK_MARGIN
    )


def _area_under_roc(legs: DataFrame, prediction: Column) -> float | None:
    """Return the exact ROC AUC, or None unless both classes are present."""
    if legs.select("is_delayed").distinct().count() < 2:
        return None
    scored = legs.select(
        prediction.cast("double").alias("rawPrediction"),
        F.expr("double(is_delayed) AS label"),
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(scored)


def _fit(
    legs: DataFrame,
    numeric_cols: Sequence[str] = _NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = tuple(_CATEGORICAL_FEATURES),
) -> PipelineModel:
    """Fit the pipeline on legs pre-aggregated by feature values, so that iterations never rescan the raw legs."""
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "indicator")
    )
    encoding_stages = [
        StringIndexer(
            inputCols=list(categorical_cols),
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
    ]
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    )
    with ScratchDir(legs.sparkSession) as scratch:
        examples, total_weight = _aggregate_weighted_examples(
            legs, [*numeric_cols, *categorical_cols], scratch
        )
        reg_param = 1 / (total_weight * _TYPICAL_EFFECT**2)
        regression = LogisticRegression(
            weightCol="weight", regParam=reg_param, standardization=False, tol=1e-5
        )
        return Pipeline(
            stages=[
                *(encoding_stages if categorical_cols else []),
                assembler,
                regression,
            ]
        ).fit(examples)


def _aggregate_weighted_examples(
    legs: DataFrame, feature_cols: Sequence[str], scratch: ScratchDir
) -> tuple[DataFrame, float]:
    """Return one weighted row per combination of features and label, along with the total weight.

    Duplicates of a leg add no information about its departure time or airport. Each class's row count is therefore
    divided evenly among its distinct legs, which preserves the overall delay rate.
    """
    grouped = _with_features(legs).groupBy(
        *feature_cols, F.expr("double(is_delayed) AS label")
    )
    counts = scratch.materialize(
        grouped.agg(
            count("*").alias("rows"),
            count_distinct("flight_date", "flight_number").alias("legs"),
        )
    )
    class_totals = counts.groupBy("label").sum("rows", "legs").collect()
    rows_per_leg = {
        label: num_rows / num_legs for label, num_rows, num_legs in class_totals
    }
    weight = col("legs") * when(col("label") == 1, rows_per_leg.get(1)).otherwise(
        rows_per_leg.get(0, 1.0)
    )
    # A pseudocount of 0.5 per class keeps the fit finite on single-class input, and predicts 0.5 on empty input.
    pseudocounts = [{"label": label, "weight": 0.5} for label in (0, 1)]
    prior = literal_rows(legs.sparkSession, "label double, weight double", pseudocounts)
    weighted = (
        union_all([counts.withColumn("weight", weight), prior]).fillna(0).fillna("none")
    )
    return weighted, 1 + sum(num_rows for _, num_rows, _ in class_totals)


def _with_features(legs: DataFrame) -> DataFrame:
    """Add feature columns. Numeric ones have a large scale, so the penalty barely affects their small coefficients."""
    minutes = (
        least(zeroifnull(clock_to_minutes("scheduled_departure")), lit(MINUTES_PER_DAY))
        - MINUTES_PER_DAY / 2
    )
    numeric_features = (
        minutes,
        minutes**2 / MINUTES_PER_DAY,
        F.expr("if(scheduled_departure IS NULL, 100d, 0d)"),
    )
    # Prefix each category because the encoder uses it as a feature name, which must not be empty.
    categorical_features = {
        name: F.expr(f"concat('=', {expr})")
        for name, expr in _CATEGORICAL_FEATURES.items()
    }
    return legs.withColumns(
        {**dict(zip(_NUMERIC_FEATURES, numeric_features)), **categorical_features}
    )
