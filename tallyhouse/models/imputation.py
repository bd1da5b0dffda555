"""Impute a missing income or employment status from a person's other answers.

Both models use an 80/20 train/test split of the persons whose target value is known.
"""

import logging
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.person import EMPLOYED, is_child
from tallyhouse.models.additive import ModelDesign, Effects, fit
from tallyhouse.schema import FLAGS, MEASURES
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

DEMOGRAPHIC_LABELS = ("gender", "race", "lang", "edu")
DEMOGRAPHICS = (*DEMOGRAPHIC_LABELS, *FLAGS)
HOLDOUT_MODULUS = 5

# Knots of the piecewise linear age effect. Ages above the last are treated as sentinel values.
AGE_KNOTS = (16, 20, 25, 35, 45, 55, 60, 65, 70, 80, 115)
# Clamp probabilities away from 0 and 1, and log income so that its exponential fits in a double.
MIN_PROBABILITY = 1e-6
MAX_LOG_INCOME = 700.0


@dataclass(frozen=True)
class TrainingResult:
    """A model, the scored persons with their ``subset``, and the error on the ``test`` subset."""

    model: Effects
    scored: DataFrame
    test_error: float | None


def train_income_model(workers: DataFrame, model_path: str) -> TrainingResult:
    """Train and save an income model for workers. The test error is the RMSE of log income."""
    income = F.col("income")
    df = workers.filter(income.isNull() | (income > 0))
    df = materialize(
        df.select("row_id", _assign_split(income), "age", *MEASURES, *DEMOGRAPHICS)
    )
    model = fit(
        df.filter("subset = 'train'"),
        _build_income_design(),
        F.log(income) - F.log("hrs_work"),
    )
    scored = df.select("row_id", "subset", income, predicted_income(model))
    rmse = F.sqrt(F.avg(F.pow(F.log("predicted_income") - F.log(income), 2)))
    return _save_and_evaluate(model, scored, rmse, model_path)


def predicted_income(model: Effects) -> Column:
    """Return the model's predicted income for a worker."""
    log_income = F.log("hrs_work") + model.score(_build_income_design())
    return F.exp(_clamp(log_income, -MAX_LOG_INCOME, MAX_LOG_INCOME)).alias(
        "predicted_income"
    )


def train_employment_model(persons: DataFrame, model_path: str) -> TrainingResult:
    """Train and save an employment classifier for ages 16 and up. The test error is mean log loss."""
    employed = F.col("employed")
    probability = F.col("probability")
    df = persons.filter(~is_child()).withColumn(
        "employed", F.col("employment") == EMPLOYED
    )
    df = materialize(
        df.select("row_id", _assign_split(employed), employed, "age", *DEMOGRAPHICS)
    )
    model = fit(
        df.filter("subset = 'train'"),
        _build_employment_design(),
        employed,
        logistic=True,
    )
    scored = df.select(
        "row_id", "subset", employed, predict_employment_probability(model)
    )
    log_loss = F.avg(-F.log(F.when(employed, probability).otherwise(1 - probability)))
    return _save_and_evaluate(model, scored, log_loss, model_path)


def predict_employment_probability(model: Effects) -> Column:
    """Return the predicted probability that a person is employed."""
    probability = 1 / (1 + F.exp(-model.score(_build_employment_design())))
    return _clamp(probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY).alias(
        "probability"
    )


def _build_employment_design() -> ModelDesign:
    is_sentinel = f"age > {AGE_KNOTS[-1]}"
    feature_exprs = {
        f"age_{low}_to_{high}": f"IF({is_sentinel} OR age < {low}, 0, least(age, {high}) - {low}) / 5"
        for low, high in pairwise(AGE_KNOTS)
    }
    feature_exprs |= {"age_filler": is_sentinel, **{flag: flag for flag in FLAGS}}
    return ModelDesign(
        {name: F.expr(expr) for name, expr in feature_exprs.items()}, DEMOGRAPHIC_LABELS
    )


def _build_income_design() -> ModelDesign:
    base_design = _build_employment_design()
    work_features = {
        "log_hours": F.log(_clamp(F.col("hrs_work"), 1, 1000)),
        "log_commute": F.log1p(_clamp(F.coalesce("time_to_work", F.lit(0.0)), 0, 300)),
    }
    return ModelDesign({**base_design.numbers, **work_features}, base_design.factors)


def _assign_split(outcome: Column) -> Column:
    is_held_out = F.col("row_id") % HOLDOUT_MODULUS == 0
    subset = (
        F.when(outcome.isNull(), "impute").when(is_held_out, "test").otherwise("train")
    )
    return subset.alias("subset")


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _save_and_evaluate(
    model: Effects, scored: DataFrame, metric: Column, path: str
) -> TrainingResult:
    model.save(scored.sparkSession, path)
    test_error = scored.filter("subset = 'test'").agg(metric).first()[0]
    log.info("stored a model in %s; its error on the test rows is %s", path, test_error)
    return TrainingResult(model, scored, test_error)
