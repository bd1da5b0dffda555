"""Additive models of survey answers: fitted with MLlib, stored as tables, scored as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import create_local_table, materialize

EFFECTS_SCHEMA = {"term": "string", "level": "string", "effect": "double"}
INTERCEPT = ("intercept", None)

# Minimum share and count of rows for a level to get its own effect (at most 500 levels per factor).
MIN_LEVEL_SHARE = 0.002
MIN_LEVEL_ROWS = 10
# The ridge penalty has the weight of this many rows, so it only matters for small samples.
PENALTY_ROWS = 2.0
# Round the effects so that scores do not depend on task completion order.
EFFECT_DECIMALS = 7


@dataclass(frozen=True)
class ModelDesign:
    """A model's input features.

    ``numbers`` are numeric features, which must not be null and get one coefficient each.
    ``factors`` names categorical string columns, which get one effect per level, including null.
    """

    numbers: Mapping[str, Column]
    factors: Sequence[str]

    def terms(self) -> list[Column]:
        """Return all features as named columns."""
        numeric_columns = [
            column.cast("double").alias(name) for name, column in self.numbers.items()
        ]
        return numeric_columns + [F.col(factor) for factor in self.factors]


@dataclass(frozen=True)
class Effects:
    """A fitted model's effects, keyed by ``(term, level)``. Numeric terms have the level None."""

    by_term: Mapping[tuple[str, str | None], float]

    def score(self, design: ModelDesign) -> Column:
        """Return the sum of each row's effects. Rare or unseen levels contribute zero."""
        score = F.lit(self.by_term.get(INTERCEPT, 0.0))
        for name, column in design.numbers.items():
            score += column.cast("double") * self.by_term.get((name, None), 0.0)
        for factor in design.factors:
            effect = F.when(
                F.col(factor).isNull(), self.by_term.get((factor, None), 0.0)
            )
            for (term, level), coefficient in self.by_term.items():
                if term == factor and level is not None:
                    effect = effect.when(F.col(factor) == level, coefficient)
            score += effect.otherwise(0.0)
        return score

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a small Parquet table."""
        rows = [(*term, effect) for term, effect in self.by_term.items()]
        effects_df = create_local_table(spark, rows, EFFECTS_SCHEMA).coalesce(1)
        ParquetTable(spark, path, EFFECTS_SCHEMA).replace(effects_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Effects":
        """Load a saved model."""
        rows = spark.read.parquet(path).collect()
        return cls({(row.term, row.level): row.effect for row in rows})


def fit(
    df: DataFrame, design: ModelDesign, outcome: Column, logistic: bool = False
) -> Effects:
    """Fit a linear regression of ``outcome``, or with ``logistic`` the log-odds of a 0/1 outcome.

    Rows with identical features are first aggregated into one weighted row. This gives the same
    fit, but each iteration processes far fewer rows.
    """
    weighted_df = materialize(
        df.groupBy(*design.terms()).agg(
            F.count("*").alias("weight"), F.avg(outcome.cast("double")).alias("label")
        )
    )
    row_count = weighted_df.agg(F.sum("weight")).first()[0]
    if not row_count:
        return Effects({})
    levels = _collect_common_levels(weighted_df, design, row_count)
    indicators = [
        F.col(factor).eqNullSafe(level).cast("double") for factor, level in levels
    ]
    features = array_to_vector(F.array(*design.numbers, *indicators))
    params = {"weightCol": "weight", "regParam": PENALTY_ROWS / row_count}
    estimator = (
        GeneralizedLinearRegression(family="binomial", tol=1e-4, **params)
        if logistic
        else LinearRegression(solver="normal", standardization=False, **params)
    )
    model = estimator.fit(
        weighted_df.select("weight", "label", features.alias("features"))
    )
    terms = [INTERCEPT, *((name, None) for name in design.numbers), *levels]
    effects = (
        round(float(x), EFFECT_DECIMALS) for x in (model.intercept, *model.coefficients)
    )
    return Effects(dict(zip(terms, effects)))


def _collect_common_levels(
    weighted_df: DataFrame, design: ModelDesign, row_count: int
) -> list[tuple[str, str | None]]:
    common_levels = (
        weighted_df.unpivot(["weight"], list(design.factors), "factor", "level")
        .groupBy("factor", "level")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") >= max(MIN_LEVEL_ROWS, MIN_LEVEL_SHARE * row_count))
    )
    return sorted(
        ((row.factor, row.level) for row in common_levels.collect()), key=repr
    )
