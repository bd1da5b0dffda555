"""Commute and employment stress scores, as native column expressions and SQL functions.

Both forms share a single SQL definition of each formula. A score is null if any of its numeric
inputs is null or NaN.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Commute minutes and weekly hours are capped at this value when scoring.
SATURATION_THRESHOLD = 60


def _load_factor_sql(measure: str) -> str:
    return f"IF(isnan({measure}), NULL, IF({measure} > {SATURATION_THRESHOLD}, 1D, {measure} / {SATURATION_THRESHOLD}))"


def _senior_factor_sql(factor: float) -> str:
    return f"IF(age_group = 'senior', {factor}D, 1D)"


# Stress points by annual income.
INCOME_POINTS_SQL = """CASE
    WHEN income IS NULL OR isnan(income) THEN NULL
    WHEN income <= 0 THEN 40
    WHEN income < 20000 THEN 30
    WHEN income < 50000 THEN 20
    WHEN income < 100000 THEN 10
    ELSE 5
END"""

COMMUTE_STRESS_SQL = f"25 * pow({_load_factor_sql('time_to_work')}, 2) * {_load_factor_sql('hrs_work')} * {_senior_factor_sql(1.5)}"
EMPLOYMENT_STRESS_SQL = f"(40 * {_load_factor_sql('hrs_work')} + {INCOME_POINTS_SQL}) * {_senior_factor_sql(1.3)}"


def commute_stress() -> Column:
    """Score stress from ``time_to_work``, scaled by ``hrs_work``: up to 25, or 37.5 for seniors."""
    return F.expr(COMMUTE_STRESS_SQL)


def employment_stress() -> Column:
    """Score stress from high ``hrs_work`` and low ``income``, weighted higher for seniors."""
    return F.expr(EMPLOYMENT_STRESS_SQL)


def register_score_functions(spark: SparkSession) -> None:
    """Register both scores as temporary SQL UDFs. Spark inlines them, so no Python runs per row."""
    for name, measure, formula in (
        ("compute_commute_stress_score", "time_to_work", COMMUTE_STRESS_SQL),
        ("compute_employment_stress_score", "income", EMPLOYMENT_STRESS_SQL),
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
            f"({measure} DOUBLE, hrs_work DOUBLE, age_group STRING) "
            f"RETURNS DOUBLE RETURN {formula}"
        )
