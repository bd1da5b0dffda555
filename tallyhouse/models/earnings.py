"""Earnings regression: an ordinary least squares (OLS) fit of log income."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.workspace import create_local_table

FIT_SCHEMA = {
    "term": "string",
    "coefficient": "double",
    "std_error": "double",
    "count": "bigint",
}
WORKING_AGE_RANGE = (16, 99)
# Terms are treated as collinear if their normalized Gram matrix has an eigenvalue below this.
RANK_TOLERANCE = 1e-11


def fit_earnings_regression(workers: DataFrame) -> DataFrame:
    """Regress paid workers' log income on hours, age, education, gender and disability."""
    age_decades = F.col("age") / 10
    terms = {
        "intercept": F.lit(1),
        "log_hours": F.log("hrs_work"),
        "age": age_decades,
        "age_squared": age_decades * age_decades,
        "male": F.col("gender").eqNullSafe("male"),
        "college": F.col("edu").eqNullSafe("college"),
        "grad": F.col("edu").eqNullSafe("grad"),
        "disability": F.col("disability"),
    }
    estimates = fit_least_squares(
        workers.filter(F.col("age").between(*WORKING_AGE_RANGE)), F.log("income"), terms
    )
    return estimates.withColumnRenamed("count", "workers")


def fit_least_squares(
    df: DataFrame, outcome: Column, terms: Mapping[str, Column]
) -> DataFrame:
    """Fit OLS and return one row per term with its ``coefficient`` and classical ``std_error``.

    The fit needs only the cross products, which are computed in a single aggregation. Both values
    are null if there are no more rows than terms or if the terms are linearly dependent.
    """
    columns = [column.cast("double") for column in (*terms.values(), outcome)]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    values_df = df.select(
        *(column.alias(f"x{index}") for index, column in enumerate(columns))
    )
    row_count, *sums = values_df.selectExpr(
        "count(*)", *(f"sum(x{i} * x{j})" for i, j in pairs)
    ).first()
    cross_products = np.zeros((len(columns), len(columns)))
    for (i, j), product_sum in zip(pairs, sums):
        cross_products[i, j] = cross_products[j, i] = product_sum or 0.0
    estimates = _solve_normal_equations(cross_products, row_count) or [
        (None, None)
    ] * len(terms)
    result_rows = [
        (term, *estimate, row_count) for term, estimate in zip(terms, estimates)
    ]
    return create_local_table(df.sparkSession, result_rows, FIT_SCHEMA)


def _solve_normal_equations(
    cross_products: np.ndarray, row_count: int
) -> list[tuple[float, float]] | None:
    xtx = cross_products[:-1, :-1]
    xty = cross_products[:-1, -1]
    yty = cross_products[-1, -1]
    scale = np.sqrt(np.outer(xtx.diagonal(), xtx.diagonal()))
    if (
        row_count <= len(xtx)
        or not np.isfinite(cross_products).all()
        or not scale.all()
    ):
        return None
    if np.linalg.eigvalsh(xtx / scale)[0] < RANK_TOLERANCE:
        return None
    coefficients = np.linalg.solve(xtx, xty)
    residual_variance = max(yty - coefficients @ xty, 0.0) / (row_count - len(xtx))
    xtx_inverse = np.linalg.inv(xtx / scale) / scale
    return list(zip(coefficients, np.sqrt(residual_variance * xtx_inverse.diagonal())))
