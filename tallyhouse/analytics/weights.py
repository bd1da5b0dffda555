"""Survey weighting: rake person weights to match known population control totals."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.person import is_paid_worker
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.workspace import create_local_table, materialize

log = logging.getLogger(__name__)

MARGINS = ("gender", "race", "age_group")
TOLERANCE = 1e-9
MAX_ITERATIONS = 100
MAX_CELLS = 100_000

MarginTargets = dict[str, dict[str, int]]


@dataclass(frozen=True)
class RakingResult:
    """The fitted ``weight`` per category combination, with iteration count and convergence status."""

    cells: DataFrame
    sweeps: int
    converged: bool

    def apply(self, persons: DataFrame) -> DataFrame:
        """Add ``weight``, which is null for persons in a category with no control total."""
        return lookup_join(persons, self.cells, MARGINS, nulls_match=False)


def fit_raking_weights(
    persons: DataFrame, control_totals: DataFrame, count: str | None = None
) -> RakingResult:
    """Fit weights by iterative proportional fitting. ``count`` is an optional frequency column.

    Persons with the same categories get the same weight, so the input is aggregated once to at most
    one row per combination of known categories, and the iterations run on that table on the driver.
    """
    targets = _collect_targets(control_totals)
    for margin in MARGINS:
        persons = persons.filter(F.col(margin).isin(list(targets[margin])))
    cell_size = F.sum(count) if count else F.count("*")
    cells = sorted(persons.groupBy(*MARGINS).agg(cell_size.alias("size")).collect())
    weights, iterations, converged = _fit_cell_weights(cells, targets)
    log.log(
        logging.INFO if converged else logging.WARNING,
        "raking %s after %d sweeps",
        "converged" if converged else "did not converge",
        iterations,
    )
    rows = [(*cell[:-1], weight) for cell, weight in zip(cells, weights)]
    schema = {**dict.fromkeys(MARGINS, "string"), "weight": "double"}
    return RakingResult(
        create_local_table(persons.sparkSession, rows, schema), iterations, converged
    )


def estimate_population(
    persons: DataFrame, control_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate the weighted population, share of paid workers and their mean income per group."""
    is_paid = is_paid_worker()
    cells = materialize(
        persons.groupBy(*dict.fromkeys([*keys, *MARGINS])).agg(
            F.count("*").alias("persons"),
            F.count_if(is_paid).alias("workers"),
            F.sum(F.when(is_paid, F.col("income"))).alias("income"),
        )
    )
    weight = F.col("weight")
    population, workers, income = (
        F.sum(weight * F.col(name)) for name in ("persons", "workers", "income")
    )
    return (
        fit_raking_weights(cells, control_totals, count="persons")
        .apply(cells)
        .filter(weight.isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum("persons").alias("persons"),
            population.alias("population"),
            (workers / population).alias("paid_worker_share"),
            F.try_divide(income, workers).alias("average_income"),
        )
    )


def _collect_targets(control_totals: DataFrame) -> MarginTargets:
    valid_totals = control_totals.filter(
        F.col("margin").isin(*MARGINS) & (F.col("population") > 0)
    )
    rows = valid_totals.take(MAX_CELLS + 1)
    targets = {
        margin: {row.category: row.population for row in rows if row.margin == margin}
        for margin in MARGINS
    }
    if max(len(rows), prod(map(len, targets.values()))) > MAX_CELLS:
        raise ValueError(f"the control totals span more than {MAX_CELLS} combinations")
    return targets


def _fit_cell_weights(
    cells: list, targets: MarginTargets
) -> tuple[np.ndarray, int, bool]:
    cell_sizes = np.array([cell.size for cell in cells], dtype=float)
    margins = []
    for margin, populations in targets.items():
        category_to_index = {
            category: index for index, category in enumerate(populations)
        }
        category_indices = np.array(
            [category_to_index[cell[margin]] for cell in cells], dtype=int
        )
        margins.append(
            (
                category_indices,
                np.array([populations[cell[margin]] for cell in cells], float),
            )
        )

    weights = np.ones(len(cells))

    def compute_target_ratio(
        category_indices: np.ndarray, target_totals: np.ndarray
    ) -> np.ndarray:
        return (
            np.bincount(category_indices, weights * cell_sizes)[category_indices]
            / target_totals
        )

    for iteration in range(1, MAX_ITERATIONS + 1):
        for margin in margins:
            weights /= compute_target_ratio(*margin)
        if all(
            (abs(compute_target_ratio(*margin) - 1) <= TOLERANCE).all()
            for margin in margins
        ):
            return weights, iteration, True
    return weights, MAX_ITERATIONS, False
