"""Check that suppressed cube cells cannot be recovered by linear algebra or bound tightening."""

import csv
import random

import numpy as np
import pytest

from tallyhouse.analytics import queries
from tallyhouse.analytics.segments import build_income_cube
from tallyhouse.analytics.suppression import build_suppressed_cube
from tallyhouse.functions.person import age_group
from tallyhouse.schema import SEGMENT_COLUMNS
from tests.support import create_staging_df


def covers(cell, segment):
    return all(
        cell.rolled_up & (8 >> axis) or cell[axis + 1] == segment[axis + 1]
        for axis in range(4)
    )


def find_derivable_sums(known_sums, target_sums):
    """Return a mask of the ``target_sums`` of segments that are linear combinations of ``known_sums``."""
    return (
        abs(
            target_sums - target_sums @ np.linalg.pinv(known_sums, 1e-10) @ known_sums
        ).max(axis=1)
        < 1e-7
    )


def compute_tightened_bounds(cells):
    """Derive bounds on every count from the published counts, assuming at least one worker per cell."""
    lower = np.array([cell.workers or 1 for cell in cells], float)
    upper = np.array([cell.workers or 1e12 for cell in cells], float)
    index_by_key = {cell[:5]: index for index, cell in enumerate(cells)}
    sum_constraints = {}
    for index, cell in enumerate(cells):
        for axis in (axis for axis in range(4) if not cell.rolled_up & (8 >> axis)):
            parent = (
                cell.rolled_up | 8 >> axis,
                *cell[1 : axis + 1],
                None,
                *cell[axis + 2 : 5],
            )
            sum_constraints.setdefault((index_by_key[parent], axis), []).append(index)
    width = None
    while width != (width := (upper - lower).sum()):
        for (parent, _), children in sum_constraints.items():
            lower_sum = lower[children].sum()
            upper_sum = upper[children].sum()
            lower[parent], upper[parent] = max(lower[parent], lower_sum), min(
                upper[parent], upper_sum
            )
            lower[children], upper[children] = (
                np.maximum(
                    lower[children], lower[parent] - upper_sum + upper[children]
                ),
                np.minimum(
                    upper[children], upper[parent] - lower_sum + lower[children]
                ),
            )
    return lower, upper


def assert_protected(cells, true_values):
    assert len(cells) == len(true_values)
    assert cells[0].__fields__[:7] == [
        "rolled_up",
        *SEGMENT_COLUMNS,
        "suppressed",
        "workers",
    ]
    for cell in cells:
        assert cell[6:] == (
            (None,) * 3 if cell.suppressed else pytest.approx(true_values[cell[:5]])
        )
        assert cell.suppressed or cell.workers >= 10
    is_suppressed = np.array([cell.suppressed for cell in cells])
    segments = [cell for cell in cells if cell.rolled_up == 0]
    aggregation_matrix = np.array(
        [[covers(cell, segment) for segment in segments] for cell in cells], float
    )
    assert not find_derivable_sums(
        aggregation_matrix[~is_suppressed], aggregation_matrix[is_suppressed]
    ).any()
    lower, upper = compute_tightened_bounds(cells)
    assert (lower < upper)[is_suppressed].all()


@pytest.mark.parametrize("sizes", [[1], [1, 1, 1, 2, 9, 10, 40]])
def test_sparse_cube_with_singleton_cells_is_protected(spark, sizes, as_if_huge):
    rng = random.Random(3)
    segments = [
        {"edu": e, "race": r, "age": a}
        for e in "abc"
        for r in "xyz"
        for a in (20, 40, 70)
    ]
    rows = [row for row in rng.sample(segments, 16) for _ in range(rng.choice(sizes))]
    workers_df = create_staging_df(spark, *rows, {"gender": None}).withColumn(
        "age_group", age_group()
    )
    true_values = {row[:5]: row[5:] for row in build_income_cube(workers_df).collect()}
    assert_protected(build_suppressed_cube(workers_df).collect(), true_values)
