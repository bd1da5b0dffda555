"""Cluster commuters into six worker types using k-means on age, income, hours and commute time.

Clusters are initialized from the standard fixed segments (three age buckets, each split into below
and above typical income), and each iteration can only improve on that baseline. Most iterations run
on a bounded-size grid aggregate, so only a few full scans are needed. Training is deterministic.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import TallyhouseError
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import create_local_table

FEATURE_EXPRESSIONS = ("double(age)", "ln(income)", "ln(hrs_work)", "ln(time_to_work)")
FEATURE_COLUMNS = [f"axis_{index}" for index in range(len(FEATURE_EXPRESSIONS))]
NUM_CLUSTERS = 6
FIXED_SEGMENT = "2 * (int(age >= 35) + int(age >= 50)) + int(axis_1 > 0)"

# Cells are 0.5 standard deviations wide, clamped at +/-3: at most 13**4 cells per fixed segment.
GRID_STEPS_PER_UNIT = 2
GRID_EXTENT = 6
# Training converges once an iteration would reassign at most this fraction of commuters.
CONVERGENCE_THRESHOLD = 0.01
MAX_ITERATIONS = 200
# Squared distances below this are treated as floating-point error.
SQUARED_DISTANCE_TOLERANCE = 1e-20

MODEL_SCHEMA = {
    "offset": "array<double>",
    "scale": "array<double>",
    "centers": "array<array<double>>",
    "means": "array<array<double>>",
}


@dataclass(frozen=True)
class WorkerTypes:
    """Fitted model: feature scaling, the ``centers`` used for assignment and cluster ``means``."""

    offset: np.ndarray
    scale: np.ndarray
    centers: np.ndarray
    means: np.ndarray

    def assign(self, commuters: DataFrame) -> DataFrame:
        """Add each commuter's ``cluster_id`` and ``distance`` from that cluster's mean."""
        features_df = _standardize(commuters, self.offset, self.scale)
        squared_distances = _squared_distances(self.means)
        assigned_df = features_df.withColumn(
            "cluster_id", _nearest_center(self.centers)
        )
        return assigned_df.withColumn(
            "distance", F.sqrt(squared_distances[F.col("cluster_id")])
        ).drop(*FEATURE_COLUMNS)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table."""
        row = [getattr(self, name).tolist() for name in MODEL_SCHEMA]
        ParquetTable(spark, path, MODEL_SCHEMA).replace(
            create_local_table(spark, [row], MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WorkerTypes":
        """Load a saved model."""
        row = spark.read.parquet(path).first()
        return cls(**{name: np.array(row[name]) for name in MODEL_SCHEMA})


def fit_worker_types(commuters: DataFrame) -> WorkerTypes:
    """Fit the k-means model. Materialize ``commuters`` first, as it is scanned several times."""
    offset, scale = _fit_scaler(commuters)
    features_df = _standardize(commuters, offset, scale)
    return WorkerTypes(
        offset, scale, *_refine_centers(features_df, _initialize_centers(features_df))
    )


def _fit_scaler(commuters: DataFrame) -> np.ndarray:
    """Return each feature's mean and unit-variance scale factor (0 for a constant feature)."""
    stat_exprs = (
        f"array(nvl(avg({expr}), 0), IF(min({expr}) < max({expr}), 1 / stddev_pop({expr}), 0))"
        for expr in FEATURE_EXPRESSIONS
    )
    return _round_for_determinism(np.array(commuters.selectExpr(*stat_exprs).first()).T)


def _initialize_centers(features_df: DataFrame) -> np.ndarray:
    """Compute initial centers with Lloyd's algorithm on grid cell means, weighted by row count."""
    bin_exprs = (
        f"floor({column} * {GRID_STEPS_PER_UNIT})" for column in FEATURE_COLUMNS
    )
    grid_keys = [
        F.expr(f"greatest(least({expr}, {GRID_EXTENT}), -{GRID_EXTENT})")
        for expr in bin_exprs
    ]
    cells = _Groups.of(features_df, F.expr(FIXED_SEGMENT), *grid_keys)
    cell_means = cells.sums / cells.sizes[:, None]
    labels = cells.keys[:, 0]
    centers = np.zeros((NUM_CLUSTERS, len(FEATURE_COLUMNS)))
    for _ in range(MAX_ITERATIONS):
        centers = cells.means(labels, if_empty=centers)
        new_labels = ((cell_means[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        if (new_labels == labels).all():
            break
        labels = new_labels
    return centers


def _refine_centers(
    features_df: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on the full dataset until almost no points would change cluster.

    Each pass both counts the reassigned points and aggregates the sums for the next means.
    """
    centers, means = _fill_empty_clusters(features_df, centers)
    for _ in range(MAX_ITERATIONS):
        transitions = _Groups.of(
            features_df, _nearest_center(centers), _nearest_center(means)
        )
        old_labels, new_labels = transitions.keys.T
        if (
            transitions.sizes[old_labels != new_labels].sum()
            <= CONVERGENCE_THRESHOLD * transitions.sizes.sum()
        ):
            break
        if set(old_labels) <= set(new_labels):
            centers = means
            means = transitions.means(new_labels, if_empty=means)
        else:
            centers, means = _fill_empty_clusters(features_df, means)
    else:
        raise TallyhouseError(f"worker types did not settle in {MAX_ITERATIONS} steps")
    return centers, means


def _fill_empty_clusters(
    features_df: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reseed empty clusters at the points farthest from any center; return centers and means."""
    centers = centers.copy()
    while True:
        cluster_stats = _Groups.of(features_df, _nearest_center(centers))
        nonempty_ids = cluster_stats.keys[:, 0]
        farthest_point = (
            _find_farthest_point(features_df, centers)
            if len(nonempty_ids) < NUM_CLUSTERS
            else None
        )
        if farthest_point is None:
            return centers, cluster_stats.means(nonempty_ids, if_empty=centers)
        centers[min(set(range(NUM_CLUSTERS)) - set(nonempty_ids))] = farthest_point


def _find_farthest_point(features_df: DataFrame, centers: np.ndarray) -> Row | None:
    min_sq_dist = F.array_min(_squared_distances(centers))
    return (
        features_df.filter(min_sq_dist > SQUARED_DISTANCE_TOLERANCE)
        .orderBy(min_sq_dist.desc(), *FEATURE_COLUMNS)
        .select(*FEATURE_COLUMNS)
        .first()
    )


@dataclass(frozen=True)
class _Groups:
    """Row counts and feature sums grouped by integer keys. Each array has one row per group."""

    keys: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, features_df: DataFrame, *keys: Column) -> "_Groups":
        """Aggregate in one pass and collect the result. The keys must have a small, fixed range."""
        rows = (
            features_df.groupBy(*keys)
            .agg(F.count("*"), *map(F.sum, FEATURE_COLUMNS))
            .collect()
        )
        stats = np.array(sorted(rows), float).reshape(
            -1, len(keys) + 1 + len(FEATURE_COLUMNS)
        )
        return cls(
            stats[:, : len(keys)].astype(int),
            stats[:, len(keys)],
            stats[:, -len(FEATURE_COLUMNS) :],
        )

    def means(self, labels: np.ndarray, if_empty: np.ndarray) -> np.ndarray:
        """Return the mean of each cluster, given each group's cluster label."""
        membership = np.eye(NUM_CLUSTERS)[labels].T
        sizes = (membership @ self.sizes)[:, None]
        return _round_for_determinism(
            np.divide(
                membership @ self.sums, sizes, out=if_empty.copy(), where=sizes > 0
            )
        )


def _round_for_determinism(values: np.ndarray) -> np.ndarray:
    """Round off floating-point noise that depends on task completion order."""
    return values.round(11)


def _standardize(
    commuters: DataFrame, offset: np.ndarray, scale: np.ndarray
) -> DataFrame:
    return commuters.withColumns(
        {
            column: (F.expr(expr) - float(mean)) * float(factor)
            for column, expr, mean, factor in zip(
                FEATURE_COLUMNS, FEATURE_EXPRESSIONS, offset, scale
            )
        }
    )


def _squared_distances(centers: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(
            f"({column} - {x}D) * ({column} - {x}D)"
            for column, x in zip(FEATURE_COLUMNS, center)
        )
        for center in centers
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_center(centers: np.ndarray) -> Column:
    squared_distances = _squared_distances(centers)
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)).cast("int")
        - 1
    )
