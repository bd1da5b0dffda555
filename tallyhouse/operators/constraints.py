"""Key constraint checks. Each returns its violations, or an empty DataFrame if it passes."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintError
from tallyhouse.session import run_concurrently

MAX_VIOLATION_EXAMPLES = 3


def find_duplicate_keys(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return null or duplicate values of ``key`` with their ``occurrences``."""
    counts_df = df.groupBy(*within, key).agg(F.count("*").alias("occurrences"))
    return counts_df.filter((F.col("occurrences") > 1) | F.col(key).isNull())


def find_duplicate_id_ranges(df: DataFrame, key: str) -> DataFrame:
    """Return the ranges of 64 integer IDs that contain a null or duplicate ID.

    Each range is aggregated into one bitmap, so a table stored in ID order shuffles only one row
    per 64 keys.
    """
    bitmaps_df = df.groupBy(F.expr(f"`{key}` & -64L").alias("from_id")).agg(
        F.count("*").alias("row_count"),
        F.expr(f"bit_count(bit_or(shiftleft(1L, int(`{key}` & 63))))").alias(
            "distinct_ids"
        ),
    )
    return bitmaps_df.filter(~F.col("row_count").eqNullSafe(F.col("distinct_ids")))


def enforce_constraints(violations: Mapping[str, DataFrame]) -> None:
    """Raise :class:`ConstraintError` if any check returns rows. Checks are keyed by description."""
    spark = next(iter(violations.values())).sparkSession
    checks = (partial(df.take, MAX_VIOLATION_EXAMPLES) for df in violations.values())
    errors = [
        f"{description}, such as {[row.asDict() for row in examples]}"
        for description, examples in zip(violations, run_concurrently(spark, checks))
        if examples
    ]
    if errors:
        raise ConstraintError("; ".join(errors))
