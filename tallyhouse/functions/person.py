"""Age groups, income bands and employment predicates shared by all tables and reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import bucketize

EMPLOYED = "employed"

# Measures that must be positive for an employed person to qualify for each category.
WORKER = ("hrs_work",)
PAID_WORKER = (*WORKER, "income")
COMMUTER = (*PAID_WORKER, "time_to_work")

# Exclusive upper bounds of the age groups and income bands, and the label of each top bucket.
AGE_GROUPS = {"child": 16, "adolescent": 18, "young_adult": 30, "adult": 65}
OLDEST_AGE_GROUP = "senior"
INCOME_BANDS = {"very low": 30_000, "low": 50_000, "mid": 100_000, "high": 200_000}
TOP_INCOME_BAND = "very high"


def age_group() -> Column:
    """Derive the age group from ``age``."""
    return bucketize(F.col("age"), AGE_GROUPS, OLDEST_AGE_GROUP)


def income_category() -> Column:
    """Derive the income band from ``income``; null if the income is null."""
    return bucketize(F.col("income"), INCOME_BANDS, TOP_INCOME_BAND)


def is_child() -> Column:
    """Return true if ``age`` is in the youngest age group."""
    return F.col("age") < AGE_GROUPS["child"]


def is_employed() -> Column:
    """Return true if ``employment`` is exactly ``employed``. A null label yields false."""
    return F.col("employment").eqNullSafe(EMPLOYED)


def is_employed_with(positive_measures: Iterable[str]) -> Column:
    """Return true if employed with all ``positive_measures`` above zero; never null."""
    condition = is_employed()
    for measure in map(F.col, positive_measures):
        condition &= measure.isNotNull() & (measure > 0)
    return condition


def is_paid_worker() -> Column:
    """Return true if employed with positive hours and income; never null."""
    return is_employed_with(PAID_WORKER)


def is_commuter() -> Column:
    """Return true for a paid worker with a positive commute time; never null."""
    return is_employed_with(COMMUTER)
