"""Expressions for rounding and binning numeric columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANT_DECIMALS = 9


def round_half_up(value: Column, decimals: int = 0) -> Column:
    """Round half up after removing floating-point noise.

    The low-order bits of a mean depend on summation order. Rounding to nine decimals first ensures
    that an exact tie such as 3.125 rounds the same way on every run.
    """
    return F.round(F.round(value, SIGNIFICANT_DECIMALS), decimals)


def bucketize(
    value: Column, upper_bounds: Mapping[str, float], top_label: str
) -> Column:
    """Return the first label whose bound exceeds ``value``, else ``top_label``. Preserves nulls."""
    label = F.when(value.isNull(), F.lit(None).cast("string"))
    for name, bound in upper_bounds.items():
        label = label.when(value < bound, name)
    return label.otherwise(top_label)


def number_array(numbers: Iterable[float], element_type: str = "double") -> Column:
    """Build a numeric array literal with a single JVM call instead of one per element."""
    literals = ", ".join(f"'{number}'" for number in numbers)
    return F.expr(f"CAST(array({literals}) AS array<{element_type}>)")
