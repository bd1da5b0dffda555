"""Multi-column expressions for hashing rows and combining conditions."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns, with a bitmask to distinguish *which* ones are null."""
    null_mask = " + ".join(
        f"IF(`{name}` IS NULL, {1 << (index % 63)}L, 0L)"
        for index, name in enumerate(columns)
    )
    return F.xxhash64(*columns, F.expr(null_mask))


def content_digest(columns: Sequence[str]) -> Column:
    """Aggregate all rows into a digest string that is independent of row and column order."""
    hash_sum = F.coalesce(
        F.sum(row_fingerprint(sorted(columns)).cast("decimal(20,0)")), F.lit(0)
    )
    digest = F.conv(F.pmod(hash_sum, F.lit(Decimal(2**64))).cast("string"), 10, 16)
    return F.concat_ws(
        "-", F.lit("rows"), F.count("*"), F.lpad(F.lower(digest), 16, "0")
    )


def any_condition_true(conditions: Mapping[str, Column]) -> Column:
    """Return true if any of the named conditions is true; never null."""
    return F.coalesce(reduce(or_, conditions.values()), F.lit(False))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
