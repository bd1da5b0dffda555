"""Expressions for detecting missing values and validating numbers in raw string columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers in source files. Matching is exact: no trimming or case folding.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Stricter than a cast, which would also accept "34f", "5d", "0x1p3" and "Infinity".
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals to avoid one JVM call per value."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def is_missing(column: str) -> Column:
    """Return true if the value is null or a missing-value marker; never null."""
    return F.expr(
        f"`{column}` IS NULL OR `{column}` IN ({to_sql_literals(MISSING_MARKERS)})"
    )


def null_if_missing(column: str, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """Replace values that match one of ``markers`` with null."""
    return F.expr(f"IF(`{column}` IN ({to_sql_literals(markers)}), NULL, `{column}`)")


def is_number(column: str, upper_bound: float = float("inf")) -> Column:
    """Return true for a decimal number with absolute value below ``upper_bound``; never null."""
    return F.expr(
        f"(`{column}` RLIKE r'{DECIMAL_PATTERN}' "
        f"AND abs(try_cast(`{column}` AS double)) < double('{upper_bound}')) IS TRUE"
    )
