"""Row-level cleaning transformations. Spark fuses chained calls into one pass with no shuffle."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import null_if_missing


def tokens_to_null(
    rows: DataFrame, columns: Iterable[str], tokens: Collection[str]
) -> DataFrame:
    """Replace strings that exactly match one of ``tokens`` with null."""
    return rows.withColumns({name: null_if_missing(name, tokens) for name in columns})


def nan_to_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN with null. Apply before comparisons, as Spark orders NaN above every number."""
    return _transform_columns(rows, columns, "nanvl({column}, NULL)")


def zero_to_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace zeros with null, treating them as unreported values."""
    return _transform_columns(rows, columns, "IF({column} = 0, NULL, {column})")


def cast_numbers(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast numeric strings to ``types``. Integers are cast via double, so ``35.7`` becomes 35."""
    return rows.withColumns(
        {
            name: F.expr(f"try_cast(try_cast(`{name}` AS double) AS {dtype})")
            for name, dtype in types.items()
        }
    )


def parse_flags(
    rows: DataFrame, columns: Iterable[str], unknown: bool | None = None
) -> DataFrame:
    """Parse exact ``yes`` and ``no`` values as booleans; map anything else to ``unknown``."""
    case_sql = "CASE {column} WHEN 'yes' THEN true WHEN 'no' THEN false"
    return _transform_columns(
        rows, columns, f"{case_sql} ELSE {'NULL' if unknown is None else unknown} END"
    )


def override_when(
    rows: DataFrame, column: str, condition: Column, value: object
) -> DataFrame:
    """Overwrite ``column`` with ``value`` where ``condition`` is true."""
    return rows.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def fill_when(
    rows: DataFrame, column: str, condition: Column, value: object
) -> DataFrame:
    """Fill nulls in ``column`` with ``value`` where ``condition`` is true."""
    return override_when(rows, column, condition & F.col(column).isNull(), value)


def recode(rows: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace values in ``column`` using ``mapping``. Unmapped values become null."""
    map_expr = F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))
    return rows.withColumn(column, F.try_element_at(map_expr, F.col(column)))


def _transform_columns(
    rows: DataFrame, columns: Iterable[str], sql_template: str
) -> DataFrame:
    return rows.withColumns(
        {name: F.expr(sql_template.format(column=f"`{name}`")) for name in columns}
    )
