"""Encode wide rows as a few integers to reduce shuffle size when comparing them.

Each column is dictionary-encoded, and a row's codes are bit-packed into 64-bit words. Unlike
hashing, the encoding is collision-free: words match only for equal rows (null-safe equality).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.bags import union_all
from tallyhouse.operators.lookup import fits_broadcast, lookup_join
from tallyhouse.operators.running import with_running_aggregates, total
from tallyhouse.session import run_concurrently
from tallyhouse.sources.workspace import materialize

WORD_BITS = 63
FLAG_BITS = 2


class RowCodes:
    """Encoder for all columns of a materialized table. ``words`` lists the packed column names."""

    def __init__(self, materialized_df: DataFrame):
        distinct_values = union_all(
            materialized_df.select(name, F.lit(name).alias("_column")).distinct()
            for name in materialized_df.columns
        )
        codes_df = materialize(
            with_running_aggregates(
                distinct_values,
                ["_column"],
                materialized_df.columns,
                {"_code": total(F.lit(1))},
            )
        )
        cardinalities = dict(codes_df.groupBy("_column").count().collect())
        self._tables = {
            name: codes_df.filter(F.col("_column") == name).select(name, "_code")
            for name, dtype in materialized_df.dtypes
            if dtype != "boolean"
        }
        broadcast_checks = (
            partial(fits_broadcast, table) for table in self._tables.values()
        )
        self._fits = dict(
            zip(
                self._tables,
                run_concurrently(materialized_df.sparkSession, broadcast_checks),
            )
        )

        self._fields: dict[str, tuple[int, int, int]] = {}
        word_index = shift = 0
        for name in materialized_df.columns:
            width = max(cardinalities.get(name, 0).bit_length(), FLAG_BITS)
            if shift + width > WORD_BITS:
                word_index, shift = word_index + 1, 0
            self._fields[name] = (word_index, shift, width)
            shift += width
        self.words: Sequence[str] = [f"_word_{i}" for i in range(word_index + 1)]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the packed ``words`` columns. All values must occur in the materialized table."""
        exprs_by_word = [[] for _ in self.words]
        for name, (word_index, shift, _) in self._fields.items():
            code_col = name
            if name in self._tables:
                code_col = f"_code_{name}"
                lookup_df = self._tables[name].withColumnRenamed("_code", code_col)
                rows = lookup_join(
                    rows, lookup_df, [name], nulls_match=False, fits=self._fits[name]
                )
            exprs_by_word[word_index].append(
                f"shiftleft(nvl(bigint(`{code_col}`) + 1, 0L), {shift})"
            )
        packed_cols = {
            word: F.expr(" | ".join(exprs))
            for word, exprs in zip(self.words, exprs_by_word)
        }
        return rows.withColumns(packed_cols).drop(
            *(f"_code_{name}" for name in self._tables)
        )

    def without(self, place: Column) -> list[Column]:
        """Return the packed ``words`` with the column at index ``place`` masked out."""
        masks = [[-1] * len(self._fields) for _ in self.words]
        for field_index, (word_index, shift, width) in enumerate(self._fields.values()):
            masks[word_index][field_index] = ~(((1 << width) - 1) << shift)
        return [
            F.col(word).bitwiseAND(F.lit(word_masks).cast("array<bigint>")[place])
            for word, word_masks in zip(self.words, masks)
        ]
