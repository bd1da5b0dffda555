"""Deduplicate staged rows into person records.

Persons have no natural key. Employed persons answer every question, so identical employed rows are
treated as duplicates. Everyone else leaves the work questions blank, so different people can easily
have identical answers, and those rows are not deduplicated.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.person import is_employed, is_employed_with
from tallyhouse.operators.bags import dedup_where, deduplicate_by_keys
from tallyhouse.operators.columns import nan_to_null, tokens_to_null, zero_to_null
from tallyhouse.schema import (
    ANSWERS,
    LABELS,
    MEASURES,
    PERSON_SCHEMA,
    conform_to_schema,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import register_view, write_parquet

log = logging.getLogger(__name__)

PERSONS_VIEW = "cleaned_persons"
MISSING_LABEL = "NaN"


@dataclass(frozen=True)
class MergeResult:
    """The stored person table and its deduplication row counts."""

    persons: DataFrame
    rows_removed: int
    rows_remaining: int


def normalize_missing(staged_df: DataFrame) -> DataFrame:
    """Normalize missing answers to null; some staged files use NaN and ``'NaN'``."""
    return _normalize_employment(_normalize_other_answers(staged_df))


def deduplicate(
    staged_df: DataFrame,
    extra_keys: Sequence[str] = (),
    zero_income_as_missing: bool = False,
) -> DataFrame:
    """Deduplicate employed rows on the answers and ``extra_keys``; return the 13 answer columns."""
    normalized_df = _normalize_other_answers(staged_df, zero_income_as_missing)
    persons = dedup_where(normalized_df, is_employed(), [*ANSWERS, *extra_keys])
    return _normalize_employment(persons).select(*ANSWERS)


def deduplicate_keep_first(
    staged_df: DataFrame, zero_income_as_missing: bool = False
) -> DataFrame:
    """Deduplicate employed rows, keeping the lowest ``row_id`` and all staged columns."""
    normalized_df = _normalize_other_answers(staged_df, zero_income_as_missing)
    return _normalize_employment(
        dedup_where(normalized_df, is_employed(), ANSWERS, first_by="row_id")
    )


def filter_employed(
    staged_df: DataFrame, positive_cols: Sequence[str] = ()
) -> DataFrame:
    """Return employed rows whose ``positive_cols`` are all positive, including duplicates."""
    condition = is_employed_with(positive_cols)
    # The first filter is pushed down to the scan. It lets NaN through, which the second removes.
    return _normalize_other_answers(staged_df.filter(condition)).filter(condition)


def deduplicate_employed(
    staged_df: DataFrame, positive_cols: Sequence[str] = ()
) -> DataFrame:
    """Combine :func:`filter_employed` and :func:`deduplicate_keep_first` in a single scan."""
    return deduplicate_by_keys(
        filter_employed(staged_df, positive_cols), ANSWERS, first_by="row_id"
    )


def merge_staged(
    staged_df: DataFrame,
    path: str,
    extra_keys: Sequence[str] = (),
    zero_income_as_missing: bool = False,
    cache: bool = False,
) -> MergeResult:
    """Deduplicate staged rows, write them to ``path`` and register them as ``PERSONS_VIEW``.

    If ``cache`` is set, they are also cached in executor memory for downstream reads.
    """
    persons = conform_to_schema(
        deduplicate(staged_df, extra_keys, zero_income_as_missing), PERSON_SCHEMA
    )
    stored_persons, rows_before = run_concurrently(
        staged_df.sparkSession, [lambda: write_parquet(persons, path), staged_df.count]
    )
    register_view(stored_persons, PERSONS_VIEW, cache)
    rows_after = stored_persons.count()
    log.info(
        "deduplication removed %d rows and left %d",
        rows_before - rows_after,
        rows_after,
    )
    return MergeResult(stored_persons, rows_before - rows_after, rows_after)


def _normalize_other_answers(
    staged_df: DataFrame, zero_income_as_missing: bool = False
) -> DataFrame:
    """Normalize missing answers, skipping ``employment`` to preserve predicate pushdown on it."""
    label_cols = [label for label in LABELS if label != "employment"]
    normalized_df = tokens_to_null(
        nan_to_null(staged_df, MEASURES), label_cols, [MISSING_LABEL]
    )
    return (
        zero_to_null(normalized_df, ["income"])
        if zero_income_as_missing
        else normalized_df
    )


def _normalize_employment(df: DataFrame) -> DataFrame:
    return tokens_to_null(df, ["employment"], [MISSING_LABEL])
