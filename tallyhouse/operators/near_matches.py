"""Find rows that match on all but one column, without pairwise comparisons.

Two such rows become equal when the differing column is masked, so masking each column in turn
reduces the search to a group-by.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.bags import split_rows, union_all
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.row_codes import RowCodes
from tallyhouse.sources.workspace import materialize, materialize_result

# Columns are batched up to this many variants. Larger inputs are processed one column per batch.
VARIANTS_PER_TURN = 8_000_000


def build_masked_variants(
    rows: DataFrame, columns: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Emit each row once per column, with that column set to null and its index in ``blanked``.

    Variants that match on ``blanked``, ``columns`` and ``scope`` share a 64-bit ``signature``, so
    the first shuffle can use the signature instead of the full columns.
    """
    column_hashes = [
        F.xxhash64(F.lit(index), name, *scope) for index, name in enumerate(columns)
    ]
    hashed_df = rows.withColumn("_parts", F.array(*column_hashes))
    row_hash = reduce(
        Column.bitwiseXOR, (F.col("_parts")[index] for index in range(len(columns)))
    )
    variants_df = hashed_df.withColumn("_whole", row_hash).select(
        *rows.columns, "_whole", F.posexplode_outer("_parts").alias("blanked", "_part")
    )
    masked_cols = {
        name: F.when(F.col("blanked") != index, F.col(name))
        for index, name in enumerate(columns)
    }
    signature = F.col("_whole").bitwiseXOR(F.col("_part"))
    return variants_df.withColumns({**masked_cols, "signature": signature}).drop(
        "_whole", "_part"
    )


def build_one_edit_edges(
    materialized_df: DataFrame, key: str, scope: str, columns: Sequence[str]
) -> DataFrame:
    """Build edges (``scope``, ``a``, ``b``) between distinct rows that differ in exactly one column.

    Each row in a group of equal variants is linked to the group's minimum ``key``. This gives the
    same connectivity as linking all pairs, with at most one edge per row and column.
    Signatures only select candidates; the final grouping uses the actual column values.
    """
    variants_df = build_masked_variants(materialized_df, columns, [scope])
    shared_signatures_df = (
        variants_df.groupBy("signature")
        .count()
        .filter(F.col("count") > 1)
        .select("signature")
    )
    candidates_df = materialize(
        lookup_join(
            variants_df,
            materialize(shared_signatures_df),
            ["signature"],
            "semi",
            nulls_match=False,
        )
    )
    group_keys = [scope, "blanked", *columns]
    min_keys_df = materialize(
        candidates_df.groupBy(*group_keys).agg(F.min(key).alias("hub"))
    )
    return (
        lookup_join(candidates_df, min_keys_df, group_keys, "inner")
        .filter(F.col(key) != F.col("hub"))
        .select(
            F.col(scope).alias("scope"), F.col("hub").alias("a"), F.col(key).alias("b")
        )
    )


def find_matching_variants(
    rows: DataFrame, reference_df: DataFrame, columns: Sequence[str], reference_key: str
) -> DataFrame:
    """Return the ``rows`` that match ``reference_df`` exactly or with one column masked.

    Both inputs should be materialized. ``matches`` lists each row's closest variants: the masked
    column index (``blanked``), the number of matching reference rows (``partners``) and their
    minimum key (``partner``). A row with an exact match gets only that match, with ``blanked`` set
    to ``len(columns)``.
    """
    codes = RowCodes(rows.select(*columns).union(reference_df.select(*columns)))

    def build_distinct_patterns() -> DataFrame:
        keyed_reference_df = reference_df.select(
            *columns, F.col(reference_key).alias("partner")
        )
        combined_df = union_all(
            [rows.select(*columns), keyed_reference_df.withColumn("partners", F.lit(1))]
        )
        reference_aggs = F.min("partner").alias("partner"), F.count("partners").alias(
            "partners"
        )
        is_query = F.bool_or(F.col("partners").isNull()).alias("sought")
        return (
            codes.encode(combined_df)
            .groupBy(*codes.words)
            .agg(*reference_aggs, is_query)
        )

    def find_matches() -> DataFrame:
        patterns_df = materialize_result(rows.sparkSession, build_distinct_patterns)
        return _match_patterns(patterns_df, codes, len(columns))

    matches_df = materialize_result(rows.sparkSession, find_matches)
    joined_df = lookup_join(
        codes.encode(rows), matches_df, codes.words, "inner", nulls_match=False
    )
    return joined_df.drop(*codes.words)


def _match_patterns(
    patterns_df: DataFrame, codes: RowCodes, num_columns: int
) -> DataFrame:
    """Compute ``matches`` for each query pattern (those flagged ``sought``).

    Columns are masked in batches, and each batch releases its shuffle files before the next starts.
    """
    reference_df, unmatched_df = split_rows(patterns_df, F.col("partners") > 0)
    batch_size = max(VARIANTS_PER_TURN // max(patterns_df.count(), 1), 1)
    batches = (
        range(num_columns)[start : start + batch_size]
        for start in range(0, num_columns, batch_size)
    )
    near_matches_df = union_all(
        materialize_result(
            patterns_df.sparkSession,
            partial(_match_masked_positions, unmatched_df, reference_df, codes, batch),
        )
        for batch in batches
    )
    exact_matches_df = reference_df.filter("sought").withColumn(
        "blanked", F.lit(num_columns)
    )
    match_struct = F.struct("blanked", "partner", "partners")
    return (
        near_matches_df.groupBy(*codes.words)
        .agg(F.collect_list(match_struct).alias("matches"))
        .union(exact_matches_df.select(*codes.words, F.array(match_struct)))
    )


def _match_masked_positions(
    sought: DataFrame, held: DataFrame, codes: RowCodes, places: range
) -> DataFrame:
    """Join query (``sought``) to reference (``held``) patterns, masking each of ``places`` in turn."""
    masked_words = {
        f"_rest_{index}": word
        for index, word in enumerate(codes.without(F.col("blanked")))
    }
    query_df, reference_df = (
        df.withColumn("blanked", F.explode(F.lit(list(places)))).withColumns(
            masked_words
        )
        for df in (sought.select(*codes.words), held)
    )
    reference_groups_df = reference_df.groupBy(*masked_words, "blanked").agg(
        F.min("partner").alias("partner"), F.sum("partners").alias("partners")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise
    # broadcast all variants of a small file.
    return query_df.join(
        reference_groups_df.hint("merge"), [*masked_words, "blanked"]
    ).drop(*masked_words)
