"""Skew-tolerant many-to-one joins against a lookup table with unique keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import row_fingerprint
from tallyhouse.operators.frequent import NUM_HASH_BUCKETS, find_hot_buckets, slot
from tallyhouse.session import get_shuffle_partitions

BROADCAST_BYTES = 64 << 20
TASK_SHARE_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 48
MAX_SALTS = NUM_HASH_BUCKETS // 16
# Bloom filter size in 64-bit words: a power of two, small enough to broadcast at one word per row.
FILTER_WORDS = 1 << 20
BLOOM_BITS_PER_KEY = 4
# Above this many keys, false positives would let most rows pass the filter.
BLOOM_CAPACITY = 32 * FILTER_WORDS


def fits_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` and return whether it is small enough to broadcast."""
    return _measure(table) <= BROADCAST_BYTES


def find_oversized_partitions(table: DataFrame, part: str) -> set:
    """Return the values of partition column ``part`` whose rows fail :func:`fits_broadcast`."""
    sizes_df = table.groupBy(part).agg(_estimate_size_bytes(table).alias("_bytes"))
    return {
        row[0] for row in sizes_df.filter(F.col("_bytes") > BROADCAST_BYTES).collect()
    }


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = True,
    fits: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``join_keys``, which must be unique in ``table``.

    A small table is broadcast. A larger one uses a shuffle join, with the hot keys of ``rows``
    salted to spread them across tasks. The size check evaluates ``table``, so it should be
    materialized; if :func:`fits_broadcast` has already been called, pass its result as ``fits``.
    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The last two only filter, and use a shuffle
    hash join to avoid sorting if each task's partition of the keys fits in memory.
    """
    if fits is None:
        fits = fits_broadcast(table)
    if fits:
        return _join(rows, F.broadcast(table), join_keys, how, nulls_match)
    salted_rows, salted_table = _salt_hot_keys(rows, table, join_keys)
    if how in ("semi", "anti") and _fits_shuffle_hash_join(table.select(*join_keys)):
        salted_table = salted_table.hint("shuffle_hash")
    return _join(
        salted_rows, salted_table, [*join_keys, "_salt"], how, nulls_match
    ).drop("_salt")


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], *, bloom: bool = False
) -> DataFrame:
    """Filter ``history`` to rows whose ``keys`` may occur in ``batch``, with no false negatives.

    If the batch's key hashes can be broadcast, the history is filtered map-side, so a downstream
    comparison shuffles little more than the batch. With ``bloom``, a fixed-size Bloom filter does
    the same for larger batches of up to ``BLOOM_CAPACITY`` rows, which is worthwhile when most of
    the history is not in the batch. Otherwise all rows are returned.
    The keys must have the same types on both sides.
    """
    hashes_df = batch.select(row_fingerprint(keys).alias("_hash"))
    if not fits_broadcast(hashes_df):
        if not bloom or hashes_df.count() > BLOOM_CAPACITY:
            return history
        return _apply_bloom_filter(
            history.withColumn("_hash", row_fingerprint(keys)), hashes_df
        ).drop("_hash")
    return history.join(
        F.broadcast(hashes_df.distinct()),
        row_fingerprint(keys) == F.col("_hash"),
        "semi",
    )


def _apply_bloom_filter(rows: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Keep rows whose ``_hash`` may be in ``hashes_df``. Each hash sets a few bits in one word."""
    word_index = F.shiftright("_hash", 32).bitwiseAND(FILTER_WORDS - 1)
    bit_positions = (
        f"int(shiftright(_hash, {6 * n}) & 63)" for n in range(BLOOM_BITS_PER_KEY)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = hashes_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    all_bits_set = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    # Word indexes are unique, so an inner join adds no duplicates. A semi join would be pushed
    # below the hash projection and recompute the hash once per bit.
    return rows.join(F.broadcast(bloom_df), all_bits_set).drop("_word", "_bits")


def _fits_shuffle_hash_join(table: DataFrame) -> bool:
    """Check whether each shuffle partition fits in an in-memory hash table, which cannot spill."""
    return _measure(table) <= TASK_SHARE_BYTES * get_shuffle_partitions(
        table.sparkSession
    )


def _measure(table: DataFrame) -> int:
    return table.agg(_estimate_size_bytes(table)).first()[0] or 0


def _estimate_size_bytes(table: DataFrame) -> Column:
    size_exprs = [f"{ROW_OVERHEAD_BYTES + 8 * len(table.columns)}L"]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"nvl(octet_length(`{name}`), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            # Upper bound: a nested value takes at most 8 bytes per character of its string form.
            size_exprs.append(f"8L * nvl(octet_length(CAST(`{name}` AS string)), 0)")
    return F.expr(f"sum({' + '.join(size_exprs)})")


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``rows`` and replicate those keys in ``table`` once per salt.

    The salt is derived from the input partition ID. Unlike a row hash, it spreads out identical
    rows, and unlike a random number, it is stable across task retries.
    """
    num_salts = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    hot_buckets, _ = find_hot_buckets(rows, join_keys, 0.5 / num_salts)
    is_hot = slot(join_keys).isin(hot_buckets)
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return rows.withColumn("_salt", row_salt), table.withColumn(
        "_salt", F.explode(all_salts)
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    eq_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"`{left_key}` {eq_op} `{right_key}`"
        for left_key, right_key in key_aliases.items()
    )
    joined_df = rows.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())
