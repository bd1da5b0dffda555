"""Bootstrap confidence intervals for group means.

Resamples are drawn as counts per distinct value rather than row by row, so repeated values add no
cost. Each task resamples one bounded-size block of a group's values.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import row_fingerprint
from tallyhouse.operators.distribution import histogram, ranked_histogram
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.session import task_code
from tallyhouse.sources.workspace import materialize

RESAMPLES = 1000
VALUES_PER_BLOCK = 2048


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    level: float,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``count``, ``mean`` and percentile interval (``lower``, ``upper``).

    Sampling depends only on the seed and the group's values, not on input partitioning.
    """
    counts_df = materialize(
        histogram(df.withColumn("value", F.col(value_col)), keys, "value")
    )
    group_sizes_df = counts_df.groupBy(*keys).agg(
        F.sum("frequency").alias("count"),
        F.ceil(F.count("*") / VALUES_PER_BLOCK).alias("blocks"),
    )
    bucketed_df = materialize(
        lookup_join(counts_df, group_sizes_df, keys).withColumn(
            "block", F.pmod(F.xxhash64("value"), "blocks")
        )
    )
    offsets_df = ranked_histogram(bucketed_df, keys, "block", "frequency").drop(
        "frequency"
    )
    blocks_df = lookup_join(bucketed_df, offsets_df, [*keys, "block"]).withColumn(
        "stream", row_fingerprint(keys)
    )
    schema = df.select(*keys).schema.toDDL() + (
        ", resample bigint, size bigint, total double, least double, greatest double"
    )

    def resample(block: pa.Table) -> pa.Table:
        return _resample_block(block, keys, resamples, seed)

    resampled_df = blocks_df.groupBy(*keys, "block").applyInArrow(resample, schema)
    # Clamp to the value range: floating-point error can push a mean of equal values outside it.
    mean = F.least(
        F.greatest(F.sum("total") / F.sum("size"), F.min("least")), F.max("greatest")
    )
    means_df = resampled_df.groupBy(*keys, "resample").agg(
        F.sum("size").alias("size"), mean.alias("mean")
    )
    is_original = F.col("resample") == 0
    tail_prob = (1 - level) / 2
    bounds = F.percentile(
        F.when(~is_original, F.col("mean")), [tail_prob, 1 - tail_prob]
    )
    return means_df.groupBy(*keys).agg(
        F.max(F.when(is_original, F.col("size"))).alias("count"),
        F.max(F.when(is_original, F.col("mean"))).alias("mean"),
        bounds[0].alias("lower"),
        bounds[1].alias("upper"),
    )


@task_code
def _resample_block(
    block: pa.Table, keys: Sequence[str], resamples: int, seed: int
) -> pa.Table:
    """Return the block's partial aggregates, one row per resample; resample 0 is the original data.

    Each resample has exactly as many rows as the group. One multinomial draw allocates them across
    blocks, and a second allocates each block's rows across its values.
    """
    block = block.sort_by("value")
    values = block["value"].to_numpy()
    counts = block["frequency"].to_numpy()
    stream_id, offset, group_size = (
        block[name][0].as_py() for name in ("stream", "rows_below", "count")
    )
    seeds = [seed % 2**64, stream_id % 2**64]
    bounds = (offset, offset + int(counts.sum()))
    draws_to_start, draws_to_end = (
        _count_draws_before(bound, group_size, resamples, seeds) for bound in bounds
    )
    rng = np.random.default_rng([*seeds, 0, offset])
    draws = np.vstack(
        [counts, rng.multinomial(draws_to_end - draws_to_start, counts / counts.sum())]
    )
    num_rows = len(draws)
    return pa.table(
        {
            **{key: pa.repeat(block[key][0], num_rows) for key in keys},
            "resample": np.arange(num_rows),
            "size": draws.sum(axis=1),
            "total": (draws * values).sum(axis=1),
            "least": np.full(num_rows, values[0]),
            "greatest": np.full(num_rows, values[-1]),
        }
    )


def _count_draws_before(
    position: int, group_size: int, resamples: int, seeds: list[int]
) -> np.ndarray:
    """Count each resample's draws from the group's rows before ``position``.

    The row range is bisected repeatedly, with a separate deterministic seed for each split, so all
    blocks compute the same allocation without coordination.
    """
    low, high = 0, group_size
    draws_below = np.zeros(resamples, np.int64)
    draws_in_range = np.full(resamples, group_size)
    while low < position < high:
        mid = (low + high) // 2
        rng = np.random.default_rng([*seeds, high, low])
        left_draws = rng.binomial(draws_in_range, (mid - low) / (high - low))
        if position < mid:
            high, draws_in_range = mid, left_draws
        else:
            low = mid
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_below + draws_in_range * (position == high)
