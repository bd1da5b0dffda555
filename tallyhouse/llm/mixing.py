"""Mix sources to target weights using Efraimidis-Spirakis weighted sampling.

Each source's target is first filled with full epochs. For the remaining fraction, each document
gets an exponentially distributed key divided by its quality. Selecting a source's documents in
ascending key order until their cumulative size reaches that budget samples them without
replacement, weighted by quality. Only each source's cutoff key is stored, so texts are never
shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import number_array
from tallyhouse.llm.arrays import to_struct_array
from tallyhouse.llm.texts import TextBatch, WordSpans, map_texts
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.running import (
    with_running_aggregates,
    with_running_aggregates_by_block,
    total,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize, materialize_result

MIN_QUALITY = 0.01
UNIFORM_BITS = 52


def words_and_quality(text: Column) -> Column:
    """Return a struct of ``size`` (word count) and ``quality`` (fraction of plain letters)."""

    def measure_batch(texts: TextBatch) -> pa.Array:
        char_counts = texts.count_kinds()
        letter_ratio = (char_counts["lower"] + char_counts["wide"]) / np.maximum(
            char_counts["visible"], 1
        )
        return to_struct_array(size=WordSpans(texts).counts, quality=letter_ratio)

    return map_texts(measure_batch, "struct<size: bigint, quality: double>", text)


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for how much to sample from each source.

    ``weights`` is either a mapping from source name to weight, with 0 for unlisted sources, or a
    sequence assigned round-robin to the sources sorted by name, nulls last. The total budget,
    ``scale`` times the corpus size, is allocated by weight. Each source is capped at ``max_epochs``
    times its own size, and any excess is redistributed to the others. ``measure`` maps a text to
    its ``size`` and ``quality``; a quality that is null or below ``MIN_QUALITY`` is set to that value.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 2
    measure: Callable[[Column], Column] = words_and_quality
    seed: int = 0


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how much each row of ``docs`` contributes to the mixture.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, the sampled size
    (``taken``), the number of ``copies``, and ``source``. Documents are never split, regardless of
    length, so a source misses its target by at most half a document. The result is deterministic.

    A null source is treated as a separate source, and a null id as an ordinary id. Texts that are
    null or have no words have size 0 and are never sampled. Duplicate rows all count, and because
    their keys are equal they are selected or skipped together. Other columns are ignored, and empty
    input produces empty output.
    """
    keyed_df = materialize(
        _with_sampling_keys(docs, config).select("row.doc_id", "source", "size", "key")
    )
    quotas = materialize_result(
        docs.sparkSession, lambda: _compute_quotas(keyed_df, config)
    )
    return _with_copy_counts(keyed_df, quotas).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row of ``docs``, with all columns, once per copy in :func:`plan_mixture`."""
    keyed_df = _with_sampling_keys(docs, config)
    quotas = materialize_result(
        docs.sparkSession,
        lambda: _compute_quotas(materialize(keyed_df.drop("row")), config),
    )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return (
        _with_copy_counts(keyed_df, quotas)
        .select("row", exploded_copies)
        .select("row.*")
    )


def compute_source_targets(source_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a ``target`` size to each row of ``source`` and ``source_size``.

    Uses water-filling: each source gets a common level times its weight, up to its cap. With the
    sources ordered by when they reach their cap, capping each prefix gives a candidate level for
    the remaining sources. The actual level is the maximum of these candidates.
    """
    sources = _with_source_weights(source_sizes, config.weights).withColumn(
        "cap",
        F.when(F.col("weight") > 0, F.col("source_size") * config.max_epochs).otherwise(
            0
        ),
    )
    running_totals = with_running_aggregates(
        sources.withColumn("capped_from", F.try_divide("cap", "weight")),
        [],
        ["capped_from", "source"],
        before={
            "caps_before": total(F.col("cap")),
            "weight_before": total(F.col("weight")),
        },
        overall={
            "all_sizes": total(F.col("source_size")),
            "all_weight": total(F.col("weight")),
        },
    )
    candidate_level = F.try_divide(
        config.scale * F.col("all_sizes") - F.col("caps_before"),
        F.col("all_weight") - F.col("weight_before"),
    )
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return running_totals.select("source", "source_size", target.alias("target"))


def _with_source_weights(
    source_sizes: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return source_sizes.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    flagged_df = source_sizes.withColumn("unnamed", F.col("source").isNull())
    ranked_df = with_running_aggregates(
        flagged_df, [], ["unnamed", "source"], {"place": total(F.lit(1))}
    )
    weight = F.get(number_array(weights), (F.col("place") % len(weights)).cast("int"))
    return ranked_df.select(*source_sizes.columns, weight.alias("weight"))


def _with_sampling_keys(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``source``, ``size`` and sampling ``key``."""
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    random_bits = F.shiftrightunsigned(doc_hash, 64 - UNIFORM_BITS)
    measured_df = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string"),
        config.measure(F.col("text")).alias("measure"),
        (-F.ln((random_bits + 0.5) / 2**UNIFORM_BITS)).alias("draw"),
    )
    key = F.col("draw") / F.greatest("measure.quality", F.lit(MIN_QUALITY))
    return measured_df.select("row", "source", "measure.size", key.alias("key"))


def _compute_quotas(keyed_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's target, full ``epochs`` and partial-epoch cutoff (``last_key``)."""
    source_sizes = keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = materialize(
        compute_source_targets(source_sizes, config).withColumn("epochs", epochs)
    )

    # The density of ln(key) is bounded by 1/e for any quality distribution. This prevents skew:
    # no block holds more than one task's even share of its source.
    block = F.floor(F.ln("key") * get_shuffle_partitions(keyed_df.sparkSession))
    sizes_by_key = keyed_df.groupBy("source", "key").agg(
        F.sum("size").alias("size"), block.alias("block")
    )
    preceding_aggs = {"before": total(F.col("size"))}
    running_totals = with_running_aggregates_by_block(
        sizes_by_key, ["source"], "block", ["key"], preceding_aggs
    )
    cutoff_keys = (
        lookup_join(running_totals, targets, ["source"], "inner")
        .filter("epochs * source_size + before + size / 2 < target")
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return lookup_join(targets, materialize(cutoff_keys), ["source"])


def _with_copy_counts(keyed_df: DataFrame, quotas: DataFrame) -> DataFrame:
    copies = F.expr("IF(size > 0, epochs + IF(key <= last_key, 1, 0), 0)")
    return lookup_join(keyed_df, quotas, ["source"]).withColumn("copies", copies)
