"""Probabilistic record linkage of staged persons to stored persons without a join key.

A candidate is a stored person who matches on all answers or on all but one. As in the
Fellegi-Sunter model with value-specific weights, agreement on a rarer value carries more weight.
The weights give the expected number of chance matches. Resubmitted persons have a candidate however
rare their answers are, while new persons have one in proportion to that expected number.
Expectation-maximization (EM) separates the two groups without any labelled pairs.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import number_array
from tallyhouse.functions.person import AGE_GROUPS, is_employed
from tallyhouse.operators.lookup import lookup_join, find_oversized_partitions
from tallyhouse.operators.near_matches import find_matching_variants
from tallyhouse.schema import ANSWERS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.workspace import (
    create_local_table,
    materialize,
    materialize_result,
)

log = logging.getLogger(__name__)

# A candidate's match type is the index of the differing answer, or this value for an exact match.
UNCHANGED = len(ANSWERS)
EDITED_ANSWERS = [*ANSWERS, None]

# Rates are estimated from persons whose expected number of chance matches is below this.
DISTINCTIVE_CHANCE_THRESHOLD = 0.05
EM_ITERATIONS = 2000
MIN_PROBABILITY = 0.5

MODEL_SCHEMA = {
    "answer": "string",
    "agreement_bits": "double",
    "resent_share": "double",
    "chance_factor": "double",
}


@dataclass(frozen=True)
class LinkageResult:
    """The linked records and the fitted linkage model.

    Attributes:
        links: ``row_id``, ``fact_id``, ``edited_answer``, ``match_weight`` in bits, and
            ``probability``.
        model: per ``answer``, the mean agreement weight in bits, the share of staged persons
            resubmitted with that answer edited, and the factor by which chance matches of that
            type exceed the number the weights predict. A null answer means no edit.
    """

    links: DataFrame
    model: DataFrame


def link_persons(
    staged: DataFrame, stored: DataFrame, min_probability: float = MIN_PROBABILITY
) -> LinkageResult:
    """Link each staged ``row_id`` to its most likely stored ``id``, if above ``min_probability``."""
    spark = staged.sparkSession
    staged, stored = run_concurrently(
        spark,
        [
            lambda: materialize_result(
                spark, lambda: staged.select("row_id", *ANSWERS)
            ),
            lambda: materialize_result(spark, lambda: stored.select("id", *ANSWERS)),
        ],
    )
    all_persons = staged.drop("row_id").unionByName(stored.drop("id"))
    weights = materialize_result(spark, lambda: _compute_value_weights(all_persons))
    matches = materialize_result(
        spark, lambda: _find_weighted_matches(staged, stored, weights)
    )
    chance_matches = stored.count() * F.pow(0.5, "match_weight")
    variants = _build_weighted_variants(staged, weights).withColumn(
        "chance", chance_matches
    )
    candidates = _keep_closest_matches(matches).withColumn("chance", chance_matches)

    rates = _estimate_match_rates(variants, candidates)
    log.info(
        "%.2f%% of the staged persons seem to be stored already",
        100 * rates[:, 0].sum(),
    )
    links = _select_best_candidates(candidates, rates).filter(
        F.col("probability") > min_probability
    )
    return LinkageResult(links, _build_model_table(weights, rates))


def _with_stratum(persons: DataFrame) -> DataFrame:
    """Add an age and employment stratum for value frequencies, as answers depend strongly on both."""
    age_group_expr = " + ".join(f"int(age >= {bound})" for bound in AGE_GROUPS.values())
    return persons.withColumn(
        "stratum", 2 * F.expr(age_group_expr) + is_employed().cast("int")
    )


def _value_key(answer_index: int) -> Column:
    return F.xxhash64(F.lit(answer_index), "stratum", ANSWERS[answer_index])


def _compute_value_weights(persons: DataFrame) -> DataFrame:
    """Compute the ``count`` and agreement weight in ``bits`` for each value ``key`` of each answer."""
    keys = F.array(*(_value_key(index) for index in range(len(ANSWERS))))
    value_counts = materialize(
        _with_stratum(persons)
        .select("stratum", F.posexplode(keys).alias("place", "key"))
        .groupBy("stratum", "place", "key")
        .count()
    )
    is_age = F.col("place") == ANSWERS.index("age")
    size_by_stratum = dict(
        value_counts.filter(is_age).groupBy("stratum").sum("count").collect()
    )
    sizes = [
        size_by_stratum.get(stratum, 0)
        for stratum in range(max(size_by_stratum, default=0) + 1)
    ]
    # Age frequency is relative to all persons, so its weight also includes the stratum's rarity.
    population_size = F.when(is_age, sum(sizes)).otherwise(
        number_array(sizes)[F.col("stratum")]
    )
    return value_counts.withColumn("bits", F.log2(population_size / F.col("count")))


def _with_weights(persons: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each answer's weights, shuffling only when they are too large to broadcast."""
    oversized = find_oversized_partitions(
        weights.select("place", "key", "bits"), "place"
    )
    df = _with_stratum(persons)
    for index in range(len(ANSWERS)):
        answer_weights = weights.filter(F.col("place") == index).selectExpr(
            "key", f"bits AS bits_{index}"
        )
        keyed_df = df.withColumn("key", _value_key(index))
        df = lookup_join(
            keyed_df,
            answer_weights,
            ["key"],
            nulls_match=False,
            fits=index not in oversized,
        )
    weight_columns = [f"bits_{index}" for index in range(len(ANSWERS))]
    return df.selectExpr(
        *persons.columns,
        f"array({', '.join(weight_columns)}) AS bits",
        f"{' + '.join(weight_columns)} AS match_weight",
    )


def _remaining_weight() -> Column:
    return F.expr("match_weight - coalesce(get(bits, blanked), 0)").alias(
        "match_weight"
    )


def _build_weighted_variants(staged: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each person's match weight with all answers and with each answer masked in turn."""
    match_types = F.explode(F.lit(list(range(len(EDITED_ANSWERS)))))
    variants = _with_weights(staged, weights).withColumn("blanked", match_types)
    return variants.select("blanked", _remaining_weight())


def _find_weighted_matches(
    staged: DataFrame, stored: DataFrame, weights: DataFrame
) -> DataFrame:
    """Find each staged row's candidates by match type, with the weight of the matching answers."""
    matched = _with_weights(
        find_matching_variants(staged, stored, ANSWERS, "id"), weights
    )
    matches = matched.select("row_id", "bits", "match_weight", F.inline("matches"))
    return matches.select(
        "row_id", "blanked", "partner", "partners", _remaining_weight()
    )


def _keep_closest_matches(matches: DataFrame) -> DataFrame:
    """Drop near matches when another row with the same ``row_id`` has an exact match."""
    is_edited = F.col("blanked") != UNCHANGED
    is_mixed = (F.bool_or(is_edited) & F.bool_or(~is_edited)).alias("mixed")
    mixed_ids = materialize_result(
        matches.sparkSession,
        lambda: matches.groupBy("row_id").agg(is_mixed).filter("mixed"),
    )
    flagged_matches = lookup_join(matches, mixed_ids, ["row_id"])
    return flagged_matches.filter(F.col("mixed").isNull() | ~is_edited).drop("mixed")


def _estimate_match_rates(variants: DataFrame, candidates: DataFrame) -> np.ndarray:
    """Estimate the resubmitted share and the chance-match factor for each match type."""

    def bucket_by_weight(df: DataFrame) -> dict[tuple[int, int], Row]:
        buckets = (
            df.filter(F.col("chance") < DISTINCTIVE_CHANCE_THRESHOLD)
            .groupBy("blanked", F.floor("match_weight"))
            .agg(F.count("*").alias("size"), F.sum("chance").alias("chance"))
        )
        return {bucket[:2]: bucket for bucket in buckets.collect()}

    variant_buckets, candidate_buckets = run_concurrently(
        variants.sparkSession,
        [lambda: bucket_by_weight(variants), lambda: bucket_by_weight(candidates)],
    )
    rates = np.zeros((len(EDITED_ANSWERS), 2))
    for match_type in range(len(rates)):
        bucket_stats = [
            (
                bucket.size,
                bucket.chance,
                candidate_buckets[key].size if key in candidate_buckets else 0,
            )
            for key, bucket in sorted(variant_buckets.items())
            if bucket.blanked == match_type
        ]
        rates[match_type] = _fit_mixture(
            *np.array(bucket_stats, float).reshape(-1, 3).T
        )
    return rates


def _fit_mixture(
    sizes: np.ndarray, chance_matches: np.ndarray, matches: np.ndarray
) -> tuple[float, float]:
    """Fit ``matches = share * sizes + factor * chance_matches`` by EM.

    A pseudocount of one match shrinks the factor toward 1.
    """
    share, factor = 0.01, 1.0
    for _ in range(EM_ITERATIONS):
        resubmitted = (
            matches * share * sizes / (share * sizes + factor * chance_matches)
        ).sum()
        share = resubmitted / (sizes.sum() + 1)
        factor = (matches.sum() - resubmitted + 1) / (chance_matches.sum() + 1)
    return share, factor


def _select_best_candidates(candidates: DataFrame, rates: np.ndarray) -> DataFrame:
    """Select each person's best candidate. Tied candidates split the probability equally."""
    new_person_share = max(1 - rates[:, 0].sum(), 1e-6)
    odds = number_array(rates[:, 0] / rates[:, 1] / new_person_share)[
        F.col("blanked")
    ] / F.col("chance")
    best = F.max(F.struct(odds.alias("odds"), "blanked", "partner", "match_weight"))
    return candidates.groupBy("row_id").agg(
        best["partner"].alias("fact_id"),
        F.get(F.lit(list(ANSWERS)), best["blanked"]).alias("edited_answer"),
        best["match_weight"].alias("match_weight"),
        (best["odds"] / (1 + F.sum(odds * F.col("partners")))).alias("probability"),
    )


def _build_model_table(weights: DataFrame, rates: np.ndarray) -> DataFrame:
    mean_bits_df = weights.groupBy("place").agg(
        F.expr("sum(bits * count) / sum(count)")
    )
    mean_bits = dict(mean_bits_df.collect())
    rows = [
        (answer, mean_bits.get(index), *rates[index])
        for index, answer in enumerate(EDITED_ANSWERS)
    ]
    return create_local_table(weights.sparkSession, rows, MODEL_SCHEMA)
