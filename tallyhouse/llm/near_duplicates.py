"""Near-duplicate document clustering with MinHash LSH.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Split signatures into bands. Documents that share a band form a bucket.
3. Compare full signatures within each bucket and merge close matches into a candidate group
   (``family``). Oversized buckets are merged without comparison, which can only add candidates.
4. Verify links within each candidate group on the full shingle sets. A very large group with no
   central document is first split by rare shingles; what remains connected is processed per bucket.
5. Compute the connected components of the verified links to get the duplicate clusters.

Only candidate texts are shuffled, and no step enumerates all pairs in a cluster.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.minhash import SIGNATURE_DTYPE, MinHash
from tallyhouse.llm.set_links import (
    LINKS_SCHEMA,
    by_rare_shingles,
    find_verified_links,
    build_spanning_links,
)
from tallyhouse.llm.star_components import find_connected_components
from tallyhouse.llm.texts import select_id_and_text
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.workspace import materialize, materialize_result

MAX_BUCKET_MEMBERS = 64
DIGEST_COLUMNS = ["digest_a", "digest_b"]


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable in the similarity graph, and only that document is
    ``kept``. Texts are compared in full, regardless of length. Texts that are null or have no words
    match nothing. Rows that share an id form one node and get the same component. Rows with a null
    id are never linked, have a null component and are kept. Other columns are ignored, and empty
    input produces empty output.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _find_duplicate_components(select_id_and_text(docs), minhash),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per :func:`near_duplicates` cluster, with all columns of ``docs``.

    If several rows share the retained id, the smallest text breaks the tie. All rows with a null id
    are kept.
    """

    def find_duplicate_ids() -> DataFrame:
        clusters = near_duplicates(docs, minhash).filter("doc_id IS NOT NULL")
        return (
            clusters.groupBy("doc_id", "kept")
            .count()
            .filter("NOT kept OR count > 1")
            .drop("count")
        )

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    duplicate_ids = materialize_result(docs.sparkSession, find_duplicate_ids)
    flagged_df = lookup_join(rows, duplicate_ids, ["doc_id"], nulls_match=False)
    retained_df = flagged_df.filter("kept IS NULL").select("row.*")
    if duplicate_ids.filter("kept").isEmpty():
        return retained_df
    canonical_row = F.min_by(
        "row", F.struct("row.text", F.col("row").cast("string"))
    ).alias("row")
    return retained_df.union(
        flagged_df.filter("kept").groupBy("doc_id").agg(canonical_row).select("row.*")
    )


def _find_duplicate_components(texts: DataFrame, minhash: MinHash) -> DataFrame:
    sketched_df = texts.select("doc_id", minhash.sketch("text").alias("sketch"))
    sketches = materialize(sketched_df.select("doc_id", "sketch.*"))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives, exact_duplicate_links = _collapse_exact_duplicates(valid_sketches)

    candidate_groups = materialize_result(
        texts.sparkSession, lambda: _group_candidates(representatives, minhash)
    )
    members = materialize(
        lookup_join(texts, candidate_groups, ["doc_id"], "inner", nulls_match=False)
        .distinct()
        .withColumns(
            {
                "member": F.xxhash64("doc_id", "text"),
                "shingles": minhash.shingles("text"),
            }
        )
        .withColumn("size", F.array_size("shingles").cast("bigint"))
        .drop("text")
    )
    regroup_strategies = (
        partial(by_rare_shingles, min_percent=minhash.min_percent),
        partial(_by_bucket, signatures=representatives, minhash=minhash),
    )
    links = find_verified_links(members, minhash.min_percent, regroup_strategies).union(
        exact_duplicate_links
    )
    labeled_df = _with_component_root(
        sketches.select("doc_id", "n_shingles"), links, "component_id"
    )
    return labeled_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest-id document per distinct shingle set, and links to it from duplicates."""
    id_ranges = sketches.groupBy(*DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("b"), F.max("doc_id").alias("last")
    )
    joined_df = lookup_join(
        sketches,
        materialize(id_ranges.filter("b < last")),
        DIGEST_COLUMNS,
        nulls_match=False,
    )
    representatives = joined_df.filter("b IS NULL OR b = doc_id").select(
        "doc_id", "signature"
    )
    return representatives, joined_df.filter("b < doc_id").selectExpr(
        "doc_id AS a", "b"
    )


def _find_shared_buckets(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each ``doc_id`` with the ``band``, ``size`` and ``leader`` of its shared LSH buckets."""
    bands = signatures.select(
        "doc_id", F.explode(minhash.band_keys("signature")).alias("band")
    )
    # Near-duplicates share most of their bands, so deduplicate buckets with identical members.
    buckets = materialize(
        bands.groupBy("band")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("leader"),
            F.bit_xor(F.xxhash64("doc_id")).alias("odd_members"),
            F.sum(F.hash("doc_id")).alias("all_members"),
        )
        .filter("size > 1")
        .groupBy("size", "leader", "odd_members", "all_members")
        .agg(F.min("band").alias("band"))
        .select("band", "size", "leader")
    )
    return materialize(
        lookup_join(bands, buckets, ["band"], "inner", nulls_match=False)
    )


def _by_bucket(
    members: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    """Regroup ``members`` by LSH bucket so that only documents sharing a band are compared."""
    bucket_members = _find_shared_buckets(
        signatures.join(members, "doc_id", "semi"), minhash
    )
    regrouped_df = members.drop("family").join(
        bucket_members.selectExpr("doc_id", "band AS family"), "doc_id"
    )
    return regrouped_df.withColumn("member", F.xxhash64("member", "family"))


def _group_candidates(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each candidate's group id (``family``) and sum of bucket sizes (``centrality``)."""
    bucket_members = _find_shared_buckets(signatures, minhash)
    is_small = F.col("size") <= MAX_BUCKET_MEMBERS
    links = materialize(
        _verify_signatures(
            bucket_members.filter(is_small).join(signatures, "doc_id"), minhash
        )
        .union(bucket_members.filter(~is_small).select("doc_id", "leader"))
        .distinct()
    )
    linked_ids = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    candidates = bucket_members.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    return _with_component_root(
        candidates.join(linked_ids, "doc_id", "semi"), links, "family"
    )


def _verify_signatures(bucket_members: DataFrame, minhash: MinHash) -> DataFrame:
    min_matches = minhash.least_agreement()

    def verify_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((2, 0), np.int64)]
            for bucket in batch["members"]:
                ids, signatures = bucket.values.flatten()
                min_hashes = np.frombuffer(
                    b"".join(signatures.to_pylist()), SIGNATURE_DTYPE
                )
                min_hashes = min_hashes.reshape(len(ids), -1)
                adjacency = (min_hashes[:, None] == min_hashes).sum(
                    axis=2
                ) >= min_matches
                links.append(build_spanning_links(ids.to_numpy(), adjacency))
            yield pa.record_batch(list(np.concatenate(links, axis=1)), ["a", "b"])

    members = F.collect_list(F.struct("doc_id", "signature")).alias("members")
    return (
        bucket_members.groupBy("band")
        .agg(members)
        .mapInArrow(verify_buckets, LINKS_SCHEMA)
    )


def _with_component_root(rows: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with the smallest id connected to each row's ``doc_id`` via ``links``."""
    roots = find_connected_components(links).withColumnRenamed("node", "doc_id")
    joined_df = lookup_join(rows, roots, ["doc_id"], nulls_match=False)
    return joined_df.withColumn(name, F.coalesce("root", "doc_id")).drop("root")
