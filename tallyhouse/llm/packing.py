"""Pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. The resulting plan is a table of slots for
each length, and the n-th piece of a given length is assigned to that length's n-th slot.
"""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.packing_plan import Configuration, plan_packing
from tallyhouse.operators.lookup import fits_broadcast
from tallyhouse.operators.running import with_running_aggregates_by_block, total
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import create_local_table, materialize

SLOTS_SCHEMA = dict.fromkeys(
    (
        "slot_length",
        "first_rank",
        "end_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ),
    "bigint",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled contiguously with at most ``capacity`` tokens. Other
    columns pass through, nulls included; existing ``sequence_id`` and ``offset`` are overwritten.
    Duplicate rows get separate slots, and pieces of equal length are assigned in pseudorandom
    order. Empty input gives an empty result. Raises ``ValueError`` if a length is null or not
    between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    materialized = materialize(
        pieces.select(F.col("length").cast("bigint"), F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = create_local_table(
        spark, _build_slot_rows(plan_packing(histogram, capacity)), SLOTS_SCHEMA
    )

    # A materialized row's file position is stable across task retries and distinguishes duplicates.
    position = F.struct(
        F.substring_index("_metadata.file_name", "-", 2), "_metadata.row_index"
    )
    hashed = materialized.select(
        "*", F.xxhash64(position).alias("lot"), "_metadata.file_name"
    )
    ranked = with_running_aggregates_by_block(
        hashed.withColumn(
            "block", F.pmod("lot", F.lit(4 * get_shuffle_partitions(spark)))
        ),
        ["length"],
        "block",
        ["lot", "file_name"],
        {"rank": total(F.lit(1))},
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    joined = ranked.join(
        F.broadcast(slots) if fits_broadcast(slots) else slots, join_condition
    )
    return joined.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with each piece's offset and document id."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )


def _build_slot_rows(plan: dict[Configuration, int]) -> list[tuple[int, ...]]:
    """Build one ``SLOTS_SCHEMA`` row for each distinct length in each configuration."""
    slots = []
    next_rank = defaultdict(int)
    sequence_id = 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, count in Counter(configuration).items():
            end_rank = next_rank[length] + num_sequences * count
            slots.append(
                (length, next_rank[length], end_rank, count, sequence_id, offset)
            )
            next_rank[length], offset = end_rank, offset + length * count
        sequence_id += num_sequences
    return slots
