"""Complementary cell suppression, so small income cube cells cannot be derived from subtotals.

An attacker knows every published value, and that each listed cell has at least one worker. A *move*
is a perturbation of segment counts that leaves at least one worker in each segment. If every cell
that a move changes is suppressed, the attacker cannot tell whether it was applied, so none of those
values can be recovered exactly, either by differencing cells or by tightening bounds.

For each small cell, one move that changes it is selected from a bounded set of candidates: a swap
with a partner segment, or the alternating-sign hypercube spanned by the two segments. Before the
selection, several voting rounds lower the cost of large cells that many small cells need. This
favors complementary suppressions that protect many small cells at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.disclosure import MIN_GROUP_SIZE
from tallyhouse.analytics.segments import build_income_cube
from tallyhouse.operators.lookup import fits_broadcast, lookup_join
from tallyhouse.schema import SEGMENT_COLUMNS
from tallyhouse.sources.workspace import materialize, materialize_result

METRIC_COLUMNS = ("workers", "average_income", "average_hours")
# Inverse-cost exponent for each voting round. Higher values favor cheaper moves more strongly.
SHARPNESS_SCHEDULE = (2, 4, 6, 8, 10)

# A set of dimensions is encoded as a bitmask, matching the cube's ``rolled_up`` grouping id.
DIMENSION_BITS = [1 << i for i in reversed(range(len(SEGMENT_COLUMNS)))]
ALL_DIMENSIONS_MASK = sum(DIMENSION_BITS)
# Exceeds the cost of any move that preserves the grand total, so the grand total is suppressed
# only if no worker can change segment.
GRAND_TOTAL_COST = 1e12


def build_suppressed_cube(
    workers: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Build the income cube with null metrics for ``suppressed`` cells.

    Cells with fewer than ``min_group_size`` workers are suppressed, along with enough complementary
    cells to protect them. The output does not distinguish primary from complementary suppressions.
    """
    return materialize_result(
        workers.sparkSession, lambda: _apply_suppression(workers, min_group_size)
    )


def _apply_suppression(workers: DataFrame, min_group_size: int) -> DataFrame:
    coords = F.array(*(F.xxhash64(name) for name in SEGMENT_COLUMNS))
    cube = materialize(
        build_income_cube(workers)
        .withColumn("place", _replace_dimensions(F.col("rolled_up"), coords))
        .withColumns(
            {"cell": F.xxhash64("place"), "small": F.col("workers") < min_group_size}
        )
    )
    rollup_level = F.bit_count("rolled_up")
    cell_cost = F.when(rollup_level == len(DIMENSION_BITS), GRAND_TOTAL_COST).otherwise(
        1 + rollup_level / 4
    )
    cells = cube.select("cell", "small", cell_cost.alias("worth"))
    can_broadcast = fits_broadcast(cells)
    changed_cells = _get_changed_cells(
        _generate_candidate_moves(cube.filter("rolled_up = 0"), can_broadcast)
    )
    changed_cells = materialize(
        lookup_join(
            changed_cells,
            cells,
            ["cell"],
            "inner",
            nulls_match=False,
            fits=can_broadcast,
        )
    )

    moves = _compute_move_costs(changed_cells.withColumn("votes", F.lit(0.0)))
    for sharpness in SHARPNESS_SCHEDULE:
        votes = materialize(_compute_suppression_votes(moves, sharpness))
        moves = _compute_move_costs(
            lookup_join(
                changed_cells, votes, ["cell"], nulls_match=False, fits=can_broadcast
            )
        )
    cheapest_move_cells = F.min_by("needs", F.struct("price", "move")).alias("needs")
    selected_moves = moves.groupBy("protected").agg(cheapest_move_cells)
    complementary_cells = selected_moves.select(
        F.explode("needs").alias("cell"), F.lit(True).alias("covers")
    ).distinct()
    is_suppressed = F.col("small") | F.col("covers").isNotNull()
    return lookup_join(
        cube, complementary_cells, ["cell"], nulls_match=False, fits=can_broadcast
    ).select(
        "rolled_up",
        *SEGMENT_COLUMNS,
        is_suppressed.alias("suppressed"),
        *(F.when(~is_suppressed, F.col(name)).alias(name) for name in METRIC_COLUMNS),
    )


def _replace_dimensions(
    mask: Column, coords: Column, other_coords: Column | None = None
) -> Column:
    """Replace the ``mask`` dimensions of ``coords`` with ``other_coords``, or roll them up if omitted."""
    replacements = [0] * len(DIMENSION_BITS) if other_coords is None else other_coords
    return F.array(
        *(
            F.when(mask.bitwiseAND(bit) == 0, coords[i]).otherwise(replacements[i])
            for i, bit in enumerate(DIMENSION_BITS)
        )
    )


def _explode_to_cells(segments: DataFrame) -> DataFrame:
    """Explode each row into one row per cube ``cell`` containing its coordinates (``place``)."""
    exploded = segments.withColumn(
        "mask", F.explode(F.lit(list(range(ALL_DIMENSIONS_MASK + 1))))
    )
    return exploded.withColumn(
        "cell", F.xxhash64(_replace_dimensions(F.col("mask"), F.col("place")))
    )


def _generate_candidate_moves(segments: DataFrame, can_broadcast: bool) -> DataFrame:
    """Generate feasible moves for small segments, one (``move``, ``place``, ``sign``) row per step.

    Each cell containing the segment supplies partners: its largest segment, its smallest with more
    than one worker, and its smallest not flagged ``small``. A self-paired segment is just incremented.
    """
    segment_cells = _explode_to_cells(segments)
    sort_key = F.struct("workers", "place")
    partner_exprs = [
        F.max(sort_key),
        *(F.min(F.when(F.expr(x), sort_key)) for x in ("workers > 1", "NOT small")),
    ]
    partners = segment_cells.groupBy("cell").agg(
        F.array_compact(F.array(*partner_exprs)).alias("partners")
    )
    diff_bit_exprs = (
        f"IF(place[{i}] = other[{i}], 0, {bit})" for i, bit in enumerate(DIMENSION_BITS)
    )
    swap = "array(named_struct('mask', 0, 'sign', 1), named_struct('mask', differing, 'sign', -1))"
    hypercube = f"""transform(
        filter(sequence(0, {ALL_DIMENSIONS_MASK}), mask -> mask & differing = mask),
        mask -> named_struct('mask', mask, 'sign', 1 - 2 * (bit_count(mask) % 2)))"""
    steps = (
        segment_cells.filter("small")
        .join(materialize(partners), "cell")
        .select("place", F.explode("partners.place").alias("other"))
        .distinct()
        .withColumn("differing", F.expr(" + ".join(diff_bit_exprs)))
        .withColumn(
            "steps", F.explode(F.expr(f"array_distinct(array({swap}, {hypercube}))"))
        )
        .select(
            "*", F.xxhash64("place", "other", "steps").alias("move"), F.inline("steps")
        )
        .withColumn(
            "place", _replace_dimensions(F.col("mask"), F.col("place"), F.col("other"))
        )
        .select("move", "place", "sign", F.xxhash64("place").alias("cell"))
    )
    worker_counts = segments.select("cell", "workers")
    steps_with_counts = lookup_join(
        steps, worker_counts, ["cell"], nulls_match=False, fits=can_broadcast
    )
    # A move is feasible if it can be applied in at least one direction.
    is_feasible = """every(workers IS NOT NULL)
        AND (every(workers + sign >= 1) OR every(workers - sign >= 1)) AS possible"""
    return (
        steps_with_counts.groupBy("move")
        .agg(
            F.collect_list(F.struct("place", "sign")).alias("steps"),
            F.expr(is_feasible),
        )
        .filter("possible")
        .select("move", F.inline("steps"))
    )


def _get_changed_cells(moves: DataFrame) -> DataFrame:
    net_changes = (
        _explode_to_cells(moves).groupBy("move", "cell").agg(F.sum("sign").alias("net"))
    )
    return net_changes.filter("net != 0").drop("net")


def _compute_move_costs(changed_cells: DataFrame) -> DataFrame:
    """Return the cost (``price``) and complementary cells (``needs``) per move and protected cell."""
    moves = changed_cells.groupBy("move").agg(
        F.expr("round(sum(IF(small, 0, worth / (votes + 0.1))), 9) AS price"),
        F.expr("collect_list(cell) FILTER (WHERE small) AS protected"),
        F.expr("collect_list(cell) FILTER (WHERE NOT small) AS needs"),
    )
    return moves.withColumn("protected", F.explode("protected"))


def _compute_suppression_votes(moves: DataFrame, sharpness: int) -> DataFrame:
    """Sum ``votes`` per complementary cell. Each small cell splits one vote across its moves."""
    weighted_moves = moves.withColumn(
        "liking", F.pow(F.col("price") + 0.001, -sharpness)
    )
    total_weights = weighted_moves.groupBy("protected").agg(
        F.sum("liking").alias("total")
    )
    return (
        weighted_moves.join(total_weights, "protected")
        .select(
            F.explode("needs").alias("cell"),
            (F.col("liking") / F.col("total")).alias("share"),
        )
        .groupBy("cell")
        .agg(F.sum("share").alias("votes"))
    )
