"""Landing layer reports: data profiles, arrival delays and the impact of cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.clock import month_of
from tallyhouse.functions.lateness import delay_seconds, timing_error_conditions
from tallyhouse.functions.person import is_employed, is_paid_worker
from tallyhouse.functions.rows import any_condition_true
from tallyhouse.functions.text import is_missing, null_if_missing
from tallyhouse.operators.bags import union_all
from tallyhouse.operators.distribution import quantile, ranked_histogram_near_quantile
from tallyhouse.plans.cleaning import QUARTER_CODES, clean, is_invalid, validate
from tallyhouse.schema import ANSWERS, FLAGS

KNOWN_VALUES = {
    **dict.fromkeys(FLAGS, ("yes", "no")),
    "birth_qrtr": tuple(QUARTER_CODES),
}
DELAY_BANDS_PER_DOUBLING = 2


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: missing counts, cardinality, max length and most common value."""
    value, count = F.col("value"), F.col("count")
    is_populated = ~is_missing("value")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))

    value_counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", value)
        .count()
    )
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    most_common = F.min(F.when(is_populated, F.struct((-count).alias("rarity"), value)))
    return (
        union_all([value_counts, column_names])
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value.isNotNull() & ~is_populated).alias("marker_rows"),
            count_rows_where(is_populated).alias("filled_rows"),
            F.count_if(is_populated).alias("distinct_values"),
            F.max(F.when(is_populated, F.length(value))).alias("max_length"),
            most_common["value"].alias("top_value"),
            F.coalesce(-most_common["rarity"], F.lit(0)).alias("top_rows"),
        )
    )


def measure_rule_impact(landed_df: DataFrame) -> DataFrame:
    """Count the valid rows per source and how many of them each cleaning rule changes."""
    has_hours = _parse_number("hrs_work") > 0
    conditions = {
        "good_rows": F.lit(True),
        "reclassified": has_hours & ~is_employed(),
        "commute_filled": is_missing("time_to_work") & (is_employed() | has_hours),
        "quarter_lost": _is_unmapped("birth_qrtr") & ~is_missing("birth_qrtr"),
        "flag_defaulted": any_condition_true(
            {flag: _is_unmapped(flag) for flag in FLAGS}
        ),
        "age_truncated": _parse_number("age") % 1 != 0,
    }
    return (
        landed_df.withColumn("good", ~is_invalid())
        .groupBy("source_id")
        .agg(
            *(
                F.count_if(F.col("good") & condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def find_unmapped_values(landed_df: DataFrame) -> DataFrame:
    """Find unmapped flag and quarter values, which cleaning silently coerces to true or null."""
    unmapped_conditions = {name: _is_unmapped(name) for name in KNOWN_VALUES}
    value_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            null_if_missing(name).alias("raw_value"),
            condition.alias("unmapped"),
        )
        for name, condition in unmapped_conditions.items()
    )
    return (
        landed_df.filter(any_condition_true(unmapped_conditions))
        .select("source_id", "landed_at", F.inline(F.array(*value_structs)))
        .filter("unmapped")
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_id").alias("sources"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )


def reconcile_row_counts(landed_df: DataFrame) -> DataFrame:
    """Reconcile each source's landed row count into rejected, duplicate and retained rows.

    Among duplicates, the earliest landed row is retained; the lowest ``source_id`` breaks ties.
    """
    source_counts = (
        clean(landed_df.withColumn("bad", is_invalid()))
        .groupBy("source_id")
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_if("bad").alias("bad_rows"),
            F.count_if(~F.col("bad") & ~is_employed()).alias("kept_rows"),
        )
    )
    valid_df, _ = validate(landed_df)
    deduplicated_counts = (
        clean(valid_df)
        .filter(is_employed())
        .groupBy(*ANSWERS)
        .agg(F.min(F.struct("landed_at", "source_id"))["source_id"].alias("source_id"))
        .groupBy("source_id")
        .agg(
            F.count("*").alias("kept_rows"),
            F.count_if(is_paid_worker()).alias("paid_workers"),
        )
    )
    return (
        union_all([source_counts, deduplicated_counts])
        .groupBy("source_id")
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            F.sum("bad_rows").alias("bad_rows"),
            (F.sum("landed_rows") - F.sum("bad_rows") - F.sum("kept_rows")).alias(
                "duplicate_rows"
            ),
            F.sum("kept_rows").alias("kept_rows"),
            F.coalesce(F.sum("paid_workers"), F.lit(0)).alias("paid_workers"),
        )
    )


def summarize_arrival_delays(landed_df: DataFrame) -> DataFrame:
    """Summarize collection-to-landing delays (seconds) and timing errors per source and month."""
    keys = ["source_id", "landed_month"]
    delays_df = landed_df.withColumns(
        {"landed_month": month_of(F.col("landed_at")), "delay": delay_seconds()}
    )
    in_order = F.col("collected_at") <= F.col("landed_at")
    counts = delays_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(f"{error}_rows")
            for error, condition in timing_error_conditions().items()
        ),
        F.max(F.when(in_order, F.col("delay"))).alias("max_delay"),
    )
    bucket = F.floor(DELAY_BANDS_PER_DOUBLING * F.log2(F.col("delay") + 1))
    medians = (
        ranked_histogram_near_quantile(
            delays_df.filter(in_order), keys, "delay", 0.5, bucket
        )
        .groupBy(*keys)
        .agg(quantile("delay", 0.5).alias("median_delay"))
    )
    return counts.join(medians, keys, "left").select(
        *counts.drop("max_delay").columns, "median_delay", "max_delay"
    )


def _is_unmapped(column_name: str) -> Column:
    return F.col(column_name).isNull() | ~F.col(column_name).isin(
        *KNOWN_VALUES[column_name]
    )


def _parse_number(column_name: str) -> Column:
    return null_if_missing(column_name).try_cast("double")
