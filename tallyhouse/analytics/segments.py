"""Counts, rates and means per population segment. Each aggregates the person records only once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import round_half_up
from tallyhouse.functions.person import (
    EMPLOYED,
    INCOME_BANDS,
    TOP_INCOME_BAND,
    income_category,
    is_child,
)
from tallyhouse.plans.marts import compute_segment_metrics
from tallyhouse.schema import SEGMENT_COLUMNS

# Employment labels recognized when computing labor force rates.
LABOR_STATUS = {
    "employed": EMPLOYED,
    "unemployed": "unemployed",
    "inactive": "not in labor force",
}

AGE_BAND_YEARS = 5
TOP_AGE_BAND = 85


def build_segment_scorecard(persons: DataFrame) -> DataFrame:
    """Return the mart metrics for each segment, with its income rank within its age group."""
    income = F.col("average_income")
    rank = F.rank().over(
        Window.partitionBy("age_group").orderBy(income.desc_nulls_last())
    )
    return (
        compute_segment_metrics(persons)
        .select(
            *SEGMENT_COLUMNS,
            "persons",
            "workers",
            round_half_up(income).alias("average_income"),
            round_half_up(F.col("average_hours"), 1).alias("average_hours"),
            "average_commute",
        )
        .withColumn("income_rank", F.when(income.isNotNull(), rank))
    )


def build_income_cube(workers: DataFrame) -> DataFrame:
    """Aggregate income and hours over all 16 grouping sets of the segment columns.

    Workers are pre-aggregated by segment, so the cube replicates only the segment totals 16 times.
    ``rolled_up`` is the grouping id, with one bit set per rolled-up column.
    """
    segment_totals = workers.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("size"),
        F.sum("income").alias("pay"),
        F.sum("hrs_work").alias("hours"),
    )
    return (
        segment_totals.cube(*SEGMENT_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("size").alias("workers"),
            (F.sum("pay") / F.sum("size")).alias("average_income"),
            (F.sum("hours") / F.sum("size")).alias("average_hours"),
        )
        .select(
            "rolled_up", *SEGMENT_COLUMNS, "workers", "average_income", "average_hours"
        )
    )


def count_by_income_band(persons: DataFrame) -> DataFrame:
    """Count persons by home language and citizenship, with one column per income band."""
    band = F.col("band")
    bands = (*INCOME_BANDS, TOP_INCOME_BAND)
    return (
        persons.withColumn("band", income_category())
        .groupBy("lang", "citizen")
        .agg(
            F.count("*").alias("persons"),
            *(F.count_if(band == name).alias(name.replace(" ", "_")) for name in bands),
            F.count_if(band.isNull()).alias("no_income"),
        )
    )


def compute_labor_force_rates(persons: DataFrame) -> DataFrame:
    """Compute participation and unemployment rates (age 16+) by gender, education and disability."""
    counts = {
        name: F.count_if(F.col("employment") == label)
        for name, label in LABOR_STATUS.items()
    }
    labor_force = counts["employed"] + counts["unemployed"]
    classified = labor_force + counts["inactive"]
    return (
        persons.filter(~is_child())
        .groupBy("gender", "edu", "disability")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            (F.count("*") - classified).alias("unclassified"),
            F.try_divide(labor_force, classified).alias("participation_rate"),
            F.try_divide(counts["unemployed"], labor_force).alias("unemployment_rate"),
        )
    )


def count_by_age_band(persons: DataFrame) -> DataFrame:
    """Count persons by race, gender and five-year age band, including empty bands."""
    age, gender = F.col("age"), F.col("gender")
    band_start = F.least(age - age % AGE_BAND_YEARS, F.lit(TOP_AGE_BAND))
    band_counts = (
        persons.filter(age >= 0)
        .withColumn("age_from", band_start.cast("int"))
        .groupBy("race", "age_from")
        .agg(
            F.struct(
                F.count("*").alias("persons"),
                F.count_if(gender == "female").alias("female"),
                F.count_if(gender == "male").alias("male"),
            ).alias("counts")
        )
    )
    all_bands = F.sequence(F.lit(0), F.lit(TOP_AGE_BAND), F.lit(AGE_BAND_YEARS))
    dense_counts = (
        band_counts.groupBy("race")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("age_from", "counts"))).alias(
                "bands"
            )
        )
        .withColumn("age_from", F.explode(all_bands))
        .withColumn("counts", F.try_element_at("bands", "age_from"))
        .select("race", "age_from", "counts.*")
        .fillna(0)
    )
    window = Window.partitionBy("race")
    cumulative_share = F.sum("persons").over(window.orderBy("age_from")) / F.sum(
        "persons"
    ).over(window)
    return dense_counts.select(
        "race",
        "age_from",
        "female",
        "male",
        F.expr("persons - female - male").alias("other_gender"),
        cumulative_share.alias("cumulative_share"),
    )


def compare_segment_incomes(
    old_workers: DataFrame, new_workers: DataFrame
) -> DataFrame:
    """Compare paid worker counts and mean incomes per segment between two loads."""

    def select_income_as(workers: DataFrame, alias: str) -> DataFrame:
        return workers.select(*SEGMENT_COLUMNS, F.col("income").alias(alias))

    def aggregate_per_load(
        agg_func: Callable[[str], Column], metric: str
    ) -> list[Column]:
        return [agg_func(load).alias(f"{load}_{metric}") for load in ("old", "new")]

    return (
        select_income_as(old_workers, "old")
        .unionByName(select_income_as(new_workers, "new"), allowMissingColumns=True)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            *aggregate_per_load(F.count, "workers"),
            *aggregate_per_load(F.avg, "income"),
        )
        .withColumn("income_ratio", F.col("new_income") / F.col("old_income"))
    )
