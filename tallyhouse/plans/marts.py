"""The five data marts, built from shared segment metrics computed in one pass over persons."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import round_half_up
from tallyhouse.functions.person import age_group, is_child, is_commuter, is_paid_worker
from tallyhouse.functions.scores import commute_stress, employment_stress
from tallyhouse.schema import (
    SEGMENT_COLUMNS,
    SEGMENT_KEYS_SCHEMA,
    Schema,
    conform_to_schema,
)


@dataclass(frozen=True)
class Mart:
    """A published table with one ``metric`` per group, derived from segment metrics by ``build``."""

    name: str
    metric: str
    schema: Schema
    build: Callable[[DataFrame], DataFrame]
    ascending: bool = False

    def table(self, figures: DataFrame, ordered: bool = True) -> DataFrame:
        """Build the mart from segment metrics and conform it to its declared schema."""
        df = conform_to_schema(self.build(figures), self.schema)
        return self.ordered(df) if ordered else df

    def ordered(self, df: DataFrame) -> DataFrame:
        """Sort the mart by its metric for publishing."""
        return df.orderBy(self.metric, ascending=self.ascending)


def compute_segment_metrics(persons: DataFrame) -> DataFrame:
    """Compute counts and unrounded means per gender, education, race and age group.

    Spark prunes any metrics that the caller does not use.
    """
    paid_worker_filter = is_paid_worker()
    commuter_filter = is_commuter()
    return (
        persons.withColumn("age_group", age_group())
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("persons"),
            F.count_if(is_child()).alias("children"),
            F.count_if(paid_worker_filter).alias("workers"),
            F.avg(F.when(paid_worker_filter, F.col("income"))).alias("average_income"),
            F.avg(F.when(paid_worker_filter, F.col("hrs_work"))).alias("average_hours"),
            F.avg(F.when(commuter_filter, F.col("time_to_work"))).alias(
                "average_commute"
            ),
            F.avg(F.when(commuter_filter, commute_stress())).alias(
                "average_commute_stress"
            ),
            F.avg(F.when(commuter_filter, employment_stress())).alias(
                "average_employment_stress"
            ),
        )
    )


def _define_segment_mart(
    name: str, metric: str, decimals: int, ascending: bool = False
) -> Mart:
    def build(figures: DataFrame) -> DataFrame:
        mean = F.col(metric)
        rounded = round_half_up(mean, decimals).alias(metric)
        return figures.filter(mean.isNotNull()).select(*SEGMENT_COLUMNS, rounded)

    return Mart(
        name, metric, {**SEGMENT_KEYS_SCHEMA, metric: "double"}, build, ascending
    )


def _compute_child_percentage_by_race(figures: DataFrame) -> DataFrame:
    percentage = F.lit(Decimal("100.0")) * F.sum("children") / F.sum("persons")
    return figures.groupBy("race").agg(F.round(percentage, 2).alias("child_percentage"))


INCOME_MART = _define_segment_mart(
    "dmart_income_avg", "average_income", 0, ascending=True
)
HOURS_MART = _define_segment_mart("dmart_hrs_work_avg", "average_hours", 1)
COMMUTE_STRESS_MART = _define_segment_mart(
    "dmart_commute_stress_score_avg", "average_commute_stress", 2
)
EMPLOYMENT_STRESS_MART = _define_segment_mart(
    "dmart_employment_stress_score_avg", "average_employment_stress", 2
)
CHILDREN_MART = Mart(
    "dmart_children_pct_by_race",
    "child_percentage",
    {"race": "string", "child_percentage": "decimal(27,2)"},
    _compute_child_percentage_by_race,
)
MARTS = (
    INCOME_MART,
    HOURS_MART,
    COMMUTE_STRESS_MART,
    CHILDREN_MART,
    EMPLOYMENT_STRESS_MART,
)
