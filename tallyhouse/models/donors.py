"""Hot-deck imputation: fill a missing income from a neighbouring donor record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.running import max_fold, with_running_aggregates, smallest
from tallyhouse.schema import SEGMENT_COLUMNS


def find_income_donors(workers: DataFrame) -> DataFrame:
    """Match each worker with a null income to the nearest preceding donor in the same segment.

    Donors are workers with a positive income. If none precedes the worker, the segment's first
    donor is used. If the segment has no donors, the result is null.
    """
    income = F.col("income")
    candidate = F.when(income > 0, F.struct("row_id", income))
    eligible_df = workers.filter(income.isNull() | (income > 0)).select(
        "row_id", *SEGMENT_COLUMNS, income
    )
    with_donors_df = with_running_aggregates(
        eligible_df,
        SEGMENT_COLUMNS,
        ["row_id"],
        {"previous": max_fold(candidate)},
        {"first": smallest(candidate)},
    )
    donor = F.coalesce("previous", "first")
    return with_donors_df.filter(income.isNull()).select(
        "row_id",
        donor["row_id"].alias("donor_row_id"),
        donor["income"].alias("imputed_income"),
    )
