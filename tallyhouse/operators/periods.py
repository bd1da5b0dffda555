"""Split a DataFrame into consecutive time ranges for incremental batch processing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal intervals of a TIMESTAMP_NTZ column, earliest first.

    Every row appears in exactly one batch. Rows with the same timestamp stay together, and rows
    with a null timestamp go into the first batch.
    """
    epoch_seconds = F.expr(f"bigint(`{timestamp_col}` - TIMESTAMP_NTZ '1970-01-01')")
    min_ts, max_ts = (
        value or 0
        for value in df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    )
    interval_seconds = (max_ts - min_ts) // num_batches + 1
    batch_index = F.coalesce(
        F.floor((epoch_seconds - min_ts) / interval_seconds), F.lit(0)
    )
    return [df.filter(batch_index == index) for index in range(num_batches)]
