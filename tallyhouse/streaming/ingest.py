"""Streaming ingestion that watches the source directory and stages each CSV file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.clock import load_time
from tallyhouse.plans.cleaning import clean, validate
from tallyhouse.plans.landing import split_records
from tallyhouse.schema import FORM_COLUMN_ORDER, PERSON_SCHEMA, TEXT_ANSWERS_SCHEMA
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_folder import csv_files, records_of_files
from tallyhouse.sources.filesystem import make_folder
from tallyhouse.sources.raw_files import LISTING
from tallyhouse.sources.tables import ParquetTable, read_stream
from tallyhouse.sources.workspace import cached
from tallyhouse.streaming.runner import BatchTable, start

ORIGIN_SCHEMA = {
    "file_path": "string",
    "extras": "array<struct<name: string, value: string>>",
}
STAGED_FILES_SCHEMA = ORIGIN_SCHEMA | PERSON_SCHEMA | {"processed_at": "timestamp_ntz"}
BAD_ROWS_SCHEMA = ORIGIN_SCHEMA | TEXT_ANSWERS_SCHEMA | {"reasons": "string"}
OVERLONG_RECORDS_SCHEMA = {
    "file_path": "string",
    "fields": "array<string>",
    "reasons": "string",
}


class DeliveryStream:
    """Ingests CSV files from ``source`` into staging and quarantine tables under ``root``.

    Spark's file source skips files whose names look hidden, so each new file is first registered
    in the ``arrivals`` manifest table, and the stream reads from that table.
    """

    def __init__(self, spark: SparkSession, source: str, root: str):
        self.spark = spark
        self.source = source
        self.root = root
        self.arrivals = ParquetTable(spark, f"{root}/arrivals", LISTING)
        self.staging = BatchTable(spark, f"{root}/staging", STAGED_FILES_SCHEMA)
        self.bad_rows = BatchTable(
            spark, f"{root}/quarantine/bad_rows", BAD_ROWS_SCHEMA
        )
        self.overlong = BatchTable(
            spark, f"{root}/quarantine/overlong_records", OVERLONG_RECORDS_SCHEMA
        )

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        """Start or resume ingestion. Files must be fully written before being named ``*.csv``."""
        self._enter_arrivals()
        arrivals_df = read_stream(self.spark, self.arrivals.path, LISTING)
        queries = [
            start(arrivals_df, self._stage, f"{self.root}/checkpoint", trigger_interval)
        ]
        if trigger_interval:
            ticks_df = self.spark.readStream.format("rate-micro-batch").load(
                rowsPerBatch=1
            )
            polling_checkpoint = f"{self.root}/clock"
            queries.append(
                start(
                    ticks_df,
                    lambda *_: self._enter_arrivals(),
                    polling_checkpoint,
                    trigger_interval,
                )
            )
        return queries

    def _enter_arrivals(self) -> None:
        make_folder(self.spark, self.arrivals.path)
        new_files_df = csv_files(self.spark, self.source).join(
            self.arrivals.read(), "file_path", "anti"
        )
        if not new_files_df.isEmpty():
            self.arrivals.append(new_files_df.hint("rebalance"))

    def _stage(self, arrivals_df: DataFrame, batch_id: int) -> None:
        with cached(
            records_of_files(arrivals_df, self.source, FORM_COLUMN_ORDER)
        ) as records_df:
            aligned_df, overlong_df = split_records(records_df)
            valid_df, invalid_df = validate(aligned_df)
            cleaned_df = clean(valid_df).withColumn("processed_at", load_time())
            run_concurrently(
                arrivals_df.sparkSession,
                [
                    lambda: self.staging.write_batch(cleaned_df, batch_id),
                    lambda: self.bad_rows.write_batch(invalid_df, batch_id),
                    lambda: self.overlong.write_batch(overlong_df, batch_id),
                ],
            )
