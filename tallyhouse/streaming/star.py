"""Incremental loading of the star schema from a stream of staged rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import TallyhouseError
from tallyhouse.plans.append import MaxIds, append_persons, get_max_ids
from tallyhouse.plans.persons import normalize_missing
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import exists
from tallyhouse.sources.workspace import materialize
from tallyhouse.streaming.persons import deduplicate_person_stream
from tallyhouse.streaming.runner import start


class StarStream:
    """Appends new persons from a stream to a warehouse. Must be the warehouse's only writer."""

    def __init__(self, warehouse: Warehouse, checkpoint_path: str):
        self.warehouse = warehouse
        self.checkpoint = checkpoint_path
        self._used: MaxIds | None = None

    def start(
        self, staged_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the query. Existing IDs are scanned once at startup, not per batch."""
        self._used = get_max_ids(self.warehouse)
        if self._used.fact and not exists(self.warehouse.spark, self.checkpoint):
            raise TallyhouseError(
                "a new stream does not know the stored persons; start it empty"
            )
        persons_df = deduplicate_person_stream(normalize_missing(staged_df))
        return [
            start(persons_df, self._append, self.checkpoint, trigger_interval, "update")
        ]

    def _append(self, persons_df: DataFrame, batch_id: int) -> None:
        # Compute the batch even if it was already written, or its state would not be committed.
        # Later steps run in the warehouse's session, where adaptive execution is still enabled.
        materialized_df = materialize(persons_df, reader=self.warehouse.spark)
        partition_name = f"stream-{batch_id}"
        if not self.warehouse.fact.has_partition(partition_name):
            append_persons(self.warehouse, materialized_df, partition_name, self._used)
            self._used = replace(
                self._used, fact=self._used.fact + materialized_df.count()
            )
