"""Base class and shared helpers for streaming jobs.

No job uses a watermark, because extracts resend and correct records months later and late data
must never be dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from parcelmart.functions.times import date_literal
from parcelmart.model.entities import DELIVERIES, Entity
from parcelmart.sources.extracts import Extracts
from parcelmart.storage import files
from parcelmart.storage.table import Table


class TableStream(ABC):
    """A streaming job that updates tables with exactly-once semantics.

    Each micro-batch is computed from the snapshot before its batch ID and committed to each table under that ID.
    When Spark replays a batch after a restart, tables that already committed it skip it and the others catch up.
    """

    inputs: tuple[Entity, ...] = (DELIVERIES,)
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[Table] = []

    @abstractmethod
    def prepare(self, *records: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one stream of source records per entity in `inputs`."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of the prepared stream to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, extracts: Extracts, interval: str | None = None, **options: str
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        With a trigger `interval` such as "5 minutes", the query keeps running; otherwise it stops once caught up.
        `options`, such as maxBytesPerTrigger, are passed to Spark's file source.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(
                *(extracts.stream(entity, **options) for entity in self.inputs)
            )
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(self._process)
            .start()
        )

    def catch_up(self, extracts: Extracts, **options: str) -> DataFrame:
        """Process all available input and return the result."""
        self.start(extracts, **options).awaitTermination()
        return self.read()

    def table(
        self, name: str, schema: str, *key: str, partition_by: tuple[str, ...] = ()
    ) -> Table:
        self._tables.append(
            Table(self.spark, f"{self.folder}/{name}", schema, key, partition_by)
        )
        return self._tables[-1]

    def spooled(self, batch_df: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
        """Materialize a micro-batch for reuse and return it with its `metrics` (SQL aggregates).

        Spark saves streaming state while evaluating the batch, so it must be evaluated exactly once, even on replay.
        """
        batch_path = f"{self.folder}/last_batch"
        observed_metrics = files.overwrite(batch_df, batch_path, **metrics)
        return (
            self.spark.read.schema(batch_df.schema).parquet(batch_path),
            observed_metrics,
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in self._tables:
            # Skip compaction if this batch is already committed: it must stay separate from the prior snapshot.
            if table.last_commit() != batch_id:
                table.compact()
        self.merge(batch_df, batch_id)


def with_batch_time(records: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as `batch_time`. Spark logs this timestamp and reuses it on replay.

    Including it in an aggregate identifies the rows changed by the current batch.
    """
    return records.withColumn("batch_time", current_timestamp())


def date_partition_filter(column: str, days: Collection[date]) -> str:
    """Build a SQL predicate that restricts a date partition column to `days`."""
    return (
        f"{column} IN ({', '.join(map(date_literal, sorted(days)))})"
        if days
        else "false"
    )
