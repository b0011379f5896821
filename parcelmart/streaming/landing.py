"""Streaming ingestion of delivery records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelmart.functions.columns import union_all
from parcelmart.jobs.ingest import with_ingestion_metadata, get_raw_folder
from parcelmart.model.entities import DELIVERIES
from parcelmart.operators.dedup import first_per_key
from parcelmart.plans.staging import has_id
from parcelmart.session import map_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage import files
from parcelmart.storage.daily import DailyFolder
from parcelmart.storage.scratch import work_folder
from parcelmart.streaming.base import TableStream

# Routing predicate for each destination.
DESTINATIONS = {"RAW": has_id(DELIVERIES), "QUARANTINE": f"NOT {has_id(DELIVERIES)}"}


class DeliveryLanding(TableStream):
    """Writes each record once, unchanged, to `<folder>/raw` (readable by staging) or `<folder>/quarantine`.

    A retried record has the same run date as its original, so each batch is deduplicated by row ID against
    its own dates only, and state does not grow with history. Each batch writes its own subpartitions under
    the date partitions, which are overwritten on replay.
    """

    def destination(self, name: str) -> DailyFolder:
        return get_raw_folder(self.spark, f"{self.folder}/{name.lower()}", DELIVERIES)

    def prepare(self, records: DataFrame) -> DataFrame:
        return with_ingestion_metadata(records, DELIVERIES)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_destination(name: str) -> None:
            target = self.destination(name)
            deduplicated_df = first_per_key(
                batch_df.where(DESTINATIONS[name]), ["row_id"], ["row_id"]
            )
            if target.days():
                days = [
                    day
                    for (day,) in batch_df.select("ingestion_date").distinct().collect()
                ]
                existing_df = self.spark.read.schema(
                    "row_id bigint, ingestion_date date, batch bigint"
                ).parquet(target.path)
                prior_batches_df = existing_df.where(
                    col("ingestion_date").isin(days)
                ).where(f"batch < {batch_id}")
                deduplicated_df = deduplicated_df.join(
                    prior_batches_df, "row_id", "left_anti"
                )
            output_df = deduplicated_df.withColumn("batch", lit(batch_id))
            files.overwrite(
                output_df,
                target.path,
                "ingestion_date",
                "batch",
                only_written_partitions=True,
            )

        map_concurrently(self.spark, write_destination, DESTINATIONS)

    def read(self) -> DataFrame:
        return union_all(
            self.destination(name).read().withColumn("destination", lit(name))
            for name in DESTINATIONS
        )


def stream_delivery_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream delivery records into the raw and quarantine zones and return the contents of both."""
    ingested_df = DeliveryLanding(spark, work_folder(spark)).catch_up(
        Extracts(spark, source_dir)
    )
    return ingested_df.select(
        "row_id",
        "destination",
        "ingestion_date",
        "delivery_id",
        "customer_id",
        "delivery_time",
        "total_delivery_cost",
    )
