"""Tables hash-bucketed by ID, so that joining a daily batch to them shuffles only the batch.

Spark tracks bucketing only in its catalog, but no metastore is required: a session registers the
folder as an external table on first read, and writes each commit under a temporary table name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation

from parcelmart.functions.columns import aliased_columns
from parcelmart.storage import files
from parcelmart.storage.table import Table

# Bucket count for new tables, fixed at creation. Defaults to one bucket per cluster core.
BUCKETS_SETTING = "spark.parcelmart.buckets"


@dataclass(frozen=True, kw_only=True)
class BucketedTable(Table):
    """A hash-bucketed table. `figures` are SQL aggregates saved with each commit, readable without a scan."""

    bucket_by: str
    figures: Mapping[str, str] = field(default_factory=dict)

    def figures_by_commit(self) -> list[dict]:
        """Return each commit's metrics: the `figures` aggregates and the row count as `rows`."""
        generation, commit_ids = self._commits()
        return [
            self._noted_figures(self._folder(generation, commit_id))
            for commit_id in commit_ids
        ]

    def _noted_figures(self, folder: str) -> dict:
        if metrics_json := files.read_text(self.spark, f"{folder}/_figures"):
            return json.loads(metrics_json)
        # The writer was interrupted after committing but before saving the metrics, so recompute them.
        df = self.spark.read.schema(self.schema).parquet(folder)
        return (
            df.agg(*aliased_columns(rows="count(*)", **self.figures)).first().asDict()
        )

    def _buckets(self) -> int:
        if not (num_buckets := files.read_text(self.spark, f"{self.path}/_buckets")):
            num_buckets = self.spark.conf.get(
                BUCKETS_SETTING, str(self.spark.sparkContext.defaultParallelism)
            )
            files.write_text(self.spark, f"{self.path}/_buckets", num_buckets)
        return int(num_buckets)

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Skip rebalancing, since compaction happens within each bucket."""
        return df

    def _write(self, df: DataFrame, folder: str) -> int:
        num_buckets = self._buckets()
        observation = Observation()
        table_name = f"parcelmart_{uuid.uuid4().hex}"
        (
            df.repartition(num_buckets, self.bucket_by)
            .observe(observation, *aliased_columns(rows="count(*)", **self.figures))
            .write.bucketBy(num_buckets, self.bucket_by)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .option("compression", files.dense_codec(self.spark))
            .saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=files.qualify_path(self.spark, folder),
            )
        )
        self.spark.sql(f"DROP TABLE {table_name}")
        metrics = observation.get
        files.write_text(self.spark, f"{folder}/_figures", json.dumps(metrics))
        return metrics["rows"]

    def _scan(self, generation: int, commit_ids: list[int]) -> DataFrame:
        if not commit_ids:
            return super()._scan(generation, commit_ids)
        location = files.qualify_path(
            self.spark, f"{self.path}/generation={generation}"
        )
        table_ddl = (
            f"({self._stored_schema}) USING parquet PARTITIONED BY (commit) CLUSTERED BY ({self.bucket_by}) "
            f"INTO {self._buckets()} BUCKETS LOCATION {json.dumps(location, ensure_ascii=False)}"
        )
        table_name = f"parcelmart_{uuid.uuid5(uuid.NAMESPACE_URL, table_ddl).hex}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        partition_specs = " ".join(
            f"PARTITION (commit = {commit_id})" for commit_id in commit_ids
        )
        # This also refreshes the session's cached file listing.
        self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        # Pin the snapshot so that commits made before the DataFrame is evaluated are not picked up.
        return self.spark.table(table_name).where(
            f"commit IN ({', '.join(map(str, commit_ids))})"
        )
