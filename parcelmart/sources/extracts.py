"""Read the extract tables: one Parquet table per source, containing the extracts for all run dates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelmart.functions.columns import union_all
from parcelmart.model.entities import DRIVERS, ENTITIES, PACKAGES, VEHICLES, Entity
from parcelmart.sources.json_documents import (
    PACKAGE_DOCUMENT_SCHEMA,
    package_records,
    vehicle_records,
)
from parcelmart.storage import files

HOLIDAYS_SCHEMA = "holiday_date date, holiday_name string"


class ExtractLayout(NamedTuple):
    """An extract table's name, payload schema, and function for converting its rows to source records."""

    table: str
    content: str
    to_records: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def schema(self) -> str:
        return f"row_id bigint, extract_date date, {self.content}"


LAYOUTS = {
    entity: ExtractLayout(f"{entity.singular}_extracts", entity.source_schema)
    for entity in ENTITIES
} | {
    VEHICLES: ExtractLayout("vehicle_responses", "body string", vehicle_records),
    PACKAGES: ExtractLayout(
        "package_documents", PACKAGE_DOCUMENT_SCHEMA, package_records
    ),
}

# Schedule tables from the planning office. The nightly pipeline does not load these.
SCHEDULE_LAYOUTS = {
    entity: ExtractLayout(
        table, f"{entity.id} string, start_time string, end_time string"
    )
    for entity, table in (
        (DRIVERS, "driver_rosters"),
        (VEHICLES, "vehicle_service_hours"),
    )
}


@dataclass(frozen=True)
class Extracts:
    """Reader for extract tables, each stored as a file or folder at `<folder>/<table>.parquet`."""

    spark: SparkSession
    folder: str

    def table(self, entity: Entity) -> DataFrame:
        """Read the entity's table as stored. Vehicles and packages have one row per document."""
        layout = LAYOUTS[entity]
        return self.spark.read.schema(layout.schema).parquet(self._path(layout.table))

    def records(
        self,
        entity: Entity,
        days: Sequence[date] | None = None,
        keep_unreadable: bool = False,
    ) -> DataFrame:
        """Return one row per source record, optionally filtered to the given run dates."""
        df = self.table(entity)
        if days is not None:
            df = df.where(col("extract_date").isin(list(days)))
        return (
            vehicle_records(df, keep_unreadable)
            if entity is VEHICLES
            else LAYOUTS[entity].to_records(df)
        )

    def stream(self, entity: Entity, **options: str) -> DataFrame:
        """Return `records` as a streaming DataFrame that picks up files added to the table."""
        layout = LAYOUTS[entity]
        path = self._path(layout.table)
        if files.is_file(self.spark, path):
            # The file stream source requires a folder or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{layout.table}}}.parquet"
        return layout.to_records(
            self.spark.readStream.schema(layout.schema).options(**options).parquet(path)
        )

    def holidays(self) -> DataFrame:
        return self.spark.read.schema(HOLIDAYS_SCHEMA).parquet(self._path("holidays"))

    def planned_times(self, entity: Entity) -> DataFrame:
        """Read the scheduled driver shifts or vehicle service hours."""
        return self.spark.read.schema(SCHEDULE_LAYOUTS[entity].schema).parquet(
            self._path(SCHEDULE_LAYOUTS[entity].table)
        )

    def run_days(self, entities: Sequence[Entity] = ENTITIES) -> list[date]:
        """Return the sorted, distinct extract dates across the given entities."""
        dates_df = union_all(
            self.table(entity).select("extract_date") for entity in entities
        ).distinct()
        return sorted(row.extract_date for row in dates_df.collect())

    def _path(self, table: str) -> str:
        return files.require_exists(self.spark, f"{self.folder}/{table}.parquet")
