"""Staging: clean one day of raw data for every entity, overwrite the staging tables and report on data quality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from parcelmart.functions.arithmetic import percentage
from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.jobs.ingest import ingest_history, read_raw_records
from parcelmart.model.entities import ENTITIES, Entity
from parcelmart.model.warehouse import STAGING_TABLES
from parcelmart.plans.staging import stage_records, has_id, stage_extracts
from parcelmart.session import map_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage import files
from parcelmart.storage.daily import DailyFolder
from parcelmart.storage.scratch import work_folder

QUALITY_REPORT_SCHEMA = (
    "entity string, run_date date, initial_records bigint, null_key_records bigint, "
    "duplicate_records bigint, final_records bigint, retained_pct double"
)


@dataclass(frozen=True)
class StagingArea:
    """The seven staging tables, partitioned by run day so that a load cannot read the wrong day's data."""

    spark: SparkSession
    folder: str

    @property
    def quality_reports(self) -> DailyFolder:
        return DailyFolder(
            self.spark,
            f"{self.folder}/quality_report",
            QUALITY_REPORT_SCHEMA,
            "run_date",
        )

    def replace(self, entity: Entity, rows: DataFrame) -> int:
        """Overwrite the entity's entire staging table and return its new row count."""
        timestamped = rows.withColumn("load_timestamp", current_timestamp())
        path = self._table(entity).path
        row_count = files.overwrite(timestamped, path, "extract_date", dense=True)[
            "rows"
        ]
        if not row_count:
            # An empty partitioned write produces no files, but other tools need one to read the schema.
            files.overwrite(timestamped.limit(0), path)
        return row_count

    def stage(self, entity: Entity, records: DataFrame) -> int:
        """Clean raw records, overwrite the entity's staging table with them, and return the row count."""
        return self.replace(entity, stage_records(records, entity, in_place=True))

    def read(self, entity: Entity, day: date | None = None) -> DataFrame:
        table = self._table(entity)
        files.require_success_marker(self.spark, table.path)
        return table.read(day)

    def days(self) -> list[date]:
        """Return the sorted run days that have rows in any staging table."""
        return sorted(
            {day for entity in ENTITIES for day in self._table(entity).days()}
        )

    def holding(self, run_day: date) -> StagingArea:
        """Raise if only other days are staged, since `run_day` would otherwise be treated as having no records."""
        if (staged_days := self.days()) and run_day not in staged_days:
            raise ValueError(
                f"{self.folder} holds {staged_days[-1]}, not {run_day}; stage that day first"
            )
        return self

    def _table(self, entity: Entity) -> DailyFolder:
        spec = STAGING_TABLES[entity]
        schema = f"extract_date date, {spec.schema}"
        return DailyFolder(
            self.spark, f"{self.folder}/{spec.name}", schema, "extract_date"
        )


def stage_day(
    spark: SparkSession, raw_dir: str, staging_dir: str, run_day: date
) -> dict[str, int]:
    """Overwrite all staging tables from one day of raw data, write its quality report, and return row counts."""
    staging = StagingArea(spark, staging_dir)
    files.require_exists(spark, raw_dir)
    raw_by_entity = map_concurrently(
        spark,
        lambda entity: read_raw_records(spark, raw_dir, entity, run_day),
        ENTITIES,
    )
    staged_counts = map_concurrently(
        spark, lambda entity: staging.stage(entity, raw_by_entity[entity]), ENTITIES
    )
    staging.quality_reports.replace_days(
        build_quality_report(raw_by_entity, staged_counts), [run_day]
    )
    return {
        STAGING_TABLES[entity].name: row_count
        for entity, row_count in staged_counts.items()
    }


def build_quality_report(
    raw_by_entity: dict[Entity, DataFrame], staged_counts: dict[Entity, int]
) -> DataFrame:
    """Count one day's null-key, duplicate and retained records per non-empty entity. Only the id column is scanned."""
    records = union_all(
        df.selectExpr(
            f"'{entity.name}' AS entity",
            "extract_date AS run_date",
            f"{staged_counts[entity]}L AS final_records",
            f"{has_id(entity)} AS has_id",
        )
        for entity, df in raw_by_entity.items()
    )
    return (
        records.groupBy("entity", "run_date", "final_records")
        .agg(
            *aliased_columns(
                initial_records="count(*)", null_key_records="count_if(NOT has_id)"
            )
        )
        .selectExpr(
            "* EXCEPT (final_records)",
            "initial_records - null_key_records - final_records AS duplicate_records",
            "final_records",
            f"{percentage('final_records', 'initial_records')} AS retained_pct",
        )
    )


def stage_history(
    extracts: Extracts,
    entities: Sequence[Entity] = ENTITIES,
    attributes: Sequence[str] = (),
) -> StagingArea:
    """Stage all run days in one pass into a new staging area, for a backfill to read day by day.

    Pass `attributes` to stage only a subset of the attribute columns; the others are then read as null.
    """
    staging = StagingArea(extracts.spark, work_folder(extracts.spark))

    def stage_entity(entity: Entity) -> int:
        staged = stage_extracts(extracts, entity, in_place=True)
        return staging.replace(
            entity,
            (
                staged.select("extract_date", entity.id, *attributes)
                if attributes
                else staged
            ),
        )

    map_concurrently(extracts.spark, stage_entity, entities)
    return staging


def raw_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest all extracts, stage them day by day, and return the quality reports for those runs."""
    raw_dir, days = ingest_history(Extracts(spark, source_dir))
    staging_dir = work_folder(spark)
    for day in days:
        stage_day(spark, raw_dir, staging_dir, day)
    return StagingArea(spark, staging_dir).quality_reports.read()
