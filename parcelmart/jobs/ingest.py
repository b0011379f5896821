"""Ingestion: land source records unchanged in the raw zone, `<raw>/<entity>/ingestion_date=<run date>`."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.model.entities import (
    DATABASE_ENTITIES,
    ENTITIES,
    JSON_ENTITIES,
    PACKAGES,
    VEHICLES,
    Entity,
)
from parcelmart.session import map_concurrently
from parcelmart.sources.base import Source
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.daily import DailyFolder
from parcelmart.storage.scratch import work_folder

log = logging.getLogger(__name__)


def get_raw_folder(spark: SparkSession, raw_dir: str, entity: Entity) -> DailyFolder:
    """Return the entity's folder in the raw zone."""
    schema = f"{entity.record_schema}, ingestion_timestamp timestamp, source_system string, ingestion_date date"
    return DailyFolder(spark, f"{raw_dir}/{entity.name}", schema, "ingestion_date")


def get_quarantine_folder(
    spark: SparkSession, raw_dir: str, entity: Entity
) -> DailyFolder:
    """Return the folder that stores the entity's malformed lines and documents verbatim, with a best-effort id."""
    schema = f"row_id bigint, extract_date date, body string, {entity.id} string"
    return DailyFolder(
        spark, f"{raw_dir}/quarantine/{entity.name}", schema, "extract_date"
    )


def read_raw_records(
    spark: SparkSession, raw_dir: str, entity: Entity, run_date: date | None = None
) -> DataFrame:
    """Read the raw records for one run date, or for all by default, in the schema that staging expects."""
    return (
        get_raw_folder(spark, raw_dir, entity)
        .read(run_date)
        .withColumnRenamed("ingestion_date", "extract_date")
    )


def with_ingestion_metadata(records: DataFrame, entity: Entity) -> DataFrame:
    """Add the ingestion timestamp and source system, and rename `extract_date` to `ingestion_date`."""
    return records.selectExpr(
        "* EXCEPT (extract_date)",
        "current_timestamp() AS ingestion_timestamp",
        f"'{entity.source_system}' AS source_system",
        "extract_date AS ingestion_date",
    )


def ingest(
    source: Source,
    raw_dir: str,
    *run_dates: date,
    entities: Sequence[Entity] = ENTITIES,
) -> dict[str, int]:
    """Ingest one or more run dates in a single pass, and return the record count per entity.

    Malformed records are quarantined and counted as `<entity>_quarantined`. A rerun overwrites
    only its own date partitions. If a source is missing, the job fails before it writes anything.
    """
    source_dfs = {
        entity: source.records(entity, run_dates, keep_unreadable=True)
        for entity in entities
    }
    results = map_concurrently(
        source.spark,
        lambda entity: _ingest_entity(source_dfs[entity], entity, raw_dir, run_dates),
        entities,
    )
    counts = {
        name: count
        for entity_counts in results.values()
        for name, count in entity_counts.items()
    }
    log.info("ingested %s", counts)
    return counts


def _ingest_entity(
    source_df: DataFrame, entity: Entity, raw_dir: str, run_dates: Sequence[date]
) -> dict[str, int]:
    """Ingest one entity. Malformed rows are counted during the write, so a clean source is read only once."""
    spark = source_df.sparkSession
    observation = Observation()
    raw = get_raw_folder(spark, raw_dir, entity)
    quarantine = get_quarantine_folder(spark, raw_dir, entity)
    if "unreadable" not in source_df.columns:
        return {
            entity.name: raw.replace_days(
                with_ingestion_metadata(source_df, entity), run_dates
            )
        }
    valid_df = source_df.observe(
        observation, *aliased_columns(unreadable="count(unreadable)")
    ).where("unreadable IS NULL")
    counts = {
        entity.name: raw.replace_days(
            with_ingestion_metadata(valid_df.drop("unreadable"), entity), run_dates
        )
    }
    if not observation.get["unreadable"]:
        quarantine.empty_days(run_dates)
        return counts
    malformed_df = source_df.where("unreadable IS NOT NULL").select(
        "row_id", "extract_date", "unreadable.body", entity.id
    )
    log.warning("some %s could not be read, see %s", entity.name, quarantine.path)
    return counts | {
        f"{entity.name}_quarantined": quarantine.replace_days(malformed_df, run_dates)
    }


def compute_raw_control_totals(
    spark: SparkSession, raw_dir: str, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Compute raw zone control totals per entity and date, for reconciliation with the source systems."""

    def select_control_columns(entity: Entity) -> DataFrame:
        string_columns = [
            field.name
            for field in entity.source_fields
            if field.source_type == "string"
        ]
        length_expr = " + ".join(
            f"coalesce(length({column}), 0L)" for column in string_columns
        )
        records = get_raw_folder(spark, raw_dir, entity).read()
        return records.select(
            "ingestion_date",
            "source_system",
            *aliased_columns(
                entity=f"'{entity.name}'", id=entity.id, characters=length_expr
            ),
        )

    return (
        union_all(map(select_control_columns, entities))
        .groupBy("entity", "ingestion_date", "source_system")
        .agg(
            *aliased_columns(
                records="count(*)",
                null_ids="count_if(id IS NULL)",
                distinct_ids="count(DISTINCT id)",
                characters="sum(characters)",
            )
        )
    )


def ingest_history(
    extracts: Extracts, entities: Sequence[Entity] = ENTITIES
) -> tuple[str, list[date]]:
    """Ingest all run dates into a new raw zone, and return its path and the dates."""
    raw_dir = work_folder(extracts.spark)
    run_dates = extracts.run_days(entities)
    ingest(extracts, raw_dir, *run_dates, entities=entities)
    return raw_dir, run_dates


def ingest_json_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest vehicle responses and package documents for all run dates, and return the raw zone counts."""
    raw_dir, _ = ingest_history(Extracts(spark, source_dir), JSON_ENTITIES)
    return compute_raw_control_totals(spark, raw_dir, JSON_ENTITIES).drop("characters")


def ingest_database_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest routes, warehouses and deliveries for all run dates, and return the raw zone counts."""
    raw_dir, _ = ingest_history(Extracts(spark, source_dir), DATABASE_ENTITIES)
    return compute_raw_control_totals(spark, raw_dir, DATABASE_ENTITIES).drop(
        "characters"
    )


def ingest_vehicle_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a raw record for each vehicle in each parseable fleet API response."""
    return with_ingestion_metadata(
        Extracts(spark, source_dir).records(VEHICLES), VEHICLES
    ).drop("ingestion_timestamp")


def ingest_package_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a raw record for each package in each package document."""
    return with_ingestion_metadata(
        Extracts(spark, source_dir).records(PACKAGES), PACKAGES
    ).drop("ingestion_timestamp")
