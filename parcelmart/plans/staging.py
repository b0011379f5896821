"""Staging transformations: drop records without a business ID, deduplicate by ID and cast fields.

Records are deduplicated before casting, so discarded duplicates are never parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trim

from parcelmart.functions.conversions import cast_field
from parcelmart.model.entities import (
    CUSTOMERS,
    DELIVERIES,
    DRIVERS,
    PACKAGES,
    ROUTES,
    VEHICLES,
    WAREHOUSES,
    Entity,
)
from parcelmart.operators.dedup import first_per_key
from parcelmart.operators.screen import (
    first_per_key_in_place,
    split_possible_duplicates,
)
from parcelmart.sources.extracts import Extracts

# A staged row's `source_file` identifies its raw partition as this prefix plus the extract date.
SOURCE_FILE_PREFIX = "HDFS-"


def has_id(entity: Entity) -> str:
    """Return a SQL predicate that checks for a non-null, non-blank business ID. It never evaluates to null."""
    return f"({entity.id} IS NOT NULL AND trim({entity.id}) <> '')"


def filter_with_id(records: DataFrame, entity: Entity) -> DataFrame:
    """Keep records that have a business ID and trim it, so space-padded duplicates share the same key."""
    return records.where(has_id(entity)).withColumn(entity.id, trim(entity.id))


def deduplicate_per_day(
    records: DataFrame, entity: Entity, in_place: bool = False
) -> DataFrame:
    """Keep the first raw record in read order for each extract date and business ID.

    `in_place` scans the records three times in order to shuffle only those with duplicate IDs. It is ignored
    for vehicles, whose API responses would be parsed on every scan.
    """
    deduplicate = (
        first_per_key_in_place if in_place and entity is not VEHICLES else first_per_key
    )
    return deduplicate(
        filter_with_id(records, entity), [entity.id, "extract_date"], entity.read_order
    )


def cast_attributes(
    records: DataFrame, entity: Entity, as_given: Sequence[str] = ()
) -> DataFrame:
    """Cast the attributes of keyed records to their declared types, except those listed in `as_given`."""
    attribute_exprs = [
        field.name if field.name in as_given else f"{cast_field(field)} AS {field.name}"
        for field in entity.attributes
    ]
    return records.selectExpr(
        *entity.read_order, "extract_date", entity.id, *attribute_exprs
    )


def as_staged(deduplicated: DataFrame, entity: Entity) -> DataFrame:
    """Convert the output of `deduplicate_per_day` to the staging schema."""
    source_file = (
        f"concat('{SOURCE_FILE_PREFIX}', CAST(extract_date AS string)) AS source_file"
    )
    return cast_attributes(deduplicated, entity).selectExpr(
        "extract_date", *entity.columns, source_file
    )


def stage_records(
    records: DataFrame, entity: Entity, in_place: bool = False
) -> DataFrame:
    """Stage raw records from any number of extracts, returning one row per `extract_date` and business ID."""
    return as_staged(deduplicate_per_day(records, entity, in_place), entity)


def stage_extracts(
    extracts: Extracts, entity: Entity, in_place: bool = False
) -> DataFrame:
    """Stage an entity's records for all extract dates."""
    return stage_records(extracts.records(entity), entity, in_place)


def get_latest_records(
    records: DataFrame, entity: Entity, as_given: Sequence[str] = ()
) -> DataFrame:
    """Return the staged record with the latest extract date for each business ID."""
    latest = first_per_key(
        filter_with_id(records, entity),
        [entity.id],
        ["extract_date DESC", *entity.read_order],
    )
    return cast_attributes(latest, entity, as_given).drop(*entity.read_order)


def read_latest_records(
    extracts: Extracts, entity: Entity, as_given: Sequence[str] = ()
) -> DataFrame:
    """Read all of an entity's extracts and return the latest record for each business ID."""
    return get_latest_records(extracts.records(entity), entity, as_given)


def read_duplicate_candidates(extracts: Extracts, entity: Entity) -> DataFrame:
    """Return all records whose business ID occurs more than once. The result may include false positives."""
    return split_possible_duplicates(
        filter_with_id(extracts.records(entity), entity), [entity.id]
    )[0]


def first_seen_dates(extracts: Extracts, entity: Entity) -> DataFrame:
    """Return the earliest extract date for each business ID without reading attribute columns."""
    records = filter_with_id(extracts.records(entity), entity)
    return records.groupBy(entity.id).agg(F.min("extract_date").alias("first_seen"))


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all customer extracts, nulling invalid emails and stripping invalid characters from phone numbers."""
    return stage_extracts(Extracts(spark, source_dir), CUSTOMERS)


def stage_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all driver extracts, parsing dates, experience and rating."""
    return stage_extracts(Extracts(spark, source_dir), DRIVERS)


def stage_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage vehicles from all parseable API responses."""
    return stage_extracts(Extracts(spark, source_dir), VEHICLES)


def stage_packages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all package extracts, casting measurements to decimals."""
    return stage_extracts(Extracts(spark, source_dir), PACKAGES)


def stage_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all route extracts."""
    return stage_extracts(Extracts(spark, source_dir), ROUTES)


def stage_warehouses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all warehouse extracts."""
    return stage_extracts(Extracts(spark, source_dir), WAREHOUSES)


def stage_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all delivery extracts, casting timestamps, amounts and flags. Dimension references are not resolved."""
    return stage_extracts(Extracts(spark, source_dir), DELIVERIES)
