"""Checks on the JSON sources for malformed documents, record count mismatches and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import aliased_columns
from parcelmart.jobs.ingest import get_quarantine_folder
from parcelmart.model.entities import PACKAGES, VEHICLES
from parcelmart.operators.lookup import lookup
from parcelmart.sources.extracts import Extracts
from parcelmart.sources.json_documents import (
    RESPONSE_SCHEMA,
    is_complete_object,
    parse_strict_json,
    parse_document,
    explode_response_elements,
)
from parcelmart.storage.daily import DailyFolder
from parcelmart.storage.scratch import materialized, work_folder

# Parse the total as a double to handle values such as 1.0 or 1e2, which Spark does not read as integers.
_DECLARED_TOTAL = f"({parse_strict_json('body', 'total_records double')}).total_records"
_DECLARED_TOTAL_AS_BIGINT = (
    f"if({_DECLARED_TOTAL} % 1 = 0, try_cast({_DECLARED_TOTAL} AS bigint), NULL)"
)

_VERDICT_EXPR = """CASE WHEN NOT readable THEN 'UNREADABLE'
                   WHEN found IS NULL THEN 'NO_ARRAY'
                   WHEN declared IS NULL THEN 'NO_TOTAL'
                   WHEN declared <> found THEN 'MISMATCH'
                   ELSE 'OK' END"""


def quarantine_unreadable(responses: DataFrame, raw_dir: str) -> DailyFolder:
    """Write malformed responses to quarantine with their bodies unchanged, partitioned by extract date."""
    quarantine = get_quarantine_folder(responses.sparkSession, raw_dir, VEHICLES)
    quarantine.replace_days(
        responses.where(f"NOT {is_complete_object('body')}").hint(
            "rebalance", "extract_date"
        )
    )
    return quarantine


def check_record_counts(responses: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare the declared and actual record counts of each vehicle response and package document."""
    vehicles = responses.selectExpr(
        "*", f"{parse_document('body', RESPONSE_SCHEMA)} AS response"
    ).selectExpr(
        f"'{VEHICLES.name}' AS entity",
        "row_id",
        "extract_date",
        f"coalesce(response.total_records, if(response IS NULL, NULL, {_DECLARED_TOTAL_AS_BIGINT})) AS declared",
        "bigint(array_size(response.data)) AS found",
        "response IS NOT NULL AS readable",
    )
    packages = documents.selectExpr(
        f"'{PACKAGES.name}' AS entity",
        "row_id",
        "extract_date",
        "total AS declared",
        "bigint(array_size(packages.fragile)) AS found",
        "true AS readable",
    )
    return vehicles.unionByName(packages).selectExpr(
        "* EXCEPT (readable)", f"{_VERDICT_EXPR} AS verdict"
    )


def field_usage(responses: DataFrame) -> DataFrame:
    """Count the vehicle records that contain each field, and those where it is null, per extract date.

    Each record also emits a sentinel entry with a null key, so the daily total is counted in the same pass.
    """
    last_entry_per_key = """filter(map_entries(fields), (field, place) ->
        NOT array_contains(slice(map_keys(fields), place + 2, size(fields)), field.key))"""
    entries = f"if(size(array_distinct(map_keys(fields))) = size(fields), map_entries(fields), {last_entry_per_key})"
    sentinel_entry = "named_struct('key', string(NULL), 'value', string(NULL))"
    counts = (
        explode_response_elements(responses)
        .where("element IS NOT NULL")
        .selectExpr(
            "extract_date",
            f"{parse_strict_json('element', 'map<string,string>')} AS fields",
        )
        .selectExpr(
            "extract_date",
            f"inline(array_append({entries}, {sentinel_entry})) AS (field_name, value)",
        )
        .groupBy("extract_date", "field_name")
        .agg(
            *aliased_columns(present="count(*)", null_values="count_if(value IS NULL)")
        )
    )
    counts = materialized(counts)
    vehicles_per_day = counts.where("field_name IS NULL").selectExpr(
        "extract_date", "present AS records"
    )
    field_counts = counts.where("field_name IS NOT NULL")
    return lookup(
        field_counts, vehicles_per_day, ["extract_date"], spread_by=["field_name"]
    ).selectExpr(
        "extract_date",
        "field_name",
        "records",
        "present",
        "null_values",
        "min(extract_date) OVER (PARTITION BY field_name) AS first_seen",
        f"field_name IN {tuple(VEHICLES.source_columns)} AS expected",
    )


def document_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine malformed responses and validate every response and document against its declared record count."""
    extracts = Extracts(spark, source_dir)
    quarantine_unreadable(extracts.table(VEHICLES), work_folder(spark))
    return check_record_counts(extracts.table(VEHICLES), extracts.table(PACKAGES))


def vehicle_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the fields returned by the fleet API per extract date, to detect added or removed fields."""
    return field_usage(Extracts(spark, source_dir).table(VEHICLES))
