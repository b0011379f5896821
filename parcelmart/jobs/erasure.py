"""Erase customers' personal data (PII) from every storage layer, preserving all rows, keys and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.jobs.corrections import SnapshotHistory
from parcelmart.jobs.dimensions import Dimension
from parcelmart.jobs.ingest import (
    with_ingestion_metadata,
    get_quarantine_folder,
    get_raw_folder,
)
from parcelmart.jobs.marts import MART_BUILDERS, MartStore
from parcelmart.jobs.nightly import Locations
from parcelmart.jobs.stage import StagingArea
from parcelmart.model.entities import CUSTOMERS
from parcelmart.model.marts import CUSTOMER_MART, DEFAULT_REPORT_DATE
from parcelmart.model.warehouse import DIMENSION_TABLES, STAGING_TABLES
from parcelmart.operators.lookup import lookup
from parcelmart.plans.replay import ReplayedStarSchema
from parcelmart.plans.staging import stage_records
from parcelmart.session import map_concurrently, run_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.rewrite import overwrite_values
from parcelmart.storage.scratch import materialized, work_folder

# Replacement values for PII columns, applied in any table that has them. `body` holds a quarantined raw line.
ERASED_VALUES = {"customer_name": "'Erased'", "body": "NULL"} | dict.fromkeys(
    (
        "gender",
        "date_of_birth",
        "age",
        "phone",
        "email",
        "address",
        "commune",
        "district",
        "postal_code",
    ),
    "NULL",
)


def get_deactivated_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the IDs of customers whose current version is inactive, excluding those with a null `is_active`."""
    return (
        Dimension(spark, warehouse_dir, CUSTOMERS)
        .read()
        .where("is_current AND NOT is_active")
        .select("customer_id")
    )


def erase_customers(
    spark: SparkSession, locations: Locations, customers_df: DataFrame | None = None
) -> dict[str, int]:
    """Erase PII for the given `customer_id`s (default: deactivated ones); return the rewritten file count per folder.

    Covers every day, version and older table generation, as well as quarantined lines and rows withheld from
    publishing. An interrupted run is safe to retry. Published databases, load files and source systems
    are not modified, so a customer's data is ingested again if the next extract still contains it.
    """
    if customers_df is None:
        customers_df = get_deactivated_customers(spark, locations.warehouse)
    customers_df = materialized(
        customers_df.selectExpr("trim(customer_id) AS id").where("id <> ''")
    )
    dimension_table = Dimension(spark, locations.warehouse, CUSTOMERS).table
    published_specs = (
        STAGING_TABLES[CUSTOMERS],
        DIMENSION_TABLES[CUSTOMERS],
        CUSTOMER_MART,
    )
    folders = [
        get_raw_folder(spark, locations.raw, CUSTOMERS).path,
        get_quarantine_folder(spark, locations.raw, CUSTOMERS).path,
        f"{locations.staging}/{STAGING_TABLES[CUSTOMERS].name}",
        dimension_table.path,
        SnapshotHistory(spark, locations.warehouse, CUSTOMERS).table.path,
        MartStore(spark, locations.marts).path(CUSTOMER_MART),
        *(f"{locations.outbox}/held_back/{spec.name}" for spec in published_specs),
    ]

    def erase_pii(folder: str) -> int:
        return overwrite_values(
            spark, folder, customers_df, "trim(customer_id)", ERASED_VALUES
        )

    return map_concurrently(spark, erase_pii, folders)


def read_customer_rows(spark: SparkSession, locations: Locations) -> DataFrame:
    """Union the customer rows from all four layers, adding `layer` and `row_date` columns."""
    layers = {
        "raw": (
            get_raw_folder(spark, locations.raw, CUSTOMERS).read(),
            "ingestion_date",
        ),
        "staging": (
            StagingArea(spark, locations.staging).read(CUSTOMERS),
            "date(NULL)",
        ),
        "warehouse": (
            Dimension(spark, locations.warehouse, CUSTOMERS).read(),
            "effective_date",
        ),
        "mart": (MartStore(spark, locations.marts).read(CUSTOMER_MART), "date(NULL)"),
    }
    columns = [
        "customer_id",
        "customer_name",
        "phone",
        "email",
        "address",
        "postal_code",
        "province",
        "total_spent",
    ]
    return union_all(
        df.select(
            *aliased_columns(layer=f"'{layer}'", row_date=date_expr),
            *(column for column in columns if column in df.columns),
        )
        for layer, (df, date_expr) in layers.items()
    )


def _store_customer_layers(extracts: Extracts, locations: Locations) -> None:
    spark = extracts.spark
    days = extracts.run_days([CUSTOMERS])
    latest_snapshot_df = stage_records(
        extracts.records(CUSTOMERS, days[-1:]), CUSTOMERS
    )
    # Customers arrive as CSV files, where empty fields are read as null.
    raw_df = extracts.records(CUSTOMERS).replace("", None)

    def write_dimension_and_mart() -> None:
        star_schema = ReplayedStarSchema(
            extracts,
            {
                CUSTOMERS: Dimension(spark, locations.warehouse, CUSTOMERS).bootstrap(
                    extracts
                )
            },
        )
        MartStore(spark, locations.marts).build(
            star_schema,
            DEFAULT_REPORT_DATE,
            {CUSTOMER_MART: MART_BUILDERS[CUSTOMER_MART]},
        )

    run_concurrently(
        spark,
        lambda: get_raw_folder(spark, locations.raw, CUSTOMERS).replace_days(
            with_ingestion_metadata(raw_df, CUSTOMERS)
        ),
        lambda: StagingArea(spark, locations.staging).replace(
            CUSTOMERS, latest_snapshot_df
        ),
        write_dimension_and_mart,
    )


def erase_customer_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write customer data to all four layers, erase the PII of deactivated customers and return the resulting rows."""
    locations = Locations.under(work_folder(spark))
    _store_customer_layers(Extracts(spark, source_dir), locations)
    erase_customers(spark, locations)
    erased_ids_df = get_deactivated_customers(spark, locations.warehouse).selectExpr(
        "customer_id AS id", "true AS listed"
    )
    customers_df = read_customer_rows(spark, locations).selectExpr(
        "*", "trim(customer_id) AS id"
    )
    leading_columns = "layer, row_date, customer_id"
    return lookup(
        customers_df, erased_ids_df, ["id"], spread_by=customers_df.columns
    ).selectExpr(
        *leading_columns.split(", "),
        "listed IS NOT NULL AS erased",
        f"* EXCEPT ({leading_columns}, id, listed)",
    )
