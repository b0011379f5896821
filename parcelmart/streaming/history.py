"""Maintain SCD Type 2 customer history from the stream of extract records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.times import date_literal
from parcelmart.model.entities import CUSTOMERS
from parcelmart.model.spec import schema_ddl
from parcelmart.model.warehouse import VALIDITY_FIELDS
from parcelmart.operators.dedup import first_per_key
from parcelmart.plans.dimensions import build_history
from parcelmart.plans.staging import cast_attributes, filter_with_id
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import work_folder
from parcelmart.streaming.base import TableStream, date_partition_filter


class CustomerHistory(TableStream):
    """Stores daily customer snapshots and rebuilds the history of the customers changed by each batch.

    Versions alone are not enough: a late-arriving record can split a version, and only later snapshots
    show when the old values resumed. Before a batch's earliest date, the versions carry the same
    information as the snapshots, so earlier snapshots are never read.
    """

    inputs = (CUSTOMERS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"row_id bigint, {schema_ddl(CUSTOMERS.fields)}, extract_date date"
        self.records = self.table(
            "records",
            schema,
            "customer_id",
            "extract_date",
            partition_by=("extract_date",),
        )
        self.versions = self.table(
            "history", schema_ddl((*CUSTOMERS.fields, *VALIDITY_FIELDS)), "customer_id"
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return cast_attributes(filter_with_id(records, CUSTOMERS), CUSTOMERS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        key_columns = list(self.records.key)
        incoming_df, metrics = self.spooled(
            first_per_key(batch_df, key_columns, ["row_id"]),
            days="collect_set(extract_date)",
        )
        existing_df = self.records.read(
            before=batch_id,
            keys=incoming_df.select(key_columns),
            where=date_partition_filter("extract_date", metrics["days"]),
        )
        joined_df = incoming_df.join(
            existing_df.selectExpr(*key_columns, "row_id AS rival"), key_columns, "left"
        )
        self.records.commit_once(
            joined_df.where("rival IS NULL OR row_id < rival").drop("rival"), batch_id
        )

        changed_keys = self.records.changes(after=batch_id - 1).select("customer_id")
        min_date = date_literal(min(metrics["days"], default=date.max))
        prior_versions = self.versions.read(before=batch_id, keys=changed_keys).where(
            f"effective_date < {min_date}"
        )
        later_records = self.records.read(
            keys=changed_keys, where=f"extract_date >= {min_date}"
        ).drop("row_id")
        snapshots = later_records.unionByName(
            prior_versions.selectExpr(
                *CUSTOMERS.columns, "effective_date AS extract_date"
            )
        )
        self.versions.commit_once(build_history(snapshots, CUSTOMERS), batch_id)

    def read(self) -> DataFrame:
        return self.versions.read()


def stream_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream customer records into an SCD Type 2 history table and return its versions."""
    versions = CustomerHistory(spark, work_folder(spark)).catch_up(
        Extracts(spark, source_dir)
    )
    return versions.select(
        "customer_id",
        "effective_date",
        "expiry_date",
        "is_current",
        "customer_name",
        "email",
        "province",
        "customer_type",
        "loyalty_level",
        "is_active",
    )
