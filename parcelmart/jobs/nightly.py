"""The nightly pipeline: ingest, stage, load the warehouse, rebuild the marts."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import aliased_columns
from parcelmart.jobs.ingest import ingest
from parcelmart.jobs.marts import MartStore, build_marts
from parcelmart.jobs.stage import StagingArea, stage_day
from parcelmart.jobs.warehouse import Warehouse, load_warehouse
from parcelmart.model.entities import ENTITIES
from parcelmart.model.marts import DEFAULT_REPORT_DATE
from parcelmart.model.spec import MONEY_TOTAL_TYPE
from parcelmart.session import map_concurrently, report_frame
from parcelmart.sources.base import Source
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.daily import DailyFolder
from parcelmart.storage.scratch import work_folder

log = logging.getLogger(__name__)

ROW_COUNTS_SCHEMA = "run_date date, stage string, table_name string, row_count bigint"
NIGHTLY_METRICS_SCHEMA = (
    f"report_date date, fact_rows bigint, fact_revenue {MONEY_TOTAL_TYPE}, today_deliveries bigint, "
    f"today_revenue {MONEY_TOTAL_TYPE}, monthly_on_time_rate double, active_drivers bigint, "
    "available_vehicles bigint, active_customers bigint, inactive_customers bigint"
)


@dataclass(frozen=True)
class Locations:
    """Storage paths for each layer. `journal` holds pipeline run metadata, and `outbox` holds publish output."""

    raw: str
    staging: str
    warehouse: str
    marts: str
    journal: str
    outbox: str

    @classmethod
    def under(cls, root: str) -> Locations:
        return cls(*(f"{root}/{layer.name}" for layer in fields(cls)))

    def row_counts(self, spark: SparkSession) -> DailyFolder:
        """Return the folder that stores each table's row count after each stage."""
        return DailyFolder(
            spark, f"{self.journal}/row_counts", ROW_COUNTS_SCHEMA, "run_date"
        )

    def nights(self, spark: SparkSession) -> DailyFolder:
        """Return the folder that stores the metrics of each completed nightly run."""
        return DailyFolder(
            spark, f"{self.journal}/nights", NIGHTLY_METRICS_SCHEMA, "report_date"
        )


def run_nightly_pipeline(
    source: Source, locations: Locations, run_dates: Iterable[date]
) -> DataFrame:
    """Run the pipeline for each pending date in order, and return the metrics of all completed runs.

    A stage failure aborts the run. Each date's metrics are written last and act as its completion marker,
    so repeating the call resumes from the interrupted date. Every stage is safe to rerun.
    """
    metrics_folder = locations.nights(source.spark)
    for day in sorted(set(run_dates) - set(metrics_folder.days())):
        _run_stages(source, locations, day)
        metrics_folder.replace_days(
            _compute_nightly_metrics(source.spark, locations, day)
        )
    return metrics_folder.read()


def bootstrap(extracts: Extracts, locations: Locations) -> dict[str, int | None]:
    """Backfill staging, warehouse and marts to their state after the last nightly run, in one pass over the extracts.

    Use this for an initial load of years of history. Returns the row count of each mart.
    """
    spark = extracts.spark
    last_run_date = max(extracts.run_days(), default=DEFAULT_REPORT_DATE)
    staging = StagingArea(spark, locations.staging)
    map_concurrently(
        spark,
        lambda entity: staging.stage(entity, extracts.records(entity, [last_run_date])),
        ENTITIES,
    )
    Warehouse(spark, locations.warehouse).bootstrap(extracts)
    return build_marts(spark, locations.warehouse, locations.marts, last_run_date)


def _run_stages(source: Source, locations: Locations, day: date) -> None:
    spark = source.spark
    row_counts = {"ingest": ingest(source, locations.raw, day)}
    row_counts["staging"] = stage_day(spark, locations.raw, locations.staging, day)
    load_counts = load_warehouse(spark, locations.staging, locations.warehouse, day)
    row_counts["warehouse"] = {
        name: counts.total_rows for name, counts in load_counts.items()
    }
    row_counts["marts"] = build_marts(spark, locations.warehouse, locations.marts, day)
    log.info("night of %s: %s", day, row_counts)
    rows = [
        (day, stage, name, count)
        for stage, tables in row_counts.items()
        for name, count in tables.items()
    ]
    locations.row_counts(spark).replace_days(
        report_frame(spark, rows, ROW_COUNTS_SCHEMA)
    )


def _compute_nightly_metrics(
    spark: SparkSession, locations: Locations, day: date
) -> DataFrame:
    totals_expr = f"struct(count(*) AS fact_rows, CAST(sum(total_delivery_cost) AS {MONEY_TOTAL_TYPE}) AS fact_revenue)"
    fact_totals = (
        Warehouse(spark, locations.warehouse)
        .facts.read()
        .agg(*aliased_columns(totals=totals_expr))
    )
    summary = (
        MartStore(spark, locations.marts)
        .executive_summary(day)
        .withColumn("facts", fact_totals.scalar())
    )
    return summary.selectExpr("facts.*", "* EXCEPT (facts)")


def nightly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the full pipeline from scratch, and return the metrics of each nightly run."""
    extracts = Extracts(spark, source_dir)
    return run_nightly_pipeline(
        extracts, Locations.under(work_folder(spark)), extracts.run_days()
    )
