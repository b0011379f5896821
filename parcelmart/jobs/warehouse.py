"""The warehouse load: merge a staged day into the star schema."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.times import date_literal
from parcelmart.jobs.dimensions import DateDimension, Dimension, LoadCounts
from parcelmart.jobs.facts import FactTable
from parcelmart.jobs.progress import OutOfOrderError, LoadProgress
from parcelmart.jobs.stage import StagingArea, stage_history
from parcelmart.model.entities import DELIVERIES, DELIVERY_DETAILS, DIMENSIONS, Entity
from parcelmart.operators.history import valid_on
from parcelmart.plans.dimensions import as_date_rows, delivery_dates
from parcelmart.plans.replay import ReplayedStarSchema, replay_with_warehouse_keys
from parcelmart.plans.star import StarSchema, StoredStarSchema
from parcelmart.session import map_concurrently, report_frame, run_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.daily import DailyFolder
from parcelmart.storage.scratch import work_folder

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "run_date date, table_name string, " + ", ".join(
    f"{name} bigint" for name in LoadCounts._fields
)

# A bootstrap writes facts without a shuffle (one file per task and month) unless they span more months than this.
MAX_MONTHS_IN_PLACE = 36


class Warehouse:
    """The persisted star schema.

    Each table is updated in one commit, with the fact table last. An interrupted load leaves the warehouse
    consistent, and rerunning the same day adds only the missing data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.dimensions = {
            entity: Dimension(spark, folder, entity) for entity in DIMENSIONS
        }
        self.dates = DateDimension(spark, folder)
        self.facts = FactTable(spark, folder)
        self.summaries = DailyFolder(
            spark, f"{folder}/load_summary", SUMMARY_SCHEMA, "run_date"
        )
        self.progress = LoadProgress(spark, f"{folder}/progress")

    @property
    def parts(self) -> list[Dimension | DateDimension | FactTable]:
        """The eight tables, in load order."""
        return [*self.dimensions.values(), self.dates, self.facts]

    def star(self) -> StarSchema:
        """Return a star schema of the fact table and the dimension tables that exist."""
        existing_dimensions = {
            entity: dimension.read()
            for entity, dimension in self.dimensions.items()
            if dimension.table.exists()
        }
        return StoredStarSchema(self.facts.read(), existing_dimensions)

    def load(self, staging: StagingArea, run_day: date) -> dict[str, LoadCounts]:
        """Merge one staged day and write its load summary. Days must be loaded in order; the latest may be rerun."""
        self.progress.start(run_day)

        def merge_dimension(entity: Entity) -> LoadCounts:
            return self.dimensions[entity].merge(staging.read(entity, run_day), run_day)

        dimension_counts = map_concurrently(self.spark, merge_dimension, DIMENSIONS)
        counts = {
            self.dimensions[entity].spec.name: dimension_counts[entity]
            for entity in DIMENSIONS
        }
        deliveries = staging.read(DELIVERIES, run_day)
        counts[self.dates.spec.name] = self.dates.extend(deliveries, run_day)
        current_keys = {
            entity: dimension.current_keys()
            for entity, dimension in self.dimensions.items()
        }
        counts[self.facts.spec.name] = self.facts.load(
            deliveries, current_keys, run_day
        )

        for part in self.parts:
            part.table.create()
        summary = [
            (run_day, name, *table_counts) for name, table_counts in counts.items()
        ]
        self.summaries.replace_days(report_frame(self.spark, summary, SUMMARY_SCHEMA))
        self.progress.mark(run_day, "finished")
        log.info("loaded %s: %s", run_day, counts)
        return counts

    def bootstrap(self, extracts: Extracts) -> None:
        """Load all run days into a new warehouse in one pass. Nightly incremental loads can follow.

        Existing tables are skipped, so an interrupted bootstrap can be rerun.
        """
        last_day = max(extracts.run_days(), default=date.min)
        if set(self.progress.days()) - {last_day}:
            raise OutOfOrderError(
                "the warehouse holds other run days already; go on with nightly loads"
            )
        self.progress.start(last_day)
        dimensions = map_concurrently(
            self.spark,
            lambda entity: self.dimensions[entity].bootstrap(extracts),
            DIMENSIONS,
        )
        replayed = ReplayedStarSchema(extracts, dimensions)
        if not self.dates.table.exists():
            self.dates.table.commit(as_date_rows(delivery_dates(replayed.deliveries)))
        if not self.facts.table.exists():
            months = self.dates.read().select("year", "month").distinct()
            self.facts.append(
                replayed.facts,
                in_place=replayed.is_long and months.count() <= MAX_MONTHS_IN_PLACE,
            )
        self.progress.mark(last_day, "finished")


def load_warehouse(
    spark: SparkSession, staging_dir: str, warehouse_dir: str, run_day: date
) -> dict[str, LoadCounts]:
    """Merge the staged run day into the warehouse and return the load counts per table."""
    return Warehouse(spark, warehouse_dir).load(
        StagingArea(spark, staging_dir).holding(run_day), run_day
    )


def resolve_business_keys(star: StarSchema) -> DataFrame:
    """Return the facts with each surrogate key resolved to its business key and version effective date."""
    facts = star.facts_with(
        {
            entity: [entity.id, f"effective_date AS {entity.version}"]
            for entity in DIMENSIONS
        }
    )
    return facts.selectExpr(
        "delivery_id",
        "load_date",
        "date_key",
        *(column for entity in DIMENSIONS for column in (entity.id, entity.version)),
        *(field.name for field in DELIVERY_DETAILS),
        "delivery_duration_min",
        "year",
        "month",
    )


def backfill_warehouse(extracts: Extracts) -> Warehouse:
    """Create a new warehouse and load all run days into it sequentially."""
    staging = stage_history(extracts)
    warehouse = Warehouse(extracts.spark, work_folder(extracts.spark))
    for day in extracts.run_days():
        warehouse.load(staging, day)
    return warehouse


def staging_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill a new warehouse day by day and return the load summary for each run day and table."""
    return backfill_warehouse(Extracts(spark, source_dir)).summaries.read()


def load_fact_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a new fact table day by day and return the facts with the dimension versions they reference.

    Dimension histories are built once; each day's load uses the versions valid on that day.
    """
    extracts = Extracts(spark, source_dir)
    dimensions, staging = run_concurrently(
        spark,
        lambda: replay_with_warehouse_keys(
            extracts, *DIMENSIONS, attributes=False
        ).dimensions,
        lambda: stage_history(extracts, [DELIVERIES]),
    )
    facts = FactTable(spark, work_folder(spark))
    for day in staging.days():
        current_versions = {
            entity: versions.where(valid_on(date_literal(day)))
            for entity, versions in dimensions.items()
        }
        facts.load(staging.read(DELIVERIES, day), current_versions, day)
    return resolve_business_keys(StoredStarSchema(facts.read(), dimensions))
