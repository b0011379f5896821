"""Publish staging, warehouse and marts to relational databases, with their declared types, keys and indexes."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelmart.jobs.marts import MartStore
from parcelmart.jobs.nightly import Locations, bootstrap
from parcelmart.jobs.stage import StagingArea
from parcelmart.jobs.warehouse import Warehouse
from parcelmart.model.entities import ENTITIES
from parcelmart.model.warehouse import STAGING_TABLES
from parcelmart.session import report_frame
from parcelmart.sinks.base import PublishStats, Sink
from parcelmart.sinks.bulk_files import BulkFileSink
from parcelmart.sinks.jdbc import JdbcSink
from parcelmart.sources.database import Database
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import work_folder

log = logging.getLogger(__name__)

# Each layer's database schema and the database product its bulk load files target. Spark config can override both.
DEFAULT_TARGETS = {
    "staging": {"schema": "staging", "product": "postgresql"},
    "warehouse": {"schema": "dwh", "product": "postgresql"},
    "marts": {"schema": "", "product": "mysql"},
}
TARGET_PREFIX = "spark.parcelmart.publish"

LAYERS = tuple(DEFAULT_TARGETS)
REPORT_SCHEMA = "layer string, table_name string, target string, " + ", ".join(
    f"{n} bigint" for n in PublishStats._fields
)


def get_configured_sink(spark: SparkSession, layer: str, outbox: str) -> Sink:
    """Return a JDBC sink if `spark.parcelmart.database.<layer>.*` is set, else a bulk file sink at `<outbox>/<layer>`."""
    defaults = DEFAULT_TARGETS[layer]
    target = {
        name: spark.conf.get(f"{TARGET_PREFIX}.{layer}.{name}", default)
        for name, default in defaults.items()
    }
    if database := Database.configured(spark, layer):
        return JdbcSink(database, f"{outbox}/held_back", target["schema"])
    return BulkFileSink(spark, f"{outbox}/{layer}", f"{outbox}/held_back", **target)


def publish(
    spark: SparkSession, locations: Locations, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Publish stored layers, in order, to their configured targets, and return row counts per table."""
    staging = StagingArea(spark, locations.staging)
    marts = MartStore(spark, locations.marts)
    warehouse = Warehouse(spark, locations.warehouse)
    warehouse_tables = {part.spec: part.table for part in warehouse.parts}
    publishers = {
        "staging": lambda sink: sink.replace(
            {STAGING_TABLES[entity]: staging.read(entity) for entity in ENTITIES}
        ),
        "warehouse": lambda sink: sink.catch_up(
            warehouse_tables, warehouse.progress.rollbacks()
        ),
        "marts": lambda sink: sink.replace(
            {mart: marts.read(mart) for mart in marts.present()}
        ),
    }
    report = []
    for layer in layers:
        sink = get_configured_sink(spark, layer, locations.outbox)
        report += [
            (layer, spec.name, sink.name, *counts)
            for spec, counts in publishers[layer](sink).items()
        ]
    log.info("published %s", report)
    return report_frame(spark, report, REPORT_SCHEMA)


def publish_to_database(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the three layers under `root` as of the last run date, publish them, and return row counts per table."""
    locations = Locations.under(root or work_folder(spark))
    bootstrap(Extracts(spark, source_dir), locations)
    return publish(spark, locations)
