"""Command-line interface. A scheduler runs one command per stage, or `nightly` for all; each is safe to retry."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.catalog import REPORTS, STREAM_JOBS
from parcelmart.functions.columns import union_all
from parcelmart.jobs import (
    corrections,
    incremental,
    ingest,
    marts,
    nightly,
    publish,
    repair,
    stage,
    warehouse,
)
from parcelmart.jobs.erasure import erase_customers
from parcelmart.jobs.nightly import Locations
from parcelmart.jobs.restate import restate_from_raw
from parcelmart.jobs.rollback import roll_back
from parcelmart.model.entities import (
    CSV_ENTITIES,
    DATABASE_ENTITIES,
    DELIVERIES,
    ENTITIES,
    JSON_ENTITIES,
)
from parcelmart.quality.histories import find_invalid_versions
from parcelmart.quality.keys import audit_warehouse
from parcelmart.session import build_session
from parcelmart.sources.base import CompositeSource
from parcelmart.sources.database import Database
from parcelmart.sources.drop_folder import DropFolder
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import measured

MAX_DISPLAY_ROWS = 40

_ENTITIES = {entity.name: entity for entity in ENTITIES}


class AuditError(Exception):
    """Raised when the warehouse fails its integrity checks."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. Exceptions propagate, so a failure exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("parcelmart").setLevel(logging.INFO)
    result = args.run(build_session(f"parcelmart {args.command}", dict(args.set)), args)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result:
        print("\n".join(f"{table}: {counts}" for table, counts in result.items()))
    return 0


def _ingest(spark: SparkSession, args: Namespace) -> dict:
    """Ingest one run day from the given sources into the raw zone."""
    source = _build_source_systems(spark, args)
    entities = [_ENTITIES[name] for name in args.entities] or list(source.sources)
    return ingest.ingest(
        source, _resolve_locations(args).raw, args.day, entities=entities
    )


def _stage(spark: SparkSession, args: Namespace) -> dict:
    """Clean one day of raw data and overwrite the staging tables."""
    locations = _resolve_locations(args)
    return stage.stage_day(spark, locations.raw, locations.staging, args.day)


def _warehouse(spark: SparkSession, args: Namespace) -> dict:
    """Merge the run day's staged data into the star schema."""
    locations = _resolve_locations(args)
    return warehouse.load_warehouse(
        spark, locations.staging, locations.warehouse, args.day
    )


def _marts(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the four marts."""
    locations = _resolve_locations(args)
    mart_options = dict(args.count_as), args.whole_history, args.enriched
    return marts.build_marts(
        spark, locations.warehouse, locations.marts, args.day, *mart_options
    )


def _corrections(spark: SparkSession, args: Namespace) -> dict:
    """Merge staged data into the current deliveries table and the customer history that tracks deletes."""
    locations = _resolve_locations(args)
    return corrections.apply_corrections(
        spark, locations.staging, locations.warehouse, args.day
    )


def _refresh(spark: SparkSession, args: Namespace) -> dict:
    """Refresh the daily metrics for the dates affected by the run day's fact load."""
    locations = _resolve_locations(args)
    facts_df = warehouse.Warehouse(spark, locations.warehouse).facts.read()
    metrics_table = incremental.get_daily_metrics_table(spark, locations.marts)
    return {
        incremental.DAILY_METRICS.name: incremental.refresh_daily_metrics(
            metrics_table, facts_df, args.day
        )
    }


def _nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all four stages for one run day, or backfill the incomplete days in a date range."""
    days = [args.day]
    if args.since:
        if not args.extracts:
            raise ValueError(
                "a database shows only its present state, so a backfill needs --extracts"
            )
        days = [
            day
            for day in Extracts(spark, args.extracts).run_days()
            if args.since <= day <= args.day
        ]
    runs_df = nightly.run_nightly_pipeline(
        _build_source_systems(spark, args), _resolve_locations(args), days
    )
    return runs_df.orderBy("report_date", ascending=False)


def _bootstrap(spark: SparkSession, args: Namespace) -> dict:
    """Build staging, warehouse and marts from all historical extracts in one pass."""
    return nightly.bootstrap(Extracts(spark, args.extracts), _resolve_locations(args))


def _repair(spark: SparkSession, args: Namespace) -> DataFrame | dict:
    """Merge an entity's late-arriving extract into the warehouse after it has been ingested."""
    locations = _resolve_locations(args)
    if args.entity == DELIVERIES.name:
        return {
            args.entity: repair.load_late_deliveries(
                spark, locations.raw, locations.warehouse, args.day
            )
        }
    versions_df = repair.repair_from_raw(
        spark, locations.raw, locations.warehouse, _ENTITIES[args.entity], args.day
    )
    return versions_df.groupBy("action").count()


def _restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restate stale facts from the raw zone and insert previously skipped deliveries that can now be loaded."""
    locations = _resolve_locations(args)
    return restate_from_raw(spark, locations.raw, locations.warehouse).orderBy(
        "year", "month", ascending=False
    )


def _rollback(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back the warehouse loads on or after a run day so that they can be rerun."""
    locations = _resolve_locations(args)
    report_df = roll_back(spark, locations.warehouse, args.since)
    run_log = locations.nights(spark)
    run_log.empty_days(day for day in run_log.days() if day >= args.since)
    return report_df


def _erase(spark: SparkSession, args: Namespace) -> dict:
    """Erase the personal data of deactivated or listed customers from every storage layer. This cannot be undone."""
    return erase_customers(
        spark,
        _resolve_locations(args),
        spark.read.parquet(args.ids) if args.ids else None,
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact every warehouse table into fewer files. Regular loads compact the dimensions, but never the facts."""
    for part in warehouse.Warehouse(spark, _resolve_locations(args).warehouse).parts:
        part.table.compact(at_commits=2)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check the warehouse for duplicate keys, orphan rows and invalid dimension versions; fail if any are found."""
    store = warehouse.Warehouse(spark, _resolve_locations(args).warehouse)
    audit_df = audit_warehouse(
        {part.spec: part.read() for part in store.parts}, args.day
    )
    audit_df, key_metrics = measured(
        audit_df, broken="sum(repeated_keys + dangling_rows)"
    )
    audit_df.show(MAX_DISPLAY_ROWS, truncate=False)
    invalid_df = union_all(
        find_invalid_versions(dimension.read(), entity)
        for entity, dimension in store.dimensions.items()
    )
    if (invalid_count := invalid_df.count()) or key_metrics["broken"]:
        invalid_df.show(MAX_DISPLAY_ROWS, truncate=False)
        raise AuditError(
            f"{key_metrics['broken']} broken keys and {invalid_count} broken versions"
        )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the three dashboard views."""
    for view in marts.MartStore(spark, _resolve_locations(args).marts).register_views(
        args.day
    ):
        print(view)
        spark.table(view).show(MAX_DISPLAY_ROWS, truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish layers to their configured databases, or write load files for them."""
    return publish.publish(spark, _resolve_locations(args), args.layers)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a named table, check, analysis or prediction directly from the extract tables."""
    report_df = REPORTS[args.name](spark, args.extracts)
    if not args.output:
        return report_df
    report_df.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job."""
    job = STREAM_JOBS[args.name](spark, args.folder)
    extracts = Extracts(spark, args.extracts)
    job.start(
        extracts, args.interval, maxBytesPerTrigger=str(args.batch_gb << 30)
    ).awaitTermination()
    return job.read()


def _resolve_locations(args: Namespace) -> Locations:
    overrides = {
        layer.name: path
        for layer in fields(Locations)
        if (path := getattr(args, layer.name))
    }
    return replace(Locations.under(args.root), **overrides)


def _build_source_systems(spark: SparkSession, args: Namespace) -> CompositeSource:
    sources = {}
    if args.extracts:
        sources |= dict.fromkeys(ENTITIES, Extracts(spark, args.extracts))
    elif database := Database.configured(spark, "source", args.database):
        sources |= dict.fromkeys(DATABASE_ENTITIES, database)
    if args.files:
        file_source = DropFolder(spark, args.files, multiline_csv=not args.split_csv)
        sources |= dict.fromkeys((*CSV_ENTITIES, *JSON_ENTITIES), file_source)
    if not sources:
        raise ValueError("give --extracts, --files or --database")
    return CompositeSource(spark, sources)


def _build_parser() -> ArgumentParser:
    storage_args = ArgumentParser(add_help=False)
    storage_args.add_argument(
        "--root", required=True, help="the folder below which each layer is stored"
    )
    for layer in fields(Locations):
        storage_args.add_argument(
            f"--{layer.name}",
            metavar="FOLDER",
            help=f"use this instead of ROOT/{layer.name}",
        )
    date_args = ArgumentParser(add_help=False)
    date_args.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="the run day (default: today)",
    )
    source_args = ArgumentParser(add_help=False)
    source_args.add_argument(
        "--files",
        metavar="FOLDER",
        help="the CSV and JSON files; {day} stands for the run day",
    )
    source_args.add_argument(
        "--split-csv",
        action="store_true",
        help="no field has a line break: tasks can share a file",
    )
    source_group = source_args.add_mutually_exclusive_group()
    source_group.add_argument(
        "--database",
        metavar="URL",
        help="the JDBC address of routes, warehouses and deliveries",
    )
    source_group.add_argument(
        "--extracts", metavar="FOLDER", help="the extract tables of all entities"
    )
    extract_args = ArgumentParser(add_help=False)
    extract_args.add_argument(
        "--extracts", metavar="FOLDER", required=True, help="the extract tables"
    )

    parser = ArgumentParser(prog="parcelmart", description=__doc__)
    parser.add_argument(
        "--set",
        nargs=2,
        metavar=("KEY", "VALUE"),
        action="append",
        default=[],
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command("ingest", _ingest, storage_args, date_args, source_args)
    ingest_parser.add_argument("--entities", nargs="+", choices=_ENTITIES, default=[])
    add_command("stage", _stage, storage_args, date_args)
    add_command("warehouse", _warehouse, storage_args, date_args)
    marts_parser = add_command("marts", _marts, storage_args, date_args)
    marts_parser.add_argument(
        "--count-as", nargs=2, metavar=("STATUS", "AS"), action="append", default=[]
    )
    marts_parser.add_argument(
        "--whole-history",
        action="store_true",
        help="also count the facts of expired versions",
    )
    marts_parser.add_argument(
        "--enriched",
        action="store_true",
        help="add longer periods, ranks, growth and shares",
    )
    add_command("corrections", _corrections, storage_args, date_args)
    add_command("refresh", _refresh, storage_args, date_args)
    nightly_parser = add_command(
        "nightly", _nightly, storage_args, date_args, source_args
    )
    nightly_parser.add_argument(
        "--since", type=date.fromisoformat, help="the first run day of a backfill"
    )
    add_command("bootstrap", _bootstrap, storage_args, extract_args)
    add_command("repair", _repair, storage_args, date_args).add_argument(
        "entity", choices=_ENTITIES
    )
    add_command("restate", _restate, storage_args)
    rollback_parser = add_command("rollback", _rollback, storage_args)
    rollback_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="the first run day to undo",
    )
    add_command("erase", _erase, storage_args).add_argument(
        "--ids", metavar="TABLE", help="a Parquet table of customer_id"
    )
    add_command("compact", _compact, storage_args)
    add_command("audit", _audit, storage_args, date_args)
    add_command("dashboard", _dashboard, storage_args, date_args)
    publish_parser = add_command("publish", _publish, storage_args)
    publish_parser.add_argument(
        "--layers", nargs="+", choices=publish.LAYERS, default=publish.LAYERS
    )
    report_parser = add_command("report", _report, extract_args)
    report_parser.add_argument(
        "name", metavar="NAME", choices=REPORTS, help="one of the reports below"
    )
    report_parser.formatter_class = RawDescriptionHelpFormatter
    report_parser.epilog = "\n".join(
        f"{name}\n    {report.__doc__.splitlines()[0]}"
        for name, report in REPORTS.items()
    )
    report_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the whole result, as Parquet",
    )
    stream_parser = add_command("stream", _stream, extract_args)
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--folder",
        required=True,
        help="where the job keeps its tables and its checkpoint",
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running, with a batch every so often, such as "5 minutes"',
    )
    stream_parser.add_argument(
        "--batch-gb",
        type=int,
        default=256,
        help="how much input one batch takes at most",
    )
    return parser
