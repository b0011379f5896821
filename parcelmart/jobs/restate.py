"""Reconcile stored facts with their source: update stale rows and insert those that can now be loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.arithmetic import money
from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.functions.times import date_literal
from parcelmart.jobs.facts import repartition_by_date
from parcelmart.jobs.ingest import read_raw_records
from parcelmart.jobs.warehouse import Warehouse
from parcelmart.model.entities import DELIVERIES, DIMENSIONS
from parcelmart.model.warehouse import FACT_DELIVERY
from parcelmart.operators.history import find_new_or_changed
from parcelmart.operators.screen import split_by_keys
from parcelmart.plans.facts import IS_COMPLETE, complete_facts, with_current_keys
from parcelmart.plans.staging import read_latest_records, get_latest_records
from parcelmart.quality.freshness import BUSINESS_IDS, FACT_ATTRIBUTE_COLUMNS
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.months import MONTH_KEY_EXPR, in_months
from parcelmart.storage.scratch import materialized, measured, work_folder

_STORED_MONTH = "stored.year * 100 + stored.month"


def restate_facts(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Upsert each delivery's latest staged record into the fact table and return a monthly report.

    A record is valid if it has a delivery time and all its business keys now resolve. New records are inserted
    with the current dimension versions. Changed records update their fact, which keeps its surrogate key and,
    unless a business key changed, its dimension versions. Changed but invalid records are only reported as blocked.

    Affected month partitions are replaced in one commit, so an interrupted run leaves the facts unchanged.
    """
    existing_facts = warehouse.facts.read()
    as_of = _get_latest_load_date(warehouse)
    # Inserted rows take the warehouse's latest load date.
    records = deliveries.select(
        *DELIVERIES.columns,
        *aliased_columns(extract_date=date_literal(as_of), source_file="''"),
    )
    new_or_changed = find_new_or_changed(
        records,
        warehouse.star().facts_with(BUSINESS_IDS),
        "delivery_id",
        FACT_ATTRIBUTE_COLUMNS,
    )
    current_keys = {
        entity: dimension.current_keys()
        for entity, dimension in warehouse.dimensions.items()
    }
    keyed_records = materialized(
        with_current_keys(materialized(new_or_changed), current_keys)
    )
    changes, metrics = measured(
        _to_fact_rows(keyed_records),
        entered=f"collect_set({MONTH_KEY_EXPR})",
        left_behind=f"collect_set({_STORED_MONTH})",
    )
    if affected_months := {*metrics["entered"], *metrics["left_behind"]}:
        warehouse.progress.mark(as_of, "restated")
        warehouse.dates.extend(keyed_records.where(IS_COMPLETE), as_of)
        candidates, unchanged = split_by_keys(
            existing_facts.where(in_months(affected_months)),
            changes.select("delivery_id"),
        )
        merged = candidates.join(changes, "delivery_id", "left_anti").unionByName(
            changes.drop("stored")
        )
        restated = unchanged.unionByName(repartition_by_date(merged))
        warehouse.facts.append(
            restated,
            warehouse.facts.loaded().highest_key,
            replacing=affected_months,
            in_place=True,
        )
    return _build_restatement_report(
        existing_facts,
        warehouse.facts.read(),
        changes,
        keyed_records.where(f"NOT {IS_COMPLETE}"),
    )


def restate_from_raw(
    spark: SparkSession, raw_dir: str, warehouse_dir: str
) -> DataFrame:
    """Run `restate_facts` on the raw zone's records up to the warehouse's latest load date."""
    warehouse = Warehouse(spark, warehouse_dir)
    date_filter = f"extract_date <= {date_literal(_get_latest_load_date(warehouse))}"
    return restate_facts(
        warehouse,
        get_latest_records(
            read_raw_records(spark, raw_dir, DELIVERIES).where(date_filter), DELIVERIES
        ),
    )


def _get_latest_load_date(warehouse: Warehouse) -> date:
    warehouse.progress.require_settled()
    if (day := next(warehouse.progress.days(), None)) is None:
        raise FileNotFoundError(f"no run day has been loaded into {warehouse.folder}")
    return day


def _to_fact_rows(keyed_records: DataFrame) -> DataFrame:
    """Convert valid records to fact rows; `stored` holds the year and month of the fact being updated."""
    column_exprs = {column: column for column in FACT_DELIVERY.columns} | {
        "fact_delivery_id": "stored.fact_delivery_id",
        "load_date": "coalesce(stored.load_date, load_date)",
        **{
            e.key: f"if({e.id} = stored.{e.id}, stored.{e.key}, {e.key})"
            for e in DIMENSIONS
        },
        "created_at": "coalesce(stored.created_at, current_timestamp())",
        "updated_at": "current_timestamp()",
        "stored": "struct(stored.year, stored.month)",
    }
    return complete_facts(keyed_records).select(aliased_columns(**column_exprs))


def _build_restatement_report(
    before: DataFrame, after: DataFrame, changes: DataFrame, invalid_records: DataFrame
) -> DataFrame:
    moved = changes.where(f"{MONTH_KEY_EXPR} <> {_STORED_MONTH}")
    changes_by_kind = {
        "added": changes.where("fact_delivery_id IS NULL"),
        "corrected": changes.where("fact_delivery_id IS NOT NULL"),
        "blocked": invalid_records.where("stored IS NOT NULL").select("stored.*"),
        "moved_in": moved,
        "moved_out": moved.select("stored.*"),
    }
    snapshots = {"before": before, "after": after}
    tagged_dfs = [
        df.selectExpr("year", "month", f"'{kind}' AS kind")
        for kind, df in changes_by_kind.items()
    ]
    tagged_dfs += [
        facts.selectExpr("*", f"'{snapshot}' AS kind")
        for snapshot, facts in snapshots.items()
    ]
    metric_templates = {
        "facts": "count_if(kind = '{}')",
        "completed": "count_if(kind = '{}' AND delivery_status = 'Delivered')",
        "revenue": money("sum(total_delivery_cost) FILTER (WHERE kind = '{}')"),
    }
    agg_exprs = {
        f"{name}_{snapshot}": template.format(snapshot)
        for name, template in metric_templates.items()
        for snapshot in snapshots
    }
    agg_exprs |= {kind: f"count_if(kind = '{kind}')" for kind in changes_by_kind}
    return (
        union_all(tagged_dfs)
        .groupBy("year", "month")
        .agg(*aliased_columns(**agg_exprs))
    )


def restate_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bootstrap a warehouse from all run days, restate its facts, and report the changes per month."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, work_folder(spark))
    warehouse.bootstrap(extracts)
    return restate_facts(warehouse, read_latest_records(extracts, DELIVERIES))
