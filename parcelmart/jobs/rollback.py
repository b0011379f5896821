"""Roll back faulty loads by restoring the warehouse to its state before a given run day."""

from __future__ import annotations

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from parcelmart.functions.arithmetic import money
from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.functions.times import END_OF_TIME, date_literal
from parcelmart.jobs.dimensions import DateDimension, Dimension
from parcelmart.jobs.facts import FactTable
from parcelmart.jobs.progress import OutOfOrderError
from parcelmart.jobs.warehouse import Warehouse, backfill_warehouse
from parcelmart.session import map_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.months import MONTH_KEY_EXPR, in_months


def roll_back(spark: SparkSession, warehouse_dir: str, first_day: date) -> DataFrame:
    """Delete rows inserted and reopen versions expired on or after `first_day`; return a per-table report.

    Only the warehouse is read. Each table is updated atomically, facts first, so no fact ever references a
    deleted row. An interrupted rollback blocks further loads until it is rerun; rerunning a completed one
    is a no-op. The rolled-back days can then be reloaded from scratch. Marts and correction tables
    are not modified.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    progress = warehouse.progress
    cutoff_expr = date_literal(first_day)
    rollback_days = list(takewhile(first_day.__le__, progress.days()))
    pending_rollback_day = progress.unfinished_rollback()
    if pending_rollback_day and pending_rollback_day < first_day:
        raise OutOfOrderError(
            f"the rollback from {pending_rollback_day} on was stopped; finish it first"
        )
    if restated_days := [
        day for day in rollback_days if progress.state(day) == "restated"
    ]:
        raise OutOfOrderError(
            f"earlier facts were restated after {restated_days[0]}, and may point at its versions"
        )
    if rollback_days:
        progress.start_rollback(first_day)

    *dimensions, facts = warehouse.parts
    change_counts = {facts: (_remove_facts(facts, cutoff_expr), 0)}
    change_counts |= map_concurrently(
        spark, lambda dimension: _restore_versions(dimension, cutoff_expr), dimensions
    )

    for folder in (facts.rejects, warehouse.summaries):
        folder.empty_days(filter(first_day.__le__, folder.days()))
    for day in rollback_days:
        progress.mark(day, "undone")
    if rollback_days or pending_rollback_day:
        progress.finish_rollback()
    return union_all(
        _build_rollback_report(table, *change_counts[table])
        for table in warehouse.parts
    )


def _remove_facts(facts: FactTable, cutoff_expr: str) -> int:
    """Delete facts loaded on or after the cutoff, rewriting only the affected months and avoiding a shuffle."""
    existing_facts = facts.read()
    removed_by_month = dict(
        existing_facts.where(f"load_date >= {cutoff_expr}")
        .groupBy(expr(MONTH_KEY_EXPR))
        .count()
        .collect()
    )
    if removed_by_month:
        facts.append(
            existing_facts.where(
                f"{in_months(removed_by_month)} AND load_date < {cutoff_expr}"
            ),
            replacing=removed_by_month,
            in_place=True,
        )
    return sum(removed_by_month.values())


def _restore_versions(
    dimension: Dimension | DateDimension, cutoff_expr: str
) -> tuple[int, int]:
    versions = dimension.read()
    should_reopen = f"effective_date < {cutoff_expr} AND NOT is_current AND expiry_date >= {cutoff_expr}"
    removed_count, reopened_count = versions.selectExpr(
        f"count_if(effective_date >= {cutoff_expr})", f"count_if({should_reopen})"
    ).first()
    if removed_count or reopened_count:
        reopen_values = {
            "expiry_date": END_OF_TIME,
            "is_current": "true",
            "updated_at": "current_timestamp()",
        }
        restored_columns = {
            name: expr(f"if({should_reopen}, {value}, {name})")
            for name, value in reopen_values.items()
        }
        dimension.table.replace_all(
            versions.where(f"effective_date < {cutoff_expr}").withColumns(
                restored_columns
            )
        )
    return removed_count, reopened_count


def _build_rollback_report(
    table: Dimension | DateDimension | FactTable,
    removed_count: int,
    reopened_count: int,
) -> DataFrame:
    is_fact_table = isinstance(table, FactTable)
    return table.read().agg(
        *aliased_columns(
            table_name=f"'{table.spec.name}'",
            removed_rows=f"{removed_count}L",
            reopened_rows=f"{reopened_count}L",
            total_rows="count(*)",
            current_rows="count(*)" if is_fact_table else "count_if(is_current)",
            revenue=money("sum(total_delivery_cost)") if is_fact_table else "NULL",
        )
    )


def rollback_warehouse_load(
    spark: SparkSession, source_dir: str, days: int = 2
) -> DataFrame:
    """Backfill a new warehouse, roll back the last `days` run days, and report the changes per table."""
    extracts = Extracts(spark, source_dir)
    return roll_back(
        spark,
        backfill_warehouse(extracts).folder,
        min(extracts.run_days()[-days:], default=date.max),
    )
