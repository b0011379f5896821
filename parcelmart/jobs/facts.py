"""Storage and loading of the delivery fact table and its rejected records."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from parcelmart.functions.columns import aliased_columns, with_audit_columns
from parcelmart.functions.times import date_literal
from parcelmart.jobs.dimensions import LoadCounts
from parcelmart.model.entities import DIMENSIONS, Entity
from parcelmart.model.warehouse import FACT_DELIVERY
from parcelmart.operators.lookup import Lookup, fits_broadcast, prune_history
from parcelmart.operators.screen import split_by_keys
from parcelmart.plans.facts import (
    IS_COMPLETE,
    REJECTS_SCHEMA,
    complete_facts,
    rejects,
    with_current_keys,
)
from parcelmart.plans.replay import replay
from parcelmart.session import run_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.buckets import BucketedTable
from parcelmart.storage.daily import DailyFolder
from parcelmart.storage.months import MONTH_KEY_EXPR, MonthlyTable, in_months
from parcelmart.storage.scratch import (
    materialized,
    measured,
    scratch_scope,
    work_folder,
)

log = logging.getLogger(__name__)

_LOADED_IDS_SCHEMA = (
    "delivery_id string, load_date date, fact_delivery_id bigint, fact_commit bigint"
)
_LOADED_IDS_AGGREGATES = {
    "key": "max(fact_delivery_id)",
    "last_load": "string(max(load_date))",
    "fact_commit": "max(fact_commit)",
}

# Months with at least this fraction of a load's rows get a file from every task, so each task writes at most ten of them.
_LARGE_MONTH_FRACTION = 0.1


def repartition_by_date(facts: DataFrame) -> DataFrame:
    """Range-partition by date, so a month's few late-arriving facts share a file and large days span many tasks."""
    return facts.repartitionByRange("date_key", "delivery_id")


def _repartition_small_months(facts: DataFrame) -> DataFrame:
    """Apply `repartition_by_date` only to the months that would otherwise produce many small files."""
    if fits_broadcast(facts):
        return repartition_by_date(facts)
    month_counts = dict(facts.groupBy(expr(MONTH_KEY_EXPR)).count().collect())
    threshold = _LARGE_MONTH_FRACTION * sum(month_counts.values())
    is_large_month = in_months(
        [month for month, count in month_counts.items() if count >= threshold]
    )
    return facts.where(is_large_month).unionByName(
        repartition_by_date(facts.where(f"NOT ({is_large_month})"))
    )


class LoadedFacts(NamedTuple):
    """The `delivery_id` and `load_date` of all facts, plus the row count, maximum key and latest load date."""

    ids: DataFrame
    rows: int
    highest_key: int
    last_load: date


class FactTable:
    """Fact table with one row per delivery, partitioned by year and month. Loads are append-only.

    A bucketed index of delivery ids lets a load identify new deliveries without scanning the facts
    or shuffling the history. The index is derived from the fact table and updated lazily.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spec = FACT_DELIVERY
        self.table = MonthlyTable(
            spark, f"{warehouse_dir}/{self.spec.name}", self.spec.schema
        )
        self.rejects = DailyFolder(
            spark, f"{warehouse_dir}/fact_rejects", REJECTS_SCHEMA, "extract_date"
        )
        key_options = {"key": ("delivery_id",), "bucket_by": "delivery_id"}
        self._ids = BucketedTable(
            spark,
            f"{warehouse_dir}/loaded_ids",
            _LOADED_IDS_SCHEMA,
            figures=_LOADED_IDS_AGGREGATES,
            **key_options,
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(*self.spec.columns)

    def loaded(self) -> LoadedFacts:
        """Sync the id index with the commits since the last call, and return the loaded ids and their statistics."""

        def get_max_stat(name: str, default):
            return max(
                (stats[name] for stats in commit_stats if stats["rows"]),
                default=default,
            )

        commit_stats = self._ids.figures_by_commit()
        last_indexed_commit = get_max_stat("fact_commit", -1)
        if self.table.exists() and self.table.last_commit() > last_indexed_commit:
            columns = [
                "delivery_id",
                "load_date",
                "fact_delivery_id",
                "commit AS fact_commit",
            ]
            if self.table.replaces_rows(after=last_indexed_commit):
                columns[-1] = f"{self.table.last_commit()}L AS fact_commit"
                self._ids.replace_all(self.table.changes().selectExpr(*columns))
            else:
                self._ids.commit(
                    self.table.changes(after=last_indexed_commit).selectExpr(*columns)
                )
            commit_stats = self._ids.figures_by_commit()
        last_load = date.fromisoformat(get_max_stat("last_load", str(date.min)))
        return LoadedFacts(
            self._ids.changes(),
            sum(stats["rows"] for stats in commit_stats),
            get_max_stat("key", 0),
            last_load,
        )

    @scratch_scope()
    def load(
        self,
        deliveries: DataFrame,
        current_versions: Mapping[Entity, DataFrame],
        run_date: date,
    ) -> LoadCounts:
        """Append a day's new, complete deliveries with keys from `current_versions`, and reject incomplete ones.

        The lookup result is materialized once and reused for the facts and the load counts. It holds surrogate
        keys instead of the six business ids, so the few rejected rows are re-read in full from the staged data.
        """
        loaded_ids, existing_count, highest_key, last_load = self.loaded()
        already_inserted = (
            loaded_ids.where(f"load_date = {date_literal(run_date)}").count()
            if last_load >= run_date
            else 0
        )
        known_ids = prune_history(
            loaded_ids.selectExpr("delivery_id", "true AS known"),
            deliveries,
            "delivery_id",
        )
        keyed_df = with_current_keys(
            deliveries, current_versions, Lookup(known_ids, "delivery_id")
        )
        count_exprs = {
            "skipped": f"count_if(NOT {IS_COMPLETE})",
            "added": f"count_if({IS_COMPLETE} AND known IS NULL)",
        }
        resolved_df, counts = measured(
            keyed_df.drop(*(entity.id for entity in DIMENSIONS)),
            dense=True,
            **count_exprs,
        )
        reject_reasons = resolved_df.where(f"NOT {IS_COMPLETE}").select(
            "extract_date", "delivery_id", "missing"
        )
        reject_candidates, _ = split_by_keys(
            deliveries, reject_reasons.select("delivery_id")
        )
        rejected_df = rejects(
            reject_candidates.join(reject_reasons, ["extract_date", "delivery_id"])
        )
        writes = [
            lambda: self.rejects.replace_days(rejected_df.hint("rebalance"), [run_date])
        ]
        if counts["added"]:
            new_facts = complete_facts(resolved_df.where("known IS NULL"))
            writes.append(
                lambda: self.append(
                    _repartition_small_months(new_facts), highest_key, in_place=True
                )
            )
        run_concurrently(self.table.spark, *writes)
        if counts["skipped"]:
            log.warning(
                "%s: skipped %d incomplete deliveries, see %s",
                run_date,
                counts["skipped"],
                self.rejects.path,
            )
        return LoadCounts(
            counts["rows"],
            already_inserted + counts["added"],
            0,
            counts["skipped"],
            existing_count + counts["added"],
        )

    def append(
        self,
        facts: DataFrame,
        highest_key: int = 0,
        replacing: Collection[int] = (),
        in_place: bool = False,
    ) -> int:
        """Write facts in a single commit, overwriting the months (yyyyMM) listed in `replacing`.

        Rows go through `repartition_by_date` unless `in_place` is set, which keeps their current partitioning.
        Missing surrogate keys are generated by the write tasks, so keys are unique but not consecutive.
        """
        key_expr = f"{highest_key + 1}L + monotonically_increasing_id()"
        if "fact_delivery_id" in facts.columns:
            key_expr = f"coalesce(fact_delivery_id, {key_expr})"
        keyed_df = (facts if in_place else repartition_by_date(facts)).withColumn(
            "fact_delivery_id", expr(key_expr)
        )
        output_df = (
            keyed_df if "created_at" in facts.columns else with_audit_columns(keyed_df)
        )
        return self.table.commit(self.spec.conform(output_df), replacing)


def fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deliveries rejected by each daily load, with the reason and the load date, if ever loaded."""
    # Materialize the lookups once, keeping all columns only for rejected rows.
    rejected_expr = f"if({IS_COMPLETE}, NULL, struct(*)) AS rejected"
    resolved_df = replay(Extracts(spark, source_dir)).looked_up({})
    deliveries = materialized(
        resolved_df.selectExpr("delivery_id", "extract_date", rejected_expr), dense=True
    )
    rejects_folder = FactTable(spark, work_folder(spark)).rejects
    rejects_folder.replace_days(
        rejects(deliveries.select("rejected.*")).hint("rebalance", "extract_date")
    )
    complete_df, _ = split_by_keys(
        deliveries.where("rejected IS NULL"),
        rejects_folder.read().select("delivery_id"),
    )
    load_dates_df = complete_df.groupBy("delivery_id").agg(
        *aliased_columns(load_date="min(extract_date)")
    )
    report_df = rejects_folder.read().join(load_dates_df, "delivery_id", "left")
    return report_df.select(
        "extract_date", "delivery_id", "missing", "missing_count", "load_date"
    )
