"""Rebuild the four data marts from the warehouse and register the dashboard views over them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from parcelmart.analytics.finance import with_growth_and_share
from parcelmart.analytics.fleet import with_performance_rank
from parcelmart.analytics.utilization import compute_utilization
from parcelmart.functions.arithmetic import money
from parcelmart.functions.columns import AUDIT_COLUMNS, aliased_columns, union_all
from parcelmart.jobs.warehouse import Warehouse
from parcelmart.model.entities import CUSTOMERS, DRIVERS, ROUTES, VEHICLES, Entity
from parcelmart.model.marts import (
    CUSTOMER_MART,
    DEFAULT_REPORT_DATE,
    FINANCIAL_MART,
    MART_TABLES,
    PERFORMANCE_MART,
    PLACEHOLDERS,
    RESOURCE_MART,
)
from parcelmart.model.spec import TableSpec
from parcelmart.model.views import (
    EXECUTIVE_VIEW,
    FINANCIAL_VIEW,
    TOP_PERFORMERS_VIEW,
    views_for_tables,
)
from parcelmart.plans import dashboard, marts
from parcelmart.plans.replay import replay, replay_with_warehouse_keys
from parcelmart.plans.star import StarSchema
from parcelmart.session import map_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage import files
from parcelmart.storage.scratch import work_folder

log = logging.getLogger(__name__)

# Dimensions read by at least one mart.
MART_DIMENSIONS = (CUSTOMERS, DRIVERS, VEHICLES, ROUTES)


class MartBuilder(NamedTuple):
    """A mart's build function and required dimensions."""

    build: Callable[[StarSchema, date], DataFrame]
    required: tuple[Entity, ...] = ()


MART_BUILDERS = {
    CUSTOMER_MART: MartBuilder(marts.customer_analytics, required=(CUSTOMERS,)),
    PERFORMANCE_MART: MartBuilder(lambda star, _: marts.delivery_performance(star)),
    RESOURCE_MART: MartBuilder(
        lambda star, _: marts.resource_performance(star), required=(DRIVERS, VEHICLES)
    ),
    FINANCIAL_MART: MartBuilder(lambda star, _: marts.financial_analytics(star)),
}


def _build_enriched_resource_mart(star: StarSchema, report_date: date) -> DataFrame:
    resources_df = with_performance_rank(
        marts.resource_performance(star, working_hours=True)
    ).drop("utilization_rate")
    utilization_df = compute_utilization(star, report_date)
    return RESOURCE_MART.conform(
        resources_df.join(
            utilization_df, ["resource_type", "resource_identifier"], "left"
        )
    )


# Enriched builds populate every declared metric that the data supports, at the cost of extra passes.
_ENRICHED_BUILD_FUNCTIONS = {
    PERFORMANCE_MART: lambda star, _: marts.delivery_performance(
        star, ["DAILY", "MONTHLY", "QUARTERLY"]
    ),
    RESOURCE_MART: _build_enriched_resource_mart,
    FINANCIAL_MART: lambda star, _: with_growth_and_share(
        marts.financial_analytics(star)
    ),
}
ENRICHED_MART_BUILDERS = MART_BUILDERS | {
    mart: MART_BUILDERS[mart]._replace(build=build)
    for mart, build in _ENRICHED_BUILD_FUNCTIONS.items()
}


@dataclass(frozen=True)
class MartStore:
    """Stores each mart as a plain Parquet folder, `mart=<name>`, that any reporting tool can read.

    The marts are partitions of one parent folder, so new files are staged and replace the old only on success.
    """

    spark: SparkSession
    folder: str

    def build(
        self,
        star: StarSchema,
        report_date: date,
        builders: Mapping[TableSpec, MartBuilder] = MART_BUILDERS,
    ) -> dict[str, int | None]:
        """Overwrite the marts and return their row counts, with None for any skipped due to a missing dimension."""

        def overwrite_mart(mart: TableSpec) -> int | None:
            builder = builders[mart]
            if missing := [
                entity.singular
                for entity in builder.required
                if entity not in star.dimensions
            ]:
                log.warning(
                    "skipped %s: there is no %s dimension",
                    mart.name,
                    " or ".join(missing),
                )
                return None
            mart_df = builder.build(star, report_date)
            labelled_df = mart_df.selectExpr("*", f"'{mart.name}' AS mart")
            if not (
                row_count := files.overwrite(
                    labelled_df, self.folder, "mart", only_written_partitions=True
                )["rows"]
            ):
                files.overwrite(mart_df.limit(0), self.path(mart))
            return row_count

        return {
            mart.name: row_count
            for mart, row_count in map_concurrently(
                self.spark, overwrite_mart, builders
            ).items()
        }

    def read(self, mart: TableSpec) -> DataFrame:
        return self.spark.read.schema(mart.schema).parquet(
            files.require_exists(self.spark, self.path(mart))
        )

    def executive_summary(self, report_date: date) -> DataFrame:
        return dashboard.executive_view(
            *map(self.read, (PERFORMANCE_MART, RESOURCE_MART, CUSTOMER_MART)),
            report_date,
        )

    def register_views(self, report_date: date) -> list[str]:
        """Register the stored marts and the dashboard views they support as temp views; return the dashboard view names."""
        mart_dfs = {mart: self.read(mart) for mart in self.present()}
        view_builders = {
            EXECUTIVE_VIEW: lambda *dfs: dashboard.executive_view(*dfs, report_date),
            TOP_PERFORMERS_VIEW: dashboard.top_performers_view,
            FINANCIAL_VIEW: lambda df: dashboard.financial_view(df, report_date),
        }
        views = {
            view.name: view_builders[view](*map(mart_dfs.get, view.marts))
            for view in views_for_tables(mart_dfs)
        }
        if skipped := [view.name for view in view_builders if view.name not in views]:
            log.warning("skipped %s for lack of a mart", " and ".join(skipped))
        for name, df in (
            views | {mart.name: df for mart, df in mart_dfs.items()}
        ).items():
            df.createOrReplaceTempView(name)
        return list(views)

    def present(self) -> list[TableSpec]:
        return [
            mart for mart in MART_TABLES if files.exists(self.spark, self.path(mart))
        ]

    def path(self, mart: TableSpec) -> str:
        return f"{self.folder}/mart={mart.name}"


def build_marts(
    spark: SparkSession,
    warehouse_dir: str,
    mart_dir: str,
    report_date: date,
    status_aliases: Mapping[str, str] | None = None,
    whole_history: bool = False,
    enriched: bool = False,
) -> dict[str, int | None]:
    """Rebuild the marts from the warehouse and return their row counts, with None for any skipped mart.

    `status_aliases` maps source-specific delivery statuses. With `whole_history`, facts that reference expired
    dimension versions are attributed to the current version of the same business id. `enriched` adds monthly
    and quarterly performance, and populates rank, working hours, utilization, growth and market share.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.facts.table.exists():
        log.warning("skipped all marts: there is no fact table")
        return {mart.name: None for mart in MART_TABLES}
    star = warehouse.star()
    if status_aliases:
        star = star.with_status_aliases(status_aliases)
    if whole_history:
        star = star.on_current_versions(
            *(entity for entity in MART_DIMENSIONS if entity in star.dimensions)
        )
    return MartStore(spark, mart_dir).build(
        star, report_date, ENRICHED_MART_BUILDERS if enriched else MART_BUILDERS
    )


def compute_control_totals(store: MartStore) -> DataFrame:
    """Compute the row count, delivery counts and revenue of each stored mart."""
    return union_all(
        store.read(mart).agg(
            *aliased_columns(
                mart=f"'{mart.name}'",
                row_count="count(*)",
                deliveries="coalesce(sum(total_deliveries), 0)",
                completed="coalesce(sum(completed_deliveries), 0)",
                revenue=money(
                    "sum(total_spent)"
                    if mart is CUSTOMER_MART
                    else "sum(total_revenue)"
                ),
            )
        )
        for mart in MART_TABLES
    )


def warehouse_to_marts(
    spark: SparkSession, source_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Bootstrap the warehouse from all run dates, build the marts, and return their control totals."""
    warehouse_dir = work_folder(spark)
    mart_dir = work_folder(spark)
    Warehouse(spark, warehouse_dir).bootstrap(Extracts(spark, source_dir))
    build_marts(spark, warehouse_dir, mart_dir, report_date)
    store = MartStore(spark, mart_dir)
    store.register_views(report_date)
    return compute_control_totals(store)


def _build_and_store_mart(
    spark: SparkSession,
    star: StarSchema,
    mart: TableSpec,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Build and store one mart, and return it without placeholder or audit columns."""
    store = MartStore(spark, work_folder(spark))
    store.build(star, report_date, {mart: MART_BUILDERS[mart]})
    return store.read(mart).drop(*PLACEHOLDERS, *AUDIT_COLUMNS)


def mart_customer_analytics(
    spark: SparkSession, source_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Replay all run dates and return deliveries, spending, recency and preferred payment per current customer."""
    star = replay_with_warehouse_keys(Extracts(spark, source_dir), CUSTOMERS)
    return _build_and_store_mart(spark, star, CUSTOMER_MART, report_date)


def mart_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all run dates and return volume, punctuality, damage, fuel, active resources and profit per delivery date."""
    return _build_and_store_mart(
        spark, replay(Extracts(spark, source_dir), DRIVERS, VEHICLES), PERFORMANCE_MART
    )


def mart_resource_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all run dates and return workload, punctuality, fuel use, profit and tier per current driver and vehicle."""
    star = replay_with_warehouse_keys(Extracts(spark, source_dir), DRIVERS, VEHICLES)
    return _build_and_store_mart(spark, star, RESOURCE_MART)


def mart_financial_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all run dates and return monthly revenue, cost and margins by province, customer type and region."""
    return _build_and_store_mart(
        spark, replay(Extracts(spark, source_dir), CUSTOMERS, ROUTES), FINANCIAL_MART
    )
