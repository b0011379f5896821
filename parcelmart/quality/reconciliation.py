"""Reconciliation of the marts with the fact table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.arithmetic import money
from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.jobs.marts import MART_DIMENSIONS, MartStore
from parcelmart.model.entities import Entity
from parcelmart.model.marts import (
    CUSTOMER_MART,
    DEFAULT_REPORT_DATE,
    FINANCIAL_MART,
    PERFORMANCE_MART,
    RESOURCE_MART,
)
from parcelmart.plans.marts import FACT_COLUMNS, FINANCIAL_LABELS
from parcelmart.plans.replay import replay_with_warehouse_keys
from parcelmart.plans.star import StarSchema
from parcelmart.session import report_frame
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import work_folder


class Scope(NamedTuple):
    """SQL predicates under which a fact row is excluded from a mart scope."""

    expired: str
    unlabeled: str = "false"


SCOPES = {
    "DAILY": Scope("false"),
    "CUSTOMER": Scope("customer_expired"),
    "DRIVER": Scope("driver_expired"),
    "VEHICLE": Scope("vehicle_expired"),
    "PROVINCE": Scope("customer_expired", "province IS NULL"),
    "CUSTOMER_TYPE": Scope("customer_expired", "customer_type IS NULL"),
    "REGION": Scope("route_expired", "region IS NULL"),
}

# The scope expression and revenue column of each mart.
_MART_METRIC_COLUMNS = {
    PERFORMANCE_MART: ("date_type", "total_revenue"),
    CUSTOMER_MART: ("'CUSTOMER'", "total_spent"),
    RESOURCE_MART: ("resource_type", "total_revenue"),
    FINANCIAL_MART: ("analysis_dimension", "total_revenue"),
}


def reconcile(star: StarSchema, marts: MartStore) -> DataFrame:
    """Compare fact and mart delivery counts and revenue per scope, with a breakdown of what the mart excludes."""

    def get_dimension_columns(entity: Entity) -> list[str]:
        return [
            f"NOT is_current AS {entity.singular}_expired",
            *FINANCIAL_LABELS.get(entity, ()),
        ]

    stack_args = ", ".join(
        f"'{name}', CASE WHEN {scope.expired} THEN 'expired' WHEN {scope.unlabeled} THEN 'unlabeled' ELSE 'shown' END"
        for name, scope in SCOPES.items()
    )
    facts_df = star.facts_with(
        {entity: get_dimension_columns(entity) for entity in MART_DIMENSIONS}
    ).selectExpr(
        f"stack({len(SCOPES)}, {stack_args}) AS (scope, part)",
        "1L AS deliveries",
        "total_delivery_cost AS revenue",
    )
    mart_dfs = [
        marts.read(mart).select(
            *aliased_columns(
                scope=scope,
                part="'mart'",
                deliveries="total_deliveries",
                revenue=revenue,
            )
        )
        for mart, (scope, revenue) in _MART_METRIC_COLUMNS.items()
    ]
    scopes_df = report_frame(marts.spark, [(name,) for name in SCOPES], "scope string")
    filters = {"fact": "part <> 'mart'"} | {
        part: f"part = '{part}'" for part in ("mart", "expired", "unlabeled")
    }
    delivery_aggs = {
        f"{part}_deliveries": f"sum(if({condition}, deliveries, 0))"
        for part, condition in filters.items()
    }
    revenue_aggs = {
        f"{part}_revenue": money(f"sum(revenue) FILTER (WHERE {condition})")
        for part, condition in filters.items()
    }
    return (
        union_all([facts_df, *mart_dfs, scopes_df])
        .groupBy("scope")
        .agg(*aliased_columns(**delivery_aggs, **revenue_aggs))
    )


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all run dates, build the marts and reconcile them against the fact table."""
    replayed_star = replay_with_warehouse_keys(
        Extracts(spark, source_dir), *MART_DIMENSIONS
    )
    star = replayed_star.materialized("delivery_id", *FACT_COLUMNS)
    marts = MartStore(spark, work_folder(spark))
    marts.build(star, DEFAULT_REPORT_DATE)
    return reconcile(star, marts)
