"""Tests for the marts and dashboard views, using a small warehouse with hand-calculated expected results."""

from __future__ import annotations

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from parcelmart.jobs.incremental import get_daily_metrics_table, refresh_daily_metrics
from parcelmart.jobs.marts import MART_BUILDERS, MartStore, MartBuilder, build_marts
from parcelmart.jobs.warehouse import Warehouse
from parcelmart.model.marts import (
    CUSTOMER_MART,
    FINANCIAL_MART,
    MART_TABLES,
    PERFORMANCE_MART,
    RESOURCE_MART,
)
from parcelmart.plans.dimensions import with_company_calendar
from parcelmart.quality.keys import repeated_keys
from parcelmart.quality.reconciliation import reconcile
from tests.records import (
    DAY_1,
    DAY_2,
    make_customer,
    make_delivery,
    make_driver,
    make_holiday,
    make_master_data,
    values,
    write_extracts,
)

MONDAY = date(2024, 9, 2)
THURSDAY = date(2024, 9, 5)

# The customer's province changes on day 2, so the first delivery references an expired dimension version.
RECORDS = [
    *make_master_data(DAY_1),
    make_driver(DAY_1, "idle", status="Resting"),
    make_delivery(DAY_1, "1", on_time_flag=0),
    make_customer(DAY_2, province="South", customer_type=None),
    make_delivery(
        DAY_2,
        "2",
        total_delivery_cost=10.01,
        toll_cost=None,
        payment_method="Card",
        on_time_flag=None,
    ),
    make_delivery(
        DAY_2,
        "3",
        str(THURSDAY),
        total_delivery_cost=30.0,
        delivery_status="Completed",
        damaged_flag=1,
    ),
    make_holiday(MONDAY, None),
]


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    return write_extracts(spark, tmp_path_factory.mktemp("extracts"), RECORDS)


@pytest.fixture(scope="module")
def warehouse_dir(spark, extracts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("warehouse"))
    Warehouse(spark, path).bootstrap(extracts)
    return path


@pytest.fixture(scope="module")
def marts(spark, warehouse_dir, tmp_path_factory) -> MartStore:
    store = MartStore(spark, str(tmp_path_factory.mktemp("marts")))
    for _ in range(2):
        build_marts(spark, warehouse_dir, store.folder, DAY_2)
    return store


@pytest.mark.parametrize("mart", MART_TABLES, ids=lambda mart: mart.name)
def test_rebuilt_marts_have_declared_schema_and_unique_keys(spark, marts, mart):
    mart_df = spark.read.parquet(marts.path(mart))
    assert mart_df.dtypes == [(field.name, field.type) for field in mart.fields]
    assert repeated_keys(mart_df, mart).isEmpty()


def test_customer_mart_counts_current_version_only(marts):
    [row] = marts.read(CUSTOMER_MART).collect()
    assert (row.total_deliveries, row.completed_deliveries, row.preferred_payment) == (
        2,
        1,
        "Card",
    )
    assert (row.total_spent, row.avg_order_value) == (
        Decimal("40.01"),
        Decimal("20.01"),
    )
    assert (row.avg_days_between_orders, row.days_since_last_order) == (
        3,
        (DAY_2 - THURSDAY).days,
    )


def test_null_on_time_flag_is_neither_on_time_nor_late(marts):
    columns = [
        "day_of_week",
        "total_deliveries",
        "on_time_deliveries",
        "late_deliveries",
    ]
    assert values(marts.read(PERFORMANCE_MART), *columns) == [
        ("Monday", 2, 0, 1),
        ("Thursday", 1, 1, 0),
    ]


def test_null_cost_component_excludes_fact_from_resource_cost_but_not_daily_cost(marts):
    assert sum(values(marts.read(PERFORMANCE_MART), "total_operating_cost")) == 16
    assert values(
        marts.read(RESOURCE_MART),
        "resource_identifier",
        "total_cost",
        "performance_tier",
    ) == [
        ("d", 12, "Low Performer"),
        ("idle", 0, "No Activity"),
        ("v", 12, "Low Performer"),
    ]


def test_reconciliation_accounts_for_excluded_deliveries(spark, warehouse_dir, marts):
    reconciliation_df = reconcile(Warehouse(spark, warehouse_dir).star(), marts)
    assert values(
        reconciliation_df,
        "scope",
        "mart_deliveries",
        "expired_deliveries",
        "unlabeled_deliveries",
    ) == [
        ("CUSTOMER", 2, 1, 0),
        ("CUSTOMER_TYPE", 0, 1, 2),
        ("DAILY", 3, 0, 0),
        ("DRIVER", 3, 0, 0),
        ("PROVINCE", 2, 1, 0),
        ("REGION", 3, 0, 0),
        ("VEHICLE", 3, 0, 0),
    ]


def test_registered_views_are_queryable(spark, marts):
    marts.register_views(THURSDAY)
    assert values(spark.sql("SELECT * FROM v_executive_summary")) == [
        (THURSDAY, 1, 30, 50.0, 1, 1, 1, 1)
    ]
    assert values(
        spark.sql("SELECT position, resource_name FROM v_top_performers")
    ) == [(1, "Bo"), (2, "Acme Van")]
    assert [
        row.dimension_name for row in spark.table("v_financial_summary").collect()
    ] == ["Coast", "South"]


def test_whole_history_and_status_aliases(spark, warehouse_dir, tmp_path):
    build_marts(
        spark,
        warehouse_dir,
        str(tmp_path),
        DAY_2,
        {"Completed": "Delivered"},
        whole_history=True,
    )
    customers_df = MartStore(spark, str(tmp_path)).read(CUSTOMER_MART)
    assert values(customers_df, "total_deliveries", "completed_deliveries") == [(3, 3)]


def test_enriched_marts_populate_rollups_and_placeholder_columns(
    spark, warehouse_dir, marts, tmp_path
):
    build_marts(spark, warehouse_dir, str(tmp_path), DAY_2, enriched=True)
    enriched_marts = MartStore(spark, str(tmp_path))
    rollups_df = enriched_marts.read(PERFORMANCE_MART).where("day_of_week IS NULL")
    assert values(rollups_df, "date_type", "month", "total_deliveries") == [
        ("MONTHLY", 9, 3),
        ("QUARTERLY", None, 3),
    ]
    # Three 1.5-hour trips, two of them concurrent, over 121 days. One driver has status "Resting".
    columns = [
        "resource_identifier",
        "performance_rank",
        "total_working_hours",
        "utilization_rate",
    ]
    resources = values(enriched_marts.read(RESOURCE_MART), *columns)
    assert resources == [
        ("d", 1, 4.5, 0.1),
        ("idle", 2, None, None),
        ("v", 1, 4.5, 0.1),
    ]
    assert values(enriched_marts.read(FINANCIAL_MART), "market_share_pct") == [100, 100]
    assert values(enriched_marts.executive_summary(THURSDAY)) == values(
        marts.executive_summary(THURSDAY)
    )


def test_missing_dimension_affects_only_dependent_marts(spark, warehouse_dir, tmp_path):
    partial_dir = shutil.copytree(
        warehouse_dir,
        tmp_path / "warehouse",
        ignore=shutil.ignore_patterns("dim_customer"),
    )
    row_counts = build_marts(spark, str(partial_dir), str(tmp_path), DAY_2)
    assert list(row_counts.values()) == [None, 2, 3, 1]
    financials_df = MartStore(spark, str(tmp_path)).read(FINANCIAL_MART)
    assert values(
        financials_df, "analysis_dimension", "labor_cost", "market_share_pct"
    ) == [("REGION", 0, None)]
    assert MartStore(spark, str(tmp_path)).register_views(DAY_2) == [
        "v_top_performers",
        "v_financial_summary",
    ]


def test_failed_rebuild_preserves_mart_and_empty_rebuild_clears_it(
    spark, warehouse_dir, tmp_path
):
    store = MartStore(spark, str(tmp_path))
    star = Warehouse(spark, warehouse_dir).star()

    def rebuild(condition: str) -> None:
        builder = MartBuilder(
            lambda *args: MART_BUILDERS[PERFORMANCE_MART].build(*args).where(condition)
        )
        store.build(star, DAY_2, {PERFORMANCE_MART: builder})

    rebuild("true")
    with pytest.raises(Exception, match="power cut"):
        rebuild("assert_true(rand() < 0, 'power cut') IS NULL")
    assert values(store.read(PERFORMANCE_MART), "date_value") == [MONDAY, THURSDAY]
    rebuild("year < 0")
    assert store.read(PERFORMANCE_MART).isEmpty()


def test_all_marts_are_skipped_without_fact_table(spark, tmp_path: Path):
    assert set(
        build_marts(spark, str(tmp_path / "absent"), str(tmp_path), DAY_2).values()
    ) == {None}


def test_incremental_refresh_writes_only_affected_dates(spark, warehouse_dir, tmp_path):
    facts_df = Warehouse(spark, warehouse_dir).facts.read()
    metrics_table = get_daily_metrics_table(spark, str(tmp_path))
    assert (
        refresh_daily_metrics(
            metrics_table, facts_df.where(facts_df.load_date == DAY_1), DAY_1
        )
        == 1
    )
    assert [
        refresh_daily_metrics(metrics_table, facts_df, day)
        for day in (DAY_2, DAY_2, DAY_1)
    ] == [2, 0, 0]
    columns = ["date_value", "total_deliveries", "active_drivers", "refreshes"]
    assert values(metrics_table.read(), *columns) == [
        (MONDAY, 2, 1, 2),
        (THURSDAY, 1, 1, 1),
    ]


def test_incremental_refresh_includes_late_arriving_load(
    spark, warehouse_dir, tmp_path
):
    facts_df = Warehouse(spark, warehouse_dir).facts.read()
    metrics_table = get_daily_metrics_table(spark, str(tmp_path))
    refresh_daily_metrics(
        metrics_table, facts_df.where(facts_df.load_date == DAY_2), DAY_2
    )
    assert refresh_daily_metrics(metrics_table, facts_df, DAY_1) == 1
    assert values(metrics_table.read(), "date_value", "total_deliveries") == [
        (MONDAY, 2),
        (THURSDAY, 1),
    ]


@pytest.mark.parametrize(
    ("start_month", "period"), [(1, (2024, 3)), (9, (2025, 1)), (10, (2024, 4))]
)
def test_company_calendar_populates_date_dimension(
    spark, extracts, warehouse_dir, start_month, period
):
    dates_df = with_company_calendar(
        Warehouse(spark, warehouse_dir).dates.read(), extracts.holidays(), start_month
    )
    columns = ["full_date", "is_holiday", "fiscal_year", "fiscal_quarter"]
    assert values(dates_df, *columns) == [
        (MONDAY, True, *period),
        (THURSDAY, False, *period),
    ]
