"""Tests for the physical query plan properties that determine whether a job scales."""

from __future__ import annotations

import re
from itertools import takewhile

import pytest
from parcelmart.analytics.fleet import rolling_on_time_rate
from parcelmart.jobs import facts
from parcelmart.jobs.corrections import (
    get_current_deliveries_table,
    upsert_day,
    compute_upserts,
)
from parcelmart.jobs.marts import MART_BUILDERS
from parcelmart.jobs.warehouse import Warehouse
from parcelmart.model.entities import DELIVERIES, PACKAGES
from parcelmart.model.marts import MART_TABLES
from parcelmart.operators import lookup
from parcelmart.plans.replay import replay
from parcelmart.plans.staging import stage_extracts
from tests.records import DAY_1, DAY_2, make_delivery, make_master_data, write_extracts


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    return write_extracts(
        spark,
        tmp_path_factory.mktemp("extracts"),
        [*make_master_data(DAY_1), make_delivery(DAY_1, "1")],
    )


@pytest.fixture(scope="module")
def warehouse(spark, extracts, tmp_path_factory) -> Warehouse:
    dwh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    dwh.bootstrap(extracts)
    return dwh


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan: str, table: str) -> list[str]:
    """Return the ReadSchema of each scan of the table in the plan."""
    return re.findall(rf"Location: .*/{table}\b.*\n(?:P.*\n)*ReadSchema: (.*)", plan)


def test_staging_partially_deduplicates_before_single_shuffle(extracts, plan_of):
    plan = plan_of(stage_extracts(extracts, DELIVERIES))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "row_number(), 1, Partial" in plan


def test_extract_date_filter_is_pushed_down(extracts, plan_of):
    assert f"EqualTo(extract_date,{DAY_1})" in plan_of(
        extracts.records(DELIVERIES, [DAY_1])
    )


def test_report_scan_prunes_unused_columns(spark, extracts, plan_of):
    [read_schema] = get_scanned_columns(
        plan_of(rolling_on_time_rate(spark, extracts.folder)), "delivery_extracts"
    )
    expected = [
        "row_id",
        "extract_date",
        "delivery_id",
        "driver_id",
        "delivery_time",
        "on_time_flag",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected


@pytest.mark.parametrize("mart", MART_TABLES, ids=lambda mart: mart.name)
def test_mart_scans_facts_once_and_stays_distributed(warehouse, plan_of, mart):
    plan = plan_of(MART_BUILDERS[mart].build(warehouse.star(), DAY_1))
    assert len(get_scanned_columns(plan, "fact_delivery")) == 1
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


@pytest.mark.usefixtures("as_at_scale")
def test_hot_keys_for_all_six_join_columns_are_detected_in_one_pass(
    spark, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr(lookup, "MIN_SLICE_ROWS", 2)
    records = [
        *make_master_data(DAY_1),
        *(make_delivery(DAY_1, str(id)) for id in range(9)),
    ]
    replayed_df = replay(write_extracts(spark, tmp_path, records)).facts
    assert len(replayed_df.collect()) == 9
    final_plan = plan_of(replayed_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"- BroadcastExchange", final_plan)) == 1


def test_month_filter_prunes_fact_partitions(warehouse, plan_of):
    plan = plan_of(warehouse.facts.read().where("year = 2024 AND month = 9"))
    assert re.search(r"PartitionFilters: .*year#\d+ = 2024.*month#\d+ = 9", plan)


def get_pre_join_operators(df, column: str) -> list[list[str]]:
    """For each bucketed table scan that reads the column, return the operators that run before the first join."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    stack, operator_paths = [], []
    for line in filter(None, lines):
        indent = re.search("[A-Z]", line).start()
        stack = [
            *(node for node in stack if node[0] < indent),
            (indent, line[indent:].split()[0]),
        ]
        if (
            stack[-1][1] == "FileScan"
            and "parcelmart_" in line
            and f"{column}#" in line
        ):
            operator_paths.append(
                list(
                    takewhile(
                        lambda name: "Join" not in name,
                        (name for _, name in reversed(stack)),
                    )
                )
            )
    return operator_paths


@pytest.mark.usefixtures("as_at_scale")
def test_nightly_load_does_not_shuffle_loaded_ids_or_package_history(
    spark, extracts, tmp_path, monkeypatch
):
    dwh = Warehouse(spark, str(tmp_path))
    captured_dfs = []
    original_measured = facts.measured
    dwh.bootstrap(extracts)
    monkeypatch.setattr(lookup, "NARROW_FROM_RATIO", 0)
    monkeypatch.setattr(
        facts,
        "measured",
        lambda df, **metrics: captured_dfs.append(df)
        or original_measured(df, **metrics),
    )
    current_keys = {
        entity: dimension.current_keys() for entity, dimension in dwh.dimensions.items()
    }
    dwh.facts.load(stage_extracts(extracts, DELIVERIES), current_keys, DAY_2)
    changes_df = dwh.dimensions[PACKAGES].changes_in(stage_extracts(extracts, PACKAGES))
    for df, column in (
        (captured_dfs[0], "delivery_id"),
        (captured_dfs[0], "package_id"),
        (changes_df, "package_id"),
    ):
        operator_paths = get_pre_join_operators(df, column)
        assert operator_paths and not any(
            "Exchange" in operators for operators in operator_paths
        )


@pytest.mark.usefixtures("as_at_scale")
def test_upsert_ranks_only_existing_rows_matching_incoming_ids(
    spark, extracts, tmp_path
):
    table = get_current_deliveries_table(spark, str(tmp_path))
    batch_df = stage_extracts(extracts, DELIVERIES)
    for _ in range(2):
        upsert_day(table, batch_df)
    [operators] = get_pre_join_operators(
        compute_upserts(table, batch_df), "delivery_id"
    )
    assert not {"Exchange", "Window", "WindowGroupLimit"} & set(operators)
