"""Test how often jobs shuffle full rows when no table is small enough to broadcast. All records are synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from parcelmart.analytics.utilization import resource_utilization_rate
from parcelmart.jobs.dimensions import Dimension
from parcelmart.jobs.facts import fact_rejects
from parcelmart.jobs.ingest import ingest
from parcelmart.jobs.nightly import Locations, bootstrap
from parcelmart.jobs.restate import restate_facts
from parcelmart.jobs.rollback import roll_back
from parcelmart.jobs.stage import StagingArea, stage_day, stage_history
from parcelmart.jobs.warehouse import Warehouse, resolve_business_keys
from parcelmart.model.entities import DELIVERIES, PACKAGES
from parcelmart.operators import intervals, screen
from parcelmart.operators.dedup import first_per_key
from parcelmart.operators.lookup import Lookup, lookups
from parcelmart.plans.staging import read_latest_records, stage_extracts
from parcelmart.quality.freshness import stale_facts
from parcelmart.storage import files
from tests.records import (
    DAY_1,
    DAY_2,
    make_delivery,
    make_master_data,
    values,
    write_extracts,
)

pytestmark = pytest.mark.usefixtures("as_at_scale")


def count_shuffles(df, column: str) -> int:
    """Count the shuffles in the physical plan whose input includes the column."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(
        bool(re.search(rf"\b{column}#", exchange))
        for exchange in re.findall(r"\) Exchange\nInput.*", plan)
    )


@pytest.fixture
def written(monkeypatch):
    """Record writes and return a function that lists the DataFrames written to paths containing a substring."""
    writes, original_overwrite = [], files.overwrite

    def record_write(df, path, *partition_by, **options):
        writes.append((path, df))
        return original_overwrite(df, path, *partition_by, **options)

    monkeypatch.setattr(files, "overwrite", record_write)
    return lambda substring="": [df for path, df in writes if substring in path]


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    day_1_records = [
        make_delivery(DAY_1, "1"),
        make_delivery(DAY_1, "1", base_cost=1.0),
        make_delivery(DAY_1, "2", package_id="unknown"),
    ]
    day_2_records = [
        make_delivery(DAY_2, "1", payment_status="Refunded"),
        make_delivery(DAY_2, "2"),
    ]
    return write_extracts(
        spark,
        tmp_path_factory.mktemp("extracts"),
        [*make_master_data(DAY_1), *day_1_records, *day_2_records],
    )


@pytest.mark.parametrize("repeated", [False, True])
def test_lookups_match_left_joins(spark, repeated):
    df = spark.range(9000).selectExpr(
        "string(id DIV 2) AS id", "id % 2 AS day", "if(id % 3 = 0, 7, id) AS a"
    )
    df = df.selectExpr("*", "if(id = '5', NULL, int(id) % 50) AS b")
    df = df.union(df.where("id = '9'")) if repeated else df
    lookup_a_df, lookup_b_df = (
        spark.range(40).selectExpr(f"id AS {join_key}", f"-id AS {value_column}")
        for join_key, value_column in ("ax", "by")
    )
    actual_df = lookups(
        df, [Lookup(lookup_a_df, "a"), Lookup(lookup_b_df, "b", "day = 1")], "id", "day"
    )
    expected_df = df.join(lookup_a_df, "a", "left").join(
        lookup_b_df.selectExpr("*", "1 AS day"), ["b", "day"], "left"
    )
    assert values(actual_df) == values(expected_df, "id", "day", "a", "b", "x", "y")


def test_load_shuffles_full_delivery_rows_once(spark, extracts, tmp_path, written):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(stage_history(extracts), DAY_1)
    keyed_dfs = [df for df in written() if "package_key" in df.columns]
    assert (
        sum(
            count_shuffles(df, "base_cost") for df in keyed_dfs if "known" in df.columns
        )
        == 1
    )
    assert values(warehouse.facts.read(), "delivery_id", "base_cost") == [("1", 14)]
    assert values(warehouse.facts.rejects.read(), "package_id", "missing") == [
        ("unknown", "package")
    ]


def has_bitmap_prefilter(df) -> bool:
    """Return whether the plan lets rows bypass the shuffle when a bitmap filter rules out their keys."""
    return bool(
        re.search(
            r"Filter NOT .*_set#", df._jdf.queryExecution().optimizedPlan().toString()
        )
    )


@pytest.mark.parametrize("words", [1, screen.SCREEN_WORDS])
def test_prefiltered_deduplication_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(screen, "SCREEN_WORDS", words)
    df = spark.range(3000).selectExpr("nullif(id % 2900, 3) AS key", "id")
    expected = values(first_per_key(df, ["key"], ["id DESC"]))
    assert values(screen.first_per_key_in_place(df, ["key"], ["id DESC"])) == expected


def test_stage_day_uses_bitmap_prefilter_and_zstd_compression(
    spark, extracts, tmp_path, written, configure
):
    configure("spark.sql.parquet.compression.codec", "snappy")
    assert files.dense_codec(spark) == "snappy"
    spark.conf.unset("spark.sql.parquet.compression.codec")
    ingest(extracts, f"{tmp_path}/raw", DAY_1, entities=[DELIVERIES])
    assert (
        stage_day(spark, f"{tmp_path}/raw", f"{tmp_path}/staging", DAY_1)[
            "stg_delivery"
        ]
        == 2
    )
    assert [has_bitmap_prefilter(df) for df in written("/stg_delivery")] == [True]
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.glob("*/*deliver*/*/*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


@pytest.fixture(scope="module")
def bootstrapped(spark, extracts, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.bootstrap(extracts)
    return warehouse


def test_resolving_six_business_keys_shuffles_facts_once(bootstrapped):
    facts_df = resolve_business_keys(bootstrapped.star())
    assert count_shuffles(facts_df, "base_cost") == 1
    assert values(facts_df, "delivery_id", "package_id", "route_version") == [
        ("1", "p", DAY_1),
        ("2", "p", DAY_1),
    ]


def test_restatement_does_not_shuffle_unchanged_facts(
    spark, extracts, bootstrapped, tmp_path, written
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.dimensions = bootstrapped.dimensions
    warehouse.facts.append(bootstrapped.facts.read())
    warehouse.progress.mark(DAY_2, "finished")
    restate_facts(warehouse, read_latest_records(extracts, DELIVERIES))
    assert has_bitmap_prefilter(written("/fact_delivery")[-1])
    assert values(warehouse.facts.read(), "delivery_id", "payment_status") == [
        ("1", "Refunded"),
        ("2", "Paid"),
    ]


def test_rollback_does_not_shuffle_retained_facts(
    spark, bootstrapped, tmp_path, written
):
    fact_table = Warehouse(spark, str(tmp_path)).facts
    fact_table.append(bootstrapped.facts.read())
    roll_back(spark, str(tmp_path), DAY_2)
    assert count_shuffles(written("/fact_delivery")[-1], "base_cost") == 0
    assert values(fact_table.read(), "delivery_id") == ["1"]


def test_merge_shuffles_changes_only_for_comparison_and_key_assignment(
    spark, extracts, tmp_path, written
):
    dimension = Dimension(spark, str(tmp_path), PACKAGES)
    snapshot_df = stage_extracts(extracts, PACKAGES).localCheckpoint()
    assert dimension.merge(snapshot_df, DAY_1).inserted_rows == 1
    assert sum(count_shuffles(df, "package_type") for df in written()) == 2


@pytest.fixture
def spans(spark):
    """Return skewed data: one owner with 100 overlapping intervals and five owners with 20 each."""
    owner_expr = "if(id % 2 = 0, 'busy', string(id % 10)) AS owner"
    return spark.range(200).selectExpr(
        "id",
        owner_expr,
        "string(id % 3) AS side",
        "id % 37 AS start",
        "id % 37 + 3 AS end",
    )


def test_conflict_counting_shuffles_once_and_handles_skewed_groups(
    spans, monkeypatch, written
):
    baseline = values(intervals.conflicts(spans, "id", group="owner", side="side"))
    assert [
        count_shuffles(df, "side") for df in written() if "conflicts" in df.columns
    ] == [1]
    monkeypatch.setattr(intervals, "MAX_SORTED_INTERVALS", 50)
    assert (
        baseline
        and values(intervals.conflicts(spans, "id", group="owner", side="side"))
        == baseline
    )


def test_bootstrap_stages_last_day_with_bitmap_prefilter(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(Warehouse, "bootstrap", lambda *_: None)
    locations = Locations.under(f"{tmp_path}/lake")
    records = [make_delivery(DAY_1, delivery_id) for delivery_id in "112"]
    bootstrap(write_extracts(spark, tmp_path, records), locations)
    assert [has_bitmap_prefilter(df) for df in written("/stg_delivery")] == [True]
    assert values(
        StagingArea(spark, locations.staging).read(DELIVERIES), "delivery_id"
    ) == ["1", "2"]


def test_covered_seconds_shuffles_once_and_handles_skewed_groups(spans, monkeypatch):
    baseline_df = intervals.covered_seconds(spans, ["owner"], "side = '0'")
    assert count_shuffles(baseline_df, "owner") == 1
    for limit in (50, 0):
        monkeypatch.setattr(intervals, "MAX_SORTED_INTERVALS", limit)
        assert values(
            intervals.covered_seconds(spans, ["owner"], "side = '0'")
        ) == values(baseline_df)


@pytest.fixture(scope="module")
def without_copies(spark, tmp_path_factory):
    deliveries = [
        make_delivery(DAY_1, "1"),
        make_delivery(DAY_2, "1", base_cost=1.0),
        make_delivery(DAY_2, "2", route_id=None),
    ]
    return write_extracts(
        spark,
        tmp_path_factory.mktemp("extracts"),
        [*make_master_data(DAY_1), *deliveries],
    )


def test_stale_facts_does_not_shuffle_detail_columns_per_dimension(
    spark, without_copies
):
    stale_df = stale_facts(spark, without_copies.folder)
    assert count_shuffles(stale_df, "base_cost") == 3
    assert values(stale_df, "delivery_id", "changed_columns") == [("1", "base_cost")]


def test_utilization_shuffles_trips_once_for_all_dimensions(
    spark, without_copies, written
):
    rates_df = resource_utilization_rate(spark, without_copies.folder)
    assert sum(count_shuffles(df, "departure_time") for df in written()) == 1
    assert values(rates_df, "working_hours") == [1.5, 1.5]


def test_fact_rejects_shuffles_full_delivery_rows_once(spark, without_copies, written):
    rejected_df = fact_rejects(spark, without_copies.folder)
    assert [
        count_shuffles(df, "base_cost") for df in written() if "rejected" in df.columns
    ] == [1]
    assert values(rejected_df) == [(DAY_2, "2", "route", 1, None)]


def test_bootstrap_shuffles_facts_only_for_key_lookup_and_write(
    spark, without_copies, tmp_path, written
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.bootstrap(without_copies)
    assert [count_shuffles(df, "base_cost") for df in written("/fact_delivery")] == [2]
    assert values(warehouse.facts.read(), "delivery_id", "load_date", "base_cost") == [
        ("1", DAY_1, 14)
    ]
