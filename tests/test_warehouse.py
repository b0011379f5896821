"""Test daily warehouse loads: SCD Type 2 history, surrogate keys, reruns, failure recovery and late-arriving extracts."""

from __future__ import annotations

import random
from datetime import date

import pytest

from parcelmart.functions.columns import AUDIT_COLUMNS
from parcelmart.jobs.corrections import (
    SnapshotHistory,
    get_current_deliveries_table,
    upsert_day,
)
from parcelmart.jobs.dimensions import Dimension, LoadCounts
from parcelmart.jobs.facts import FactTable
from parcelmart.jobs.ingest import ingest
from parcelmart.jobs.progress import OutOfOrderError
from parcelmart.jobs.repair import load_late_deliveries, repair_from_raw
from parcelmart.jobs.stage import stage_history
from parcelmart.jobs.warehouse import Warehouse, load_warehouse, resolve_business_keys
from parcelmart.model.entities import CUSTOMERS, DELIVERIES, DIMENSIONS
from parcelmart.model.warehouse import DIMENSION_TABLES, FACT_DELIVERY
from parcelmart.operators import lookup
from parcelmart.plans.replay import replay_dimension
from parcelmart.plans.staging import stage_extracts
from parcelmart.quality.histories import find_invalid_versions
from parcelmart.quality.keys import audit_warehouse
from parcelmart.storage.table import Table
from tests.records import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    make_customer,
    make_delivery,
    create_df,
    make_master_data,
    make_package,
    get_file_mtimes,
    values,
    write_extracts,
)

OPEN_END_DATE = date(9999, 12, 31)

TWO_DAY_RECORDS = [
    *make_master_data(DAY_1),
    make_delivery(DAY_1, "early", "2024-08-31"),
    make_delivery(DAY_1, "waits", package_id="late"),
    make_delivery(DAY_1, "lost", delivery_time=None, driver_id="D"),
    make_customer(DAY_2, province="South"),
    make_package(DAY_2, "late"),
    make_delivery(DAY_2, "early", "2024-08-31", total_delivery_cost=99.0),
    make_delivery(DAY_2, "waits", package_id="late"),
]


def stage_snapshot(spark, extracts_dir, entity, *records):
    return stage_extracts(write_extracts(spark, extracts_dir, records), entity)


def content(warehouse: Warehouse) -> dict[str, list]:
    """Return all rows by table name, excluding columns that vary between runs."""
    return {
        table.spec.name: values(table.read().drop(*AUDIT_COLUMNS, "fact_delivery_id"))
        for table in warehouse.parts
    }


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    return write_extracts(spark, tmp_path_factory.mktemp("extracts"), TWO_DAY_RECORDS)


@pytest.fixture(scope="module")
def staging(extracts):
    return stage_history(extracts)


@pytest.fixture(scope="module")
def loaded(spark, staging, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for day in (DAY_1, DAY_2):
        warehouse.load(staging, day)
    return warehouse


def test_only_tracked_column_changes_create_new_version(spark, tmp_path):
    birth_fields = {"date_of_birth": "2000-12-01"}
    day_1_records = [
        make_customer(DAY_1, customer_id, **birth_fields)
        for customer_id in ("absent", "emptied", "filled", "same")
    ]
    day_2_records = [
        make_customer(DAY_2, "emptied", province=None, **birth_fields),
        make_customer(DAY_2, "filled", gender="F", **birth_fields),
        make_customer(DAY_2, "new"),
        make_customer(
            DAY_2,
            "same",
            province=" North ",
            registration_date="2020-01-01",
            **birth_fields,
        ),
    ]
    dimension = Dimension(spark, str(tmp_path / "warehouse"), CUSTOMERS)
    assert dimension.merge(
        stage_snapshot(spark, tmp_path / "1", CUSTOMERS, *day_1_records), DAY_1
    ) == LoadCounts(4, 4, 0, 0, 4)
    assert dimension.merge(
        stage_snapshot(spark, tmp_path / "2", CUSTOMERS, *day_2_records), DAY_2
    ) == LoadCounts(4, 3, 2, 0, 7)
    assert values(
        dimension.read(),
        "customer_key",
        "customer_id",
        "age",
        "effective_date",
        "expiry_date",
    ) == [
        (1, "absent", 23, DAY_1, OPEN_END_DATE),
        (2, "emptied", 23, DAY_1, DAY_2),
        (3, "filled", 23, DAY_1, DAY_2),
        (4, "same", 23, DAY_1, OPEN_END_DATE),
        (5, "emptied", 24, DAY_2, OPEN_END_DATE),
        (6, "filled", 24, DAY_2, OPEN_END_DATE),
        (7, "new", None, DAY_2, OPEN_END_DATE),
    ]
    assert values(
        dimension.read().where("updated_at > created_at"), "customer_key"
    ) == [2, 3]
    assert values(dimension.current_keys(), "customer_key") == [1, 4, 5, 6, 7]
    with pytest.raises(OutOfOrderError):
        dimension.merge(
            stage_snapshot(spark, tmp_path / "3", CUSTOMERS, *day_1_records), DAY_1
        )


def test_second_change_on_same_day_leaves_zero_length_version(spark, tmp_path):
    dimension = Dimension(spark, str(tmp_path / "warehouse"), CUSTOMERS)
    for province in ("North", "South"):
        dimension.merge(
            stage_snapshot(
                spark,
                tmp_path / province,
                CUSTOMERS,
                make_customer(DAY_1, province=province),
            ),
            DAY_1,
        )
    versions = values(
        dimension.read(), "customer_key", "province", "effective_date", "expiry_date"
    )
    assert versions == [(1, "North", DAY_1, DAY_1), (2, "South", DAY_1, OPEN_END_DATE)]
    assert find_invalid_versions(dimension.read(), CUSTOMERS).isEmpty()


def test_facts_are_immutable_and_reference_versions_as_of_load_date(loaded):
    facts_df = resolve_business_keys(loaded.star())
    assert values(
        facts_df,
        "delivery_id",
        "load_date",
        "customer_version",
        "total_delivery_cost",
        "date_key",
    ) == [
        ("early", DAY_1, DAY_1, 20, 20240831),
        ("waits", DAY_2, DAY_2, 20, 20240902),
    ]
    partitions = sorted(
        path.split("/")[-3:-1] for path in loaded.facts.read().inputFiles()
    )
    assert partitions == [["year=2024", "month=8"], ["year=2024", "month=9"]]


def test_incomplete_deliveries_are_quarantined_in_full_with_reject_reasons(loaded):
    assert values(
        loaded.facts.rejects.read(),
        "extract_date",
        "delivery_id",
        "missing",
        "payment_method",
    ) == [
        (DAY_1, "lost", "date,driver", "Cash"),
        (DAY_1, "waits", "package", "Cash"),
    ]


def test_load_rejects_out_of_order_and_unstaged_days(spark, staging, loaded, tmp_path):
    with pytest.raises(OutOfOrderError):
        loaded.load(staging, DAY_1)
    with pytest.raises(ValueError, match="stage that day first"):
        load_warehouse(spark, staging.folder, str(tmp_path), DAY_3)


def test_bootstrap_matches_daily_loads(spark, extracts, staging, loaded, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.bootstrap(extracts)
    with pytest.raises(OutOfOrderError, match="late extract"):
        warehouse.load(staging, DAY_1)
    assert content(warehouse) == content(loaded)


@pytest.mark.usefixtures("as_at_scale")
def test_large_history_load_strategy_produces_same_tables(
    spark, staging, loaded, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "NARROW_FROM_RATIO", 0)
    warehouse = Warehouse(spark, str(tmp_path))
    for day in (DAY_1, DAY_2):
        warehouse.load(staging, day)
    assert content(warehouse) == content(loaded)
    assert values(warehouse.summaries.read()) == values(loaded.summaries.read())


def test_load_recovers_from_failures_and_is_idempotent(
    spark, staging, loaded, tmp_path, monkeypatch
):
    Warehouse(spark, str(tmp_path)).load(staging, DAY_1)
    original_commit = Table.commit
    for failing_table in ("dim_customer", "fact_delivery"):

        def failing_commit(table: Table, df, failing_table=failing_table):
            failing_df = df.where("assert_true(rand() < 0, 'power cut') IS NULL")
            return original_commit(
                table, failing_df if table.path.endswith(failing_table) else df
            )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Table, "commit", failing_commit)
            Warehouse(spark, str(tmp_path)).load(staging, DAY_2)
        customers_df = Warehouse(spark, str(tmp_path)).dimensions[CUSTOMERS].read()
        assert values(customers_df.where("is_current"), "customer_id") == ["c"]

    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(OutOfOrderError, match="finish it"):
        warehouse.load(staging, DAY_3)
    counts = warehouse.load(staging, DAY_2)
    mtimes = [get_file_mtimes(tmp_path / name) for name in content(loaded)]
    assert content(warehouse) == content(loaded)
    assert values(warehouse.summaries.read()) == values(loaded.summaries.read())
    assert warehouse.load(staging, DAY_2) == counts
    assert [get_file_mtimes(tmp_path / name) for name in counts] == mtimes


def test_compaction_preserves_loaded_ids(spark, tmp_path, monkeypatch):
    original_compact = Table.compact
    days = (DAY_1, DAY_2, DAY_3, DAY_4)
    monkeypatch.setattr(
        Table, "compact", lambda table: original_compact(table, at_commits=2)
    )
    records = [
        make_delivery(day, str(delivery_id))
        for day_index, day in enumerate(days)
        for delivery_id in range(day_index + 1)
    ]
    snapshots = stage_history(
        write_extracts(spark, tmp_path / "extracts", records), [DELIVERIES]
    )
    current_keys = {
        entity: create_df(
            spark, f"{entity.id} string, {entity.key} long", [(entity.singular[0], 1)]
        )
        for entity in DIMENSIONS
    }
    fact_table = FactTable(spark, str(tmp_path))
    counts = [
        fact_table.load(snapshots.read(DELIVERIES, day), current_keys, day)
        for day in days
    ]
    assert counts == [
        LoadCounts(row_count, 1, 0, 0, row_count) for row_count in (1, 2, 3, 4)
    ]
    assert (tmp_path / "loaded_ids" / "generation=1").exists()


def test_audit_finds_duplicate_keys_and_orphan_facts(loaded):
    tables = {table.spec: table.read() for table in loaded.parts}
    first_version_df = tables[DIMENSION_TABLES[CUSTOMERS]].where("customer_key = 1")
    tables[DIMENSION_TABLES[CUSTOMERS]] = first_version_df.union(first_version_df)
    audit_rows = values(
        audit_warehouse(tables, DAY_2), "table_name", "repeated_keys", "dangling_rows"
    )
    assert [row for row in audit_rows if any(row[1:])] == [
        ("dim_customer", 1, 0),
        (FACT_DELIVERY.name, 0, 1),
    ]


def test_detects_invalid_version_histories(spark):
    rows = [
        ("sound", DAY_1, DAY_2, False),
        ("sound", DAY_2, OPEN_END_DATE, True),
        ("gap", DAY_1, DAY_2, False),
        ("gap", DAY_3, OPEN_END_DATE, True),
        ("overlap", DAY_1, OPEN_END_DATE, True),
        ("overlap", DAY_2, OPEN_END_DATE, True),
        ("no successor", DAY_1, DAY_2, False),
        ("unflagged", DAY_1, OPEN_END_DATE, None),
    ]
    versions_df = create_df(
        spark,
        "customer_id string, effective_date date, expiry_date date, is_current boolean",
        rows,
    )
    violations = dict(
        values(find_invalid_versions(versions_df, CUSTOMERS), "business_id", "fault")
    )
    assert violations == {
        "gap": "GAP",
        "no successor": "GAP",
        "overlap": "OVERLAP",
        "unflagged": "WRONG_FLAG",
    }


def test_late_extract_backfill_preserves_surrogate_keys(spark, tmp_path):
    rng = random.Random(4)
    days = (DAY_1, DAY_2, DAY_3, DAY_4)
    day_id_pairs = [
        (day, str(customer_id))
        for day in days
        for customer_id in range(150)
        if rng.random() < 0.8
    ]
    records = [
        make_customer(day, customer_id, province=rng.choice(["North", "South", None]))
        for day, customer_id in day_id_pairs
    ]
    extracts = write_extracts(spark, tmp_path / "extracts", records)
    raw_dir = str(tmp_path / "raw")
    warehouse_dir = str(tmp_path / "warehouse")
    dimension = Dimension(spark, warehouse_dir, CUSTOMERS)
    snapshots = stage_history(extracts, [CUSTOMERS])
    for day in (DAY_1, DAY_3):
        dimension.merge(snapshots.read(CUSTOMERS, day), day)
    original_key_mappings = set(
        values(dimension.read(), "customer_key", "customer_id", "province")
    )
    with pytest.raises(FileNotFoundError, match=str(DAY_3)):
        repair_from_raw(spark, raw_dir, warehouse_dir, CUSTOMERS, DAY_2)

    ingest(extracts, raw_dir, *days, entities=[CUSTOMERS])
    repair_actions = [
        set(
            values(
                repair_from_raw(spark, raw_dir, warehouse_dir, CUSTOMERS, DAY_2),
                "action",
            )
        )
        for _ in "12"
    ]
    assert repair_actions == [{"ADDED", "REMOVED", "REDATED", "KEPT"}, {"KEPT"}]
    dimension.merge(snapshots.read(CUSTOMERS, DAY_4), DAY_4)

    versions_df = dimension.read()
    columns = ["customer_id", "effective_date", "expiry_date", "is_current", "province"]
    assert values(versions_df, *columns) == values(
        replay_dimension(extracts, CUSTOMERS), *columns
    )
    assert original_key_mappings <= set(
        values(versions_df, "customer_key", "customer_id", "province")
    )
    assert values(versions_df, "customer_key") == list(
        range(1, versions_df.count() + 1)
    )


def test_late_deliveries_reference_versions_as_of_extract_date(spark, tmp_path):
    on_time_records = [
        *make_master_data(DAY_1),
        make_customer(DAY_3, province="South"),
        make_delivery(DAY_3, "known"),
    ]
    late_extracts = write_extracts(
        spark,
        tmp_path / "late",
        [make_delivery(DAY_2, "known"), make_delivery(DAY_2, "new", "2024-12-01")],
    )
    raw_dir = str(tmp_path / "raw")
    warehouse_dir = str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.bootstrap(write_extracts(spark, tmp_path / "extracts", on_time_records))
    ingest(late_extracts, raw_dir, DAY_2, entities=[DELIVERIES])
    assert load_late_deliveries(spark, raw_dir, warehouse_dir, DAY_2) == LoadCounts(
        2, 1, 0, 0, 2
    )
    facts = values(
        resolve_business_keys(warehouse.star()),
        "delivery_id",
        "load_date",
        "customer_version",
    )
    assert facts == [("known", DAY_3, DAY_3), ("new", DAY_2, DAY_1)]
    assert values(warehouse.dates.read(), "date_key") == [20240902, 20241201]


def test_upsert_applies_corrections_and_ignores_replayed_days(spark, tmp_path):
    day_1_df = stage_snapshot(
        spark,
        tmp_path / "1",
        DELIVERIES,
        make_delivery(DAY_1, "a"),
        make_delivery(DAY_1, "b"),
    )
    corrected_records = [
        make_delivery(DAY_2, "a", payment_status=None),
        make_delivery(DAY_2, "b", distance_km=1.0),
    ]
    day_2_df = stage_snapshot(spark, tmp_path / "2", DELIVERIES, *corrected_records)
    table = get_current_deliveries_table(spark, str(tmp_path))
    assert [
        upsert_day(table, snapshot_df)
        for snapshot_df in (day_1_df, day_2_df, day_2_df, day_1_df)
    ] == [2, 1, 0, 0]
    assert values(
        table.read(), "delivery_id", "payment_status", "updates", "updated_on"
    ) == [
        ("a", None, 1, DAY_2),
        ("b", "Paid", 0, None),
    ]


def test_snapshot_history_expires_missing_keys_unless_snapshot_is_empty(
    spark, tmp_path
):
    records = [
        make_customer(DAY_1, "a"),
        make_customer(DAY_2, "b"),
        make_customer(DAY_4, "a"),
        make_customer(DAY_4, "b"),
    ]
    snapshots = stage_history(
        write_extracts(spark, tmp_path / "extracts", records), [CUSTOMERS]
    )
    history = SnapshotHistory(spark, str(tmp_path), CUSTOMERS)
    written_counts = [
        history.merge(snapshots.read(CUSTOMERS, day), day)
        for day in (DAY_1, DAY_2, DAY_2, DAY_3, DAY_4)
    ]
    assert written_counts == [1, 2, 0, 0, 1]
    assert values(
        history.table.read(),
        "customer_id",
        "effective_date",
        "expiry_date",
        "opened_by",
        "closed_by",
    ) == [
        ("a", DAY_1, DAY_2, "NEW", "DELETED"),
        ("a", DAY_4, OPEN_END_DATE, "RETURNED", None),
        ("b", DAY_2, OPEN_END_DATE, "NEW", None),
    ]
