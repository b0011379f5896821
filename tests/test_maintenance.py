"""Tests for warehouse rollback, restatement and customer erasure, including recovery from interrupted runs."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from parcelmart.cli import main
from parcelmart.functions.columns import AUDIT_COLUMNS
from parcelmart.jobs.erasure import erase_customers
from parcelmart.jobs.nightly import Locations, run_nightly_pipeline
from parcelmart.jobs.progress import OutOfOrderError
from parcelmart.jobs.publish import publish
from parcelmart.jobs.restate import restate_from_raw
from parcelmart.jobs.rollback import roll_back
from parcelmart.jobs.warehouse import Warehouse, load_warehouse, resolve_business_keys
from parcelmart.model.entities import CUSTOMERS
from parcelmart.sources.database import SETTING_PREFIX
from parcelmart.storage import rewrite
from parcelmart.storage.table import Table
from tests.records import (
    DAY_1,
    DAY_2,
    make_customer,
    make_delivery,
    make_driver,
    create_df,
    make_master_data,
    make_package,
    get_file_mtimes,
    values,
    write_extracts,
)

PII_VALUES = {
    "customer_name": "Cy",
    "email": "cy@example.org",
    "date_of_birth": "1990-01-01",
}
RECORDS = [
    *make_master_data(DAY_1),
    make_customer(DAY_1, " leaver", **PII_VALUES),
    make_customer(DAY_1, "leaver", **PII_VALUES),
    make_customer(DAY_1, None),
    make_delivery(DAY_1, "untouched", "2024-07-01"),
    make_delivery(DAY_1, "moved", "2024-08-01"),
    make_delivery(DAY_1, "blocked"),
    make_delivery(DAY_1, "skipped", package_id="late"),
    make_customer(DAY_2, province="South"),
    make_customer(DAY_2, "leaver", is_active="no", **PII_VALUES),
    make_driver(DAY_2, "new"),
    make_package(DAY_2, "late"),
    make_delivery(DAY_2, "moved", driver_id="new", total_delivery_cost=None),
    make_delivery(DAY_2, "blocked", route_id="unknown"),
    make_delivery(DAY_2, "second", "2024-09-03"),
]


def content(warehouse: Warehouse) -> dict[str, list]:
    return {
        table.spec.name: values(table.read().drop(*AUDIT_COLUMNS))
        for table in warehouse.parts
    }


def fail(*arguments) -> None:
    raise OSError("power cut")


@pytest.fixture(scope="module")
def nights(spark, tmp_path_factory):
    """Run two nightly loads and return the root directory and a warehouse snapshot after each load."""
    root = tmp_path_factory.mktemp("nights")
    snapshots = []
    extracts = write_extracts(spark, root / "extracts", RECORDS)
    for day in (DAY_1, DAY_2):
        run_nightly_pipeline(extracts, Locations.under(str(root)), [day])
        snapshots.append(content(Warehouse(spark, str(root / "warehouse"))))
    return root, *snapshots


@pytest.fixture
def locations(nights, tmp_path) -> Locations:
    return Locations.under(
        str(shutil.copytree(nights[0], tmp_path, dirs_exist_ok=True))
    )


def test_interrupted_rollback_resumes_and_allows_reload(
    spark, nights, locations, tmp_path, monkeypatch
):
    _, day_1_snapshot, day_2_snapshot = nights
    warehouse = Warehouse(spark, locations.warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "replace_all", fail)
        roll_back(spark, locations.warehouse, DAY_2)
    with pytest.raises(OutOfOrderError, match="rollback"):
        load_warehouse(spark, locations.staging, locations.warehouse, DAY_2)

    main(["rollback", "--root", str(tmp_path), "--since", str(DAY_2)])
    mtimes = get_file_mtimes(tmp_path)
    assert set(
        values(
            roll_back(spark, locations.warehouse, DAY_2),
            "removed_rows",
            "reopened_rows",
        )
    ) == {(0, 0)}
    assert content(warehouse) == day_1_snapshot and get_file_mtimes(tmp_path) == mtimes
    assert warehouse.summaries.days() == warehouse.facts.rejects.days() == [DAY_1]

    main(
        [
            "nightly",
            "--root",
            str(tmp_path),
            "--extracts",
            str(tmp_path / "extracts"),
            "--day",
            str(DAY_2),
        ]
    )
    assert content(warehouse) == day_2_snapshot


def test_restatement_preserves_keys_versions_and_unaffected_partitions(
    spark, nights, locations, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, locations.warehouse)
    snapshot_before = nights[2]
    keys_before = set(values(warehouse.facts.read(), "delivery_id", "fact_delivery_id"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "commit", fail)
        restate_from_raw(spark, locations.raw, locations.warehouse)
    assert content(warehouse) == snapshot_before

    report_df = restate_from_raw(spark, locations.raw, locations.warehouse)
    assert values(report_df.drop("year", "completed_before", "completed_after")) == [
        (7, 1, 1, 20, 20, 0, 0, 0, 0, 0),
        (8, 1, 0, 20, 0, 0, 0, 0, 0, 1),
        (9, 2, 4, 40, 60, 1, 1, 1, 1, 0),
    ]
    restated_df = resolve_business_keys(warehouse.star()).where(
        "delivery_id IN ('moved', 'skipped')"
    )
    assert values(
        restated_df, "delivery_id", "load_date", "customer_version", "driver_id"
    ) == [
        ("moved", DAY_1, DAY_1, "new"),
        ("skipped", DAY_2, DAY_2, "d"),
    ]
    keys_after = values(warehouse.facts.read(), "delivery_id", "fact_delivery_id")
    assert (
        keys_before < set(keys_after)
        and len({key for _, key in keys_after}) == warehouse.facts.loaded().rows == 5
    )
    assert len(list(tmp_path.glob("warehouse/fact_delivery/*/*/*/month=7"))) == 1

    mtimes = get_file_mtimes(tmp_path)
    main(["restate", "--root", str(tmp_path)])
    assert get_file_mtimes(tmp_path) == mtimes
    with pytest.raises(OutOfOrderError, match="restated"):
        roll_back(spark, locations.warehouse, DAY_2)


@pytest.mark.parametrize(
    "command",
    [["restate"], ["rollback", "--since", str(DAY_2)]],
    ids=lambda command: command[0],
)
def test_publish_propagates_restatement_and_rollback(
    spark, configure, database, locations, tmp_path, command
):
    configure(f"{SETTING_PREFIX}.warehouse.url", database.url)
    publish(spark, locations, ["warehouse"])
    main([*command, "--root", str(tmp_path)])
    publish(spark, locations, ["warehouse"])
    warehouse = Warehouse(spark, locations.warehouse)
    columns = ["fact_delivery_id", "driver_key", "total_delivery_cost"]
    assert values(database.read(dbtable="dwh.fact_delivery"), *columns) == values(
        warehouse.facts.read(), *columns
    )
    versions_df = (
        warehouse.dimensions[CUSTOMERS].read().select("customer_key", "is_current")
    )
    assert values(
        database.read(dbtable="dwh.dim_customer"), *versions_df.columns
    ) == values(versions_df)


def test_interrupted_erasure_resumes_and_removes_pii_from_all_layers(
    spark, locations, tmp_path, monkeypatch
):
    def read_all_stored_rows() -> list[dict]:
        paths = [
            path
            for path in sorted(get_file_mtimes(tmp_path))
            if "extracts" not in path.relative_to(tmp_path).parts
        ]
        return [
            row for path in paths for row in pq.ParquetFile(path).read().to_pylist()
        ]

    dimension = Warehouse(spark, locations.warehouse).dimensions[CUSTOMERS]
    original_rename = rewrite._rename_over
    main(["compact", "--root", str(tmp_path)])
    rows_before = read_all_stored_rows()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            rewrite, "_rename_over", lambda *paths: fail(original_rename(*paths))
        )
        erase_customers(spark, locations)
    main(["erase", "--root", str(tmp_path)])

    for old_row, new_row in zip(rows_before, read_all_stored_rows(), strict=True):
        erased_values = {
            "customer_name": "Erased",
            "email": None,
            "date_of_birth": None,
            "age": None,
        }
        expected = {
            name: erased_values.get(name, value) if "Cy" in old_row.values() else value
            for name, value in old_row.items()
        }
        assert new_row == dict.fromkeys(new_row) | expected
    assert values(dimension.read(), "customer_name") == [
        "Ada",
        "Ada",
        "Erased",
        "Erased",
    ]
    assert not any(erase_customers(spark, locations).values())
    erase_customers(
        spark, locations, create_df(spark, "customer_id string", [("c ",), (None,)])
    )
    assert values(dimension.read(), "customer_name") == ["Erased"] * 4
