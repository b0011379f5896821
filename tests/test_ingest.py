"""Tests for ingestion from CSV files, JSON files and a database, and for staging from the raw zone."""

from __future__ import annotations

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from parcelmart.jobs.ingest import ingest, get_quarantine_folder, get_raw_folder
from parcelmart.jobs.stage import StagingArea, stage_day
from parcelmart.model.entities import (
    CSV_ENTITIES,
    CUSTOMERS,
    DELIVERIES,
    DRIVERS,
    JSON_ENTITIES,
    PACKAGES,
    ROUTES,
    VEHICLES,
    WAREHOUSES,
)
from parcelmart.model.warehouse import STAGING_TABLES
from parcelmart.quality.documents import quarantine_unreadable
from parcelmart.sources.drop_folder import DropFolder
from tests.awkward import EDGE_CASE_TEXTS
from tests.records import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_customer,
    make_delivery,
    make_record,
    values,
    make_vehicle,
    warehouse,
    write_extracts,
)


def write_csv(
    path: Path,
    columns: list[str],
    rows: list[dict],
    line_end: str = "\r\n",
    encoding: str = "utf-8",
):
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(file, columns, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)


@pytest.mark.parametrize(
    ("line_end", "encoding"),
    [("\n", "utf-8"), ("\r\n", "utf-8"), ("\r\n", "utf-8-sig")],
)
def test_csv_ingest_preserves_field_values_exactly(spark, tmp_path, line_end, encoding):
    rows = [
        dict.fromkeys(("customer_id", "address", "is_active"), text)
        for text in EDGE_CASE_TEXTS
    ]
    write_csv(
        tmp_path / "customers.csv", CUSTOMERS.source_columns, rows, line_end, encoding
    )
    row_counts = ingest(
        DropFolder(spark, str(tmp_path)),
        str(tmp_path / "raw"),
        DAY_1,
        entities=[CUSTOMERS],
    )
    raw_df = get_raw_folder(spark, str(tmp_path / "raw"), CUSTOMERS).read()
    assert row_counts == {"customers": len(EDGE_CASE_TEXTS)}
    ordered_rows = [
        row[1:]
        for row in values(raw_df, "row_id", "customer_id", "address", "is_active")
    ]
    assert ordered_rows == [(text or None,) * 3 for text in EDGE_CASE_TEXTS]
    metadata_df = raw_df.selectExpr(
        "source_system", "ingestion_date", "ingestion_timestamp IS NOT NULL AS stamped"
    )
    assert values(metadata_df.distinct()) == [("CSV", DAY_1, True)]


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, multiline):
    columns = ["nickname", *reversed(DRIVERS.source_columns)]
    write_csv(
        tmp_path / "drivers.csv",
        columns,
        [{"driver_id": "d", "phone": "0123", "nickname": "Bo"}],
    )
    drivers_df = DropFolder(spark, str(tmp_path), multiline).records(DRIVERS, [DAY_1])
    assert values(drivers_df, "driver_id", "phone", "rating") == [("d", "0123", None)]


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_csv_lines_are_quarantined_verbatim_until_file_is_fixed(
    spark, tmp_path, multiline
):
    path = tmp_path / "drivers.csv"
    raw_dir = str(tmp_path / "raw")
    source = DropFolder(spark, str(tmp_path), multiline)
    write_csv(
        path, [*DRIVERS.source_columns, "nickname"], [{"driver_id": "sound"}], "\n"
    )
    valid_csv = path.read_text()
    malformed_lines = [
        "long" + ",x" * (len(DRIVERS.source_columns) + 1),
        'short,"Bo, B."',
    ]
    path.write_text(valid_csv + "\n".join(malformed_lines))
    assert ingest(source, raw_dir, DAY_1, entities=[DRIVERS]) == {
        "drivers": 1,
        "drivers_quarantined": 2,
    }
    assert values(get_raw_folder(spark, raw_dir, DRIVERS).read(), "driver_id") == [
        "sound"
    ]
    assert (
        values(get_quarantine_folder(spark, raw_dir, DRIVERS).read(), "body")
        == malformed_lines
    )
    path.write_text(valid_csv)
    assert ingest(source, raw_dir, DAY_1, entities=[DRIVERS]) == {"drivers": 1}
    assert get_quarantine_folder(spark, raw_dir, DRIVERS).read().isEmpty()


def test_csv_missing_required_column_is_rejected(spark, tmp_path):
    write_csv(tmp_path / "drivers.csv", DRIVERS.source_columns[:-1], [])
    with pytest.raises(ValueError, match="base_city"):
        DropFolder(spark, str(tmp_path)).records(DRIVERS, [DAY_1])


def test_missing_file_fails_job_before_any_write(spark, tmp_path):
    write_csv(
        tmp_path / "customers.csv", CUSTOMERS.source_columns, [{"customer_id": "c"}]
    )
    with pytest.raises(FileNotFoundError, match="drivers.csv"):
        ingest(
            DropFolder(spark, str(tmp_path)),
            str(tmp_path / "raw"),
            DAY_1,
            entities=CSV_ENTITIES,
        )
    assert not (tmp_path / "raw").exists()


def test_multiline_json_files_are_flattened(spark, tmp_path):
    landing_dir = tmp_path / str(DAY_1)
    raw_dir = str(tmp_path / "raw")
    (landing_dir / "vehicles_api.json").mkdir(parents=True)
    page = json.dumps(
        {"status": "error", "data": [{"vehicle_id": " v ", "capacity_kg": 9}, None]},
        indent=2,
    )
    (landing_dir / "vehicles_api.json" / "page-1.json").write_text(page)
    (landing_dir / "vehicles_api.json" / "page-2.json").write_text(page[:-1])
    (landing_dir / "packages.json").write_text(
        json.dumps({"packages": [{"package_id": "p", "fragile": True}]}, indent=2)
    )
    row_counts = ingest(
        DropFolder(spark, f"{tmp_path}/{{day}}"), raw_dir, DAY_1, entities=JSON_ENTITIES
    )
    assert row_counts == {"vehicles": 2, "vehicles_quarantined": 1, "packages": 1}
    assert values(
        get_quarantine_folder(spark, raw_dir, VEHICLES).read(DAY_1), "body"
    ) == [page[:-1]]
    vehicles_df, packages_df = (
        get_raw_folder(spark, raw_dir, entity).read() for entity in (VEHICLES, PACKAGES)
    )
    assert values(vehicles_df, "position", "vehicle_id", "capacity_kg") == [
        (0, " v ", 9.0),
        (1, None, None),
    ]
    assert values(packages_df, "package_id", "fragile", "source_system") == [
        ("p", True, "JSON")
    ]


def test_database_reads_all_rows_and_partitions_large_tables(spark, database, tmp_path):
    days = [None, *(date(2024, 9, day) for day in range(1, 29))]
    records = [
        make_delivery(DAY_1, f" {day}", delivery_date=day, on_time_flag=2)
        for day in days
    ]
    extracts = write_extracts(
        spark, tmp_path, [*records, warehouse(DAY_1), warehouse(DAY_1, None)]
    )
    for entity in (DELIVERIES, WAREHOUSES):
        expected_df = extracts.records(entity).select(entity.source_columns)
        database.overwrite(expected_df, entity.name)
        actual_df = database.records(entity, [DAY_2]).select(entity.source_columns)
        assert actual_df.dtypes == expected_df.dtypes and values(actual_df) == values(
            expected_df
        )
    assert database.records(DELIVERIES, [DAY_2]).rdd.getNumPartitions() > 1


def test_missing_source_table_fails_job(database, tmp_path):
    with pytest.raises(Exception, match="(?i)routes"):
        ingest(database, str(tmp_path), DAY_1, entities=[ROUTES])


def test_unreadable_responses_are_quarantined_unchanged(spark, tmp_path):
    bodies = [None, ' {"data": [', "<html>\n"]
    records = [
        make_vehicle(DAY_1),
        *(make_record(VEHICLES, DAY_1, body=body) for body in bodies),
    ]
    responses_df = write_extracts(spark, tmp_path / "extracts", records).table(VEHICLES)
    assert (
        values(
            quarantine_unreadable(responses_df, str(tmp_path / "quarantine")).read(),
            "body",
        )
        == bodies
    )


def test_staging_overwrites_all_tables_from_one_raw_date_partition(spark, tmp_path):
    records = [
        make_customer(DAY_1, "old"),
        make_vehicle(DAY_1),
        *(make_customer(DAY_2, id) for id in ("a", " a", None)),
    ]
    raw_dir = str(tmp_path / "raw")
    staging = StagingArea(spark, str(tmp_path / "staging"))
    extracts = write_extracts(spark, tmp_path / "extracts", records)
    ingest(extracts, raw_dir, DAY_1, DAY_2)
    ingest(extracts, raw_dir, DAY_2, entities=[CUSTOMERS])
    stage_day(spark, raw_dir, staging.folder, DAY_1)
    row_counts = stage_day(spark, raw_dir, staging.folder, DAY_2)

    assert {name for name, count in row_counts.items() if count} == {"stg_customer"}
    assert (
        values(staging.read(CUSTOMERS), "customer_id") == ["a"]
        and staging.read(VEHICLES).isEmpty()
    )
    assert staging.read(CUSTOMERS).columns == [
        "extract_date",
        *STAGING_TABLES[CUSTOMERS].columns,
    ]
    assert values(staging.quality_reports.read(DAY_2)) == [
        ("customers", DAY_2, 3, 1, 1, 1, 33.33)
    ]
    assert not any(stage_day(spark, raw_dir, staging.folder, DAY_3).values())
    assert "delivery_id" in spark.read.parquet(f"{staging.folder}/stg_delivery").columns
