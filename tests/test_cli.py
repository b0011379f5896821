"""Tests for the CLI, invoked as a scheduler would invoke it."""

from __future__ import annotations

import pytest

from parcelmart.cli import AuditError, main
from parcelmart.jobs import nightly
from parcelmart.jobs.nightly import Locations
from parcelmart.jobs.warehouse import Warehouse
from parcelmart.model.entities import CUSTOMERS
from tests.records import (
    DAY_1,
    DAY_2,
    make_customer,
    make_delivery,
    make_master_data,
    get_file_mtimes,
    values,
    write_extracts,
)

RECORDS = [
    *make_master_data(DAY_1),
    make_delivery(DAY_1, "1"),
    make_customer(DAY_2, province="South"),
    make_delivery(DAY_2, "2"),
]


@pytest.fixture
def source(spark, tmp_path) -> list[str]:
    return ["--extracts", write_extracts(spark, tmp_path / "extracts", RECORDS).folder]


def test_runs_each_stage_from_ingest_to_dashboard(spark, source, tmp_path, capsys):
    common_args = [
        "--root",
        str(tmp_path),
        "--marts",
        str(tmp_path / "elsewhere"),
        "--day",
        str(DAY_1),
    ]
    main(["ingest", *common_args, *source])
    for command in (
        "stage",
        "warehouse",
        "marts",
        "corrections",
        "refresh",
        "audit",
        "dashboard",
    ):
        assert main([command, *common_args]) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "deliveries: 1",
            "daily_figures: 1",
            "v_top_performers",
            "Acme Van",
        )
    )
    assert (tmp_path / "elsewhere" / "mart=mart_customer_analytics").exists()

    customer_dim = Warehouse(spark, str(tmp_path / "warehouse")).dimensions[CUSTOMERS]
    customer_dim.table.commit(
        customer_dim.read().selectExpr("* EXCEPT (is_current)", "false AS is_current")
    )
    with pytest.raises(AuditError, match="1 broken versions"):
        main(["audit", *common_args])


def test_nightly_stops_on_failure_and_resumes_on_rerun(
    spark, source, tmp_path, monkeypatch
):
    command = [
        "nightly",
        "--root",
        str(tmp_path),
        "--since",
        "2024-01-01",
        "--day",
        str(DAY_2),
        *source,
    ]
    locations = Locations.under(str(tmp_path))
    original_load = nightly.load_warehouse

    def fail_on_second_day(spark, staging_dir, warehouse_dir, day):
        counts = original_load(spark, staging_dir, warehouse_dir, day)
        if day == DAY_2:
            raise OSError("power cut")
        return counts

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(nightly, "load_warehouse", fail_on_second_day)
        main(command)
    assert values(
        spark.read.parquet(f"{locations.marts}/mart=mart_customer_analytics"),
        "province",
    ) == ["North"]

    main(command)
    nightly_runs_df = locations.nights(spark).read()
    assert values(nightly_runs_df, "report_date", "fact_rows", "fact_revenue") == [
        (DAY_1, 1, 20),
        (DAY_2, 2, 40),
    ]
    tables_per_stage_df = (
        locations.row_counts(spark).read(DAY_2).groupBy("stage").count()
    )
    assert values(tables_per_stage_df) == [
        ("ingest", 7),
        ("marts", 4),
        ("staging", 7),
        ("warehouse", 8),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    main(command)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_report_writes_full_output_with_config_overrides(
    spark, configure, source, tmp_path
):
    codec_key = "spark.sql.parquet.compression.codec"
    configure(codec_key, "snappy")
    main(
        [
            "--set",
            codec_key,
            "gzip",
            "report",
            "route_performance",
            *source,
            "--output",
            str(tmp_path / "routes"),
        ]
    )
    assert {path.suffixes[-2] for path in get_file_mtimes(tmp_path / "routes")} == {
        ".gz"
    }
    assert values(
        spark.read.parquet(str(tmp_path / "routes")), "route_id", "deliveries"
    ) == [("r", 2)]


def test_stream_processes_available_data_and_stops(source, tmp_path, capsys):
    main(["stream", "hourly_pickups", *source, "--folder", str(tmp_path / "job")])
    assert "2024-09-02 08:00:00" in capsys.readouterr().out


def test_ingest_requires_source(spark, tmp_path):
    with pytest.raises(ValueError, match="--extracts"):
        main(["ingest", "--root", str(tmp_path)])
