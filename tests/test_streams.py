"""Test the streaming jobs with out-of-order input and mid-batch failures."""

from __future__ import annotations

import random
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from parcelmart.catalog import STREAM_JOBS
from parcelmart.definitions import load_sql_definition
from parcelmart.jobs.ingest import read_raw_records
from parcelmart.model.entities import DELIVERIES
from parcelmart.plans.staging import stage_records
from parcelmart.storage import files
from parcelmart.storage.table import Table
from parcelmart.streaming.landing import DeliveryLanding
from parcelmart.streaming.pickups import DriverShifts
from tests.awkward import edge_case_records
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.records import (
    DAY_1,
    DAY_2,
    DAY_3,
    Record,
    make_customer,
    make_delivery,
    make_master_data,
    make_package,
    values,
    write_extracts,
)


def make_randomized_batches(num_batches: int) -> list[list[Record]]:
    """Split the edge-case records into random batches, with fixed row IDs and a third of the flat records duplicated."""
    records = [
        Record(table, {"row_id": row_id} | row)
        for row_id, (table, row) in enumerate(edge_case_records())
    ]
    records += [record for record in records[::3] if record.table.endswith("_extracts")]
    random.Random(5).shuffle(records)
    return [records[start::num_batches] for start in range(num_batches)]


def assert_matches_definition(result_df, job_name: str, source_dir) -> None:
    definition = load_sql_definition(f"stream_{job_name}")
    with connect_duckdb(str(source_dir)) as connection:
        columns = connection.sql(definition).columns
    assert_matches_sql(result_df.select(*columns), definition, str(source_dir))


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_result_is_unaffected_by_input_order_and_failures(
    spark, tmp_path, monkeypatch, name
):
    first_batch, second_batch, third_batch = make_randomized_batches(3)
    source_dir = tmp_path / "extracts"
    original_overwrite = files.overwrite
    original_compact = Table.compact
    write_counter = count()
    monkeypatch.setattr(
        Table, "compact", lambda table: original_compact(table, at_commits=2)
    )

    def run_job(records: list[Record]):
        return STREAM_JOBS[name](spark, str(tmp_path / "job")).catch_up(
            write_extracts(spark, source_dir, records)
        )

    def fail_after_first_write(*args, **kwargs):
        if next(write_counter) == 0:
            original_overwrite(*args, **kwargs)
        raise OSError("power cut")

    run_job(first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "overwrite", fail_after_first_write)
        run_job(second_batch)
    assert_matches_definition(run_job(third_batch), name, source_dir)


@pytest.mark.parametrize(
    "name", ["daily_performance", "customer_history", "delivery_package_match"]
)
def test_small_batch_prunes_unrelated_date_partitions(spark, tmp_path, name):
    def run_job(*records: Record) -> None:
        job.start(
            write_extracts(spark, tmp_path / "extracts", records)
        ).awaitTermination()

    job = STREAM_JOBS[name](spark, str(tmp_path / "job"))
    run_job(
        *make_master_data(DAY_1),
        make_delivery(DAY_1, "old"),
        make_delivery(DAY_2, "recent", "2024-12-30", package_id="late"),
    )
    # Corrupt the September partitions so that any batch that reads them fails.
    september_backup = {
        path: path.read_bytes()
        for path in (tmp_path / "job").rglob("*=2024-09-*/*.parquet")
    }
    for path in september_backup:
        path.write_bytes(b"unreadable")
    january_deliveries = [
        make_delivery(DAY_3, delivery_id, "2025-01-02")
        for delivery_id in ("recent", "new")
    ]
    run_job(
        make_customer(DAY_3, gender="F"),
        make_package(DAY_3, "late"),
        *january_deliveries,
    )
    for path, content in september_backup.items():
        path.write_bytes(content)
    assert september_backup
    assert_matches_definition(job.read(), name, tmp_path / "extracts")


def test_late_pickup_merges_two_shifts_even_when_batch_is_replayed(spark, tmp_path):
    class FailingDriverShifts(DriverShifts):
        def merge(self, batch_df, batch_id):
            super().merge(batch_df, batch_id)
            raise OSError("power cut")

    def run_job(job_class: type[DriverShifts], *pickup_hours: int):
        records = [
            make_delivery(DAY_1, str(hour), pickup_time=f"2024-09-02 {hour}:00:00")
            for hour in pickup_hours
        ]
        return job_class(spark, str(tmp_path / "job")).catch_up(
            write_extracts(spark, tmp_path / "extracts", records)
        )

    assert values(run_job(DriverShifts, 10, 18, 18), "pickups") == [1, 1]
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job(FailingDriverShifts, 14, 10)
    assert values(run_job(DriverShifts, 14), "pickups") == [3]


def test_staging_reads_raw_records_landed_by_stream(spark, tmp_path):
    extracts = write_extracts(
        spark,
        tmp_path / "extracts",
        [make_delivery(DAY_1, " a"), make_delivery(DAY_1, " ")],
    )
    DeliveryLanding(spark, str(tmp_path)).catch_up(extracts)
    raw_df = read_raw_records(spark, str(tmp_path / "raw"), DELIVERIES, DAY_1)
    assert values(stage_records(raw_df, DELIVERIES), "delivery_id", "extract_date") == [
        ("a", DAY_1)
    ]
