"""Test how the storage layer handles reruns and interrupted writes."""

from __future__ import annotations

from functools import partial

import pytest

from parcelmart.storage import files, scratch
from parcelmart.storage.buckets import BUCKETS_SETTING, BucketedTable
from parcelmart.storage.daily import DailyFolder
from parcelmart.storage.months import MonthlyTable
from parcelmart.storage.table import COMPACT_AT_COMMITS, Table
from tests.records import DAY_1, DAY_2, DAY_3, create_df, get_file_mtimes, values

ID_AMOUNT_SCHEMA = "id string, amount int"
AMOUNT_DAY_SCHEMA = "amount int, day date"


@pytest.fixture(
    params=[Table, partial(BucketedTable, bucket_by="id")], ids=["plain", "bucketed"]
)
def table(request, spark, tmp_path) -> Table:
    """Return a table with two commits that resolve to a=1, b=20 and c=30."""
    table = request.param(spark, str(tmp_path), ID_AMOUNT_SCHEMA, key=("id",))
    table.commit(create_df(spark, ID_AMOUNT_SCHEMA, [("a", 1), ("b", 2)]))
    table.commit(create_df(spark, ID_AMOUNT_SCHEMA, [("b", 20), ("c", 30)]))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"), ID_AMOUNT_SCHEMA, key=("id",))
    assert not table.exists()
    assert table.read().columns == ["id", "amount"] and table.read().isEmpty()


def test_commits_upsert_rows_by_key(spark, table):
    assert values(table.read()) == [("a", 1), ("b", 20), ("c", 30)]
    assert values(table.read(before=1)) == [("a", 1), ("b", 2)]
    assert values(table.read(keys=create_df(spark, "id string", [("b",), ("b",)]))) == [
        ("b", 20)
    ]


def test_incomplete_commit_is_ignored_and_overwritten(spark, table, tmp_path):
    writer = create_df(spark, ID_AMOUNT_SCHEMA, [("a", -1)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(tmp_path / "generation=0" / "commit=2"))
    assert values(table.read(), "amount") == [1, 20, 30]
    table.commit(create_df(spark, ID_AMOUNT_SCHEMA, [("d", 4)]))
    assert values(table.read(), "amount") == [1, 4, 20, 30]


def test_commit_once_is_idempotent_per_commit_number(spark, table):
    table.commit_once(create_df(spark, ID_AMOUNT_SCHEMA, [("a", 5)]), 7)
    table.commit_once(create_df(spark, ID_AMOUNT_SCHEMA, [("a", 6)]), 7)
    assert values(table.read(), "amount") == [5, 20, 30]


def test_compaction_preserves_rows_and_commit_numbers(spark, table):
    table.compact(at_commits=3)
    assert table.changes().count() == 4
    table.compact(at_commits=2)
    assert values(table.changes()) == [("a", 1, 0), ("b", 20, 1), ("c", 30, 1)]
    assert values(table.read(after=0), "id") == ["b", "c"]
    table.commit(create_df(spark, ID_AMOUNT_SCHEMA, [("a", 10)]))
    assert values(table.read(), "amount") == [10, 20, 30]


def test_table_auto_compacts_at_commit_threshold(spark, table):
    for amount in range(COMPACT_AT_COMMITS - 1):
        table.commit(create_df(spark, ID_AMOUNT_SCHEMA, [("a", -amount)]))
    assert table.changes().count() == 4
    assert values(table.read(), "amount") == [2 - COMPACT_AT_COMMITS, 20, 30]


def test_bucketed_table_keeps_bucket_count_and_recomputes_missing_stats(
    spark, configure, tmp_path
):
    table = BucketedTable(
        spark,
        str(tmp_path / "it's here"),
        ID_AMOUNT_SCHEMA,
        bucket_by="id",
        figures={"top": "max(amount)"},
    )
    for num_buckets in (3, 5):
        configure(BUCKETS_SETTING, str(num_buckets))
        table.commit(
            create_df(
                spark,
                ID_AMOUNT_SCHEMA,
                [(str(row_id), num_buckets) for row_id in range(50)],
            )
        )
    assert set(values(table.read().groupBy("id").count(), "count")) == {2}
    next(tmp_path.rglob("_figures")).unlink()
    assert table.figures_by_commit() == [{"rows": 50, "top": 3}, {"rows": 50, "top": 5}]


def test_month_partitions_are_replaced_only_by_completed_commits(spark, tmp_path):
    schema = "amount int, year int, month int"
    table = MonthlyTable(spark, str(tmp_path), schema)
    table.commit(create_df(spark, schema, [(1, 2024, 1), (2, 2024, 2), (3, 2025, 1)]))
    table.commit(create_df(spark, schema, [(10, 2024, 1)]), replacing=[202401, 202402])
    with pytest.raises(Exception, match="power cut"):
        table.commit(
            table.read().where("assert_true(rand() < 0, 'power cut') IS NULL"),
            replacing=[202501],
        )
    table.commit(create_df(spark, schema, [(4, 2024, 2)]))
    assert values(table.read(), "amount") == [3, 4, 10]
    assert table.replaces_rows(after=0) and not table.replaces_rows(after=1)
    table.compact(at_commits=2)
    assert values(table.changes(), "amount", "commit") == [(3, 0), (4, 2), (10, 1)]
    assert table.replaces_rows(after=0) and not table.replaces_rows(after=2)


def test_overwriting_day_partition_leaves_other_partitions_untouched(spark, tmp_path):
    folder = DailyFolder(spark, str(tmp_path), AMOUNT_DAY_SCHEMA, "day")
    folder.replace_days(
        create_df(spark, AMOUNT_DAY_SCHEMA, [(1, DAY_1), (2, DAY_2), (2, DAY_2)])
    )
    day_1_mtimes = get_file_mtimes(tmp_path / f"day={DAY_1}")
    assert folder.replace_days(create_df(spark, AMOUNT_DAY_SCHEMA, [(3, DAY_2)])) == 1
    assert values(folder.read()) == [(1, DAY_1), (3, DAY_2)]
    assert values(folder.read(DAY_2)) == [(3, DAY_2)]
    assert get_file_mtimes(tmp_path / f"day={DAY_1}") == day_1_mtimes


def test_rerun_with_empty_input_clears_day_partition(spark, tmp_path):
    folder = DailyFolder(spark, str(tmp_path), AMOUNT_DAY_SCHEMA, "day")
    folder.replace_days(create_df(spark, AMOUNT_DAY_SCHEMA, [(1, DAY_1), (2, DAY_2)]))
    folder.replace_days(create_df(spark, AMOUNT_DAY_SCHEMA, []), [DAY_2, DAY_3])
    assert values(folder.read()) == [(1, DAY_1)]
    assert folder.read(DAY_2).isEmpty() and folder.read(DAY_3).isEmpty()
    assert folder.days() == [DAY_1]
    folder.replace_days(create_df(spark, AMOUNT_DAY_SCHEMA, [(2, DAY_2)]))
    assert folder.days() == [DAY_1, DAY_2]


def test_directory_without_success_marker_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.require_success_marker(spark, str(tmp_path))


def test_intermediate_results_use_configured_checkpoint_directory(
    spark, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(scratch.CHECKPOINT_SETTING, str(tmp_path))
    df, metrics = scratch.measured(spark.range(4), highest="max(id)")
    assert metrics == {"rows": 4, "highest": 3}
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_scratch_scope_removes_only_directories_created_inside_it(spark):
    before_dir = scratch.work_folder(spark)
    with scratch.scratch_scope():
        scoped_dir = scratch.work_folder(spark)
    after_dir = scratch.work_folder(spark)
    assert [
        files.exists(spark, path) for path in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]
