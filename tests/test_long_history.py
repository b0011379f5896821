"""Tests for the query plans used when the history is too large for a full shuffle. All records are synthetic."""

from __future__ import annotations

import pytest

from parcelmart.analytics.utilization import resource_utilization_rate
from parcelmart.jobs import warehouse
from parcelmart.jobs.facts import fact_rejects
from parcelmart.model.entities import PACKAGES
from parcelmart.operators import lookup, screen
from parcelmart.operators.numbering import number_ranges_by_day, number_rows
from parcelmart.operators.references import find_unknown_references
from parcelmart.plans import replay
from parcelmart.quality.freshness import stale_facts
from parcelmart.storage import files
from tests.records import (
    DAY_1,
    DAY_2,
    make_delivery,
    make_master_data,
    make_package,
    values,
    write_extracts,
)
from tests.test_shuffles import count_shuffles

NORMAL_KEY_COUNT = 300


@pytest.fixture(autouse=True)
def long_history(as_at_scale, monkeypatch):
    monkeypatch.setattr(replay, "LONG_HISTORY_RECORDS", 0)


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    """Write many deliveries that load immediately, one later correction, and one delivery with a late-arriving package."""
    records = [
        *make_master_data(DAY_1),
        *(make_delivery(DAY_1, str(id)) for id in range(NORMAL_KEY_COUNT)),
    ]
    records += [make_delivery(DAY_2, "1", base_cost=1.0), make_package(DAY_2, "late")]
    records += [
        make_delivery(day, "waiting", package_id="late") for day in (DAY_1, DAY_2)
    ]
    return write_extracts(spark, tmp_path_factory.mktemp("extracts"), records)


def count_shuffled_rows(df, column: str) -> int:
    """Execute the DataFrame and count the rows written by shuffles whose output includes the column."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and f"{column}#" in node.output().toString()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        children = node.children()
        return rows_written + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("words", [1, screen.SCREEN_WORDS])
def test_unknown_references_are_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(screen, "SCREEN_WORDS", words)
    monkeypatch.setattr(lookup, "MIN_SLICE_ROWS", 20)
    df = spark.range(600).selectExpr(
        "id", "id % 3 AS day", "nullif(id % 100, 5) AS a", "if(id < 400, 999L, 4) AS b"
    )
    known_keys = {
        column: spark.range(50).selectExpr(f"id AS {column}", "id % 4 AS first_seen")
        for column in "ab"
    }
    expected = [
        (id, column)
        for id, day, *foreign_keys in values(df)
        for column, foreign_key in zip("ab", foreign_keys)
        if foreign_key is not None and (foreign_key >= 50 or day < foreign_key % 4)
    ]
    assert (
        values(
            find_unknown_references(df, known_keys, "id", "day", df).selectExpr(
                "id", "explode(unknown)"
            )
        )
        == expected
    )


def test_stale_facts_do_not_shuffle_deliveries_extracted_once(spark, extracts):
    stale_df = stale_facts(spark, extracts.folder)
    assert 0 < count_shuffled_rows(stale_df, "base_cost") < NORMAL_KEY_COUNT / 10
    assert values(stale_df, "delivery_id", "changed_columns") == [("1", "base_cost")]


@pytest.fixture
def writes(monkeypatch) -> list:
    """Capture the DataFrames passed to `files.overwrite` during the test."""
    written_dfs = []
    original_overwrite = files.overwrite
    monkeypatch.setattr(
        files,
        "overwrite",
        lambda df, *args, **kwargs: written_dfs.append(df)
        or original_overwrite(df, *args, **kwargs),
    )
    return written_dfs


def test_utilization_writes_normal_trips_once_without_shuffle(spark, extracts, writes):
    assert values(
        resource_utilization_rate(spark, extracts.folder), "working_hours"
    ) == [1.5, 1.5]
    interval_dfs = [df for df in writes if "start" in df.columns]
    assert (
        0
        < sum(count_shuffled_rows(df, "departure_time") for df in interval_dfs)
        < NORMAL_KEY_COUNT / 10
    )
    assert [len(df.collect()) for df in interval_dfs] == [2 * (NORMAL_KEY_COUNT + 1), 2]


def test_fact_rejects_do_not_shuffle_never_rejected_deliveries(spark, extracts, writes):
    rejected_df = fact_rejects(spark, extracts.folder)
    [flagged_df] = [df for df in writes if "rejected" in df.columns]
    assert (
        0
        < count_shuffled_rows(flagged_df, "base_cost")
        + count_shuffled_rows(rejected_df, "delivery_id")
        < NORMAL_KEY_COUNT / 10
    )
    assert values(rejected_df) == [(DAY_1, "waiting", "package", 1, DAY_2)]


def test_number_ranges_by_day_matches_number_rows_by_day_and_id(spark):
    df = spark.range(900).selectExpr(
        "string(id DIV 3) AS id", "date_from_unix_date(int(nullif(id % 7, 6))) AS day"
    )
    numbered_df = number_ranges_by_day(
        df.repartitionByRange("id"), "day", ["id"], "key"
    )
    assert values(numbered_df) == values(number_rows(df, ["day", "id"], "key"))


def test_dimension_replay_detects_changes_and_assigns_keys_in_one_shuffle(
    extracts, writes
):
    versions_df = replay.replay_dimension(extracts, PACKAGES)
    assert sum(count_shuffles(df, "package_type") for df in writes) == 1
    assert values(versions_df, "package_key", "package_id") == [(1, "p"), (2, "late")]


@pytest.mark.parametrize(("most_months", "expected"), [(1, 1), (0, 2)])
def test_bootstrap_repartitions_only_above_month_threshold(
    spark, extracts, tmp_path, writes, monkeypatch, most_months, expected
):
    monkeypatch.setattr(warehouse, "MAX_MONTHS_IN_PLACE", most_months)
    target_warehouse = warehouse.Warehouse(spark, str(tmp_path))
    target_warehouse.bootstrap(extracts)
    assert sum(count_shuffles(df, "base_cost") for df in writes) == expected
    surrogate_keys = values(target_warehouse.facts.read(), "fact_delivery_id")
    assert len(surrogate_keys) == len(set(surrogate_keys)) == NORMAL_KEY_COUNT + 1
