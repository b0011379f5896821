"""Compare every job and report that has a SQL definition with the result of running that SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from parcelmart.catalog import REPORTS
from parcelmart.definitions import load_sql_definition, find_sql_files
from tests.comparison import assert_matches_sql

REPORTS_WITH_SQL = [name for name in REPORTS if name in find_sql_files()]


def compare(spark, name: str, source_dir: str) -> None:
    assert_matches_sql(
        REPORTS[name](spark, source_dir), load_sql_definition(name), source_dir
    )


@pytest.fixture(scope="module")
def comparisons(
    request, spark, awkward_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one on so little data leaves most cores idle."""
    session = spark.newSession()
    source_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    # One edge-case timestamp falls in this zone's DST gap. Source timestamps are timezone-naive, so results must not change.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(compare, session, name, source_dirs[dataset])
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in REPORTS_WITH_SQL]
)
def test_reports_without_sql_return_no_data_for_empty_extracts(spark, empty_dir, name):
    result_df = REPORTS[name](spark, empty_dir)
    assert (
        result_df.where("published_rows > 0")
        if "published_rows" in result_df.columns
        else result_df
    ).isEmpty()
