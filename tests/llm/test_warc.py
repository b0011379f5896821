"""Test that WARC archives round-trip losslessly through both our reader and a standard Zstandard reader."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from parcelmart.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from parcelmart.llm.seekable import read_seek_table
from parcelmart.llm.warc import WarcArchive, ArchiveLayout
from parcelmart.llm.warc_records import parse_records
from tests.comparison import assert_matches_sql
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.records import create_df, values

SCHEMA = "page_id long, url string, html string"
HTML = [
    None,
    "",
    "x" * 99,
    "x" * 99,
    "é" * 50,
    "é" * 50,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0",
    generate_text(300_000, 1),
    *[generate_text(40, 2)] * 60,
    *(generate_text(150, seed) for seed in range(100)),
]
PAGES = [
    (-number, f"https://example.org/{number}", html) for number, html in enumerate(HTML)
]
SMALL_LAYOUT = ArchiveLayout(frame_bytes=1_000, bundle_bytes=20_000)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("archives") / "first crawl"
    WarcArchive(spark, str(path)).write(
        with_conflicting_columns(create_df(spark, SCHEMA, PAGES)).coalesce(2),
        SMALL_LAYOUT,
    )
    return path


def test_pages_round_trip(spark, folder):
    assert values(WarcArchive(spark, str(folder)).pages()) == sorted(
        (id, url, html or "") for id, url, html in PAGES
    )


def test_report_matches_reference_sql(spark, tmp_path):
    create_df(spark, SCHEMA, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), ARCHIVED_PAGES_SQL, str(tmp_path)
    )


def test_bundles_are_valid_zstandard_with_consistent_seek_tables(folder):
    bundles = list((folder / "bundles").iterdir())
    record_count = 0
    for path in bundles:
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(path.read_bytes(), read_across_frames=True)
            .read()
        )
        assert sum(
            frame.content_bytes
            for frame in read_seek_table(pa.BufferReader(path.read_bytes()))
        ) == len(content)
        record_count += len(list(parse_records(content)))
    assert len(bundles) > 2 and record_count == len(PAGES)


def test_fetch_reads_only_target_frame_and_full_scan_detects_corruption(
    spark, folder, tmp_path
):
    archive = WarcArchive(spark, str(shutil.copytree(folder, tmp_path / "damaged")))
    target = archive.index().where("frame > 0 AND page_id < -70").first()
    # Deliberately corrupt the bundle's first frame.
    with (tmp_path / "damaged" / "bundles" / target.bundle).open("r+b") as bundle:
        bundle.seek(40)
        bundle.write(b"damage")
    fetched_df = archive.fetch(
        create_df(
            spark, "record_id string", [(target.record_id,), ("unknown",), (None,)]
        )
    )
    assert values(fetched_df, "page_id", "payload") == [
        (target.page_id, HTML[-target.page_id].encode())
    ]
    with pytest.raises(Exception, match="ZstdError"):
        archive.records().collect()


def test_handles_edge_case_ids_and_urls(spark, tmp_path):
    html = "x" * 100
    archive = WarcArchive(spark, str(tmp_path))
    rows = [
        (None, None, html),
        (1, "", html),
        (1, "", html),
        (2, "a b\r\nWARC-Type: é", html),
        (2, None, "other"),
    ]
    archive.write(create_df(spark, SCHEMA, rows))
    assert values(archive.records(), "page_id", "url", "refers_to") == [
        (None, None, None),
        (1, None, None),
        (1, None, None),
        (2, None, None),
        (2, "a%20b%0D%0AWARC-Type:%20é", 1),
    ]
    assert values(archive.pages(), "html") == ["other", *[html] * 4]


def test_archive_exists_only_after_index_is_committed(spark, folder, tmp_path):
    shutil.copytree(folder / "bundles", tmp_path / "bundles")
    archive = WarcArchive(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        archive.records()
    archive.write(create_df(spark, SCHEMA, PAGES[:2]))
    assert archive.records().count() == 2
    with pytest.raises(Exception, match="already exists"):
        archive.write(create_df(spark, SCHEMA, PAGES[:2]))


def test_rejects_truncated_bundle(folder):
    with pytest.raises(ValueError, match="seek table"):
        read_seek_table(
            pa.BufferReader(next((folder / "bundles").iterdir()).read_bytes()[:-1])
        )
