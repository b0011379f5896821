"""Store web pages as WARC records in seekable Zstandard bundles, deduplicating identical payloads.

    <archive>/bundles/*.warc.zst    frames of complete records, followed by the seek table
    <archive>/index/                Parquet: each record's bundle, frame, and offset within that frame

Bundles are named by partition ID and content hash and committed by rename, so task retries are idempotent. Only
bundles referenced by the index belong to the archive, and Spark commits the index last.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from parcelmart.functions.columns import aliased_columns
from parcelmart.llm.seekable import BundleWriter, read_frame, read_seek_table
from parcelmart.llm.warc_records import format_record, parse_records, record_id
from parcelmart.llm.workers import prepare_workers, iter_rows, text_or_empty
from parcelmart.operators.lookup import lookup
from parcelmart.storage import files
from parcelmart.storage.scratch import materialized

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

FRAMES_PER_READ = 16
_FETCH_BATCH_SIZE = 64


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive size and compression settings. A lookup decompresses one frame; a write task buffers one bundle in memory.

    Payloads smaller than `least_revisit_bytes` are never deduplicated, since a reference would save no space.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 64 << 20
    compression_level: int = 3
    least_revisit_bytes: int = 100


class WarcArchive:
    """A WARC archive on storage accessible to both Spark and Arrow: a shared mount, HDFS, S3 or Google Cloud Storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        prepare_workers(spark)
        self.spark = spark
        self._index_folder = f"{folder}/index"
        file_system, bundles_path = files.resolve_path(spark, f"{folder}/bundles")
        self._bundles = re.sub(
            r"^s3[an]:",
            "s3:",
            file_system.makeQualified(bundles_path).toUri().toASCIIString(),
        )

    def write(
        self,
        pages: DataFrame,
        layout: ArchiveLayout = ArchiveLayout(),
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per row (`page_id`, `url`, `html`). Fails if the folder already contains an archive.

        Among pages with the same payload, the lowest ID is written as the response and the rest as revisits.
        Null html is stored as an empty payload. A null or empty URL is read back as null; spaces and control
        characters in URLs are percent-encoded. A page with a null ID is always a response and is never referenced
        by a revisit. Duplicate rows produce duplicate records, and extra columns are ignored.
        """
        payload = text_or_empty("html").cast("binary")
        payloads_df = pages.select(
            col("page_id").cast("long"),
            text_or_empty("url").alias("url"),
            payload.alias("payload"),
        ).selectExpr(
            "*",
            "sha2(payload, 256) AS payload_digest",
            "length(payload) AS payload_bytes",
        )
        # Include page_id in the join key to avoid skew from heavily duplicated payloads.
        records_df = payloads_df.join(
            _find_revisits(payloads_df, layout), ["page_id", "payload_digest"], "left"
        )
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        bundles_uri = self._bundles
        index_df = records_df.mapInArrow(
            lambda batches: _write(batches, bundles_uri, layout, warc_date),
            from_arrow_schema(INDEX_SCHEMA),
        )
        index_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._index_folder)

    def index(self) -> DataFrame:
        """Read the index that maps each `record_id` to its location."""
        folder = files.require_success_marker(self.spark, self._index_folder)
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(folder)

    def records(self) -> DataFrame:
        """Read all records, using the seek tables to split bundles across tasks. `payload` is null for revisits."""
        splits_df = (
            self.index()
            .selectExpr("bundle", f"frame - frame % {FRAMES_PER_READ} AS first_frame")
            .distinct()
        )
        # Each row is small but expensive to process, so set the partition count explicitly to prevent AQE coalescing.
        splits_df = splits_df.repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        bundles_uri = self._bundles
        return splits_df.mapInArrow(
            lambda batches: _scan(batches, bundles_uri),
            from_arrow_schema(RECORDS_SCHEMA),
        )

    def fetch(self, ids_df: DataFrame, by: str = "record_id") -> DataFrame:
        """Fetch records by `record_id` or `page_id`, reading only the frames that contain them. Unknown IDs are skipped."""
        locations_df = (
            self.index()
            .join(ids_df.select(by), by, "left_semi")
            .sortWithinPartitions("bundle", "frame")
        )
        bundles_uri = self._bundles
        return locations_df.mapInArrow(
            lambda batches: _fetch_records(batches, bundles_uri),
            from_arrow_schema(RECORDS_SCHEMA),
        )

    def pages(self) -> DataFrame:
        """Return the archived pages (`page_id`, `url`, `html`), resolving revisits to their original payloads."""
        records_df = self.records()
        responses_df = records_df.where("record_type = 'response'")
        revisits_df = materialized(
            records_df.where("record_type = 'revisit'").drop("payload")
        )
        payloads_df = responses_df.selectExpr(
            "page_id AS refers_to", "payload_digest", "payload"
        )
        join_keys = ["refers_to", "payload_digest"]
        resolved_df = lookup(
            revisits_df,
            payloads_df.dropDuplicates(join_keys),
            join_keys,
            spread_by=["page_id"],
        )
        return responses_df.unionByName(resolved_df).selectExpr(
            "page_id", "url", "CAST(payload AS STRING) AS html"
        )


def _find_revisits(payloads_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Map each page with a duplicate payload to the page it `refers_to`, comparing digests only."""
    eligible_df = payloads_df.where(
        f"page_id IS NOT NULL AND payload_bytes >= {layout.least_revisit_bytes}"
    )
    digests_df = materialized(eligible_df.select("page_id", "payload_digest"))
    id_ranges_df = digests_df.groupBy("payload_digest").agg(
        *aliased_columns(refers_to="min(page_id)", last="max(page_id)")
    )
    duplicate_digests_df = id_ranges_df.where("refers_to < last").drop("last")
    duplicates_df = lookup(
        digests_df,
        duplicate_digests_df,
        ["payload_digest"],
        spread_by=["page_id"],
        how="inner",
    )
    return materialized(duplicates_df.where("page_id > refers_to").distinct())


def _write(
    batches: Iterator[pa.RecordBatch],
    bundles_uri: str,
    layout: ArchiveLayout,
    warc_date: str,
) -> Iterator[pa.RecordBatch]:
    pages = iter_rows(batches)
    for first_page in pages:
        writer = BundleWriter(layout.frame_bytes, layout.compression_level)
        entries = []
        for page in chain([first_page], pages):
            page["record_id"] = record_id(page["page_id"], page["payload_digest"])
            record = format_record(page, warc_date)
            entries.append(
                (page["record_id"], page["page_id"], *writer.add(record), len(record))
            )
            if writer.stored_bytes >= layout.bundle_bytes:
                break
        record_ids, page_ids, *location_columns = zip(*entries)
        bundle_name = _write_bundle(writer.finish(), bundles_uri)
        yield pa.record_batch(
            [record_ids, page_ids, [bundle_name] * len(entries), *location_columns],
            schema=INDEX_SCHEMA,
        )


def _write_bundle(content: bytearray, bundles_uri: str) -> str:
    file_system, folder = FileSystem.from_uri(bundles_uri)
    file_system.create_dir(folder)
    bundle_name = f"{TaskContext.get().partitionId():05}-{xxhash.xxh3_128_hexdigest(content)}.warc.zst"
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{folder}/{bundle_name}")
    return bundle_name


def _scan(
    batches: Iterator[pa.RecordBatch], bundles_uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(bundles_uri)
    for split in iter_rows(batches):
        with file_system.open_input_file(f"{folder}/{split['bundle']}") as bundle:
            for frame in read_seek_table(bundle)[split["first_frame"] :][
                :FRAMES_PER_READ
            ]:
                yield pa.RecordBatch.from_pylist(
                    list(parse_records(read_frame(bundle, frame))), RECORDS_SCHEMA
                )


def _fetch_records(
    batches: Iterator[pa.RecordBatch], bundles_uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(bundles_uri)
    for bundle_name, locations in groupby(iter_rows(batches), itemgetter("bundle")):
        with file_system.open_input_file(f"{folder}/{bundle_name}") as bundle:
            for records in batched(
                _read_records_at(bundle, locations), _FETCH_BATCH_SIZE
            ):
                yield pa.RecordBatch.from_pylist(list(records), RECORDS_SCHEMA)


def _read_records_at(
    bundle: pa.NativeFile, locations: Iterator[dict]
) -> Iterator[dict]:
    frames = read_seek_table(bundle)
    for frame_index, frame_locations in groupby(locations, itemgetter("frame")):
        content = read_frame(bundle, frames[frame_index])
        for location in frame_locations:
            yield from parse_records(
                content[location["offset"] : location["offset"] + location["length"]]
            )
