"""Run the operators with default settings on a folder of corpus tables. Each returns one auditable row per input.

documents   doc_id, text, lang, source, n_chars      pages        page_id, url, html
labels      doc_id, quality                          embeddings   vec_id, embedding
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from parcelmart.llm.bpe import Codec, Vocabulary
from parcelmart.llm.identifiers import KINDS
from parcelmart.llm.main_text import extract_main_text
from parcelmart.llm.near_duplicates import cluster_near_duplicates
from parcelmart.llm.packing import pack_documents
from parcelmart.llm.personal_data import find_personal_data
from parcelmart.llm.quality import fit_line_model, score_documents
from parcelmart.llm.secret_ledger import SecretLedger
from parcelmart.llm.secret_rules import GENERAL_RULES
from parcelmart.llm.similar_vectors import vector_components
from parcelmart.llm.warc import WarcArchive
from parcelmart.llm.workers import batch_udf
from parcelmart.storage.scratch import work_folder

VOCABULARY_FILE = "word_bpe_49k.json"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), marked AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER same_payload, page_id) END AS refers_to
    FROM payloads
    WINDOW same_payload AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked
"""


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def load_default_vocabulary(
    spark: SparkSession, folder: str | None = None
) -> Vocabulary:
    """Load the word vocabulary from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary(
        spark, Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC and read them back, recomputing each response's size and digest from its payload."""
    archive = WarcArchive(spark, work_folder(spark))
    archive.write(read_corpus_table(spark, folder, "pages"))
    return archive.records().selectExpr(
        "page_id",
        "coalesce(length(payload), payload_bytes) AS payload_bytes",
        "coalesce(sha2(payload, 256), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, plus counts by kind and a digest of the rule-based spans."""
    findings = find_personal_data(
        read_corpus_table(spark, folder, "documents")
    ).documents

    def sort_by_kind(spans: Column) -> Column:
        return concat(
            *(sort_array(_filter_spans_by_kind(spans, [kind])) for kind in KINDS)
        )

    spans = sort_by_kind(concat("rule_spans", "learned_spans"))
    report_columns = _span_report_columns(KINDS, sort_by_kind(col("rule_spans")), spans)
    return findings.select(
        "doc_id", *report_columns, size("learned_spans").cast("long").alias("n_learned")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, content share and `kept` flag, using a line model trained on the labels."""
    docs = read_corpus_table(spark, folder, "documents")
    return score_documents(
        docs, fit_line_model(docs, read_corpus_table(spark, folder, "labels"))
    ).drop("content_lines")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document's tokens in the training sequences."""
    return pack_documents(
        build_packing_items(
            read_corpus_table(spark, folder, "documents"),
            load_default_vocabulary(spark),
        )
    )


def build_packing_items(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build the input for `pack_documents`. Documents with identical tokens share a duplicate cluster."""
    summary_udf = batch_udf(
        docs.sparkSession,
        lambda ids: _summarize_token_ids(ids).to_struct_array(),
        "n_tokens long, ids_sha256 string",
    )
    items = docs.select("doc_id", "source", summary_udf(vocabulary.ids()).alias("ids"))
    return items.selectExpr(
        "doc_id", "ids.n_tokens", "source", "left(ids.ids_sha256, 32) AS cluster"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, plus counts by kind and a digest of those found by the general rules."""
    scan = SecretLedger(spark, work_folder(spark)).scan(
        read_corpus_table(spark, folder, "documents"), ["doc_id"]
    )
    kinds = [rule.kind for rule in GENERAL_RULES]
    return scan.findings.select(
        "doc_id",
        *_span_report_columns(
            kinds, _filter_spans_by_kind(col("spans"), kinds), col("spans")
        ),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-neighbour count and connected component."""
    return vector_components(read_corpus_table(spark, folder, "embeddings"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary(spark)
    summary_udf = vocabulary.with_codec(
        _round_trip, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    docs = read_corpus_table(spark, folder, "documents")
    return docs.select("doc_id", summary_udf(vocabulary.ids()).alias("digests")).select(
        "doc_id", "digests.*"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS LONG) AS n_chars"
    )


def _filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _span_report_columns(
    kinds: Sequence[str], base_spans: Column, all_spans: Column
) -> list[Column]:
    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    counts = [
        size(_filter_spans_by_kind(base_spans, [kind])).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]
    return [
        *counts,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]


def _summarize_token_ids(ids: pa.ListArray) -> pa.RecordBatch:
    lengths = pc.list_value_length(ids).cast(pa.int64())
    ids_per_doc = np.split(ids.flatten().to_numpy().astype("<u4"), np.cumsum(lengths))[
        :-1
    ]
    return pa.record_batch({"n_tokens": lengths, "ids_sha256": _sha256(ids_per_doc)})


def _round_trip(codec: Codec, ids: pa.ListArray) -> pa.StructArray:
    decoded_digests = _sha256(codec.decode(ids).cast(pa.binary()).to_pylist())
    return (
        _summarize_token_ids(ids)
        .append_column("decoded_sha256", decoded_digests)
        .to_struct_array()
    )


def _sha256(contents: Iterable) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )


REPORTS = {
    report.__name__: report
    for report in (
        archived_pages,
        page_texts,
        document_quality,
        near_duplicate_documents,
        near_duplicate_vectors,
        personal_data_spans,
        secret_spans,
        token_round_trip,
        packed_documents,
    )
}
