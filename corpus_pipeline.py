"""Build a training sequence packing plan from raw documents: filter, deduplicate, redact secrets, pack.

Each stage takes the Spark session, the output of the previous stage, and the corpus table directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from parcelmart.llm.near_duplicates import remove_near_duplicates
from parcelmart.llm.packing import pack_documents
from parcelmart.llm.quality import fit_line_model, filter_by_quality
from parcelmart.llm.queries import (
    read_corpus_table,
    load_default_vocabulary,
    build_packing_items,
)
from parcelmart.llm.secret_ledger import SecretLedger
from parcelmart.llm.spans import REDACTION_MARKER
from parcelmart.storage.scratch import scratch_scope, work_folder


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Filter out documents that are too short, too repetitive or mostly boilerplate, including null and empty text."""
    return filter_by_quality(
        docs, fit_line_model(docs, read_corpus_table(spark, corpus_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id. All rows with a null id are kept."""
    return remove_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace secrets with a marker and update `n_chars`. No rows are dropped; rows without secrets are unchanged."""
    redacted = SecretLedger(spark, work_folder(spark)).redact(docs)
    length = when(col("text").contains(REDACTION_MARKER), F.length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Assign each document's tokens a position in a sequence. Documents with no tokens are returned unassigned."""
    return pack_documents(build_packing_items(docs, load_default_vocabulary(spark)))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to Parquet and cleaning up its scratch space."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    output_dir = work_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, corpus_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
