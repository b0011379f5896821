"""Incremental secret scanning across file versions, deduplicated by content hash.

Each text is a blob identified by its SHA-256. The ledger records which rule versions have scanned which blobs
and the offsets of their matches, never the secrets themselves. Each scan writes a new directory that is only
read once it has a success marker, so an interrupted scan is safe to rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    collect_set,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from parcelmart.functions.columns import aliased_columns
from parcelmart.llm.secret_rules import DEFAULT_RULES, SecretRule
from parcelmart.llm.spans import redact_spans
from parcelmart.llm.workers import batch_udf, text_or_empty
from parcelmart.operators.lookup import lookup, prune_history
from parcelmart.session import empty_frame
from parcelmart.storage import files
from parcelmart.storage.scratch import materialized, measured

_FINDINGS_SCHEMA = "array<struct<rule_version: string, start: long, end: long>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"rule_version": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_SCHEMA}"


class ScanResult(NamedTuple):
    """Findings for all input versions, with counts of the newly scanned blobs and (blob, rule) pairs."""

    findings: DataFrame
    scanned_blobs: int
    scanned_pairs: int


class SecretLedger:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = tuple(rules)

    def entries(self) -> DataFrame:
        """Read the ledger, with one row per blob per completed scan."""
        markers = files.glob_paths(
            self.spark, self.folder, f"scan-*/{files.SUCCESS_MARKER}"
        )
        if not markers:
            return empty_frame(self.spark, LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(
            *(marker.rpartition("/")[0] for marker in markers)
        )

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("path", "version"),
        text_column: str = "text",
    ) -> ScanResult:
        """Update the ledger with `versions` and return the `keys`, `blob` and `spans` of each version.

        Spans are sorted by start offset, then by rule. Each input row produces one output row, even with null
        or duplicate keys. Null text is treated as an empty blob, and other columns are ignored.
        """
        text = text_or_empty(text_column)
        hashed = versions.select(struct(*keys).alias("place"), text.alias("text"))
        hashed = hashed.select(
            "*",
            _content_hash(col("text")).alias("blob"),
            xxhash64("place").alias("lot"),
        )
        blob_refs, input_metrics = measured(hashed.drop("text"))
        pending, pending_metrics = measured(
            self._unseen(blob_refs), pairs="coalesce(sum(size(rules)), 0)"
        )
        if 0 < pending_metrics["pairs"] == input_metrics["rows"] * len(self.rules):
            # Every text is new and unique, as in a deduplicated corpus, so scan without a shuffle.
            self._record(hashed.withColumn("rules", self._every_rule()))
        elif pending_metrics["pairs"]:
            # `lot` salts the join key: it selects one copy of each blob and keeps duplicates from skewing its task.
            self._record(
                hashed.drop("place")
                .join(pending, ["blob", "lot"])
                .dropDuplicates(["blob", "lot"])
            )
        with_spans = lookup(
            blob_refs, materialized(self._spans()), ["blob"], spread_by=["lot"]
        )
        findings = with_spans.selectExpr(
            "place.*", "blob", "coalesce(spans, array()) AS spans"
        )
        return ScanResult(findings, pending_metrics["rows"], pending_metrics["pairs"])

    def redact(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Replace each secret with a redaction marker. All rows, columns and other text, including nulls, are preserved."""
        findings = self.scan(docs, keys, text_column).findings.where("size(spans) > 0")
        findings = findings.select(
            xxhash64(*keys).alias("lot"), "blob", "spans"
        ).dropDuplicates(["lot", "blob"])
        keyed_docs = docs.select(
            xxhash64(*keys).alias("lot"),
            _content_hash(text_or_empty(text_column)).alias("blob"),
            struct("*").alias("row"),
        )
        # Findings grow with the corpus, and a shuffle hash join avoids sorting the texts.
        keyed_docs = keyed_docs.join(
            findings.hint("shuffle_hash"), ["lot", "blob"], "left"
        )
        redacted = redact_spans(self.spark, col("row")[text_column], col("spans"))
        return keyed_docs.select(
            [
                (redacted if name == text_column else col("row")[name]).alias(name)
                for name in docs.columns
            ]
        )

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules]).cast("array<string>")

    def _every_rule(self) -> Column:
        return lit(list(range(len(self.rules)))).cast("array<int>")

    def _rule_number(self, version: Column) -> Column:
        """Return the index of a rule version in the active rules, or -1 if it is absent."""
        return (array_position(self._versions(), version) - 1).cast("int")

    def _unseen(self, blob_refs: DataFrame) -> DataFrame:
        """Return each blob to scan, with the indices of its pending `rules` and the minimum `lot` of its copies."""
        history = prune_history(self.entries(), blob_refs, "blob")
        scanned = history.select(
            "blob",
            transform("rule_versions", lambda v: self._rule_number(v)).alias("done"),
        )
        blobs = (
            blob_refs.select("blob", "lot")
            .unionByName(scanned, allowMissingColumns=True)
            .groupBy("blob")
        )
        blobs = blobs.agg(
            *aliased_columns(lot="min(lot)", done="flatten(collect_set(done))")
        ).where("lot IS NOT NULL")
        pending_rules = array_except(self._every_rule(), "done")
        return blobs.select("blob", "lot", pending_rules.alias("rules")).where(
            "size(rules) > 0"
        )

    def _record(self, blobs: DataFrame) -> None:
        rules = self.rules
        scan_udf = batch_udf(
            self.spark,
            lambda texts, rule_indices: _scan_texts(texts, rule_indices, rules),
            _FINDINGS_SCHEMA,
        )
        entries = blobs.select(
            "blob",
            transform("rules", lambda rule_index: self._versions()[rule_index]).alias(
                "rule_versions"
            ),
            scan_udf("text", "rules").alias("findings"),
        )
        files.overwrite(entries, f"{self.folder}/scan-{uuid.uuid4().hex}")

    def _spans(self) -> DataFrame:
        """Return the spans matched by the active rules, grouped by blob. Retired rule versions are excluded."""
        findings = self.entries().selectExpr("blob", "inline(findings)")
        findings = findings.withColumn(
            "rule", self._rule_number(col("rule_version"))
        ).where("rule >= 0")
        kinds = lit([rule.kind for rule in self.rules]).cast("array<string>")
        sorted_matches = sort_array(collect_set(struct("start", "rule", "end")))
        spans = transform(
            sorted_matches,
            lambda s: struct(
                kinds[s.rule].alias("kind"), s.start.alias("start"), s.end.alias("end")
            ),
        )
        return findings.groupBy("blob").agg(spans.alias("spans"))


def _content_hash(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _scan_texts(
    texts: pa.Array, rule_indices: pa.ListArray, rules: Sequence[SecretRule]
) -> pa.ListArray:
    """Find secrets in each text. Most have none, so prefilter with native RE2 before locating spans in Python."""
    findings = [[] for _ in range(len(texts))]
    parent_rows = pc.list_parent_indices(rule_indices).to_numpy()
    flat_rule_indices = rule_indices.flatten().to_numpy()
    for rule_index in np.unique(flat_rule_indices):
        rule, rows = rules[rule_index], parent_rows[flat_rule_indices == rule_index]
        has_match = pc.match_substring_regex(texts.take(rows), rule.pattern).to_numpy(
            zero_copy_only=False
        )
        version = rule.version
        for row in rows[has_match]:
            findings[row] += [
                (version, *span) for span in rule.spans(texts[row].as_py())
            ]
    return pa.array(findings, _FINDINGS_ARROW_TYPE)
