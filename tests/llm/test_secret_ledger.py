"""Test secret detection and incremental scanning. All credentials are fake and grant no access."""

from __future__ import annotations

import hashlib

import pytest

from parcelmart.llm.queries import secret_spans
from parcelmart.llm.secret_ledger import SecretLedger
from parcelmart.llm.secret_rules import DEFAULT_RULES, GENERAL_RULES, SecretRule
from parcelmart.storage import files
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.records import create_df, values

VERSIONS_SCHEMA = "path string, version int, text string"
LEAKED_SECRET = "password=made-up"
HISTORY = [
    ("a", 1, LEAKED_SECRET),
    ("a", 2, "pin 1234"),
    ("a", 3, LEAKED_SECRET),
    ("copy of a", 1, LEAKED_SECRET),
    ("b", 1, None),
]
LONG_TEXT = generate_text(200_000, 1)

CASES = {
    "": "",
    f"😀 API_KEY\" : '{'a' * 24}'": "assign:2:38,hex:14:38",
    "token=12345 token=123456": "assign:12:24",
    "secret: token: made-up-value": "",
    "\N{LATIN SMALL LETTER LONG S}ecret=made-up to\N{KELVIN SIGN}en=made-up": "",
    f"AKIA{'X' * 15} AKIA{'0' * 24}": "access:20:48,hex:24:48",
    f"{'f' * 23} {'F' * 24}": "",
    f"{LONG_TEXT} {LEAKED_SECRET}": f"assign:{len(LONG_TEXT) + 1}:{len(LONG_TEXT) + 17}",
    "postgres://user:made-up@db.example.org": "url_password:8:24",
    f"ghp_{'x' * 36}": "service_token:0:40",
    f"Authorization: Bearer eyJ{'x' * 8}.eyJ{'x' * 8}.x": "authorization:0:47,web_token:22:47",
    "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----.": "private_key:0:72",
}


def test_report_lists_and_hashes_spans(spark, tmp_path):
    rows = [*enumerate(CASES), (None, LEAKED_SECRET), (-1, None), (-1, None)]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = secret_spans(spark, str(tmp_path))
    assert values(report_df, "doc_id", "spans") == [
        (None, "assign:0:16"),
        (-1, ""),
        (-1, ""),
        *enumerate(CASES.values()),
    ]
    for row in report_df.collect():
        general_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        )
        assert row.base_sha256 == hashlib.sha256(general_spans.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(general_spans.count, ("assign", "access", "hex"))
        )


@pytest.mark.usefixtures("as_at_scale")
def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(rules, rows) -> tuple:
        result = SecretLedger(spark, str(tmp_path), rules).scan(
            create_df(spark, VERSIONS_SCHEMA, rows)
        )
        return (
            result.scanned_blobs,
            result.scanned_pairs,
            values(result.findings.where("size(spans) > 0"), "path", "version"),
        )

    leaks = [("a", 1), ("a", 3), ("copy of a", 1)]
    assert scan(GENERAL_RULES, HISTORY) == (3, 9, leaks)
    assert scan(
        GENERAL_RULES, [*HISTORY, ("moved", 1, LEAKED_SECRET), ("b", 2, "new")]
    ) == (1, 3, [*leaks, ("moved", 1)])
    assert scan([*GENERAL_RULES, SecretRule("pin", r"pin \d{4}")], HISTORY) == (
        3,
        3,
        sorted([*leaks, ("a", 2)]),
    )
    assert scan([SecretRule("pin", r"pin \d{6}"), *GENERAL_RULES], HISTORY) == (
        3,
        3,
        leaks,
    )
    assert scan(GENERAL_RULES, HISTORY) == (0, 0, leaks)


@pytest.mark.parametrize("copies", [1, 3])
def test_ledger_has_one_entry_per_distinct_blob(spark, tmp_path, copies):
    ledger = SecretLedger(spark, str(tmp_path))
    rows = [("a", 1, LEAKED_SECRET), ("a", 2, "clean"), (None, None, None)]
    versions_df = create_df(spark, VERSIONS_SCHEMA, rows * copies)
    first_scan = ledger.scan(versions_df)
    second_scan = ledger.scan(versions_df)
    assert (
        first_scan.scanned_blobs,
        second_scan.scanned_blobs,
        ledger.entries().count(),
    ) == (3, 0, 3)
    assert (
        values(second_scan.findings.where("size(spans) > 0"), "path", "version")
        == [("a", 1)] * copies
    )


def test_rescans_when_success_marker_is_missing(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    versions_df = create_df(spark, VERSIONS_SCHEMA, HISTORY)
    ledger.scan(versions_df)
    next(tmp_path.glob(f"*/{files.SUCCESS_MARKER}")).unlink()
    assert ledger.scan(versions_df).scanned_pairs == 3 * len(DEFAULT_RULES)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, tmp_path):
    rows = [
        (1, f"é token={'a' * 30} and {LEAKED_SECRET}!"),
        (2, "clean"),
        (2, LEAKED_SECRET),
        (2, LEAKED_SECRET),
        (None, LEAKED_SECRET),
        (3, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    redacted_df = SecretLedger(spark, str(tmp_path)).redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes and values(
        redacted_df.drop("text")
    ) == values(docs_df.drop("text"))
    assert values(redacted_df, "doc_id", "text") == [
        (None, "[REDACTED]"),
        (1, "é [REDACTED] and [REDACTED]!"),
        *[(2, "[REDACTED]")] * 2,
        (2, "clean"),
        (3, None),
    ]
