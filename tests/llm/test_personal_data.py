"""Test PII rules against reference regexes, and pattern bootstrapping. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmart.llm.identifiers import find_mentions
from parcelmart.llm.personal_data import BootstrapConfig, find_personal_data
from parcelmart.llm.queries import personal_data_spans
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.records import create_df, values


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(number: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(number))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    " ",
    "-",
    "+",
    "(",
    "\n",
    "é",
    "٣",
    "0",
    "1.",
    "255",
    "256",
    "4111111111111111",
]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert sorted(
        (m["kind"], m["start"], m["end"]) for m in find_mentions(text) if m["kind"]
    ) == sorted(expected)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "a-", "1:"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert "email" in [
        mention["kind"]
        for mention in find_mentions(unit * 200_000 + " 9 x@example.org")
    ]


def collect_detected_values(docs_df, **options) -> list[tuple[str, str]]:
    detections_df = find_personal_data(docs_df, **options).documents.join(
        docs_df, "doc_id"
    )
    spans_df = detections_df.selectExpr("text", "inline(learned_spans)")
    return values(
        spans_df.selectExpr(
            "kind", "substr(text, start + 1, end - start) AS value"
        ).distinct()
    )


def test_each_bootstrap_pass_discovers_new_identifiers(spark):
    national_numbers = [f"020 7946 09{n:02}" for n in range(10)]
    texts = [
        *(f"Please ring us on +44 20 7946 0{n:03} today." for n in range(60)),
        *(f"Please ring us on {number} today." for number in national_numbers),
        *(
            f"Our hotline {number} never sleeps."
            for number in [*national_numbers, "(0113) 496-0123"]
        ),
        *(f"Write to user{n}@example.org soon." for n in range(10)),
        "Write to ann [at] example [dot] org soon.",
        *(f"Parcel number {n}0000{n} weighs 1234567 grams." for n in range(30)),
        *["Copies vouch for +1 202 555 0100 only once."] * 50,
        "Copies vouch for 555-0199 only once.",
    ]
    docs_df = documents(spark, enumerate(texts))
    first_pass = [
        ("email", "ann [at] example [dot] org"),
        *(("phone", number) for number in national_numbers),
    ]
    assert (
        collect_detected_values(docs_df, bootstrap=BootstrapConfig(passes=1))
        == first_pass
    )
    assert collect_detected_values(docs_df) == sorted(
        [*first_pass, ("phone", "(0113) 496-0123")]
    )


def test_learns_new_identifier_kind_from_custom_seeds(spark):
    docs_df = documents(
        spark, [(n, f"Her passport X{n}00421 expired.") for n in range(9)]
    )
    seeds_df = create_df(
        spark,
        "kind string, value string",
        [*(("passport", f"x{n}00421") for n in range(8)), (None, None)],
    )
    assert collect_detected_values(docs_df, seeds=seeds_df) == [
        ("passport", f"X{n}00421") for n in range(9)
    ]


def test_report_handles_edge_case_rows(spark, tmp_path):
    mixed_pii_text = "😀 +1 (202) 555-0100, 4111 1111 1111 1111; 10.0.0.1 a@example.org"
    long_text = generate_text(200_000, 1)
    rows = [
        (1, mixed_pii_text),
        (1, mixed_pii_text),
        (None, "b@example.org"),
        (2, None),
        (3, ""),
        (4, f"{long_text}\n10.0.0.2"),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = personal_data_spans(spark, str(tmp_path))
    expected_spans = "email:51:64,ip:42:50,card:21:40,phone:2:19"
    assert values(
        report_df, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "spans"
    ) == [
        (None, 1, 0, 0, 0, "email:0:13"),
        *[(1, 1, 1, 1, 1, expected_spans)] * 2,
        (2, 0, 0, 0, 0, ""),
        (3, 0, 0, 0, 0, ""),
        (4, 0, 1, 0, 0, f"ip:{len(long_text) + 1}:{len(long_text) + 9}"),
    ]
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in report_df.collect()
    )
