"""Test BPE encoding and decoding against the `tokenizers` library, using the vocabularies in TOKENIZER_DIR."""

from __future__ import annotations

import hashlib
import json
import os
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelmart.llm import bpe
from parcelmart.llm.bpe import Codec, Vocabulary
from parcelmart.llm.merging import MAX_SHORT_WORD_LENGTH
from parcelmart.llm.queries import VOCABULARY_FILE, token_round_trip
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.records import create_df, values

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "\u0301",
    "aa",
    "12",
]


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, BYTE_VOCABULARY_FILE])
def assert_like_the_library(request):
    definition = tokenizer_path(request.param).read_text(encoding="utf-8")
    codec = Codec(definition)
    tokenizer = Tokenizer.from_str(definition)

    def assert_matches_reference(texts: list[str]) -> None:
        encoded = codec.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoded.to_pylist() == expected
        assert codec.decode(encoded).to_pylist() == [
            tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
        ]

    return assert_matches_reference


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=6), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_arbitrary_texts_match_reference(assert_like_the_library, texts):
    assert_like_the_library(texts)


def test_printable_character_classes_match_reference(assert_like_the_library):
    assert_like_the_library(
        [" ".join(f"a{c}!" for c in map(chr, range(sys.maxunicode)) if c.isprintable())]
    )


def test_words_around_short_word_limit_match_reference(assert_like_the_library):
    long_word = "".join(words(30_000, 1))
    lengths = [*range(MAX_SHORT_WORD_LENGTH - 1, MAX_SHORT_WORD_LENGTH + 3), 100_000]
    assert_like_the_library(
        [
            word[:length]
            for word in (long_word, "a" * 100_000, "-=" * 50_000)
            for length in lengths
        ]
    )


def test_full_chunk_cache_does_not_change_output(assert_like_the_library, monkeypatch):
    monkeypatch.setattr(bpe, "_KNOWN_CHUNKS", 50)
    for seed in (1, 2, 1):
        assert_like_the_library([generate_text(40, seed), generate_text(200, 3)])


def test_rejects_unsupported_vocabulary():
    definition = json.loads(tokenizer_path(VOCABULARY_FILE).read_text(encoding="utf-8"))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-pair"):
        Codec(json.dumps(definition))


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = Vocabulary(spark, tokenizer_path(BYTE_VOCABULARY_FILE))
    texts = [None, "", " a\r\n\t😀 <|endoftext|>"]
    docs = documents(spark, enumerate(texts)).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    assert values(vocabulary.decode(vocabulary.encode(docs)), "text", "decoded") == [
        (t, t or "") for t in texts
    ]
    invalid_ids = create_df(
        spark, "token_ids array<long>", [(None,), ([64, None, -1, 10**12, 65],)]
    )
    assert values(vocabulary.decode(invalid_ids), "decoded") == ["", "ab"]


def test_token_round_trip_handles_edge_case_rows(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(VOCABULARY_FILE)))

    def compute_count_and_digests(text: str | None) -> tuple:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    rows = [
        (None, "No id"),
        (1, None),
        (2, ""),
        (3, "Twice"),
        (3, "Twice"),
        (4, generate_text(100_000, 1)),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert values(token_round_trip(spark, str(tmp_path))) == [
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in rows
    ]
