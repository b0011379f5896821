"""Helpers for building small test corpora. All words, names, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from tests.records import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "id row lot blob spans kept class_id count hub buckets digest verdict n_words mentions link place calls"
    " payload refers_to shard piece length vector codes component rank json"
).split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(count)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate a one-line sentence of `num_words` random words. Different seeds share no shingles."""
    return " ".join(words(num_words, seed)).capitalize() + "."


def apply_edits(text: str, num_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for word in words(num_edits, -seed - 1_000):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    doc_rows = [
        (doc_id, text, "en", f"source {doc_id}", None if text is None else len(text))
        for doc_id, text in rows
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, doc_rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))
