"""Bloom filter prefiltering to isolate a few candidate rows without shuffling the full dataset.

Each key sets two bits in a bounded-size Bloom filter, which is broadcast. Rows that fail the filter cannot match
any key and are not shuffled. The remaining candidates are shuffled and checked exactly, so a saturated filter
increases the shuffle size but never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from parcelmart.functions.columns import aliased_columns
from parcelmart.operators.dedup import first_per_key
from parcelmart.operators.lookup import fits_broadcast, key_hash
from parcelmart.storage.scratch import materialized, measured

# Bloom filter size in 64-bit words.
SCREEN_WORDS = 1 << 19


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `keys`, comparing on its columns."""
    if fits_broadcast(rows):
        return rows, rows.limit(0)
    hash_expr = key_hash(*keys.columns)
    return _split_by_bloom_filter(rows, hash_expr, _build_bloom_filter(keys, hash_expr))


def split_possible_duplicates(
    rows: DataFrame, key: Sequence[str], also: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates by `key` and definitely unique rows. Keys in `also` count as duplicates."""
    if fits_broadcast(rows):
        return rows, rows.limit(0)
    hashes = _duplicate_key_hashes(rows, key)
    if also is not None:
        hashes = hashes.union(also.selectExpr(key_hash(*key)))
    return _split_by_bloom_filter(
        rows, key_hash(*key), materialized(_build_bloom_filter(hashes, "_hash"))
    )


def first_per_key_in_place(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `first_per_key`, shuffling only possible duplicates. Suits wide rows that are cheap to rescan."""
    if fits_broadcast(rows):
        return first_per_key(rows, key, order)
    bloom_filter, metrics = measured(
        _build_bloom_filter(_duplicate_key_hashes(rows, key), "_hash")
    )
    if not metrics["rows"]:
        return rows
    possible_duplicates, unique_rows = _split_by_bloom_filter(
        rows, key_hash(*key), bloom_filter
    )
    return unique_rows.unionByName(first_per_key(possible_duplicates, key, order))


def _duplicate_key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(*aliased_columns(_hash=key_hash(*key)))
        .count()
        .where("count > 1")
        .select("_hash")
    )


def _bloom_word_index(hash_expr: str) -> str:
    return f"pmod(shiftright({hash_expr}, 12), {SCREEN_WORDS})"


def _bloom_bit_mask(hash_expr: str) -> str:
    return f"(shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int(shiftright({hash_expr}, 6) & 63)))"


def _build_bloom_filter(keys: DataFrame, hash_expr: str) -> DataFrame:
    return keys.groupBy(*aliased_columns(_word=_bloom_word_index(hash_expr))).agg(
        *aliased_columns(_set=f"bit_or({_bloom_bit_mask(hash_expr)})")
    )


def _split_by_bloom_filter(
    rows: DataFrame, hash_expr: str, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    joined = rows.join(
        broadcast(bloom_filter), expr(f"{_bloom_word_index(hash_expr)} = _word"), "left"
    )
    unset_bits = f"({_bloom_bit_mask(hash_expr)} & ~coalesce(_set, 0L))"
    return joined.where(f"{unset_bits} = 0").drop(*bloom_filter.columns), joined.where(
        f"{unset_bits} <> 0"
    ).drop(*bloom_filter.columns)
