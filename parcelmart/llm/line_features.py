"""Extract per-line features that distinguish prose from boilerplate in a batch of texts."""

from __future__ import annotations

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
SENTENCE_END_PATTERN = r"""[.!?:;…。！？।؟]["'”’»)\]]*\s*$"""

_CLASSES = (
    _OTHER,
    _SPACE,
    _LETTER,
    _CAPITAL,
    _DIGIT,
    _SYMBOL,
    _EXCLAMATION,
    _PUNCTUATION,
) = range(8)

FEATURES = (
    "bias",
    "shortness",
    "fragment",
    "symbols",
    "capitals",
    "exclamations",
    "digits",
    "other_characters",
    "duplicate",
    "repeated_words",
)


class LineFeatures(NamedTuple):
    """Parallel arrays with one entry per non-blank line, in order. `text_number` is the text's index in the batch."""

    text_number: np.ndarray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    is_duplicate: np.ndarray
    repeated_words: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute features for each non-blank line, splitting words on ASCII whitespace.

    The `FEATURES` are language-independent ratios. They are scaled by the logarithm of the line's
    word count, so that a long paragraph is not outweighed by adjacent short lines.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(lines_by_text.flatten())
    has_word = pc.not_equal(trimmed, "")
    lines = lines_by_text.flatten().filter(has_word)
    trimmed = trimmed.filter(has_word)
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()

    words = pc.ascii_split_whitespace(trimmed)
    line_indices = pc.list_parent_indices(words).to_numpy()
    word_count = pc.list_value_length(words).to_numpy()
    is_repeated = _repeated_trigram_mask(
        _factorize(words.flatten()), text_indices[line_indices]
    )
    repeated_words = np.bincount(line_indices[is_repeated], minlength=len(lines))
    is_duplicate = (
        pd.Series(_factorize_pairs(text_indices, _factorize(lines)))
        .duplicated()
        .to_numpy()
    )

    counts = _count_char_classes(trimmed)
    word_chars = counts.sum(axis=0) - counts[_SPACE]
    ends_sentence = pc.match_substring_regex(trimmed, SENTENCE_END_PATTERN).to_numpy(
        zero_copy_only=False
    )
    shortness = np.exp(-word_chars / 40)
    features = [
        np.ones(len(lines)),
        shortness,
        shortness * ~ends_sentence,
        np.minimum(2 * counts[_SYMBOL] / word_count, 1),
        counts[_CAPITAL] / (counts[_CAPITAL] + counts[_LETTER] + 3),
        np.minimum(counts[_EXCLAMATION] / word_count, 1),
        counts[_DIGIT] / word_chars,
        counts[_OTHER] / word_chars,
        is_duplicate,
        repeated_words / word_count,
    ]
    scaled = np.column_stack(features) * np.log2(2 + word_count)[:, None] / 4
    return LineFeatures(
        text_indices,
        word_count,
        word_chars,
        counts[_SYMBOL],
        is_duplicate,
        repeated_words,
        scaled,
    )


def _factorize(strings: pa.Array) -> np.ndarray:
    """Encode strings as integer codes, with one code per distinct value."""
    return pc.dictionary_encode(strings).indices.to_numpy()


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Apply `_factorize` to pairs of integer codes."""
    return _factorize(pa.array(first.astype(np.int64) << 32 | second))


def _repeated_trigram_mask(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    trigrams = _factorize_pairs(
        _factorize_pairs(text_indices[:-2], word_ids[:-2]),
        _factorize_pairs(word_ids[1:-1], word_ids[2:]),
    )
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    repeated_starts = starts[np.bincount(trigrams[starts])[trigrams[starts]] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[
        np.concatenate([repeated_starts, repeated_starts + 1, repeated_starts + 2])
    ] = True
    return mask


def _count_char_classes(lines: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per line."""
    code_points = np.frombuffer(
        "".join(lines.to_pylist()).encode("utf-32-le"), np.uint32
    )
    flat_indices = np.repeat(
        np.arange(len(lines)) * len(_CLASSES), pc.utf8_length(lines).to_numpy()
    )
    flat_indices += _build_char_class_table()[code_points]
    return (
        np.bincount(flat_indices, minlength=len(lines) * len(_CLASSES))
        .reshape(-1, len(_CLASSES))
        .T
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map code points to character classes. Those outside the Basic Multilingual Plane (e.g. emoji) map to `_OTHER`."""
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    characters = np.arange(0x10000, dtype=np.uint32).view("U1")
    for char_class, predicate in (
        (_LETTER, np.char.isalpha),
        (_CAPITAL, np.char.isupper),
        (_DIGIT, np.char.isdigit),
    ):
        table[np.flatnonzero(predicate(characters))] = char_class
    for char_class, members in (
        (_SPACE, SPACES),
        (_SYMBOL, SYMBOLS),
        (_EXCLAMATION, "!"),
        (_PUNCTUATION, ".,;:?'\"()-"),
    ):
        table[list(map(ord, members))] = char_class
    return table
