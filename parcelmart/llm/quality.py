"""Filter documents by quality, using a conditional random field (CRF) to label each line as content or boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from parcelmart.llm.crf import LinearChainCRF
from parcelmart.llm.line_features import FEATURES, extract_line_features
from parcelmart.llm.workers import list_array, batch_udf, text_or_empty

# Priors before training: positive feature weights favour content, and transitions favour repeating the previous label.
_PRIOR_WEIGHTS = {
    "bias": 4.0,
    "shortness": -2.0,
    "fragment": -5.0,
    "symbols": -8.0,
    "capitals": -6.0,
    "exclamations": -4.0,
    "digits": -6.0,
    "other_characters": -6.0,
    "duplicate": -2.0,
    "repeated_words": -5.0,
}
PRIOR_MODEL = LinearChainCRF(
    np.array([_PRIOR_WEIGHTS[name] for name in FEATURES]),
    np.array([[0.5, -0.5], [-0.5, 0.5]]),
)

_RUN_LINES = 2
_CHAIN_LINES = 16
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, content_lines array<boolean>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that reject short or repetitive texts outright and require a minimum share of content characters."""

    least_words: int = 50
    most_repeated_percent: int = 50
    least_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 2_000
) -> LinearChainCRF:
    """Train the line classifier on documents (`doc_id`, `text`) whose `quality` in `labels` is 1 or 0.

    Up to `sample_size` documents are sampled by id hash. Each contributes up to two consecutive lines, which
    inherit its label. These segments are concatenated into sequences that mix content and boilerplate like real
    pages. Other label values are ignored. Returns `PRIOR_MODEL` if there are too few lines for one sequence.
    """
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", "quality")
        .distinct()
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "quality").limit(
        sample_size
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features_udf = batch_udf(
        docs.sparkSession, _extract_middle_line_features, "array<double>"
    )
    segments = examples.select(
        xxhash64("doc_id").alias("lot"),
        "quality",
        features_udf(text_or_empty("text")).alias("run"),
    )
    segments = (
        segments.distinct()
        .orderBy("lot", "quality", "run")
        .limit(sample_size)
        .collect()
    )

    features = np.array([value for row in segments for value in row.run]).reshape(
        -1, len(FEATURES)
    )
    is_content = np.repeat(
        [int(row.quality) for row in segments],
        [len(row.run) // len(FEATURES) for row in segments],
    )
    line_indices = np.arange(len(features) - len(features) % _CHAIN_LINES).reshape(
        -1, _CHAIN_LINES
    )
    return (
        PRIOR_MODEL.fitted(features[line_indices], is_content[line_indices])
        if len(line_indices)
        else PRIOR_MODEL
    )


def score_documents(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's counts, labels for the lines that contain words, `content_share` and `kept` flag.

    `n_dup_lines` counts lines that duplicate an earlier line, and `n_repeat_words` counts words in repeated
    trigrams. Returns one row per input row, including null and duplicate ids. A null or empty text has zero
    counts and a zero content share, and is not kept. Other columns are ignored.
    """
    result = _quality_result_column(docs, model, thresholds, text_column)
    return docs.select(id_column, result.alias("verdict")).select(
        id_column, "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `score_documents` marks as `kept`, unchanged and without a shuffle."""
    return docs.where(
        _quality_result_column(docs, model, thresholds, text_column)["kept"]
    )


def _quality_result_column(
    docs: DataFrame,
    model: LinearChainCRF,
    thresholds: QualityThresholds,
    text_column: str,
) -> Column:
    score_udf = batch_udf(
        docs.sparkSession,
        lambda texts: _score_batch(texts, model, thresholds),
        _QUALITY_RESULT_SCHEMA,
    )
    return score_udf(text_or_empty(text_column))


def _score_batch(
    texts: pa.Array, model: LinearChainCRF, thresholds: QualityThresholds
) -> pa.StructArray:
    lines = extract_line_features(texts)
    line_counts = np.bincount(lines.text_number, minlength=len(texts))
    sequences = _split_into_sequences(lines.features, line_counts)
    is_content = np.array(
        [label for sequence in sequences for label in model.decode(sequence)], bool
    )

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(lines.text_number, values, len(texts)).astype(np.int64)

    n_words = sum_by_text(lines.words)
    n_chars = sum_by_text(lines.word_chars)
    n_repeat_words = sum_by_text(lines.repeated_words)
    base_failed = (n_words < thresholds.least_words) | (
        100 * n_repeat_words > thresholds.most_repeated_percent * n_words
    )
    content_share = sum_by_text(lines.word_chars * is_content) / np.maximum(n_chars, 1)
    fields = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": sum_by_text(lines.symbols),
        "n_dup_lines": sum_by_text(lines.is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= thresholds.least_content_share),
        "content_share": content_share,
        "content_lines": list_array(is_content, line_counts),
    }
    return pa.record_batch(fields).to_struct_array()


def _extract_middle_line_features(texts: pa.Array) -> pa.ListArray:
    """Extract features from the middle lines of each text, which are the most likely to match its label."""
    lines = extract_line_features(texts)
    sequences = _split_into_sequences(
        lines.features, np.bincount(lines.text_number, minlength=len(texts))
    )
    segments = [
        sequence[max(len(sequence) - _RUN_LINES, 0) // 2 :][:_RUN_LINES].ravel()
        for sequence in sequences
    ]
    return pa.array(segments, pa.list_(pa.float64()))


def _split_into_sequences(
    features: np.ndarray, line_counts: np.ndarray
) -> list[np.ndarray]:
    return np.split(features, np.cumsum(line_counts))[:-1]
