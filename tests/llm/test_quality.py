"""Test counts against a Python reference, the CRF against brute force, and predictions against held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from parcelmart.llm.crf import LinearChainCRF
from parcelmart.llm.quality import (
    PRIOR_MODEL,
    fit_line_model,
    filter_by_quality,
    score_documents,
)
from parcelmart.llm.queries import read_corpus_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.records import create_df, values

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text: str) -> tuple:
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def compute_labelling_probabilities(
    model: LinearChainCRF, features: np.ndarray
) -> dict[tuple, float]:
    """Return the probability of every possible label sequence."""
    potentials = {
        labels: np.exp(
            features @ model.weights @ labels
            + sum(model.transitions[pair] for pair in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(features))
    }
    total = sum(potentials.values())
    return {labels: value / total for labels, value in potentials.items()}


@pytest.mark.parametrize("seed", range(20))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    probabilities = compute_labelling_probabilities(model, features)
    assert tuple(model.decode(features)) == max(probabilities, key=probabilities.get)
    expected_marginal = sum(
        probability
        for labels, probability in probabilities.items()
        if labels[3:5] == (0, 1)
    )
    assert model.pair_marginals(features[None])[0, 3, 0, 1] == pytest.approx(
        expected_marginal
    )


def test_fitting_recovers_true_model_parameters():
    rng = np.random.default_rng(1)
    true_model = LinearChainCRF(
        np.array([1.5, -1.0]), np.array([[0.5, -0.5], [-0.5, 0.5]])
    )
    features = rng.normal(size=(2_000, 4, 2))
    distributions = [
        compute_labelling_probabilities(true_model, sequence) for sequence in features
    ]
    labels = np.array(
        [rng.choice(list(dist), p=list(dist.values())) for dist in distributions]
    )
    fitted_model = LinearChainCRF(np.zeros(2), np.zeros((2, 2))).fitted(
        features, labels
    )
    assert fitted_model.weights == pytest.approx(true_model.weights, abs=0.15)
    assert fitted_model.transitions - fitted_model.transitions.mean() == pytest.approx(
        true_model.transitions, abs=0.15
    )


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "😀#",
        " ",
        "\n",
        "\r",
        "\v",
        "\xa0",
        "\x1c",
        "\x85",
        "\0",
        "a b c\n",
    ]
    repeated_text = " ".join(words(25, 1) * 2)
    texts = [
        None,
        "",
        " \n ",
        "one",
        generate_text(49, 2),
        generate_text(50, 2),
        f"{repeated_text} {generate_text(50, 3)}",
        f"{repeated_text} {generate_text(49, 3)}",
        "\n".join(generate_text(20, seed % 9_000) for seed in range(10_000)),
        "x" * 1_000_000,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (3, "one")]
    scored_df = score_documents(
        with_conflicting_columns(documents(spark, [*rows, (None, "no id")]))
    )
    expected = sorted((id, *compute_reference_counts(text or "")) for id, text in rows)
    assert values(scored_df, "doc_id", *COUNT_COLUMNS) == [
        (None, *compute_reference_counts("no id")),
        *expected,
    ]
    assert scored_df.where("base_failed AND kept").isEmpty()


def test_filters_documents_by_content_share(spark):
    def make_nav_menu(seed: int) -> str:
        return " | ".join(words(20, seed))

    article = [
        make_nav_menu(1),
        generate_text(60, 2),
        "Yes.",
        generate_text(60, 3),
        "BUY NOW!! ONLY $9!!",
        "Log in",
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (1, "\n\n".join(article)),
                (2, f"{make_nav_menu(4)}\n{make_nav_menu(5)}\n{generate_text(30, 6)}"),
            ],
        )
    )
    assert values(
        score_documents(docs_df), "doc_id", "base_failed", "kept", "content_lines"
    ) == [
        (1, False, True, [False, True, True, True, False, False]),
        (2, False, False, [False, False, True]),
    ]
    assert values(filter_by_quality(docs_df)) == values(docs_df.where("doc_id = 1"))


def test_scores_batch_with_no_words(spark):
    scored_df = score_documents(documents(spark, [(1, None), (2, "\n")]))
    assert (
        values(scored_df, "kept", "content_share", "content_lines")
        == [(False, 0, [])] * 2
    )


def test_predictions_match_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = (
        score_documents(docs_df, model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
    )
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert not np.allclose(model.weights, PRIOR_MODEL.weights)
    assert pass_rates[1] >= 0.995 and pass_rates[0] <= 0.02


def test_falls_back_to_prior_model_without_usable_labels(spark):
    labels_df = create_df(
        spark,
        "doc_id long, quality int",
        [(None, 1), (1, None), (1, 7), (2, 1), (2, 1), (99, 0)],
    )
    assert (
        fit_line_model(
            documents(spark, [(1, generate_text(60, 1)), (2, None)]), labels_df
        )
        is PRIOR_MODEL
    )
