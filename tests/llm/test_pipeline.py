"""Test the chained pipeline stages, the CLI, and every report on empty tables. The password is fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from parcelmart.llm.cli import main
from parcelmart.llm.queries import REPORTS
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_edits,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.records import create_df, values

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
ROWS = [
    (1, generate_text(200, 1)),
    (1, generate_text(200, 1)),
    (2, apply_edits(generate_text(200, 1), 2, 1)),
    (3, f"{generate_text(80, 2)} password=made-up"),
    (4, " | ".join(words(90, 3))),
    (5, None),
    (6, ""),
    (7, generate_text(30_000, 4)),
    (None, generate_text(70, 5)),
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty corpus")
    for name, schema in TABLE_SCHEMAS.items():
        create_df(spark, schema, []).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, empty_corpus, tmp_path):
    results = [
        with_conflicting_columns(documents(spark, ROWS))
        .replace("source 7", None)
        .replace("en", None)
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], empty_corpus).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    input_df, filtered_df, deduplicated_df, redacted_df, packed_df = results
    assert (
        input_df.dtypes
        == filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
    )
    assert values(filtered_df, "doc_id") == [None, 1, 1, 2, 3, 7]
    assert (
        values(deduplicated_df, "doc_id")
        == values(packed_df.where("piece = 0"), "doc_id")
        == [None, 1, 3, 7]
    )
    expected_text = f"{generate_text(80, 2)} [REDACTED]"
    assert values(
        redacted_df.exceptAll(deduplicated_df), "doc_id", "text", "n_chars"
    ) == [(3, expected_text, len(expected_text))]


@pytest.mark.parametrize(("number", "rows"), [(1, 7), (2, 9), (3, 8)])
def test_downstream_stages_handle_edge_case_rows(spark, empty_corpus, number, rows):
    result_df = corpus_pipeline.STAGES[number][1](
        spark, with_conflicting_columns(documents(spark, ROWS)), empty_corpus
    )
    assert (
        result_df.where("token_start = 0")
        if "bin_id" in result_df.columns
        else result_df
    ).count() == rows


@pytest.mark.parametrize(
    "report",
    [*REPORTS.values(), corpus_pipeline.run],
    ids=lambda report: report.__name__,
)
def test_empty_tables_produce_empty_reports(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


def test_cli_writes_report(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "page_texts",
                "--tables",
                str(data_dir / "sf0.001"),
                "--output",
                str(tmp_path / "texts"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "texts")).where("n_chars > 0").count() > 0
