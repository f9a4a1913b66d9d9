"""End-to-end pipeline tests, on a corpus seeded with one test case per stage."""

from random import Random

import pytest

import corpus_pipeline
from foldgrade.session import materialize_table
from tests.llm.corpus import (
    documents,
    junk,
    make_edge_case_documents,
    prose,
    write_tables,
)
from tests.support import assert_rows_equal


def test_pipeline_applies_every_stage(spark, tmp_path, piece_library):
    rng = Random(4)
    clean_docs = {doc_id: prose(rng, 200, per_line=100) for doc_id in range(40)}
    shared_text = prose(rng, 60, per_line=60)
    benchmark_text = prose(rng, 30, per_line=30)
    unique_text = prose(rng, 90)
    clean_docs[0] += f"\n{shared_text}"
    dirty_docs = {
        **{doc_id: junk(rng, 150) for doc_id in range(100, 130)},
        200: clean_docs[1],
        201: f"{shared_text}\n{unique_text}",
        202: clean_docs[2].replace(".", " too."),
        203: f"{prose(rng, 90)} {benchmark_text}",
    }
    labels = [
        (doc_id, int(doc_id in clean_docs))
        for doc_id in [*clean_docs, *range(100, 130)]
    ]
    folder = write_tables(
        tmp_path, (clean_docs | dirty_docs).items(), labels, [(0, benchmark_text)]
    )
    expected = [
        (doc_id, len(text), piece_library.encode(text))
        for doc_id, text in (clean_docs | {201: unique_text}).items()
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, folder).select("doc_id", "n_chars", "ids"), expected
    )


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [9, 8, 11, 12, 12])),
)
def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, stage, n_kept
):
    extra_cols = (
        "score",
        "predicted",
        "label",
        "version",
        "runs",
        "n_lines",
        "component_id",
        "matches",
        "a.b",
    )
    folder = write_tables(tmp_path, [])
    docs_df = documents(spark, make_edge_case_documents(), *extra_cols)
    result_df = materialize_table(stage(spark, docs_df, folder))
    assert result_df.columns == (
        ["doc_id", *extra_cols, "ids", "n_tokens"]
        if stage is corpus_pipeline.encode
        else docs_df.columns
    )
    assert_rows_equal(
        result_df.select(*(f"`{name}`" for name in extra_cols)), [extra_cols] * n_kept
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_tables(tmp_path, [])), [])


def test_encode_stage_overwrites_existing_output_columns(
    spark, tmp_path, piece_library
):
    docs_df = documents(spark, [(1, "one two")], "ids", "n_tokens")
    ids = piece_library.encode("one two")
    assert_rows_equal(
        corpus_pipeline.encode(spark, docs_df, str(tmp_path)), [(1, ids, len(ids))]
    )
