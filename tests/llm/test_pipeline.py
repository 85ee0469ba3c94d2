"""End-to-end and per-stage tests for the corpus pipeline."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.llm.piece_encoding import decode_documents
from tallyhouse.llm.queries import load_sentencepiece_model
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_texts,
    prose,
    write_corpus,
)
from tests.support import assert_rows_equal


def test_pipeline_drops_bad_documents_and_encodes_clean_ones(spark, tmp_path):
    rng = random.Random(18)
    clean_rows = [
        (n, prose(rng, 150, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 8, start=10)
    ]
    benchmark_text = prose(rng, 25)
    bad_rows = [
        (1, "404 - 500", "ka"),
        (2, None, None),
        (3, clean_rows[0][1], "ka"),
        (90, f"{clean_rows[1][1]} Zu.", "vl"),
        (91, f"{prose(rng, 80)} {benchmark_text}", "ka"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=clean_rows + bad_rows, benchmark=[(1, benchmark_text)]
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(
        decode_documents(encoded_df, load_sentencepiece_model()),
        [row[:2] for row in clean_rows],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        encoded_df.columns[:2] == ["doc_id", "token_ids"] and encoded_df.collect() == []
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [4, 5, 6, 7, 8, 8, 9, None]),
        ("exact_dedup", [1, 2, 3, 4, 5, 6, 7, 8, 9]),
        ("near_dedup", [0, 1, 2, 3, 4, 5, 6, 7, 8, 8, None]),
        ("decontamination", [0, 1, 2, 3, 4, 5, 6, 7, None]),
        ("piece_encoding", [0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path, name, kept):
    rows = [
        *enumerate(make_edge_case_texts()),
        (8, "Twice"),
        (8, "Twice"),
        (9, "twice"),
        (None, "x"),
    ]
    source_df = make_documents_df(spark, rows).withColumn(
        "lang", lit(None).cast("string")
    )
    data_dir = write_corpus(tmp_path, benchmark=[(None, "twice"), (1, None)])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, source_df, data_dir)
    assert_rows_equal(result_df.select("doc_id"), [(doc_id,) for doc_id in kept])
    assert result_df.dtypes == source_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
