"""Tests for language identification on synthetic languages and held-out documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import (
    LanguageIdModel,
    build_codewords,
    drop_ambiguous_language,
    fit_language_id_model,
    identify_languages,
)
from tallyhouse.llm.learning import stratified_sample
from tallyhouse.runtime import create_small_df
from tests.llm.corpus import (
    SYLLABLES,
    assert_filter_result,
    make_documents_df,
    make_labels_df,
    make_edge_case_texts,
    prose,
)
from tests.support import assert_rows_equal, read_rows


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdModel:
    rng = random.Random(8)
    rows = [(n, prose(rng, 60, lang), lang) for n, lang in enumerate([*SYLLABLES] * 15)]
    return fit_language_id_model(
        make_labelled_df(spark, [*rows, *rows[:5], (None, "a", "xx"), (99, None, None)])
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(languages):
    codewords = build_codewords(languages)
    assert (np.triu(codewords @ codewords.T, 1) <= 0).all() and (
        np.abs(codewords.sum(axis=0)) < languages
    ).all()


def test_decode_corrects_bit_errors_and_applies_bit_weights():
    codewords = build_codewords(8)
    uniform_model = LanguageIdModel(
        tuple("abcdefgh"), np.zeros((1, 7)), np.full((8, 7), 1 / 7)
    )
    assert uniform_model.decode(3 * codewords * [-1, 1, 1, 1, 1, 1, 1]).argmax(
        axis=1
    ).tolist() == list(range(8))

    noisy_scores = codewords[[5]] * [-30, 1, 1, 1, 1, 1, 1]
    weighted_model = LanguageIdModel(
        uniform_model.languages,
        uniform_model.coefficients,
        np.tile([0, *[1 / 6] * 6], (8, 1)),
    )
    assert (
        uniform_model.decode(noisy_scores).argmax()
        != 5
        == weighted_model.decode(noisy_scores).argmax()
    )


def test_tie_is_ambiguous_and_resolves_to_first_language(spark, model):
    tied_model = LanguageIdModel(
        ("a", "b"), np.zeros((len(model.coefficients), 1)), np.ones((2, 1))
    )
    assert_rows_equal(
        identify_languages(make_documents_df(spark, [(1, "x")]), tied_model),
        [(1, "a", 0.5, True)],
    )


def test_held_out_predictions_match_labels(spark, medium_dir):
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    rows = queries.language_id(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.ambiguous for row in rows]) < 0.01


def test_mixed_language_text_has_lower_confidence(spark, model):
    ka_text, vl_text = (prose(random.Random(9), 200, lang) for lang in ("ka", "vl"))
    source_df = make_documents_df(
        spark, [(1, ka_text), (2, vl_text), (3, f"{ka_text} {vl_text}")]
    )
    assert_filter_result(
        drop_ambiguous_language(source_df, model, min_lead=0.9),
        source_df,
        [(1, ka_text), (2, vl_text)],
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(make_edge_case_texts()), *[(None, "Ñorcio quélla dadven.")] * 2]
    source_df = make_documents_df(spark, rows)
    predictions = identify_languages(source_df, model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    by_id = {row.doc_id: row[1:] for row in predictions}
    assert [by_id[doc_id] for doc_id in range(4)] == [("und", 0, True)] * 4
    assert by_id[5][0] in SYLLABLES and (by_id[7][0], by_id[None][0]) == ("ka", "qu")
    assert_filter_result(
        drop_ambiguous_language(source_df, model, min_lead=0), source_df, rows[4:]
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("rows", "language"), [([], "und"), ([(1, "ka", "ka")], "ka")])
def test_alphabetic_text_is_unambiguous_with_fewer_than_two_languages(
    spark, rows, language
):
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "x")]),
        fit_language_id_model(make_labelled_df(spark, rows)),
    )
    assert_rows_equal(predictions_df, [(1, language, 1, False)])


def test_stratified_sample_is_bounded_balanced_and_deterministic(spark):
    source_df = make_documents_df(spark, [(n, str(n)) for n in range(1_000)])
    labels_df = make_labels_df(spark, [(n, int(n < 7)) for n in range(1_000)])
    sample_df = stratified_sample(source_df, labels_df, limit=100)
    class_totals_df = sample_df.groupBy("label").agg(count("*"), F.sum("weight"))
    assert_rows_equal(class_totals_df, [(0, 50, 993), (1, 7, 7)])
    assert_rows_equal(
        stratified_sample(source_df.coalesce(1), labels_df.repartition(5), 100),
        sample_df.collect(),
    )
