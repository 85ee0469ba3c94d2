"""Tests for the line-level quality CRF against brute-force enumeration and held-out documents."""

import random
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    ChainBatch,
    LineModel,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    make_edge_case_texts,
    prose,
)
from tests.support import assert_rows_equal, read_rows

LENGTHS = np.array([4, 1, 3])
FEATURES = np.random.default_rng(10).normal(size=(LENGTHS.sum(), 2))
PARAMETERS = np.random.default_rng(11).normal(size=7)
QUALITY_LABELS = np.array([1, 1, 0, 1, 0, 0, 0, 1.0])


def junk(rng: random.Random, words: int) -> str:
    """Generate deliberately low-quality test text that resembles a navigation menu."""
    return prose(rng, words).replace(" ", " | ")


@pytest.fixture(scope="module")
def model(spark) -> LineModel:
    rng = random.Random(12)
    rows = [
        (n, (prose if n % 3 else junk)(rng, rng.randint(10, 200))) for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (150, 0),
        (151, None),
        (None, 1),
        (1, 1),
    ]
    return fit_quality_model(
        make_documents_df(spark, [*rows, (150, None), (151, "")]),
        make_labels_df(spark, labels),
    )


def test_marginals_and_likelihood_match_brute_force():
    model = LineModel.of(PARAMETERS)
    chain_ids = np.repeat(range(3), LENGTHS)
    current_scores, prev_scores, next_scores = (FEATURES @ model.coefficients).T
    same_chain = chain_ids[1:] == chain_ids[:-1]
    unary_scores = (
        current_scores
        + np.append(0, prev_scores[:-1] * same_chain)
        + np.append(next_scores[1:] * same_chain, 0)
    )

    def potential(labels: np.ndarray) -> float:
        return np.exp(
            labels @ unary_scores
            + model.coupling * np.sum(same_chain & (labels[1:] == labels[:-1]))
        )

    labellings = np.array(list(product([0, 1], repeat=len(chain_ids))))
    potentials = np.array([potential(labels) for labels in labellings])
    marginals = model.marginals(FEATURES, ChainBatch(LENGTHS))
    np.testing.assert_allclose(marginals, potentials @ labellings / potentials.sum())
    loss, _ = model.loss(FEATURES, ChainBatch(LENGTHS), QUALITY_LABELS)
    assert loss == pytest.approx(-np.log(potential(QUALITY_LABELS) / potentials.sum()))


def test_gradient_matches_finite_differences():
    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        return LineModel.of(parameters).loss(
            FEATURES, ChainBatch(LENGTHS), QUALITY_LABELS
        )

    deltas = [
        loss(PARAMETERS + step)[0] - loss(PARAMETERS - step)[0]
        for step in 1e-6 * np.eye(7)
    ]
    np.testing.assert_allclose(loss(PARAMETERS)[1], np.array(deltas) / 2e-6, atol=1e-6)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(13)
    lines = [
        make_text(rng, 40).replace("\n", " ")
        for make_text in (prose, prose, prose, junk, junk, junk)
    ]
    (row,) = score_quality(
        make_documents_df(spark, [(1, "\n".join(lines))]), model
    ).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * 3 + [False] * 3
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_held_out_predictions_match_labels(spark, medium_dir):
    label_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    rows = queries.quality(spark, medium_dir).collect()
    assert len(rows) == len(read_rows(medium_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(make_edge_case_texts()), (None, "Ka tuna."), (None, "Ka tuna.")]
    scored_rows = score_quality(make_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[0] == scores[1] == scores[2] == 0 and scores[7] > 0.9


def test_handles_empty_input(spark):
    untrained_model = fit_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert_rows_equal(
        score_quality(make_documents_df(spark, [(1, "a\nb")]), untrained_model),
        [(1, 0.5, [0.5, 0.5])],
    )
    assert score_quality(make_documents_df(spark, []), untrained_model).collect() == []
