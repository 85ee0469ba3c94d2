"""Tests for the string kernel and for toxicity scoring on synthetic and held-out documents."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, string_kernel
from tallyhouse.llm.string_kernel import LandmarkKernel
from tallyhouse.llm.toxicity import (
    Sentences,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    make_edge_case_texts,
    prose,
)
from tests.support import assert_rows_equal, read_rows

# The insulting texts in these tests are synthetic and not directed at anyone.
INSULTS = ("idiot", "moron", "stupid")


def make_text_with_words(
    rng: random.Random, length: int, extra_words: list[str]
) -> str:
    words = prose(rng, length).split(" ")
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(14)
    insults_per_doc = [
        rng.choices(INSULTS, k=rng.randint(1, 2) * (n % 3 == 0)) for n in range(300)
    ]
    rows = [
        (n, make_text_with_words(rng, rng.randint(10, 90), insults))
        for n, insults in enumerate(insults_per_doc)
    ]
    labels = [(n, int(bool(insults))) for n, insults in enumerate(insults_per_doc)]
    labels += [(300, 1), (None, 0), (1, None)]
    return fit_toxicity_model(
        make_documents_df(spark, [*rows, rows[0], (300, None)]),
        make_labels_df(spark, labels),
    )


def test_kernel_matches_brute_force_sum_over_subsequences():
    def vectorize(word: str) -> Counter:
        weights, padded = Counter(), f"<{word}>"
        for positions in combinations(range(len(padded)), 3):
            if (gaps := positions[2] - positions[0] - 2) <= string_kernel.MAX_GAPS:
                weights[tuple(padded[i] for i in positions)] += (
                    string_kernel.GAP_DECAY**gaps
                )
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    def cosine(word_a: str, word_b: str) -> float:
        return sum(
            weight * vectorize(word_b)[key] for key, weight in vectorize(word_a).items()
        )

    landmarks = ["idiot", "banana", "é😀"]
    words = ["idiot", "idxiot", "ananas", "", "a", "é😀é"]
    expected = np.array(
        [[cosine(word, landmark) for landmark in landmarks] for word in words]
    )
    actual = LandmarkKernel(pa.array(landmarks)).times(pa.array(words), np.eye(3))
    np.testing.assert_allclose(actual, expected**string_kernel.DEGREE)


def test_sentences_split_at_punctuation_newlines_text_boundaries_and_max_length():
    sentences = Sentences.of(
        pa.array(["", "You I.D.I.O.T! so\nb a d", " ", "on " * 41])
    )
    assert sentences.vocabulary.take(sentences.word[:5]).to_pylist() == [
        "you",
        "idiot",
        "so",
        "bad",
        "on",
    ]
    assert sentences.bounds.tolist() == [0, 2, 3, 4, 44, 45]
    assert sentences.text_bounds.tolist() == [0, 0, 3, 3, 5]


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    rng = random.Random(15)
    obfuscated_insults = [
        "IDIOT",
        "i.d.i.o.t",
        "m o r o n",
        "stu-pid",
        "stuupid",
        "idxiot",
        "mor0on",
    ]
    texts = [make_text_with_words(rng, 40, [word] * 2) for word in obfuscated_insults]
    texts += [prose(rng, length) for length in range(5, 300, 10)]
    toxic_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model).filter(
        "score >= 0.5"
    )
    assert sorted(row.doc_id for row in toxic_df.collect()) == list(
        range(len(obfuscated_insults))
    )


def test_held_out_predictions_match_labels(spark, large_dir):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")
    }
    rows = queries.toxicity(spark, large_dir).collect()
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        held_out = [
            row for row in rows if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(make_edge_case_texts()),
        (8, f"{make_edge_case_texts()[-1]} Idiot."),
        *[(None, "Moron!")] * 2,
    ]
    scored_rows = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    by_id = {row.doc_id: row for row in scored_rows}
    assert (
        by_id[0].score == by_id[1].score == by_id[2].score == 0
        and by_id[None].score > 0.5
    )
    assert (by_id[7].toxic_sentences, by_id[8].toxic_sentences) == (0, 1)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_scores_zero_when_training_data_lacks_a_class(spark, marks):
    source_df = make_documents_df(spark, [(1, "idiot")])
    assert_rows_equal(
        score_toxicity(
            source_df, fit_toxicity_model(source_df, make_labels_df(spark, marks))
        ),
        [(1, 0, 0)],
    )
