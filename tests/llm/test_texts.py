"""Tests for word splitting, hashing and span merging against pure-Python references."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm.spans import merge_spans
from tallyhouse.llm.texts import RollingHash, Words, iter_chunks
from tallyhouse.runtime import create_small_df

TEXTS_STRATEGY = st.lists(st.text("ab \n\0é😀", max_size=40), min_size=1, max_size=6)


@given(TEXTS_STRATEGY, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    row_indices, starts, ends = words.windows(width)
    tokenized_texts = [text.encode().split() for text in texts]
    expected = [
        (row_index, tuple(tokens[i : i + width]))
        for row_index, tokens in enumerate(tokenized_texts)
        for i in range(len(tokens) - width + 1)
    ]
    assert words.counts.tolist() == list(map(len, tokenized_texts))
    assert row_indices.tolist() == [row_index for row_index, _ in expected]

    hashes = RollingHash(words.hashes()).between(starts, ends).tolist()
    windows = [window for _, window in expected]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_hash_is_independent_of_other_texts_in_chunk():
    def hash_last_window(*texts: str) -> np.uint64:
        words = Words.of(pa.array(texts))
        return RollingHash(words.hashes()).between(*words.windows(2)[1:])[-1]

    assert hash_last_window("one averyverylongword") == hash_last_window(
        "x y z", "", "one\naveryverylongword "
    )


def test_chunks_respect_byte_and_row_limits_without_splitting_texts():
    texts = pa.array(["aaa", None, "a" * 50, "a", "a", "a", "aaaaa"])
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in iter_chunks(texts, max_bytes=5, max_rows=2)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5), (5, 6), (6, 7)]


def test_merges_overlapping_and_adjacent_intervals(spark):
    rng = random.Random(1)
    cases = [
        [
            (start, start + rng.randint(1, 9))
            for start in rng.choices(range(40), k=count % 8)
        ]
        for count in range(200)
    ]
    rows = [(sorted(s for s, _ in case), sorted(e for _, e in case)) for case in cases]
    intervals_df = create_small_df(spark, rows, "starts array<int>, ends array<int>")
    merged = intervals_df.select(merge_spans(col("starts"), col("ends"))).collect()
    for case, (spans,) in zip(cases, merged, strict=True):
        covered = {position for interval in case for position in range(*interval)}
        assert [position for span in spans for position in range(*span)] == sorted(
            covered
        )
        assert not any(span.end in covered for span in spans)
