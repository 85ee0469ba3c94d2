"""Tests for exact deduplication, including hash collisions and skewed data."""

import pytest
from pyspark.sql.functions import length

from tallyhouse.llm import exact_dedup
from tallyhouse.llm.exact_dedup import (
    find_exact_duplicates,
    drop_exact_duplicates,
    sha256,
)
from tests.llm.corpus import (
    assert_filter_result,
    make_documents_df,
    make_edge_case_texts,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("digest", [sha256, lambda text: length(text) % 2])
def test_deduplicates_only_identical_texts_despite_hash_collisions(
    spark, monkeypatch, digest
):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_SALT", 10)
    rows = list(
        enumerate(
            [*make_edge_case_texts() * 2, "a", "A", "a ", "b", *["common"] * 300],
            start=-5,
        )
    )
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = [
        (n, max(ids), len(ids), n == max(ids))
        for ids in ids_by_text.values()
        for n in ids
    ]

    source_df = make_documents_df(spark, rows)
    assert_rows_equal(find_exact_duplicates(source_df, digest).drop("digest"), expected)
    deduped_rows = [
        (doc_id, text)
        for doc_id, text in rows
        if doc_id == max(ids_by_text[text or ""])
    ]
    assert_filter_result(
        drop_exact_duplicates(source_df, digest), source_df, deduped_rows
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "c"), (2, ""), (3, None)]
    source_df = make_documents_df(spark, rows)
    expected = [
        *[(1, 1, 3, True)] * 2,
        (None, 1, 3, False),
        (1, 1, 1, True),
        (None, None, 1, True),
        (2, 3, 2, False),
        (3, 3, 2, True),
    ]
    assert_rows_equal(find_exact_duplicates(source_df).drop("digest"), expected)
    assert_filter_result(
        drop_exact_duplicates(source_df),
        source_df,
        [(1, "a"), (1, "b"), (None, "c"), (3, None)],
    )


def test_handles_empty_input(spark):
    source_df = make_documents_df(spark, [])
    assert find_exact_duplicates(source_df).collect() == []
    assert_filter_result(drop_exact_duplicates(source_df), source_df, [])
