"""Tests for substring deduplication against a brute-force index of all word windows."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyhouse.llm import substring_dedup
from tallyhouse.llm.substring_dedup import remove_duplicate_spans, task_packets
from tests.llm.corpus import make_documents_df, make_edge_case_texts
from tests.support import assert_rows_equal


def brute_force_substring_dedup(
    rows: list[tuple[int, str]], width: int
) -> dict[int, list[str]]:
    first_seen, remaining_words = {}, {}
    for doc_id, text in sorted(rows):
        words, removed_positions = text.split(), set()
        for i in range(len(words) - width + 1):
            if first_seen.setdefault(tuple(words[i : i + width]), doc_id) < doc_id:
                removed_positions.update(range(i, i + width))
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining_words


@pytest.mark.parametrize("combined_bytes", [1, 300, 10**6])
def test_result_is_independent_of_map_side_combine_size(
    spark, monkeypatch, combined_bytes
):
    monkeypatch.setattr(substring_dedup, "COMBINED_BYTES", combined_bytes)
    rng = random.Random(5)
    ids = rng.sample(range(-(2**61), 2**61), 200)
    texts = [" ".join(rng.choices("abcAé", k=rng.randrange(40))) for _ in range(130)]
    rows = list(
        zip(ids, texts + ["a passage that a third of them have"] * 70, strict=True)
    )
    result = remove_duplicate_spans(make_documents_df(spark, rows), width=5).collect()
    assert {
        row.doc_id: row.text.split() for row in result
    } == brute_force_substring_dedup(rows, 5)
    assert all(row.n_words - row.n_removed == len(row.text.split()) for row in result)


def test_task_emits_shared_window_hashes_for_only_one_document():
    table = pa.table({"doc_id": range(300), "text": ["a passage that all have"] * 300})
    batches = table.to_batches(max_chunksize=70)
    packets = pa.Table.from_batches(
        task_packets(batches, width=4, buckets=8, chunk_bytes=100)
    )
    unresolved_windows = packets.filter(
        pc.greater(pc.list_value_length(packets["hash"]), 0)
    )
    assert pc.list_flatten(unresolved_windows["doc_id"]).to_pylist() == [0, 0]
    assert pc.list_flatten(packets["end"]).to_pylist() == [5] * 299


def test_merges_duplicates_into_maximal_spans_and_preserves_whitespace(spark):
    rows = [(1, "a b c a b c"), (2, "d e f"), (3, " x\ny a b\tc d e f z\n\nb c a")]
    assert sorted(
        remove_duplicate_spans(make_documents_df(spark, rows), width=3).collect()
    ) == [
        (1, 6, 0, [], "a b c a b c"),
        (2, 3, 0, [], "d e f"),
        (3, 12, 9, [(2, 8), (9, 12)], " x\ny z\n\n"),
    ]


def test_preserves_edge_case_texts_and_removes_entire_long_duplicate(spark):
    rows = list(
        enumerate([*make_edge_case_texts(), make_edge_case_texts()[-1] + " end"])
    )
    expected = [(doc_id, text or "") for doc_id, text in rows[:-1]] + [
        (len(rows) - 1, "end")
    ]
    assert_rows_equal(
        remove_duplicate_spans(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "x y a b"),
        (2, "x y a b"),
        (2, "q"),
    ]
    expected = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "x y "),
        (2, "x y "),
        (2, "q"),
    ]
    assert_rows_equal(
        remove_duplicate_spans(make_documents_df(spark, rows), width=2).select(
            "doc_id", "text"
        ),
        expected,
    )
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []
