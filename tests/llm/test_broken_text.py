"""Tests that operators tolerate invalid UTF-8. The texts are synthetic and deliberately corrupted."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.substring_dedup import remove_duplicate_spans
from tallyhouse.llm.texts import sanitize_utf8
from tallyhouse.runtime import run_in_parallel
from tallyhouse.sources.tables import get_table_path
from tests.llm.corpus import prose, write_corpus


@pytest.fixture(scope="module")
def broken_texts() -> list[bytes]:
    """Return six malformed texts and a near-duplicate of each.

    Each text contains an invalid byte, a truncated multi-byte character and a fake token.
    """
    rng = random.Random(23)
    bodies = [
        prose(rng, 80, "vl") + " idiot" if n % 2 else prose(rng, 80) for n in range(6)
    ]
    texts = [b"\xff token=q7Zk29xw " + body.encode() + b" \xe6\xbc" for body in bodies]
    return texts + [text + b" again" for text in texts]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, broken_texts) -> tuple[str, str]:
    """Write a corpus of the malformed texts and a copy with invalid bytes replaced by U+FFFD."""
    sanitized_texts = [text.decode(errors="replace") for text in broken_texts]
    tables = {
        "documents": [
            (n, text, ("ka", "vl")[n % 2]) for n, text in enumerate(sanitized_texts)
        ],
        "labels": [(n, n % 2, n % 2) for n in range(len(sanitized_texts))],
        "benchmark": [(1, sanitized_texts[0][40:200])],
    }
    malformed_dir, sanitized_dir = (
        write_corpus(tmp_path_factory.mktemp("corpus"), **tables) for _ in range(2)
    )
    path = get_table_path(malformed_dir, "documents")
    texts = pa.array(broken_texts).view(pa.string())
    pq.write_table(pq.read_table(path).set_column(1, "text", texts), path)
    return malformed_dir, sanitized_dir


def test_sanitize_utf8_replaces_only_invalid_bytes():
    texts = pa.array([b"\xff", "é".encode(), b"a\xc3", b"\xa9b", b""]).view(pa.string())
    assert sanitize_utf8(texts[1:]).to_pylist() == ["é", "a\ufffd", "\ufffdb", ""]


@pytest.mark.parametrize(
    "query",
    [
        queries.language_id,
        queries.decontamination,
        queries.piece_encoding,
        queries.substring_dedup,
        queries.toxicity,
        queries.jaccard_join,
        queries.quality,
    ],
)
def test_invalid_bytes_are_read_as_replacement_character(spark, folders, query):
    def make_query_task(data_dir: str):
        return lambda: sorted(query(spark, data_dir).drop("lossless").collect())

    malformed_rows, sanitized_rows = run_in_parallel(
        spark, *map(make_query_task, folders)
    )
    assert len(malformed_rows) == 12
    assert malformed_rows == sanitized_rows


def test_encoding_invalid_utf8_is_lossy(spark, folders):
    results = (
        queries.piece_encoding(spark, data_dir).collect() for data_dir in folders
    )
    assert [{row.lossless for row in rows} for rows in results] == [{False}, {True}]


def test_exact_and_substring_dedup_preserve_raw_bytes(spark, folders, broken_texts):
    dedup_row = queries.exact_dedup(spark, folders[0]).filter("doc_id = 0").first()
    assert dedup_row.text_sha256 == hashlib.sha256(broken_texts[0]).hexdigest()
    deduped_df = remove_duplicate_spans(
        queries.read(spark, folders[0], "documents")
    ).filter("doc_id = 0")
    assert deduped_df.selectExpr("binary(text)").first()[0] == broken_texts[0]
