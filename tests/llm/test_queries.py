"""Tests for the built-in corpus queries: reference SQL parity, query plans and label leakage."""

import random

import pytest

from tallyhouse.llm import queries
from tests.llm.corpus import SCHEMAS, make_edge_case_texts, prose, run_sql, write_corpus
from tests.support import assert_rows_equal, read_rows

REFERENCE_SQL = {
    queries.url_filter: queries.URL_FILTER_SQL,
    queries.decontamination: queries.DECONTAMINATION_SQL,
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
    queries.jaccard_join: queries.JACCARD_JOIN_SQL,
    queries.exact_dedup: queries.EXACT_DEDUP_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    rng = random.Random(17)
    passage = prose(rng, 70)
    texts = [
        *make_edge_case_texts()[:-1] * 2,
        passage,
        passage.upper(),
        passage.replace(" ", " \v"),
    ]
    texts += [
        f"{prose(rng, n)}\r\n{passage} \u2003{prose(rng, n)}\t" for n in range(1, 12)
    ]
    benchmark_texts = [passage[:200], passage[100:], "X", "12-3", "漢字", "", None]
    # Synthetic test URLs.
    urls = [
        None,
        "",
        "example.net/en/",
        "http://net",
        "a://b://net/",
        "http://ÉXAMPLE.NET/en/",
    ]
    urls += [
        "HTTP://A.Example.NET/en/?x",
        "http://example.net/EN/",
        "http://example.com/de#/",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=enumerate(texts, start=-3),
        benchmark=enumerate(benchmark_texts, start=9),
        pages=enumerate(urls),
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df, (columns, rows) = query(spark, data_dir), run_sql(
        REFERENCE_SQL[query], data_dir
    )
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)


@pytest.mark.parametrize("query", [queries.url_filter, queries.exact_dedup])
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_dir, capsys, query):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    ("query", "table", "changes"),
    [
        (queries.language_id, "documents", {"lang": "xx", "source": None}),
        (queries.toxicity, "labels", {"toxic": 1}),
        (queries.quality, "labels", {"quality": 0}),
    ],
)
def test_held_out_labels_do_not_affect_results(
    spark, small_dir, tmp_path, query, table, changes
):
    baseline_rows = query(spark, small_dir).collect()
    held_out_ids = {row.doc_id for row in baseline_rows if row.held_out}
    tables = {name: read_rows(small_dir, name) for name in SCHEMAS}
    tables[table] = [
        row | changes if row["doc_id"] in held_out_ids else row for row in tables[table]
    ]
    reordered = {
        name: [row.values() for row in reversed(rows)] for name, rows in tables.items()
    }
    assert_rows_equal(query(spark, write_corpus(tmp_path, **reordered)), baseline_rows)
