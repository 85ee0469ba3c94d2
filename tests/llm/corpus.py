"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.runtime import create_small_df
from tallyhouse.sources.tables import get_table_path
from tests.support import assert_rows_equal

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string"},
}
# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko tu na mi ro shi pe wa".split(),
    "vl": "vla dor gré enz ulm sch äb orf iel zu".split(),
    "qu": "qué lla ñor cio dad es ba jo rri ven".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "digest salt content payload row group spans document gone score label weight draw size"
    " prediction encoded found owner repository host path rule verdict text_id class_id n_words"
).split()


def prose(rng: random.Random, words: int, lang: str = "ka") -> str:
    """Generate sentences and lines of random words in one of the synthetic languages."""
    text, starts_sentence = "", True
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
        text = text + (word.title() if starts_sentence else word) + separator
        starts_sentence = "." in separator
    return text.rstrip(",. \n") + "."


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, whitespace-only, non-alphabetic, non-ASCII and very long texts."""
    long_text = prose(random.Random(0), 120_000)
    return [
        None,
        "",
        " \t\r\n",
        "12 + 3",
        "x",
        "\0İß ﬁ 😀 漢字\u00a0e\u0301",
        "z" * 70_000,
        long_text,
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name conflicts."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, label int")


def assert_filter_result(
    result_df: DataFrame, source_df: DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert that a filter returns the ``expected`` IDs and texts and preserves other columns."""
    assert result_df.dtypes == source_df.dtypes
    assert_rows_equal(result_df, [(*row, *source_df.columns[2:]) for row in expected])


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``folder``. Omitted tables are empty; short rows are null-padded."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=False)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        pq.write_table(table, get_table_path(str(folder), name))
    return str(folder)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the corpus in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()
