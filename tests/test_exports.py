"""Tests for reading CSV exports from the archive table and from files."""

import codecs
import gzip
import random

import pytest
from tallyhouse.queries import quality
from tallyhouse.sources.export_files import read_export_files
from tests.support import assert_rows_equal

VALID_CSV_RECORD = "1,A,MUG,2,2024-01-05 10:00:00,1.5,17.0,France"


@pytest.mark.parametrize("is_large", [False, True])
def test_reading_files_preserves_raw_bytes_and_order(
    spark, request, configure, tmp_path, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        configure("spark.sql.files.maxPartitionBytes", "700")
    long_file_lines = [b"\xa3 %d" % n * (n % 4) for n in range(1, 500)]
    (tmp_path / "b").mkdir()
    (tmp_path / "a.csv").write_bytes(b"\n".join(long_file_lines) + b"\n")
    (tmp_path / "b" / "windows.csv").write_bytes(b"one\r\n\r\ntwo")
    (tmp_path / "c.csv").write_bytes(codecs.BOM_UTF8 + b"marked\nthree")
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"packed\nfour\n"))
    expected = [
        *long_file_lines,
        b"one",
        b"",
        b"two",
        codecs.BOM_UTF8 + b"marked",
        b"three",
    ]

    records_df = read_export_files(spark, str(tmp_path)).select(
        "record_id", "raw_bytes"
    )
    assert_rows_equal(records_df, enumerate([*expected, b"packed", b"four"], start=1))
