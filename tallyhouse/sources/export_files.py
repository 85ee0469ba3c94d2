"""Read CSV export files as the raw ``export_lines`` that ``operators.exports`` parses."""

import codecs

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    endswith,
    length,
    lit,
    monotonically_increasing_id,
    substring,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.operators.joins import Lookup, join_lookup
from tallyhouse.operators.ordering import with_positions
from tallyhouse.runtime import checkpoint
from tallyhouse.sources.tables import BYTES_PER_MICRO_BATCH

# File extensions that Spark decompresses automatically on read.
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)$"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file or directory tree, assigning record IDs in file name order."""
    return assign_record_ids(_scan_text_files(spark.read, path))


def stream_export_files(spark: SparkSession, directory: str) -> DataFrame:
    """Stream lines from whole files as they arrive. Pass each batch to ``assign_record_ids``."""
    return _scan_text_files(
        spark.readStream.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH), directory
    )


def _scan_text_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    # The text source splits large files and returns each line's bytes without decoding them.
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("raw_bytes"),
    )


def assign_record_ids(scanned_df: DataFrame) -> DataFrame:
    """Assign a 1-based ``record_id`` to freshly scanned lines, by file name and line position.

    Each task reads its split sequentially, so a cumulative sum of per-split line counts avoids
    sorting the lines. The checkpoint fixes the read order, which could differ on a second scan.
    """
    lines_df = checkpoint(
        scanned_df.withColumn("read_order", monotonically_increasing_id())
    )
    split_stats_df = lines_df.groupBy("file_name", "file_size", "split").agg(
        F.min("read_order").alias("first_read"),
        count("*").alias("lines"),
        F.sum(length("raw_bytes") + 1).alias("bytes"),
    )
    split_positions_df = with_positions(
        split_stats_df, ["file_name", "split"], weight="lines"
    )
    # The reader strips the UTF-8 byte order mark (BOM), the only indicator of that encoding.
    # Detect it from the bytes that no line accounts for: 3, or 2 if there is no trailing newline.
    unaccounted_bytes = F.max("file_size") - F.sum("bytes")
    has_bom = unaccounted_bytes.between(2, 3) & ~col("file_name").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    bom_flags_df = split_positions_df.groupBy("file_name").agg(
        has_bom.alias("has_mark")
    )
    offsets_df = split_positions_df.join(bom_flags_df, "file_name").select(
        "file_name", "split", "first_read", "position", "has_mark"
    )

    raw_bytes = col("raw_bytes")
    index_in_split = col("read_order") - col("first_read")
    line_without_cr = substring(
        raw_bytes, 1, length(raw_bytes) - endswith(raw_bytes, lit(b"\r")).cast("int")
    )
    needs_bom = col("has_mark") & (col("split") == 0) & (index_in_split == 0)
    bom_prefix = when(needs_bom, codecs.BOM_UTF8).otherwise(b"")
    return join_lookup(lines_df, Lookup.of(offsets_df), ["file_name", "split"]).select(
        (col("position") + index_in_split + 1).alias("record_id"),
        "file_name",
        concat(bom_prefix, line_without_cr).alias("raw_bytes"),
    )
