"""Replay archived input through a streaming job to backfill or rebuild its tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import Lookup, join_lookup
from tallyhouse.operators.ordering import split_by_key_range
from tallyhouse.runtime import new_scratch_path
from tallyhouse.streaming.intake import ExportIntake
from tallyhouse.streaming.job import StreamJob

LINES_PER_FILE_PART = 1_000_000


def replay_feed(job: StreamJob, feed_df: DataFrame, sort_key: Column) -> StreamJob:
    """Replay an archived feed with one micro-batch per key range, for jobs needing ordered input."""
    landing_dir = new_scratch_path(job.spark, "landing")
    job.sized_for(feed_df)
    for chunk_df in split_by_key_range(feed_df, sort_key):
        chunk_df.write.mode("append").parquet(landing_dir)
        job.catch_up(job.arrivals(landing_dir))
    return job


def replay_exports(export_lines_df: DataFrame, output_dir: str) -> ExportIntake:
    """Rewrite archived exports as CSV files, byte for byte, and ingest them into ``output_dir``.

    A large export is split into part files that each repeat its first line, so no single task has
    to write all of it. Rejected records are quarantined under the export's original file name.
    """
    exports_lookup = Lookup.of(
        export_lines_df.groupBy("file_name").agg(
            F.min("record_id").alias("export"),
            ceil(count("*") / LINES_PER_FILE_PART).alias("volumes"),
        )
    )
    part_ids = when(
        col("record_id") == col("export"), sequence(lit(0), col("volumes") - 1)
    ).otherwise(array(pmod(xxhash64("record_id"), "volumes")))
    landing_dir = new_scratch_path(export_lines_df.sparkSession, "landing")
    (
        join_lookup(export_lines_df, exports_lookup, ["file_name"])
        .withColumn("volume", explode(part_ids))
        .repartition("export", "volume")
        .sortWithinPartitions("export", "volume", "record_id")
        .select("export", "volume", col("raw_bytes").cast("string"))
        .write.partitionBy("export", "volume")
        .option("maxRecordsPerFile", 0)
        .text(landing_dir)
    )

    def restore_file_names(rejected_df: DataFrame) -> DataFrame:
        export_id = regexp_extract("file_name", r".*/export=(-?\d+)/", 1).cast("bigint")
        keyed_df = rejected_df.withColumn("export", export_id).drop("file_name")
        return join_lookup(keyed_df, exports_lookup, ["export"]).select(
            *rejected_df.columns
        )

    job = ExportIntake(
        export_lines_df.sparkSession, output_dir, trace=restore_file_names
    )
    return job.catch_up(job.arrivals(landing_dir))
