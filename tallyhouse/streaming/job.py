"""Base class and shared helpers for streaming jobs: outputs, checkpoints and deduplication."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.runtime import SHUFFLE_PARTITIONS_KEY
from tallyhouse.sources.stores import IncrementalTable, UpsertTable
from tallyhouse.sources.tables import stream_table

STATE_STORES_PER_SPLIT = 4
_STREAM_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A group of streaming queries whose output tables and checkpoints share one directory.

    A job restarted on the same directory resumes from its checkpoints. Each micro-batch writes its
    own load of an ``IncrementalTable``, so a retry overwrites the previous attempt.
    """

    # The input table whose schema the job reads.
    table = "invoice_feed"
    # Whether the job requires ordered input to produce correct results.
    needs_order = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._max_state_stores = math.inf

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers for ``stream_df``, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def arrivals(self, path: str) -> DataFrame:
        """Stream the files at ``path`` using this job's schema and ordering requirement."""
        return stream_table(self.spark, path, self.table, in_order=self.needs_order)

    def sized_for(self, archive_df: DataFrame) -> Self:
        """Cap the number of state stores based on the partition count of ``archive_df``.

        A stream keeps one state store per shuffle partition and never coalesces them, so in a
        session tuned for large batch jobs, a short replay would spend its time on empty stores.
        """
        num_partitions = archive_df.rdd.getNumPartitions()
        num_cores = self.spark.sparkContext.defaultParallelism
        self._max_state_stores = max(num_cores, STATE_STORES_PER_SPLIT * num_partitions)
        return self

    def start(self, stream_df: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the queries with the given ``DataStreamWriter.trigger``, without blocking."""
        writers = self.writers(stream_df)
        with _cap_shuffle_partitions(self.spark, self._max_state_stores):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def run(self, stream_df: DataFrame, **trigger) -> Self:
        """Start the queries and await termination. If one fails, the others are stopped."""
        queries = active_queries = self.start(stream_df, **trigger)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all available data, then stop."""
        return self.run(stream_df, availableNow=True)

    def _output(self, name: str, ddl: str) -> IncrementalTable:
        return IncrementalTable(self.spark, f"{self.folder}/{name}", ddl)

    def _upserts(self, name: str, ddl: str, key: str) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", ddl, key)


@contextmanager
def _cap_shuffle_partitions(spark: SparkSession, count: float) -> Iterator[None]:
    """Cap shuffle partitions only while queries start, which is when they copy the session config."""
    with _STREAM_START_LOCK:
        original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, min(count, int(original_value)))
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_value)


def pre_deduplicate(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, as a map-side step before ``dropDuplicates``.

    Streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so a row that is
    redelivered millions of times would skew the load onto a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
