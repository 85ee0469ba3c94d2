"""Runtime utilities for fault-tolerant checkpointing, repartitioning and parallel execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MIN_TRAINING_PARTITIONS = 4
ROWS_PER_TRAINING_PARTITION = 250_000


class TooManyRowsError(ValueError):
    """Raised when a table that must be small, such as model parameters, exceeds its row limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which every executor can access.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path in the shared directory and read it back.

    This gives Spark accurate size statistics. A checkpoint inherits its plan's size estimate,
    whose error compounds across iterative joins.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` for CPU-heavy work if it has at most half as many partitions as cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def repartition_for_training(df: DataFrame) -> DataFrame:
    """Repartition and sort ``df`` deterministically, based only on its row values.

    MLlib samples per partition, so a seed alone does not make training reproducible.
    """
    num_partitions = max(
        MIN_TRAINING_PARTITIONS, -(-df.count() // ROWS_PER_TRAINING_PARTITION)
    )
    return checkpoint(
        df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"Expected at most {limit} {description}.")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> tuple:
    """Run independent steps in a thread pool and return their results in submission order.

    ``at_once`` limits concurrency; by default, all steps run concurrently. Every step finishes
    before this returns or raises, so a failure leaves no write in flight.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return tuple(future.result() for future in futures)
