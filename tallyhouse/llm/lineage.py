"""Checkpoint helpers for assigning stable row ids and releasing shuffle files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallyhouse.runtime import checkpoint


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id. Checkpointing first fixes the row order, so the ids are stable."""
    return checkpoint(df).withColumn("row", monotonically_increasing_id())


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and release its upstream shuffle files.

    Spark would otherwise keep the files until garbage collection. They are never read again,
    because recovery from a lost executor restarts from the checkpoint.
    """
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed
