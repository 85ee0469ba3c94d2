"""SparkSession factory with default configuration tuned for these jobs.

The library works with any session. These settings only affect performance and resource usage,
and do not override cluster settings from ``spark-submit`` or ``spark-defaults.conf``.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallyhouse.runtime import SHUFFLE_PARTITIONS_KEY

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Invoice lines compress to about ten bytes each, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Skip the sort when writing tables with few partitions, such as accepted and refused.
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication keeps state for every line, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The batch job alone generates several times more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``; ``overrides`` take precedence."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    sc = spark.sparkContext
    # The default of 200 shuffle partitions would give a local streaming query 200 state stores.
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark
