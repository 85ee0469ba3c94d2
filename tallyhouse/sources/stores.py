"""Parquet output tables with idempotent writes."""

import logging
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, max_by, struct, to_date

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.lines import (
    INVOICE_FIELDS,
    INVOICE_FIELDS_DDL,
    MONEY_TYPE,
    total_price,
)
from tallyhouse.operators.joins import not_yet_in, split_by_key_presence
from tallyhouse.runtime import run_in_parallel, create_small_df
from tallyhouse.sources.files import exists, list_dir

log = logging.getLogger(__name__)

LOADS_PER_SNAPSHOT = 24

_SPLITTING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled",
)
_WRITE_OPTIONS = {
    # Dynamic partition overwrite would leave stale partitions that are absent from the new data.
    "partitionOverwriteMode": "static",
    # The _SUCCESS marker distinguishes a completed write from an interrupted one.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def _overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    rows.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    log.info("Wrote %s", path)


class TableStore:
    """Named Parquet tables in one directory, each overwritten in full on ``write``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}"

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        _overwrite_table(rows, self.location(name), partition_by)
        return self.spark.read.schema(rows.schema).parquet(self.location(name))

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and ``write`` independent tables in parallel."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        written_dfs = run_in_parallel(
            self.spark, *(partial(build_and_write, name) for name in builders)
        )
        return dict(zip(builders, written_dfs, strict=True))

    def insert_missing(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not in the table, leaving existing rows unchanged."""
        not_yet_in(rows, self.read(name), keys).write.mode("append").parquet(
            self.location(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        return self.spark.read.parquet(self.location(name))

    def missing(self, names: Iterable[str]) -> list[str]:
        """Return the names of tables that were never written or only partially written."""
        return [
            name
            for name in names
            if not exists(self.spark, f"{self.location(name)}/_SUCCESS")
        ]


class IncrementalTable:
    """A table written in numbered incremental loads, such as streaming micro-batches.

    Each load has its own ``load_no`` partition, so retrying a failed load overwrites the previous
    attempt.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark = spark
        self.path = path
        self.ddl = f"{ddl}, load_no bigint"

    def write(self, rows: DataFrame, load_no: int) -> None:
        """Write one load. Can be passed directly to ``foreachBatch``."""
        _overwrite_table(rows, self._load_path(load_no))

    def read(self) -> DataFrame:
        """Read all loads, or return an empty DataFrame if none have been written."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(self.path)

    def load_nos(self) -> list[int]:
        """Return all load numbers in ascending order, including those of incomplete loads."""
        partitions = (name.partition("=") for name in list_dir(self.spark, self.path))
        return sorted(int(value) for key, _, value in partitions if key == "load_no")

    def is_complete(self, load_no: int) -> bool:
        """Return whether the latest write attempt for a load completed."""
        return exists(self.spark, f"{self._load_path(load_no)}/_SUCCESS")

    def last_load_no(self) -> int:
        """Return the highest load number, or 0 if there are no loads."""
        return max(self.load_nos(), default=0)

    def _load_path(self, load_no: int) -> str:
        return f"{self.path}/load_no={load_no}"


class UpsertTable(IncrementalTable):
    """An incremental table in which each load upserts rows by ``key``.

    Loads are periodically compacted into a snapshot, so reads of the current rows do not slow down
    as a stream runs. Compacted loads are not read again and can be removed by a retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str, key: str):
        super().__init__(spark, path, ddl)
        self.key = key
        self.snapshots = IncrementalTable(spark, f"{path}_snapshots", ddl)

    def write(self, rows: DataFrame, load_no: int) -> None:
        super().write(rows, load_no)
        if (load_no + 1) % LOADS_PER_SNAPSHOT == 0:
            self.snapshots.write(self._merged(snapshots_before=load_no), load_no)

    def current(self) -> DataFrame:
        """Return the latest row for each key, by load number."""
        return self._merged(snapshots_before=math.inf)

    def _merged(self, snapshots_before: float) -> DataFrame:
        candidate_nos = (
            n for n in reversed(self.snapshots.load_nos()) if n < snapshots_before
        )
        snapshot_no = next(filter(self.snapshots.is_complete, candidate_nos), None)
        df = self.read()
        if snapshot_no is not None:
            snapshot_df = self.snapshots.read().filter(col("load_no") == snapshot_no)
            df = snapshot_df.unionByName(df.filter(col("load_no") > snapshot_no))
        value_columns = [
            name for name in df.columns if name not in (self.key, "load_no")
        ]
        latest_values = max_by(struct(*value_columns), "load_no").alias("newest")
        return df.groupBy(self.key).agg(latest_values).select(self.key, "newest.*")


class SalesLedger(IncrementalTable):
    """Clean, deduplicated invoice lines, partitioned by load and sale month.

    Stores the sales fact columns plus the remaining invoice fields, which are needed to
    distinguish redelivered lines from new ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        derived_ddl = f"total_price {MONEY_TYPE}, sale_date date, sale_month date"
        super().__init__(
            spark, path, f"line_id bigint, {INVOICE_FIELDS_DDL}, {derived_ddl}"
        )

    def replace(self, lines: DataFrame) -> None:
        """Overwrite the entire table with the given clean lines as load 0."""
        output_df = self._laid_out(lines).withColumn("load_no", lit(0))
        _overwrite_table(output_df, self.path, ["load_no", "sale_month"])

    def write(self, rows: DataFrame, load_no: int) -> None:
        _overwrite_table(self._laid_out(rows), self._load_path(load_no), ["sale_month"])

    def unseen(self, lines: DataFrame, load_no: int) -> DataFrame:
        """Return the clean ``lines`` that are not in any load before ``load_no``.

        ``lines`` is evaluated more than once, so it should be cheap to read.
        """
        # Duplicates have the same sale timestamp, so prune the scan to the dates in this batch.
        sale_dates, sale_months = lines.agg(
            collect_set(to_date("invoice_date").cast("string")),
            collect_set(month_start("invoice_date").cast("string")),
        ).first()
        date_filter = col("sale_month").cast("string").isin(sale_months) & col(
            "sale_date"
        ).isin([lit(sale_date).cast("date") for sale_date in sale_dates])
        existing_df = self.read().filter((col("load_no") < load_no) & date_filter)
        # Duplicates also share an invoice, so lines from new invoices can skip the full comparison.
        invoice_keys = ("customer_id", "invoice_no", "country", "invoice_date")
        new_df, possible_duplicates_df = split_by_key_presence(
            lines, existing_df, invoice_keys
        )
        return new_df.union(
            not_yet_in(possible_duplicates_df, existing_df, INVOICE_FIELDS)
        )

    @staticmethod
    def _laid_out(lines: DataFrame) -> DataFrame:
        """Repartition and sort lines by month, limiting the file count to about tasks plus months.

        Adaptive query execution (AQE) splits skewed months using runtime statistics. Range
        partitioning by time is only a fallback, because sampling the range bounds evaluates
        ``lines`` a second time. Sorting by time also improves compression and lets date filters
        skip Parquet pages.

        ``total_price`` and ``sale_date`` are derived columns, so they are added after the shuffle.
        """
        sale_month = month_start("invoice_date").alias("sale_month")
        with_month_df = lines.select("line_id", *INVOICE_FIELDS, sale_month)
        if all(
            lines.sparkSession.conf.get(key).lower() == "true"
            for key in _SPLITTING_SETTINGS
        ):
            repartitioned_df = with_month_df.hint("rebalance", "sale_month")
        else:
            repartitioned_df = with_month_df.repartitionByRange(
                "invoice_date", "line_id"
            )
        return repartitioned_df.sortWithinPartitions(
            "sale_month", "invoice_date"
        ).select(
            "line_id",
            *INVOICE_FIELDS,
            total_price().alias("total_price"),
            to_date("invoice_date").alias("sale_date"),
            "sale_month",
        )
