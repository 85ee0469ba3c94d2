"""Storage and publishing for the star schema and customer tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.features import RFM_COLUMNS
from tallyhouse.operators.star import FACT_COLUMNS
from tallyhouse.runtime import run_in_parallel
from tallyhouse.sources.stores import SalesLedger, TableStore

STAR_TABLES = ("dim_customer", "dim_product", "dim_time", "fact_sales", "customer_rfm")
ALL_TABLES = (*STAR_TABLES, "customer_cluster")
# These two tables also store internal columns that only incremental loads need.
_PUBLIC_COLUMNS = {
    "fact_sales": FACT_COLUMNS,
    "customer_rfm": ("customer_id", *RFM_COLUMNS),
}
JDBC_CONNECTIONS = 16


class MissingTablesError(FileNotFoundError):
    """Raised when the warehouse has not been loaded or its load did not complete."""


class Warehouse:
    """A directory with three dimension tables, the sales fact, and customer RFM and segments.

    ``staging`` holds the batch job's intermediate tables: parsed exports and validated lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = TableStore(spark, path)
        self.staging = TableStore(spark, self.tables.location("staging"))
        self.sales = SalesLedger(spark, self.tables.location("fact_sales"))

    def read(self, name: str) -> DataFrame:
        """Read the public columns of one of ``ALL_TABLES``."""
        self.require(name)
        df = self.sales.read() if name == "fact_sales" else self.tables.read(name)
        return df.select(*_PUBLIC_COLUMNS.get(name, df.columns))

    def require(self, *names: str) -> None:
        """Raise a single error listing any of the given tables that are missing or incomplete."""
        missing = self.tables.missing(names)
        if missing:
            raise MissingTablesError(f"{self.tables.path} lacks {', '.join(missing)}.")

    def read_all(self) -> dict[str, DataFrame]:
        """Read the star schema tables, plus the customer segments if they exist."""
        self.require(*STAR_TABLES)
        missing = self.tables.missing(ALL_TABLES)
        return {name: self.read(name) for name in ALL_TABLES if name not in missing}

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for name, df in self.read_all().items():
            df.createOrReplaceTempView(name)

    def publish_to_catalog(self, database: str) -> None:
        """Write all tables to a catalog database, overwriting tables with the same names."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        write_tasks = (
            partial(df.write.mode("overwrite").saveAsTable, f"{database}.{name}")
            for name, df in self.read_all().items()
        )
        run_in_parallel(self.spark, *write_tasks)

    def publish_to_jdbc(
        self, url: str, properties: Mapping[str, str] | None = None
    ) -> None:
        """Write all tables to a JDBC database, overwriting tables with the same names."""
        options = {"numPartitions": str(JDBC_CONNECTIONS), **(properties or {})}
        for name, df in self.read_all().items():
            df.write.jdbc(url, name, mode="overwrite", properties=options)


def read_catalog(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Read the published ``STAR_TABLES`` by name from a catalog database."""
    missing = [
        name
        for name in STAR_TABLES
        if not spark.catalog.tableExists(f"{database}.{name}")
    ]
    if missing:
        raise MissingTablesError(f"{database} lacks {', '.join(missing)}.")
    return {name: spark.table(f"{database}.{name}") for name in STAR_TABLES}


def read_jdbc(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Read the published ``STAR_TABLES`` from a JDBC database.

    Tables that scale with the customer count are read in parallel, partitioned by ID range.
    """

    def read(name: str, *partition_args: str | int) -> DataFrame:
        return spark.read.jdbc(
            url, name, *partition_args, properties=dict(properties or {})
        )

    min_id, max_id = (
        read("customer_rfm").agg(F.min("customer_id"), F.max("customer_id")).first()
    )
    customer_partitioning = "customer_id", min_id or 0, max_id or 0, JDBC_CONNECTIONS
    return {
        name: (
            read(name)
            if name in ("dim_product", "dim_time")
            else read(name, *customer_partitioning)
        )
        for name in STAR_TABLES
    }
