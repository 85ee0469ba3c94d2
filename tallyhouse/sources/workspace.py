"""Output locations for the batch jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.models import ModelStore
from tallyhouse.sources.stores import TableStore
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Workspace:
    """A warehouse, a model store and a store for report tables."""

    spark: SparkSession
    warehouse: Warehouse
    models: ModelStore
    reports: TableStore

    @classmethod
    def at(
        cls, spark: SparkSession, warehouse_dir: str, models_dir: str, reports_dir: str
    ) -> "Workspace":
        """Create a workspace from three separate directories."""
        return cls(
            spark,
            Warehouse(spark, warehouse_dir),
            ModelStore(spark, models_dir),
            TableStore(spark, reports_dir),
        )

    @classmethod
    def under(cls, spark: SparkSession, root_dir: str) -> "Workspace":
        """Create a workspace from three subdirectories of ``root_dir``."""
        return cls.at(
            spark, f"{root_dir}/warehouse", f"{root_dir}/models", f"{root_dir}/reports"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the session's shared scratch directory for a one-off run."""
        return cls.under(spark, new_scratch_path(spark, "workspace"))
