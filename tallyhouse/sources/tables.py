"""Batch and streaming readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.functions.lines import INVOICE_FIELDS_DDL
from tallyhouse.sources.files import is_file

SCHEMAS = {
    "invoice_lines": f"line_id bigint, {INVOICE_FIELDS_DDL}",
    "invoice_feed": (
        f"line_id bigint, {INVOICE_FIELDS_DDL}, batch_no int, received_at timestamp_ntz"
    ),
    "export_records": "record_id bigint, file_name string, raw_bytes binary",
    "export_uploads": "record_id bigint, upload_no int, file_name string, raw_bytes binary",
    "segment_labels": "customer_id bigint, cluster_id int",
    "spend_forecasts": (
        "forecast_id bigint, customer_id bigint, forecaster string, predicted_spend double"
    ),
    "customer_lookups": "lookup_id bigint, looked_up_at timestamp_ntz, customer_id bigint",
    "prospect_profiles": "profile_id bigint, recency double, frequency double, monetary double",
}
# Approximate micro-batch size when a stream is processing a backlog.
BYTES_PER_MICRO_BATCH = 16 * 1024**3


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table``, raising one error for all missing ones."""
    schema = StructType.fromDDL(SCHEMAS[table])
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}.")
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and enforce its declared schema."""
    return enforce_schema(spark.read.parquet(get_table_path(data_dir, table)), table)


def stream_table(
    spark: SparkSession, path: str, table: str, in_order: bool = False
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the schema of ``table``.

    Files that arrive together have no defined order, so ``in_order`` disables the size limit and
    reads all pending files in a single micro-batch.
    """
    rate_limit_options = (
        {} if in_order else {"maxBytesPerTrigger": BYTES_PER_MICRO_BATCH}
    )
    if is_file(spark, path):
        # The file source rejects a single-file path, but accepts a glob matching only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**rate_limit_options)
        .parquet(path)
    )
