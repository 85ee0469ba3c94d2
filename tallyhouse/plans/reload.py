"""Full warehouse reloads from CSV uploads, where each upload replaces the previous one.

Uploads are edited by hand and may be entirely unparseable. Such an upload must leave the last
successful load in place, so it is parsed and validated before any warehouse table is modified.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, isnull, sort_array

from tallyhouse.operators.cleaning import clean_sale_lines
from tallyhouse.operators.exports import DEFAULT_FORMAT, ExportFormat
from tallyhouse.operators.joins import combine_single_rows
from tallyhouse.plans.ingest import IngestResult, UnusableInputError, ingest_exports
from tallyhouse.plans.load import load_star_schema
from tallyhouse.runtime import create_small_df
from tallyhouse.sources.stores import TableStore
from tallyhouse.sources.warehouse import STAR_TABLES, Warehouse

log = logging.getLogger(__name__)

OUTCOME_DDL = (
    "upload_no int, status string, records bigint, accepted bigint, reasons array<string>,"
    " fact_rows bigint, revenue double, products bigint, customers bigint"
)


def reload_warehouse(ingest_result: IngestResult, warehouse: Warehouse) -> None:
    """Overwrite the star schema with the ingested clean lines, failing fast if there are none."""
    ingest_result.require_clean_lines()
    load_star_schema(clean_sale_lines(ingest_result.raw_lines), warehouse)


def reload_from_uploads(
    uploads: DataFrame,
    warehouse: Warehouse,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Process uploads in ``upload_no`` order, returning each one's status and warehouse totals.

    Each upload has its own staged records and quarantine. A rejected upload does not block others.
    """
    outcomes = []
    for (upload_no,) in sorted(uploads.select("upload_no").distinct().collect()):
        staging = TableStore(
            warehouse.spark, warehouse.staging.location(f"upload_{upload_no}")
        )
        lines = uploads.filter(col("upload_no") == upload_no).drop("upload_no")
        ingest_result = ingest_exports(lines, staging, export_format)
        status = "loaded"
        try:
            reload_warehouse(ingest_result, warehouse)
        except UnusableInputError as error:
            log.warning("Upload %d was refused. %s", upload_no, error)
            status = "refused"
        ingest_stats = ingest_result.records.agg(
            count("*"), count_if(isnull("reason")), sort_array(collect_set("reason"))
        )
        outcomes.append(
            (
                upload_no,
                status,
                *ingest_stats.first(),
                *_get_warehouse_totals(warehouse),
            )
        )
    return create_small_df(warehouse.spark, outcomes, OUTCOME_DDL)


def _get_warehouse_totals(warehouse: Warehouse) -> tuple[int, float, int, int]:
    if warehouse.tables.missing(STAR_TABLES):
        return 0, 0.0, 0, 0
    return combine_single_rows(
        warehouse.read("fact_sales").agg(
            count("*").alias("rows"),
            F.sum("total_price").cast("double").alias("revenue"),
        ),
        warehouse.read("dim_product").agg(count("*").alias("products")),
        warehouse.read("customer_rfm").agg(count("*").alias("customers")),
    ).first()
