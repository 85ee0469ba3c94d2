"""Streaming jobs for invoice line ingestion and data quality monitoring.

A line can be redelivered arbitrarily late, so no watermark is used. The ingestion jobs deduplicate
against the stored table instead of keeping a second copy of it in the state store.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.lines import INVOICE_FIELDS, rejection_reason
from tallyhouse.operators.cleaning import clean_sale_lines
from tallyhouse.operators.exports import DEFAULT_FORMAT, ExportFormat
from tallyhouse.operators.features import get_min_timestamp
from tallyhouse.operators.joins import not_yet_in
from tallyhouse.plans.ingest import (
    QUARANTINE_DDL,
    IngestResult,
    parse_and_validate_records,
)
from tallyhouse.plans.load import compute_daily_sales
from tallyhouse.runtime import checkpoint
from tallyhouse.sources.export_files import assign_record_ids, stream_export_files
from tallyhouse.sources.stores import SalesLedger
from tallyhouse.streaming.job import StreamJob


class NewCleanLines(StreamJob):
    """Appends the clean, deduplicated lines of a feed, skipping those already in ``history``."""

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.history = history
        self.lines = SalesLedger(spark, f"{folder}/new_lines")

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"new_lines": stream_df.writeStream.foreachBatch(self._append)}

    def _append(self, batch_df: DataFrame, load_no: int) -> None:
        new_df = checkpoint(
            self.lines.unseen(checkpoint(clean_sale_lines(batch_df)), load_no)
        )
        # Duplicates have the same sale timestamp, so only check history for the same dates.
        sale_dates = new_df.agg(collect_set(to_date("invoice_date"))).scalar()
        history_df = self.history.filter(
            col("invoice_date") >= get_min_timestamp(new_df)
        )
        history_df = history_df.filter(
            array_contains(sale_dates, to_date("invoice_date"))
        )
        self.lines.write(not_yet_in(new_df, history_df, INVOICE_FIELDS), load_no)

    def result(self) -> DataFrame:
        return self.lines.read().select(*INVOICE_FIELDS, "total_price")


class ExportIntake(StreamJob):
    """Loads incoming CSV exports into a sales fact table and quarantines malformed records.

    ``trace`` optionally maps the ``file_name`` of rejected records back to the source file name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        export_format: ExportFormat = DEFAULT_FORMAT,
        trace: Callable[[DataFrame], DataFrame] = lambda rejected_df: rejected_df,
    ):
        super().__init__(spark, folder)
        self.export_format = export_format
        self.trace = trace
        self.fact = SalesLedger(spark, f"{folder}/fact_sales")
        self.quarantine = self._output("quarantine", QUARANTINE_DDL)

    def arrivals(self, path: str) -> DataFrame:
        return stream_export_files(self.spark, path)

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"exports": stream_df.writeStream.foreachBatch(self._load)}

    def _load(self, batch_df: DataFrame, load_no: int) -> None:
        parsed = IngestResult(
            checkpoint(
                parse_and_validate_records(
                    assign_record_ids(batch_df), self.export_format
                )
            )
        )
        self.quarantine.write(self.trace(parsed.quarantined), load_no)
        clean_df = checkpoint(clean_sale_lines(parsed.raw_lines))
        self.fact.write(self.fact.unseen(clean_df, load_no), load_no)

    def result(self) -> DataFrame:
        """Return the line count and revenue per sale date."""
        return compute_daily_sales(self.fact.read()).drop("added_lines")


class DeliveryQuality(StreamJob):
    """Counts the duplicate, rejected and clean lines in each delivery.

    Deliveries must arrive in ``batch_no`` order, but may share a micro-batch or span several.
    """

    needs_order = True
    # Maps each metric to the validation statuses it counts. Only first occurrences are counted.
    COUNTS = {
        "missing_customer": ("missing_customer",),
        "cancelled": ("cancelled",),
        "invalid": ("invalid_amount", "missing_date"),
        "clean_rows": ("clean",),
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_ddl = ", ".join(f"{name} bigint" for name in ("raw_rows", *self.COUNTS))
        self.progress = self._output("delivery_progress", f"batch_no int, {counts_ddl}")

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        # The state holds one row per distinct line and one per delivery. In a streaming query,
        # current_timestamp identifies the micro-batch and is stable across retries, so a line is
        # new if its first-seen and last-seen timestamps are equal.
        timestamped_df = stream_df.select(
            struct(*INVOICE_FIELDS).alias("line"),
            col("batch_no").alias("delivery"),
            "batch_no",
            current_timestamp().alias("seen_at"),
        )
        updates_df = timestamped_df.groupingSets(
            [["line"], ["delivery"]], "line", "delivery"
        ).agg(
            F.min("batch_no").alias("batch_no"),
            count("*").alias("rows_so_far"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )
        return {
            "quality": updates_df.writeStream.outputMode("update").foreachBatch(
                self._tally
            )
        }

    def _tally(self, updates_df: DataFrame, load_no: int) -> None:
        is_delivery = col("delivery").isNotNull()
        status = when(
            col("is_new") & ~is_delivery, coalesce(rejection_reason(), lit("clean"))
        )
        counts_df = (
            updates_df.select("line.*", "delivery", "batch_no", "rows_so_far", "is_new")
            .groupBy("batch_no")
            .agg(
                F.max(when(is_delivery, col("rows_so_far"))).alias("raw_rows"),
                *(
                    count_if(status.isin(*statuses)).alias(name)
                    for name, statuses in self.COUNTS.items()
                ),
            )
        )
        self.progress.write(counts_df.filter(col("raw_rows").isNotNull()), load_no)

    def result(self) -> DataFrame:
        totals_df = (
            self.progress.read()
            .groupBy("batch_no")
            .agg(
                F.max("raw_rows").alias("raw_rows"),
                *(F.sum(name).alias(name) for name in self.COUNTS),
            )
        )
        duplicate_count = col("raw_rows") - sum(col(name) for name in self.COUNTS)
        return totals_df.select(
            "batch_no", "raw_rows", duplicate_count.alias("duplicates"), *self.COUNTS
        )
