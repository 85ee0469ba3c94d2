"""Streaming jobs that maintain sales aggregates from a feed of raw invoice lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.calendar import to_utc_instant, truncate_to_hour
from tallyhouse.functions.lines import (
    INVOICE_FIELDS,
    MONEY_TYPE,
    is_valid_sale,
    total_price,
)
from tallyhouse.operators.features import ACTIVITY_DDL, RFM_COLUMNS, with_rfm
from tallyhouse.operators.revenue import DEFAULT_TOP_N, rank_by_revenue, sum_sales_by
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.job import StreamJob, pre_deduplicate

MAX_LATENESS_HOURS = 72
# The watermark starts at the Unix epoch, so shift event times forward by more than the number of
# hours between year 1 and the epoch.
EVENT_TIME_SHIFT_HOURS = 18_000_000


def _pre_deduplicate_sales(feed_df: DataFrame) -> DataFrame:
    return pre_deduplicate(feed_df.filter(is_valid_sale()).select(*INVOICE_FIELDS))


def _deduplicate_sales(feed_df: DataFrame) -> DataFrame:
    """Deduplicate valid sales without a watermark, keeping every distinct line in state."""
    return (
        _pre_deduplicate_sales(feed_df)
        .dropDuplicates()
        .withColumn("total_price", total_price())
    )


def _add_invoice_marker_rows(feed_df: DataFrame) -> DataFrame:
    """Emit each valid sale plus a marker row with only ``customer_id`` and ``invoice_no`` set."""
    marker_columns = (
        (col(name) if name in ("customer_id", "invoice_no") else lit(None)).alias(name)
        for name in INVOICE_FIELDS
    )
    sale_and_marker = array(struct(*INVOICE_FIELDS), struct(*marker_columns))
    return feed_df.filter(is_valid_sale()).select(inline(sale_and_marker))


class HourlyRevenue(StreamJob):
    """Aggregates line count and revenue per hour of sale from a feed in ``received_at`` order.

    Rows not received within 72 hours after the sale are written to a separate table. This lets a
    watermark bound the state without dropping any on-time rows.
    """

    needs_order = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        ddl = "hour_start timestamp_ntz, line_count bigint, revenue double"
        self.hours = self._upserts("hourly_revenue", ddl, "hour_start")
        self.set_aside = self._output("set_aside", SCHEMAS["invoice_feed"])

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        received_at = col("received_at")
        lateness_cutoff = received_at - make_dt_interval(
            lit(0), lit(MAX_LATENESS_HOURS)
        )
        is_on_time = coalesce(
            col("invoice_date").between(lateness_cutoff, received_at), lit(False)
        )
        event_time_shift = make_dt_interval(lit(0), lit(EVENT_TIME_SHIFT_HOURS))
        hourly_df = (
            _pre_deduplicate_sales(stream_df.filter(is_on_time))
            .withColumn(
                "sold_at", to_utc_instant(col("invoice_date") + event_time_shift)
            )
            # A row exactly on the watermark counts as late, hence the extra hour.
            .withWatermark("sold_at", f"{MAX_LATENESS_HOURS + 1} hours")
            .dropDuplicates()
            .groupBy(
                window("sold_at", "1 hour"),
                truncate_to_hour("invoice_date").alias("hour_start"),
            )
            .agg(
                F.count("*").alias("line_count"),
                F.sum(total_price()).cast("double").alias("revenue"),
            )
            .drop("window")
        )
        return {
            "hours": hourly_df.writeStream.outputMode("update").foreachBatch(
                self.hours.write
            ),
            "set_aside": stream_df.filter(~is_on_time).writeStream.foreachBatch(
                self.set_aside.write
            ),
        }

    def result(self) -> DataFrame:
        return self.hours.current()


class TopProducts(StreamJob):
    """Ranks the feed's top products by revenue, recomputing the ranking on every micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, count: int = DEFAULT_TOP_N):
        super().__init__(spark, folder)
        self.count = count
        self.rankings = self._output(
            "top_products", f"product string, total_price {MONEY_TYPE}"
        )

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        sales_df = _deduplicate_sales(stream_df.filter(col("description").isNotNull()))
        totals_df = sum_sales_by(sales_df, col("description").alias("product"))
        top_n_df = totals_df.orderBy(desc("total_price"), "product").limit(self.count)
        return {
            "best": top_n_df.writeStream.outputMode("complete").foreachBatch(
                self.rankings.write
            )
        }

    def result(self) -> DataFrame:
        rankings_df = self.rankings.read()
        latest_df = rankings_df.filter(
            col("load_no") == rankings_df.agg(F.max("load_no")).scalar()
        )
        return rank_by_revenue(latest_df, "product", self.count)


class CustomerRfm(StreamJob):
    """Maintains RFM metrics per customer. Each micro-batch upserts only the affected customers."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.activity = self._upserts("customer_activity", ACTIVITY_DDL, "customer_id")

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        # Streaming does not support distinct counts, so count one deduplicated marker row per
        # invoice. This also keeps per-customer state small regardless of the number of invoices.
        is_invoice_marker = col("invoice_date").isNull()
        activity_df = (
            pre_deduplicate(_add_invoice_marker_rows(stream_df))
            .dropDuplicates()
            .groupBy("customer_id")
            .agg(
                F.max("invoice_date").alias("last_purchase"),
                F.count(when(is_invoice_marker, col("invoice_no"))).alias("frequency"),
                F.sum(total_price()).alias("spend"),
            )
        )
        return {
            "rfm": activity_df.writeStream.outputMode("update").foreachBatch(
                self.activity.write
            )
        }

    def result(self) -> DataFrame:
        """Return RFM metrics, deriving recency on read as new sales change it for all customers."""
        rfm_df = with_rfm(self.activity.current())
        return rfm_df.select("customer_id", "last_purchase", *RFM_COLUMNS)
