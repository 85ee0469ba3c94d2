"""Current and point-in-time recency, frequency and monetary value (RFM) features for customers.

Functions that take ``lines`` require ``customer_id``, ``invoice_no``, ``invoice_date`` and
``total_price``: either cleaned lines or the output of ``compute_invoice_totals``. Large customers
do not cause skew, since lines are pre-aggregated per task and then per invoice before the
per-customer aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    when,
)

from tallyhouse.functions.calendar import (
    month_start,
    subtract_months,
    whole_days_between,
)
from tallyhouse.functions.lines import MONEY_TYPE
from tallyhouse.operators.joins import not_yet_in
from tallyhouse.runtime import checkpoint

RFM_COLUMNS = ("recency", "frequency", "monetary")
HORIZON_MONTHS = 3

# RFM is derived from these activity columns. Unlike RFM, they do not depend on the reference date.
ACTIVITY_COLUMNS = ("customer_id", "last_purchase", "frequency", "spend")
ACTIVITY_DDL = f"customer_id bigint, last_purchase timestamp_ntz, frequency bigint, spend {MONEY_TYPE}"


def _collect_timestamp_literal(df: DataFrame, agg_expr: Column) -> Column:
    # Collect as a string to avoid Python's time zone conversion on the driver.
    return lit(df.agg(agg_expr.cast("string")).first()[0]).cast("timestamp_ntz")


def get_max_timestamp(df: DataFrame, column: str = "invoice_date") -> Column:
    """Return a column's maximum timestamp, collected eagerly to allow predicate pushdown."""
    return _collect_timestamp_literal(df, F.max(column))


def get_min_timestamp(df: DataFrame, column: str = "invoice_date") -> Column:
    """Return a column's minimum timestamp, collected eagerly like ``get_max_timestamp``."""
    return _collect_timestamp_literal(df, F.min(column))


def get_history_cutoff(lines: DataFrame, months: int = HORIZON_MONTHS) -> Column:
    """Return the cutoff timestamp between history and the last ``months`` of sales."""
    return subtract_months(get_max_timestamp(lines), months)


def temporal_split(lines: DataFrame, months: int = HORIZON_MONTHS) -> DataFrame:
    """Add ``cutoff`` and ``period`` columns: 'history' before the cutoff, otherwise 'future'."""
    period = when(col("invoice_date") < col("cutoff"), "history").otherwise("future")
    return lines.withColumn("cutoff", get_history_cutoff(lines, months)).withColumn(
        "period", period
    )


def compute_invoice_totals(lines: DataFrame) -> DataFrame:
    """Count and sum lines per customer, invoice and timestamp, and checkpoint them for reuse."""
    return checkpoint(
        lines.groupBy("customer_id", "invoice_no", "invoice_date").agg(
            F.sum("total_price").alias("total_price"), count("*").alias("lines")
        )
    )


def compute_customer_activity(lines: DataFrame) -> DataFrame:
    """Compute each customer's last purchase time, invoice count and exact total spend."""
    return lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        count_distinct("invoice_no").alias("frequency"),
        F.sum("total_price").alias("spend"),
    )


def with_rfm(activity: DataFrame) -> DataFrame:
    """Add ``recency``, relative to one day after the latest sale overall, and ``monetary``."""
    activity = checkpoint(activity)
    days_since = whole_days_between(
        col("last_purchase"), get_max_timestamp(activity, "last_purchase")
    )
    return activity.withColumns(
        {"recency": days_since + 1, "monetary": col("spend").cast("double")}
    )


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Compute each customer's RFM over all their lines. The result is cheap to reuse."""
    return with_rfm(compute_customer_activity(lines)).select(
        "customer_id", *RFM_COLUMNS
    )


def upsert_customer_activity(
    activity: DataFrame, new_lines: DataFrame, existing_lines: DataFrame
) -> DataFrame:
    """Upsert new cleaned lines into the activity computed from ``existing_lines``.

    The existing lines are only used to avoid counting an invoice twice. ``change_kind`` is
    'inserted' for a new customer, 'updated' for one who bought again and 'aged' otherwise.
    """
    keys = ["customer_id", "invoice_no"]
    invoices = new_lines.select(*keys).filter(col("invoice_no").isNotNull()).distinct()
    new_invoices = not_yet_in(checkpoint(invoices), existing_lines, keys)
    purchases = new_lines.select(
        "customer_id",
        col("invoice_date").alias("last_purchase"),
        col("total_price").alias("spend"),
        lit(True).alias("is_new"),
    )
    combined_df = (
        activity.select(*ACTIVITY_COLUMNS, lit(False).alias("is_new"))
        .unionByName(purchases, allowMissingColumns=True)
        .unionByName(
            new_invoices.select("customer_id", lit(1).alias("frequency")),
            allowMissingColumns=True,
        )
    )
    return combined_df.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        coalesce(F.sum("frequency"), lit(0)).alias("frequency"),
        F.sum("spend").alias("spend"),
        when(bool_and("is_new"), "inserted")
        .when(bool_or("is_new"), "updated")
        .otherwise("aged")
        .alias("change_kind"),
    )


def build_spend_training_set(
    lines: DataFrame, cutoff: Column | None = None, until: Column | None = None
) -> DataFrame:
    """Build RFM features as of ``cutoff``, labeled with ``future_spend`` from then to ``until``.

    The label window defaults to the last three months. Customers first seen in that window are
    excluded. Features and label are computed in one aggregation, which avoids a join.
    """
    if cutoff is None:
        cutoff = get_history_cutoff(lines)
    if until is not None:
        lines = lines.filter(col("invoice_date") < until)
    is_history = col("invoice_date") < cutoff

    def when_history(column: str) -> Column:
        return when(is_history, col(column))

    spend_after_cutoff = coalesce(F.sum(when(~is_history, col("total_price"))), lit(0))
    return (
        lines.groupBy("customer_id")
        .agg(
            whole_days_between(F.max(when_history("invoice_date")), cutoff).alias(
                "recency"
            ),
            count_distinct(when_history("invoice_no")).alias("frequency"),
            F.sum(when_history("total_price")).cast("double").alias("monetary"),
            spend_after_cutoff.cast("double").alias("future_spend"),
        )
        .filter(col("recency").isNotNull())
    )


def future_spend(lines: DataFrame, months: int = HORIZON_MONTHS) -> DataFrame:
    """Sum each active customer's spend in the last ``months``; ``is_new`` marks new customers."""
    is_future = col("invoice_date") >= get_history_cutoff(lines, months)
    return (
        lines.groupBy("customer_id")
        .agg(
            F.sum(when(is_future, col("total_price")))
            .cast("double")
            .alias("future_spend"),
            bool_and(is_future).alias("is_new"),
        )
        .filter(col("future_spend").isNotNull())
    )


def build_monthly_rfm_snapshots(lines: DataFrame) -> DataFrame:
    """Snapshot each customer's RFM at the end of every month with sales, from their first purchase.

    Lines are aggregated once, to one row per customer and active month. Running totals over that
    much smaller table are then forward-filled through the customer's inactive months.
    """
    invoice_months = lines.groupBy(
        "customer_id", "invoice_no", month_start("invoice_date").alias("month")
    ).agg(
        F.max("invoice_date").alias("last_purchase"),
        F.sum("total_price").alias("spend"),
    )
    first_invoice_month = F.min("month").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    active_months = checkpoint(
        invoice_months.withColumn("opened", first_invoice_month)
        .groupBy("customer_id", "month")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            count(when(col("month") == col("opened"), col("invoice_no"))).alias(
                "opens"
            ),
            F.sum("spend").alias("spend"),
        )
    )

    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = active_months.withColumns(
        {
            "frequency": F.sum("opens").over(customer_window),
            "monetary": F.sum("spend").over(customer_window).cast("double"),
            "next_month": lead("month").over(customer_window),
        }
    ).withColumn("calendar", active_months.agg(collect_set("month")).scalar())
    months_covered = F.filter(
        "calendar",
        lambda month: (month >= col("month"))
        & (col("next_month").isNull() | (month < col("next_month"))),
    )
    snapshot_date = add_months("closed_month", 1)
    return running_totals.withColumn("closed_month", explode(months_covered)).select(
        snapshot_date.alias("snapshot_date"),
        "customer_id",
        whole_days_between(
            col("last_purchase"), snapshot_date.cast("timestamp_ntz")
        ).alias("recency"),
        "frequency",
        "monetary",
    )
