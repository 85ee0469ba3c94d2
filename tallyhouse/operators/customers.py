"""Customer reports by segment.

``labelled_rfm`` is the RFM table with a nullable ``cluster_id``. Segments are skewed, with one
usually holding most customers, so they are used only for aggregation and never as a partition key
for customers or lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    inline,
    lit,
    month,
    row_number,
    struct,
    when,
    year,
)

from tallyhouse.functions.calendar import format_year_month, month_start
from tallyhouse.functions.labels import AT_RISK, segment_name
from tallyhouse.functions.lines import MONEY_TYPE
from tallyhouse.operators.baskets import get_item_lines
from tallyhouse.operators.features import RFM_COLUMNS
from tallyhouse.operators.forecasts import get_latest_forecasts
from tallyhouse.operators.joins import Lookup, join_lookup, join_salted
from tallyhouse.operators.ordering import with_positions
from tallyhouse.operators.recommendations import with_recommendation_list
from tallyhouse.operators.revenue import DEFAULT_TOP_N, sum_sales_by
from tallyhouse.operators.segments import (
    Segmentation,
    filter_segmented,
    with_cluster_labels,
)
from tallyhouse.runtime import checkpoint


def build_customer_directory(labelled_rfm: DataFrame) -> DataFrame:
    """Return each customer's RFM values, cluster id and segment name."""
    return labelled_rfm.select(
        "customer_id", *RFM_COLUMNS, "cluster_id", segment_name().alias("segment_name")
    )


def compute_segment_profiles(labelled_rfm: DataFrame) -> DataFrame:
    """Return each segment's name, size and unweighted mean recency, frequency and monetary value."""
    return (
        filter_segmented(labelled_rfm)
        .groupBy("cluster_id")
        .agg(
            segment_name().alias("segment_name"),
            count("*").alias("customers"),
            *(avg(measure).alias(f"avg_{measure}") for measure in RFM_COLUMNS),
        )
    )


def with_segment_means(customers: DataFrame, labelled_rfm: DataFrame) -> DataFrame:
    """Add the segment means from ``labelled_rfm``, falling back to the customer's own values."""
    profiles = Lookup.of(
        compute_segment_profiles(labelled_rfm).drop("segment_name", "customers")
    )
    means = (
        coalesce(f"avg_{measure}", measure).alias(f"segment_avg_{measure}")
        for measure in RFM_COLUMNS
    )
    joined = join_lookup(customers, profiles, ["cluster_id"], "left")
    return joined.select(*customers.columns, *means)


def compare_customer_to_segment(labelled_rfm: DataFrame) -> DataFrame:
    """Return six rows per customer: the value and the segment mean of each RFM measure.

    Customers without a segment get their own value as the segment mean.
    """

    def make_metric_struct(measure: str, target: str, value: Column) -> Column:
        return struct(
            lit(measure.capitalize()).alias("metric"),
            lit(target).alias("target"),
            value.cast("double").alias("metric_value"),
        )

    customer_metrics = [
        make_metric_struct(measure, "Customer", col(measure)) for measure in RFM_COLUMNS
    ]
    segment_metrics = [
        make_metric_struct(measure, "Segment Avg", col(f"segment_avg_{measure}"))
        for measure in RFM_COLUMNS
    ]
    rfm_with_means = with_segment_means(labelled_rfm, labelled_rfm)
    return rfm_with_means.select(
        "customer_id", inline(array(*customer_metrics, *segment_metrics))
    )


def selection_tag(customers: DataFrame, customer_id: int | None = None) -> Column:
    """Return a column that is 'Current' for the given customer (default: lowest id), else 'Others'."""
    if customer_id is None:
        selected_id = customers.agg(F.min("customer_id")).scalar()
    else:
        selected_id = lit(customer_id)
    return (
        when(col("customer_id") == selected_id, "Current")
        .otherwise("Others")
        .alias("tag")
    )


def tag_selected_customer(
    labelled_rfm: DataFrame, customer_id: int | None = None
) -> DataFrame:
    """Return all customers, tagging the given one (default: lowest id) as 'Current'."""
    tag = selection_tag(labelled_rfm, customer_id)
    return labelled_rfm.select(
        "customer_id", "frequency", "monetary", "cluster_id", tag
    )


def compute_segment_migration(
    model: Segmentation, previous_rfm: DataFrame, rfm: DataFrame
) -> DataFrame:
    """Aggregate customers and spend per segment transition. New customers have a null source."""
    previous_segments = model.assign(previous_rfm).selectExpr(
        "customer_id", "cluster_id AS from_cluster"
    )
    return (
        model.assign(rfm)
        .join(previous_segments, "customer_id", "left")
        .groupBy("from_cluster", col("cluster_id").alias("to_cluster"))
        .agg(
            count("*").alias("customers"),
            F.sum(col("monetary").cast(MONEY_TYPE)).cast("double").alias("monetary"),
        )
        .filter(col("to_cluster").isNotNull())
    )


def compute_segment_monthly_revenue(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the buyer count, revenue and revenue share of each segment per month."""
    customer_months = sum_sales_by(
        lines, "customer_id", month_start("invoice_date").alias("month")
    )
    totals = (
        with_cluster_labels(customer_months, labels)
        .groupBy("month", "cluster_id")
        .agg(
            count("*").alias("customers"),
            F.sum("total_price").cast("double").alias("revenue"),
        )
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return totals.select(
        format_year_month(year("month"), month("month")).alias("month_label"),
        segment_name().alias("segment_name"),
        "customers",
        "revenue",
        (100 * col("revenue") / month_total).alias("share_percent"),
    )


def segment_top_products(
    sales: DataFrame,
    dim_product: DataFrame,
    labels: DataFrame,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each segment's ``top_n`` catalog products by revenue, with rank and buyer count."""
    catalog = Lookup.of(get_item_lines(dim_product).select("stock_code", "item"))
    purchases = checkpoint(
        sum_sales_by(join_lookup(sales, catalog, ["stock_code"]), "customer_id", "item")
    )
    totals = (
        join_salted(purchases, filter_segmented(labels), ["customer_id"])
        .groupBy("cluster_id", "item")
        .agg(F.sum("total_price").alias("total_price"), count("*").alias("buyers"))
    )
    # Spark pushes the row-number filter into each task before the shuffle.
    rank_window = Window.partitionBy("cluster_id").orderBy(desc("total_price"), "item")
    return totals.select(
        "cluster_id",
        row_number().over(rank_window).alias("rank"),
        col("item").alias("product"),
        col("total_price").cast("double").alias("revenue"),
        "buyers",
    ).filter(col("rank") <= top_n)


def build_win_back_list(
    labelled_rfm: DataFrame, forecasts: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return all at-risk customers with ``offers`` and a 1-based ``priority`` by latest forecast."""
    at_risk = (
        labelled_rfm.filter(col("cluster_id") == AT_RISK)
        .select("customer_id", "recency", "monetary")
        .join(get_latest_forecasts(forecasts), "customer_id", "left")
    )
    ranked = with_positions(
        at_risk, [desc_nulls_last("predicted_spend"), "customer_id"]
    ).select(
        "customer_id",
        (col("position") + 1).alias("priority"),
        "recency",
        "monetary",
        "predicted_spend",
    )
    return with_recommendation_list(ranked, recommendations, "offers")
