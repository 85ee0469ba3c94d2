"""Revenue by time, country and product.

Sales are pre-aggregated by join key before any dimension join. Each join then sees one row per
customer, product or day, so skew in the sales data does not affect it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_set,
    desc,
    flatten,
    format_string,
    hour,
    inline,
    lit,
    month,
    quarter,
    sort_array,
    struct,
    to_date,
    transform,
    try_divide,
    weekday,
    zeroifnull,
)

from tallyhouse.functions.calendar import format_year_month
from tallyhouse.operators.cleaning import clean_sale_lines, filter_valid_sales
from tallyhouse.operators.ordering import get_top_n
from tallyhouse.operators.star import FACT_COLUMNS, fact_sales
from tallyhouse.runtime import checkpoint

# English names of the weekdays, Monday first.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DEFAULT_TOP_N = 10


def sum_sales_by(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``total_price`` per key without rounding, so the result can be safely re-aggregated."""
    return sales.groupBy(*keys).agg(F.sum("total_price").alias("total_price"))


def _revenue() -> Column:
    return col("total_price").cast("double").alias("revenue")


def rank_by_revenue(
    sales: DataFrame, key: str, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank the top ``count`` values of ``key`` by revenue, breaking ties by key with nulls last."""
    sort_order = [desc("total_price"), asc_nulls_last(key)]
    return get_top_n(sum_sales_by(sales, key), sort_order, count).select(
        "rank", key, _revenue()
    )


def _sum_revenue_by_month(sales: DataFrame) -> DataFrame:
    month_label = format_year_month(col("year"), col("month")).alias("month_label")
    return sum_sales_by(sales, "year", "month").select(
        "year", "month", month_label, _revenue()
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Compute revenue for each calendar month with sales."""
    return _sum_revenue_by_month(
        lines.withColumns(
            {"year": F.year("invoice_date"), "month": month("invoice_date")}
        )
    )


def compute_monthly_revenue_from_fact(
    fact: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Compute the same result as ``monthly_revenue`` from the star schema."""
    return _sum_revenue_by_month(
        sum_sales_by(fact, "sale_date").join(dim_time, "sale_date")
    )


def compute_revenue_by_weekday(lines: DataFrame) -> DataFrame:
    """Compute revenue for each weekday with sales; ``day_of_week`` is 0 for Monday."""
    weekday_totals = sum_sales_by(lines, weekday("invoice_date").alias("day_of_week"))
    day_name = lit(list(DAY_NAMES))[col("day_of_week")]
    return weekday_totals.select("day_of_week", day_name.alias("day_name"), _revenue())


def compute_revenue_by_hour(lines: DataFrame) -> DataFrame:
    """Compute revenue for each hour of the day with sales."""
    hourly_totals = sum_sales_by(lines, hour("invoice_date").alias("hour_of_day"))
    return hourly_totals.select("hour_of_day", _revenue())


def rank_countries_by_line(lines: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the top countries by revenue, attributing each sale to its invoice line's country."""
    return rank_by_revenue(lines.filter(col("country").isNotNull()), "country", count)


def rank_countries_by_customer(
    fact: DataFrame, dim_customer: DataFrame, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank the top countries by total customer spend, with each one's share of the top-N total.

    A customer who appears in two countries counts fully in both, so these revenues are not
    additive. Use ``rank_countries_by_line`` for revenues that can be summed.
    """
    customer_spend = sum_sales_by(fact, "customer_id").join(dim_customer, "customer_id")
    top_n_total = F.sum("revenue").over(Window.partitionBy())
    return rank_by_revenue(customer_spend, "country", count).withColumn(
        "share_percent", 100 * col("revenue") / top_n_total
    )


def rank_products_by_line(sales: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the top products by revenue per ``description``; a renamed product is split by name."""
    named_sales = sales.filter(col("description").isNotNull())
    return rank_by_revenue(
        named_sales.withColumnRenamed("description", "product"), "product", count
    )


def rank_products_by_catalog(
    fact: DataFrame, dim_product: DataFrame, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank the top products by revenue per catalog name, merging stock codes that share a name."""
    return rank_products_by_line(
        sum_sales_by(fact, "stock_code").join(dim_product, "stock_code"), count
    )


def compute_customer_kpis(activity: DataFrame) -> DataFrame:
    """Compute total revenue, customer count, and average spend and invoice count per customer."""
    revenue = coalesce(F.sum("spend"), lit(0)).cast("double")
    return activity.agg(
        revenue.alias("total_revenue"),
        F.count("*").alias("customers"),
        try_divide(revenue, F.count("*")).alias("avg_spend"),
        avg("frequency").alias("avg_frequency"),
    )


def get_recent_sales(fact: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest fact rows, ranked by date with the other columns as tie-breakers."""
    tie_breakers = [
        asc_nulls_last(name) for name in FACT_COLUMNS if name != "sale_date"
    ]
    return get_top_n(fact, [desc("sale_date"), *tie_breakers], count)


def get_recent_sales_from_raw(raw_lines: DataFrame, count: int = 100) -> DataFrame:
    """Apply ``get_recent_sales`` to raw lines, cleaning only as many recent days as needed.

    Duplicates share a timestamp, so deduplicating a subset of days gives exact results.
    """
    day = to_date("invoice_date").alias("day")
    daily_counts = (
        filter_valid_sales(raw_lines).groupBy(day).count().orderBy(desc("day"))
    )
    cumulative_rows, required_rows = 0, count
    for start_date, row_count in daily_counts.select(
        col("day").cast("string"), "count"
    ).collect():
        cumulative_rows += row_count
        if cumulative_rows >= required_rows:
            start_ts = lit(start_date).cast("timestamp_ntz")
            recent_lines = clean_sale_lines(
                raw_lines.filter(col("invoice_date") >= start_ts)
            )
            if recent_lines.count() >= count:
                return get_recent_sales(fact_sales(recent_lines), count)
            required_rows = 2 * cumulative_rows
    return get_recent_sales(fact_sales(clean_sale_lines(raw_lines)), count)


def compute_revenue_rollup(fact: DataFrame) -> DataFrame:
    """Roll up revenue and exact distinct invoice and customer counts, from day to grand total."""
    invoices = checkpoint(sum_sales_by(fact, "sale_date", "customer_id", "invoice_no"))

    def explode_periods(df: DataFrame, measure: str) -> DataFrame:
        periods = array_distinct(flatten(transform("days", _rollup_periods)))
        return df.select(inline(periods), measure)

    def partial_distinct_counts(key: str, output_col: str) -> DataFrame:
        """Count each key once per period, pre-aggregating keys that share the same set of days."""
        days = sort_array(collect_set("sale_date")).alias("days")
        days_by_key = invoices.dropna(subset=key).groupBy(key).agg(days)
        return explode_periods(
            days_by_key.groupBy("days").agg(F.count("*").alias(output_col)), output_col
        )

    partial_aggs = (
        explode_periods(
            sum_sales_by(invoices, array("sale_date").alias("days")), "total_price"
        )
        .unionByName(
            partial_distinct_counts("invoice_no", "invoices"), allowMissingColumns=True
        )
        .unionByName(
            partial_distinct_counts("customer_id", "customers"),
            allowMissingColumns=True,
        )
    )
    counts = (zeroifnull(F.sum(name)).alias(name) for name in ("invoices", "customers"))
    revenue = F.sum("total_price").cast("double").alias("revenue")
    return partial_aggs.groupBy("level", "period").agg(revenue, *counts)


def _rollup_periods(day: Column) -> Column:
    year = F.year(day)
    labels = {
        "all": lit("all"),
        "year": format_string("%04d", year),
        "quarter": format_string("%04d-Q%d", year, quarter(day)),
        "month": format_year_month(year, month(day)),
        "day": day.cast("string"),
    }
    periods = (
        struct(lit(level).alias("level"), label.alias("period"))
        for level, label in labels.items()
    )
    return array(*periods)
