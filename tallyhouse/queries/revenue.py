"""Queries that aggregate revenue by time, country and product."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import features, revenue, star
from tallyhouse.queries import inputs
from tallyhouse.queries.definitions import (
    PRODUCT_CATALOG_CTE,
    CLEAN_LINES_CTE,
    RFM_CTE,
    build_top_ten_sql,
)


def _build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_sales(inputs.load_clean_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar month."""
    return revenue.monthly_revenue(inputs.load_clean_lines(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    strftime(invoice_date, '%Y-%m') AS month_label, sum(total_price)::DOUBLE AS revenue
FROM clean GROUP BY ALL"""


def monthly_revenue_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue from the fact table and time dimension, as the dashboard does."""
    dim_time = star.dim_time(inputs.sales(spark, data_dir))
    return revenue.compute_monthly_revenue_from_fact(
        _build_sales_fact(spark, data_dir), dim_time
    )


MONTHLY_REVENUE_BY_CALENDAR_SQL = MONTHLY_REVENUE_SQL


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day of the week."""
    return revenue.compute_revenue_by_weekday(inputs.load_clean_lines(spark, data_dir))


REVENUE_BY_WEEKDAY_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT (isodow(invoice_date) - 1)::INT AS day_of_week, dayname(invoice_date) AS day_name,
    sum(total_price)::DOUBLE AS revenue
FROM clean GROUP BY ALL"""


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by hour of the day."""
    return revenue.compute_revenue_by_hour(inputs.load_clean_lines(spark, data_dir))


REVENUE_BY_HOUR_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT hour(invoice_date)::INT AS hour_of_day, sum(total_price)::DOUBLE AS revenue
FROM clean GROUP BY ALL"""


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, invoice and customer counts by day, month, quarter, year and overall."""
    return revenue.compute_revenue_rollup(_build_sales_fact(spark, data_dir))


REVENUE_DRILLDOWN_SQL = f"""
WITH {CLEAN_LINES_CTE},
levels AS (
    SELECT *, unnest(['all', 'year', 'quarter', 'month', 'day']) AS level,
        unnest(['all', strftime(invoice_date, '%Y'),
            strftime(invoice_date, '%Y-Q') || quarter(invoice_date),
            strftime(invoice_date, '%Y-%m'), strftime(invoice_date, '%Y-%m-%d')]) AS period
    FROM clean)
SELECT level, period, sum(total_price)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT customer_id) AS customers
FROM levels GROUP BY ALL"""


def top_countries_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue, counting each sale once."""
    return revenue.rank_countries_by_line(inputs.load_clean_lines(spark, data_dir))


TOP_COUNTRIES_BY_LINE_SQL = f"WITH {CLEAN_LINES_CTE} {build_top_ten_sql('country', 'clean WHERE country IS NOT NULL')}"


def top_countries_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by their customers' total spend, with revenue shares."""
    dim_customer = star.dim_customer(inputs.sales(spark, data_dir))
    return revenue.rank_countries_by_customer(
        _build_sales_fact(spark, data_dir), dim_customer
    )


TOP_COUNTRIES_BY_CUSTOMER_SQL = f"""
WITH {CLEAN_LINES_CTE},
credited AS (
    SELECT seen.country, total_price
    FROM clean JOIN (SELECT DISTINCT customer_id, country FROM clean) seen USING (customer_id))
SELECT *, 100 * revenue / sum(revenue) OVER () AS share_percent
FROM ({build_top_ten_sql("country", "credited")})"""


def top_products_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, grouped by invoice line description."""
    return revenue.rank_products_by_line(inputs.load_clean_lines(spark, data_dir))


TOP_PRODUCTS_BY_LINE_SQL = f"""
WITH {CLEAN_LINES_CTE}, named AS (SELECT description AS product, total_price FROM clean)
{build_top_ten_sql("product", "named WHERE product IS NOT NULL")}"""


def top_products_by_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, grouped by their product dimension description."""
    dim_product = star.dim_product(inputs.sales(spark, data_dir))
    return revenue.rank_products_by_catalog(
        _build_sales_fact(spark, data_dir), dim_product
    )


TOP_PRODUCTS_BY_CATALOG_SQL = f"""
WITH {CLEAN_LINES_CTE}, {PRODUCT_CATALOG_CTE},
named AS (
    SELECT catalog.description AS product, total_price FROM clean JOIN catalog USING (stock_code))
{build_top_ten_sql("product", "named WHERE product IS NOT NULL")}"""


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: total revenue, customer count, average spend and frequency."""
    return revenue.compute_customer_kpis(
        features.compute_customer_activity(inputs.load_clean_lines(spark, data_dir))
    )


CUSTOMER_KPIS_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_CTE}
SELECT coalesce(sum(monetary), 0) AS total_revenue, count(*) AS customers,
    avg(monetary) AS avg_spend, avg(frequency) AS avg_frequency
FROM rfm"""


def recent_sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent rows of the sales fact table."""
    return revenue.get_recent_sales_from_raw(inputs.load_raw_lines(spark, data_dir))


RECENT_SALES_PREVIEW_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT (row_number() OVER (ORDER BY invoice_date::DATE DESC, invoice_no NULLS LAST,
        stock_code NULLS LAST, customer_id, quantity, total_price))::INT AS rank,
    invoice_no, stock_code, customer_id, quantity, total_price, invoice_date::DATE AS sale_date
FROM clean QUALIFY rank <= 100"""
