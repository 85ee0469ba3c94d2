"""Star schema queries: dimension and fact tables, full loads, and incremental updates."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import star
from tallyhouse.operators.ordering import split_by_key_range
from tallyhouse.plans import load
from tallyhouse.plans.dashboard import refresh_dashboard
from tallyhouse.plans.reload import reload_from_uploads
from tallyhouse.plans.training import train_segments
from tallyhouse.queries import inputs, revenue
from tallyhouse.queries.definitions import (
    PRODUCT_CATALOG_CTE,
    CLEAN_LINES_CTE,
    INVOICE_FIELDS_SQL,
    RFM_CTE,
    build_clean_lines_cte,
)
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import read_catalog
from tallyhouse.sources.workspace import Workspace

_WITH_FEED = f"""
{build_clean_lines_cte("invoice_lines", "before")},
{build_clean_lines_cte(f"(FROM invoice_lines UNION ALL SELECT line_id, {INVOICE_FIELDS_SQL} FROM invoice_feed)")}"""


def _load_warehouse(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.scratch(spark)
    load.load_star_schema(inputs.load_clean_lines(spark, data_dir), workspace.warehouse)
    return workspace


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with one row per customer and country."""
    return star.dim_customer(inputs.sales(spark, data_dir))


DIM_CUSTOMER_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT DISTINCT customer_id, country FROM clean"
)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the name and price on each stock code's first clean line."""
    return star.dim_product(inputs.sales(spark, data_dir))


DIM_PRODUCT_SQL = f"WITH {CLEAN_LINES_CTE}, {PRODUCT_CATALOG_CTE} SELECT * FROM catalog"


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day that has sales."""
    return star.dim_time(inputs.sales(spark, data_dir))


DIM_TIME_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT DISTINCT invoice_date::DATE AS sale_date, year(invoice_date)::INT AS year,
    quarter(invoice_date)::INT AS quarter, month(invoice_date)::INT AS month,
    (isodow(invoice_date) - 1)::INT AS day_of_week
FROM clean"""


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table, with one row per clean line."""
    return star.fact_sales(inputs.load_clean_lines(spark, data_dir))


FACT_SALES_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT invoice_no, stock_code, customer_id, quantity, total_price, invoice_date::DATE AS sale_date
FROM clean"""


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and RFM table, then read them back and return reconciliation totals."""
    return load.reconcile_tables(_load_warehouse(spark, data_dir).warehouse)


STAR_SCHEMA_LOAD_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_CTE}
SELECT 'dim_customer' AS table_name, count(*) AS row_count,
    count(DISTINCT customer_id) AS distinct_keys, NULL::DOUBLE AS amount
FROM ({DIM_CUSTOMER_SQL})
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT stock_code), NULL FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'dim_time', count(*), count(DISTINCT sale_date), NULL FROM ({DIM_TIME_SQL})
UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT invoice_no), coalesce(sum(total_price), 0)
FROM clean
UNION ALL SELECT 'customer_rfm', count(*), count(DISTINCT customer_id), coalesce(sum(monetary), 0)
FROM rfm"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, refresh the dashboard tables from it, and return the panels."""
    workspace = _load_warehouse(spark, data_dir)
    return refresh_dashboard(workspace.warehouse, workspace.reports)["dashboard_panels"]


DASHBOARD_REFRESH_SQL = f"""
SELECT 'kpi' AS panel, unnest([1, 2, 3, 4]) AS entry_no,
    unnest(['total_revenue', 'customers', 'avg_spend', 'avg_frequency']) AS label,
    unnest([total_revenue, customers, avg_spend, avg_frequency]) AS amount
FROM ({revenue.CUSTOMER_KPIS_SQL}) WHERE customers > 0
UNION ALL SELECT 'month', (row_number() OVER (ORDER BY year, month))::INT, month_label, revenue
FROM ({revenue.MONTHLY_REVENUE_SQL})
UNION ALL SELECT 'country', rank, country, revenue FROM ({revenue.TOP_COUNTRIES_BY_CUSTOMER_SQL})
UNION ALL SELECT 'product', rank, product, revenue FROM ({revenue.TOP_PRODUCTS_BY_CATALOG_SQL})"""


def merge_feed_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, merge the feed incrementally, and return daily fact table totals."""
    warehouse = _load_warehouse(spark, data_dir).warehouse
    feed_df = read_table(spark, data_dir, "invoice_feed")
    for increment_df in split_by_key_range(feed_df, col("batch_no")):
        load.merge_deliveries(increment_df, warehouse)
    return load.compute_daily_sales(warehouse.sales.read())


MERGE_FEED_INTO_WAREHOUSE_SQL = f"""
WITH {_WITH_FEED},
had AS (SELECT invoice_date::DATE AS sale_date, count(*) AS old_lines FROM before GROUP BY 1),
has AS (
    SELECT invoice_date::DATE AS sale_date, count(*) AS line_count, sum(total_price) AS total
    FROM clean GROUP BY 1)
SELECT sale_date, line_count, line_count - coalesce(old_lines, 0) AS added_lines,
    total::DOUBLE AS revenue
FROM has LEFT JOIN had USING (sale_date)"""


def upsert_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, merge the feed, and upsert the resulting changes into the RFM table."""
    warehouse = _load_warehouse(spark, data_dir).warehouse
    load.merge_deliveries(read_table(spark, data_dir, "invoice_feed"), warehouse)
    return load.refresh_customer_rfm(warehouse)


UPSERT_CUSTOMER_RFM_SQL = f"""
WITH {_WITH_FEED}, {RFM_CTE},
had AS (SELECT customer_id, count(*) AS old_lines FROM before GROUP BY 1),
has AS (SELECT customer_id, count(*) AS all_lines FROM clean GROUP BY 1)
SELECT rfm.*,
    CASE WHEN old_lines IS NULL THEN 'inserted' WHEN all_lines > old_lines THEN 'updated'
        ELSE 'aged' END AS change_kind
FROM rfm JOIN has USING (customer_id) LEFT JOIN had USING (customer_id)"""


def guarded_warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the warehouse from each upload in order; an invalid upload leaves it unchanged."""
    uploads_df = read_table(spark, data_dir, "export_uploads")
    return reload_from_uploads(uploads_df, Workspace.scratch(spark).warehouse)


def dashboard_share_and_segment_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, train the segment model, and write the share and scatter plot panels."""
    workspace = _load_warehouse(spark, data_dir)
    train_segments(workspace.warehouse.read("customer_rfm"), workspace)
    tables = refresh_dashboard(workspace.warehouse, workspace.reports)
    return tables["dashboard_shares_and_segments"]


def catalog_warehouse_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse to a new catalog database, then read it back to reconcile customers."""
    database = f"warehouse_{uuid.uuid4().hex}"
    location = new_scratch_path(spark, "catalog")
    spark.sql(
        "CREATE DATABASE IDENTIFIER({name}) LOCATION {path}",
        name=database,
        path=location,
    )
    _load_warehouse(spark, data_dir).warehouse.publish_to_catalog(database)
    return load.reconcile_customers(read_catalog(spark, database))


CATALOG_WAREHOUSE_READBACK_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_CTE},
names AS (
    SELECT stock_code, nullif(first(description ORDER BY line_id), '') AS item
    FROM clean GROUP BY stock_code),
facts AS (
    SELECT customer_id, count(DISTINCT [country]) AS country_rows, count(*) AS fact_rows,
        sum(total_price)::DOUBLE AS fact_revenue, count(DISTINCT item) AS item_count,
        count(DISTINCT date_trunc('month', invoice_date)) AS active_months
    FROM clean LEFT JOIN names USING (stock_code) GROUP BY customer_id)
SELECT customer_id, recency, frequency, monetary, facts.* EXCLUDE customer_id
FROM rfm JOIN facts USING (customer_id)"""
