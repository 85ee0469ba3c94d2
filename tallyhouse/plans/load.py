"""Full and incremental warehouse loads."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.operators import star
from tallyhouse.operators.baskets import get_purchased_items
from tallyhouse.operators.cleaning import clean_sale_lines
from tallyhouse.operators.features import (
    ACTIVITY_DDL,
    RFM_COLUMNS,
    upsert_customer_activity,
    compute_customer_activity,
    with_rfm,
)
from tallyhouse.operators.joins import Lookup, join_lookup
from tallyhouse.runtime import checkpoint, run_in_parallel, create_small_df
from tallyhouse.sources.tables import enforce_schema
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Builder function and key columns for each dimension table.
DIMENSIONS = {
    "dim_customer": (star.dim_customer, ("customer_id", "country")),
    "dim_product": (star.dim_product, ("stock_code",)),
    "dim_time": (star.dim_time, ("sale_date",)),
}


def load_star_schema(
    lines: DataFrame, warehouse: Warehouse, customers: DataFrame | None = None
) -> None:
    """Overwrite the fact table, the three dimensions and the RFM table from clean lines.

    The fact table is written first and the other tables are derived from it, so ``lines`` is
    computed only once. ``customers`` is an optional precomputed ``with_rfm`` result for the same
    lines. Rerun the load if it is interrupted.
    """
    warehouse.sales.replace(lines)
    stored_lines = warehouse.sales.read()

    def build_rfm_table() -> DataFrame:
        rfm = (
            with_rfm(compute_customer_activity(stored_lines))
            if customers is None
            else customers
        )
        return _with_last_load_no(rfm, 0)

    dimension_builders = {
        name: partial(build_fn, stored_lines)
        for name, (build_fn, _) in DIMENSIONS.items()
    }
    warehouse.tables.write_all({**dimension_builders, "customer_rfm": build_rfm_table})


def _with_last_load_no(customers: DataFrame, load_no: int) -> DataFrame:
    """Store the load high-water mark in the RFM rows, so it always stays in sync with the data."""
    return customers.withColumn("last_load_no", lit(load_no).cast("bigint"))


def reconcile_tables(warehouse: Warehouse) -> DataFrame:
    """Compute each table's row count, distinct keys and revenue. Fact and RFM revenue must match."""

    def compute_table_stats(
        name: str, df: DataFrame, key: str, amount_col: str | None = None
    ) -> DataFrame:
        amount = coalesce(F.sum(amount_col), lit(0)) if amount_col else lit(None)
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
            amount.cast("double").alias("amount"),
        )

    table_stats = [
        *(
            compute_table_stats(name, warehouse.read(name), keys[0])
            for name, (_, keys) in DIMENSIONS.items()
        ),
        compute_table_stats(
            "fact_sales", warehouse.read("fact_sales"), "invoice_no", "total_price"
        ),
        compute_table_stats(
            "customer_rfm",
            warehouse.tables.read("customer_rfm"),
            "customer_id",
            "spend",
        ),
    ]
    return reduce(DataFrame.union, table_stats)


def reconcile_customers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each customer's RFM row to their aggregates from the fact and dimension tables.

    Every table is aggregated to one row per customer before joining, so multiple countries cannot
    fan out a customer's revenue. ``fact_revenue`` must equal ``monetary``.
    """
    fact = tables["fact_sales"]
    customers = tables["customer_rfm"]

    def count_by_customer(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("customer_id").agg(count("*").alias(output_col))

    totals = checkpoint(_compute_customer_totals(fact, tables["dim_time"]))
    sale_counts = totals.select("customer_id", col("fact_rows").alias("count"))
    items = get_purchased_items(fact, tables["dim_product"], sale_counts)
    metric_cols = [
        "country_rows",
        "fact_rows",
        "fact_revenue",
        "item_count",
        "active_months",
    ]
    return (
        customers.join(
            count_by_customer(tables["dim_customer"], "country_rows"),
            "customer_id",
            "left",
        )
        .join(totals, "customer_id", "left")
        .join(count_by_customer(items, "item_count"), "customer_id", "left")
        .select(*customers.columns, *metric_cols)
        .fillna(0, metric_cols)
    )


def _compute_customer_totals(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute each customer's ``fact_rows``, ``fact_revenue`` and ``active_months`` in one pass.

    Each sale is counted once, even if its date is missing from or duplicated in ``dim_time``.
    """
    entry_no = row_number().over(
        Window.partitionBy("sale_date").orderBy("year", "month")
    )
    date_lookup = Lookup.of(
        dim_time.select("sale_date", "year", "month", entry_no.alias("entry_no"))
    )
    sales = fact.select("customer_id", "sale_date", "total_price")
    is_first = coalesce("entry_no", lit(1)) == 1
    return (
        join_lookup(sales, date_lookup, ["sale_date"], "left")
        .groupBy(
            "customer_id",
            "year",
            "month",
            col("entry_no").isNotNull().alias("is_listed"),
        )
        .agg(
            count_if(is_first).alias("sales"),
            F.sum(when(is_first, col("total_price"))).alias("revenue"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("sales").alias("fact_rows"),
            F.sum("revenue").cast("double").alias("fact_revenue"),
            count_if("is_listed").alias("active_months"),
        )
    )


def merge_deliveries(feed: DataFrame, warehouse: Warehouse) -> None:
    """Append the feed's new clean lines to the fact table and their new keys to the dimensions.

    The merge is append-only and idempotent. Each step inserts only missing rows and the fact table
    is written last, so replaying a batch or retrying after a failure at any point neither loses
    nor duplicates rows.
    """
    warehouse.require("fact_sales", *DIMENSIONS)
    load_no = warehouse.sales.last_load_no() + 1
    # Determine a product's first line by batch number first, then by line ID.
    sequenced_feed = enforce_schema(feed, "invoice_feed").withColumn(
        "line_id", struct("batch_no", "line_id")
    )
    new_lines = checkpoint(
        warehouse.sales.unseen(checkpoint(clean_sale_lines(sequenced_feed)), load_no)
    )
    if new_lines.isEmpty():
        log.info("The deliveries hold no new lines.")
        return

    def insert_dimension_rows(name: str) -> None:
        build_fn, keys = DIMENSIONS[name]
        warehouse.tables.insert_missing(name, checkpoint(build_fn(new_lines)), keys)

    run_in_parallel(
        warehouse.spark, *(partial(insert_dimension_rows, name) for name in DIMENSIONS)
    )
    warehouse.sales.write(
        new_lines.withColumn("line_id", col("line_id.line_id")), load_no
    )


def compute_daily_sales(stored_lines: DataFrame) -> DataFrame:
    """Compute the line count, number of lines added after load 0, and revenue per sale date."""
    return stored_lines.groupBy("sale_date").agg(
        count("*").alias("line_count"),
        count_if(col("load_no") > 0).alias("added_lines"),
        F.sum("total_price").cast("double").alias("revenue"),
    )


def _get_last_processed_load(customers: DataFrame) -> int:
    return customers.agg(coalesce(F.max("last_load_no"), lit(-1))).first()[0]


def is_rfm_current(warehouse: Warehouse) -> bool:
    """Return whether the stored RFM table is up to date with the latest fact table load."""
    last_processed_load = _get_last_processed_load(
        warehouse.tables.read("customer_rfm")
    )
    return last_processed_load == warehouse.sales.last_load_no()


def refresh_customer_rfm(warehouse: Warehouse) -> DataFrame:
    """Incrementally update the stored RFM table with the loads merged since the last refresh.

    Returns every customer's RFM with its ``change_kind``. Recency changes for all customers, so
    all rows are rewritten; only the invoice keys are read from previously processed lines. If an
    interrupted run left the table incomplete, it is rebuilt from the fact table.
    """
    warehouse.require("fact_sales")
    if warehouse.tables.missing(["customer_rfm"]):
        existing_rfm = create_small_df(
            warehouse.spark, [], f"{ACTIVITY_DDL}, last_load_no bigint"
        )
    else:
        existing_rfm = warehouse.tables.read("customer_rfm")
    last_processed_load = _get_last_processed_load(existing_rfm)
    latest_load = warehouse.sales.last_load_no()

    lines = warehouse.sales.read()
    load_no = col("load_no")
    new_lines = lines.filter(load_no.between(last_processed_load + 1, latest_load))
    # with_rfm checkpoints its input, which makes it safe to overwrite the source table.
    updated_rfm = with_rfm(
        upsert_customer_activity(
            existing_rfm, new_lines, lines.filter(load_no <= last_processed_load)
        )
    )
    warehouse.tables.write("customer_rfm", _with_last_load_no(updated_rfm, latest_load))
    return warehouse.tables.read("customer_rfm").select(
        "customer_id", *RFM_COLUMNS, "change_kind"
    )
