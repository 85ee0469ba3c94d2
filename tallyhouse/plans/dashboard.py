"""Report tables for the business dashboard, computed from the warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
)

from tallyhouse.operators import revenue
from tallyhouse.operators.distributions import compute_rfm_histograms
from tallyhouse.operators.ordering import with_positions
from tallyhouse.sources.stores import TableStore
from tallyhouse.sources.warehouse import STAR_TABLES, Warehouse


def dashboard_panels(warehouse: Warehouse) -> DataFrame:
    """Build the 'kpi', 'month', 'country' and 'product' panels as one long-format table."""

    def build_panel(
        name: str, df: DataFrame, entry_no: Column, label_col: str, amount_col: str
    ) -> DataFrame:
        return df.select(
            lit(name).alias("panel"),
            entry_no.alias("entry_no"),
            col(label_col).alias("label"),
            col(amount_col).alias("amount"),
        )

    fact = warehouse.read("fact_sales")
    kpis = revenue.compute_customer_kpis(warehouse.tables.read("customer_rfm"))
    kpi_map = map_from_arrays(lit(kpis.columns), array(*kpis.columns))
    kpi_rows = kpis.filter(col("customers") > 0).select(posexplode(kpi_map))
    monthly_revenue = revenue.compute_monthly_revenue_from_fact(
        fact, warehouse.read("dim_time")
    )
    top_countries = revenue.rank_countries_by_customer(
        fact, warehouse.read("dim_customer")
    )
    top_products = revenue.rank_products_by_catalog(fact, warehouse.read("dim_product"))
    month_no = row_number().over(Window.orderBy("year", "month"))
    panels = [
        build_panel("kpi", kpi_rows, col("pos") + 1, "key", "value"),
        build_panel("month", monthly_revenue, month_no, "month_label", "revenue"),
        build_panel("country", top_countries, col("rank"), "country", "revenue"),
        build_panel("product", top_products, col("rank"), "product", "revenue"),
    ]
    return reduce(DataFrame.union, panels)


def build_share_and_segment_panels(warehouse: Warehouse) -> DataFrame:
    """Build the 'country_share' and 'segment_scatter' (one row per customer) panels as one table."""
    fact = warehouse.read("fact_sales")
    dim_customer = warehouse.read("dim_customer")
    shares = revenue.rank_countries_by_customer(fact, dim_customer).select(
        lit("country_share").alias("panel"),
        col("rank").cast("bigint").alias("entry_no"),
        "country",
        "share_percent",
        col("revenue").alias("amount"),
    )
    scatter = with_positions(
        warehouse.read("customer_cluster"), ["customer_id"]
    ).select(
        lit("segment_scatter").alias("panel"),
        (col("position") + 1).alias("entry_no"),
        "customer_id",
        "frequency",
        col("monetary").alias("amount"),
        "cluster_id",
    )
    panels = shares.unionByName(scatter, allowMissingColumns=True)
    return panels.select(*shares.drop("amount").columns, *scatter.columns[2:])


def refresh_dashboard(
    warehouse: Warehouse, reports: TableStore
) -> dict[str, DataFrame]:
    """Overwrite the dashboard's panels, transaction preview and RFM histograms.

    The country share and segment scatter panels are written only once segmentation has run.
    """
    warehouse.require(*STAR_TABLES)
    table_builders = {
        "dashboard_panels": lambda: dashboard_panels(warehouse),
        "dashboard_recent_sales": lambda: revenue.get_recent_sales(
            warehouse.read("fact_sales")
        ),
        "dashboard_rfm_histograms": lambda: compute_rfm_histograms(
            warehouse.read("customer_rfm")
        ),
    }
    if not warehouse.tables.missing(["customer_cluster"]):
        table_builders["dashboard_shares_and_segments"] = (
            lambda: build_share_and_segment_panels(warehouse)
        )
    return reports.write_all(table_builders)
