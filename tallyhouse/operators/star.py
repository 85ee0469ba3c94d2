"""Fact and dimension tables of the star schema.

Duplicate lines do not affect the dimensions, so they accept sale lines before or after
deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, month, quarter, struct, to_date, weekday, year

FACT_COLUMNS = (
    "invoice_no",
    "stock_code",
    "customer_id",
    "quantity",
    "total_price",
    "sale_date",
)


def dim_customer(lines: DataFrame) -> DataFrame:
    """Return one row per customer and country, so ``customer_id`` alone is not a unique key."""
    return lines.select("customer_id", "country").distinct()


def dim_product(lines: DataFrame) -> DataFrame:
    """Return each stock code with its first line's description (even if null) and unit price."""
    # min_by on strings needs a sort aggregate, so first reduce the input with a hash aggregate.
    variants = lines.groupBy("stock_code", "description", "unit_price").agg(
        F.min("line_id").alias("line_id")
    )
    return (
        variants.groupBy("stock_code")
        .agg(min_by(struct("description", "unit_price"), "line_id").alias("first"))
        .select("stock_code", "first.*")
    )


def dim_time(lines: DataFrame) -> DataFrame:
    """Return each sale date with its calendar attributes; ``day_of_week`` is 0 for Monday."""
    sale_dates = lines.select(to_date("invoice_date").alias("sale_date")).distinct()
    return sale_dates.withColumns(
        {
            "year": year("sale_date"),
            "quarter": quarter("sale_date"),
            "month": month("sale_date"),
            "day_of_week": weekday("sale_date"),
        }
    )


def fact_sales(lines: DataFrame) -> DataFrame:
    """Select the keys and measures of each clean line.

    Lines that differ only in other columns produce identical rows.
    """
    return lines.withColumn("sale_date", to_date("invoice_date")).select(*FACT_COLUMNS)
