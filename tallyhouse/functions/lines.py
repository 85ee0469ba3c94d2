"""Invoice line schema, validation rules and price calculation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Invoice line schema. Lines that match on all of these fields are duplicates.
INVOICE_FIELD_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(18,4)",
    "customer_id": "bigint",
    "country": "string",
}
INVOICE_FIELDS = tuple(INVOICE_FIELD_TYPES)
INVOICE_FIELDS_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in INVOICE_FIELD_TYPES.items()
)

# Monetary amounts are summed as decimals, so totals do not depend on how rows are partitioned.
MONEY_TYPE = "decimal(38,4)"
CANCELLATION_PREFIX = "C"


def is_cancelled() -> Column:
    """Return whether the invoice number marks a cancellation; false if the number is null."""
    return coalesce(col("invoice_no").startswith(CANCELLATION_PREFIX), lit(False))


def _has_positive_amounts() -> Column:
    return (col("quantity") > 0) & (col("unit_price") > 0)


def is_valid_sale() -> Column:
    """Return whether a line has no ``rejection_reason``, as a conjunction for Parquet pushdown."""
    return (
        col("customer_id").isNotNull()
        & ~is_cancelled()
        & _has_positive_amounts()
        & col("invoice_date").isNotNull()
    )


def rejection_reason() -> Column:
    """Return the first validation rule that a line fails, or null for a valid sale."""
    return (
        when(col("customer_id").isNull(), "missing_customer")
        .when(is_cancelled(), "cancelled")
        .when(~coalesce(_has_positive_amounts(), lit(False)), "invalid_amount")
        .when(col("invoice_date").isNull(), "missing_date")
    )


def total_price() -> Column:
    """Return quantity times unit price as an exact decimal."""
    return (col("quantity") * col("unit_price")).cast(MONEY_TYPE)
