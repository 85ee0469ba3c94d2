"""Invoice baskets and customer item sets.

Products are named in two ways. Baskets use the description on each invoice line. A customer's
purchased items use the catalog name, which is the first description of each stock code. The two
differ for renamed products.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
)

from tallyhouse.operators.grouping import aggregate_near_unique
from tallyhouse.operators.joins import Lookup, join_lookup
from tallyhouse.runtime import checkpoint, materialize

HOME_MARKET = "United Kingdom"


def get_item_lines(lines: DataFrame) -> DataFrame:
    """Drop null descriptions and rename the column to ``item``. Empty strings are kept."""
    return lines.filter(col("description").isNotNull()).withColumnRenamed(
        "description", "item"
    )


def filter_by_market(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """Return the lines sold to the given country."""
    return lines.filter(col("country") == market)


def _collect_sorted_items(
    items: DataFrame, owner_col: str, output_col: str
) -> DataFrame:
    # Deduplicate first to spread the lines of a skewed key across all tasks.
    distinct_items = (
        items.filter(col(owner_col).isNotNull()).select(owner_col, "item").distinct()
    )
    item_sets = distinct_items.groupBy(owner_col).agg(
        sort_array(collect_list("item")).alias(output_col)
    )
    return item_sets.withColumn("item_count", size(output_col))


def build_invoice_baskets(lines: DataFrame) -> DataFrame:
    """Collect each invoice's distinct descriptions into a sorted array."""
    return _collect_sorted_items(get_item_lines(lines), "invoice_no", "basket")


def build_customer_item_sets(lines: DataFrame) -> DataFrame:
    """Collect each customer's distinct descriptions across all invoices into a sorted array."""
    return _collect_sorted_items(get_item_lines(lines), "customer_id", "item_set")


def get_catalog_items(dim_product: DataFrame) -> DataFrame:
    """Return the stock codes that have a non-empty catalog name, with the name as ``item``."""
    return (
        get_item_lines(dim_product)
        .filter(col("item") != "")
        .select("stock_code", "item")
    )


def get_catalog_purchases(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the customer and catalog ``item`` of each sale, including duplicates."""
    return join_lookup(sales, Lookup.of(catalog), ["stock_code"]).select(
        "customer_id", "item"
    )


def get_purchased_items(
    sales: DataFrame, dim_product: DataFrame, sale_counts: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (customer, catalog name) pairs in ``sales``.

    A customer's items share a partition unless there are very many, so they can be aggregated
    within one task. Names are dictionary-encoded as integers for the shuffle and deduplication,
    unless there are so many that decoding would need another shuffle. ``sale_counts`` optionally
    provides the precomputed ``count`` of sales per ``customer_id``.
    """

    def get_distinct_purchases(items: DataFrame) -> DataFrame:
        purchases = get_catalog_purchases(sales, items)
        return aggregate_near_unique(
            purchases, purchases.columns, ["customer_id"], counts=sale_counts
        )

    catalog = checkpoint(get_catalog_items(dim_product))
    indexed_items = catalog.select("item", monotonically_increasing_id().alias("place"))
    item_lookup = Lookup.of(
        indexed_items.groupBy("item").agg(F.min("place").alias("item_no"))
    )
    if not item_lookup.is_small:
        return get_distinct_purchases(catalog)
    encoded_catalog = join_lookup(catalog, item_lookup, ["item"]).selectExpr(
        "stock_code", "item_no AS item"
    )
    encoded_purchases = get_distinct_purchases(encoded_catalog).withColumnRenamed(
        "item", "item_no"
    )
    return join_lookup(encoded_purchases, item_lookup, ["item_no"]).select(
        "customer_id", "item"
    )


def materialize_purchased_items(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Materialize the result of ``get_purchased_items`` so that repeated reads are cheap."""
    return materialize(get_purchased_items(sales, dim_product), "purchases")


def purchase_history(
    sales: DataFrame,
    dim_product: DataFrame,
    max_items: int = 8,
    owned: DataFrame | None = None,
) -> DataFrame:
    """Return each customer's first ``max_items`` purchased items by name and the remaining count.

    ``owned`` optionally provides the result of ``materialize_purchased_items`` for these sales.
    """
    if owned is None:
        owned = materialize_purchased_items(sales, dim_product)
    item_window = Window.partitionBy("customer_id").orderBy("item")
    unbounded_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Spark pushes the row-number filter into each task before the shuffle. The remaining items are
    # already sorted; a second window preserves that order, whereas an aggregation would re-sort.
    first_items = (
        owned.withColumn("place", row_number().over(item_window))
        .filter(col("place") <= max_items)
        .withColumn("items", collect_list("item").over(unbounded_window))
        .filter(col("place") == 1)
        .select("customer_id", "items")
    )
    return (
        sales.select("customer_id")
        .distinct()
        .join(first_items, "customer_id", "left")
        .join(owned.groupBy("customer_id").count(), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("items", array()).alias("shown_items"),
            greatest(col("count") - max_items, lit(0)).alias("more_items"),
        )
    )


def collect_items_by_owner(owned: DataFrame, *owner_cols: str) -> DataFrame:
    """Collect each owner's distinct ``items``. Pre-filter ``owned`` to bound the array size."""
    return owned.groupBy(*owner_cols).agg(collect_set("item").alias("items"))


def join_on_containment(
    item_sets: DataFrame, patterns: Lookup, pattern_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each item set to the patterns whose ``pattern_col`` array is a subset of its ``items``.

    This is an equi-join on each pattern's anchor, the item that appears in the fewest patterns,
    which limits the join fan-out from popular items. ``scope`` lists additional join keys.
    """

    def with_anchors(df: DataFrame) -> DataFrame:
        candidates = df.withColumn("_anchor", explode(pattern_col))
        anchor_counts = candidates.groupBy(*scope, "_anchor").agg(
            count("*").alias("_uses")
        )
        rarest_item = F.min(struct("_uses", "_anchor"))["_anchor"].alias("_anchor")
        return (
            candidates.join(anchor_counts, [*scope, "_anchor"])
            .groupBy(*df.columns)
            .agg(rarest_item)
        )

    anchored_patterns = patterns.view(with_anchors)
    exploded_items = item_sets.withColumn("_anchor", explode("items"))
    # A higher-order function would disable whole-stage codegen and copy the items array for every
    # candidate pattern.
    has_first, has_last = (
        array_contains("items", try_element_at(pattern_col, lit(n))) for n in (1, -1)
    )
    has_middle = (size(pattern_col) == 2) | (
        size(array_except(pattern_col, "items")) == 0
    )
    return (
        join_lookup(exploded_items, anchored_patterns, [*scope, "_anchor"])
        .filter((size(pattern_col) == 1) | (has_first & has_last & has_middle))
        .drop("_anchor")
    )
