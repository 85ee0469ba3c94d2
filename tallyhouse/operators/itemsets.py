"""Frequent itemset mining for any number of markets at once.

Single items and pairs are counted in one aggregation, and MLlib's ``FPGrowth`` mines the larger
itemsets. Its FP-trees live on the heap and have a path per distinct basket, so baskets are first
pruned using the frequent pairs. It supports only one threshold per fit, so items are encoded
separately for each market, and markets with the same minimum basket count share a fit.

Inputs are sale lines. A line's market is its ``country``, and duplicate lines have no effect.
"""

from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
)

from tallyhouse.operators.baskets import (
    join_on_containment,
    get_item_lines,
    collect_items_by_owner,
)
from tallyhouse.operators.joins import Lookup, join_lookup
from tallyhouse.runtime import checkpoint, run_in_parallel, create_small_df, materialize

MIN_SUPPORT = 0.015
# Relative standard error of the approximate basket count.
ESTIMATE_ERROR = 0.01
# Collecting item sets sorts by this key, which is fastest with a high-cardinality column first.
_BASKET_KEY = ("invoice_no", "country", "min_count")


@dataclass(frozen=True)
class LineSummary:
    """Sale line aggregates needed to build the product catalog and mine a single market.

    ``variants`` holds the first ``line_id`` per stock code, description and price across all
    markets. ``invoices`` holds the distinct invoices and ``line_counts`` the line ``count`` per
    item, both over the market's basket lines (see ``filter_basket_lines``).
    """

    variants: DataFrame
    invoices: DataFrame
    line_counts: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, market: str) -> "LineSummary":
        """Compute all three aggregates in a single pass over ``lines``."""
        variant_keys = ["stock_code", "description", "unit_price"]
        is_market_item = (col("country") == market) & col("description").isNotNull()
        basket_id = when(is_market_item, col("invoice_no"))
        grouped_df = materialize(
            lines.withColumns(
                {"invoice_no": basket_id, "in_basket": basket_id.isNotNull()}
            )
            .groupingSets([variant_keys, ["invoice_no"]], *variant_keys, "invoice_no")
            .agg(
                (grouping("invoice_no") == 1).alias("is_variant"),
                F.min("line_id").alias("line_id"),
                count_if("in_basket").alias("count"),
            ),
            "summary",
        ).withColumn("country", lit(market))
        variants = grouped_df.filter("is_variant")
        items = get_item_lines(variants).filter(col("count") > 0)
        return cls(
            variants.select(*variant_keys, "line_id"),
            grouped_df.filter(col("invoice_no").isNotNull()).select(
                "country", "invoice_no"
            ),
            items.groupBy("country", "item").agg(F.sum("count").alias("count")),
        )


def filter_basket_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that belong to a basket: those with a country, an invoice and an item."""
    return get_item_lines(lines).filter(
        col("invoice_no").isNotNull() & col("country").isNotNull()
    )


def count_baskets_by_market(basket_lines: DataFrame) -> DataFrame:
    """Count the distinct baskets in each market as ``market_baskets``."""
    return basket_lines.groupBy("country").agg(
        count_distinct("invoice_no").alias("market_baskets")
    )


def count_itemsets(basket_lines: DataFrame, itemsets: Lookup) -> DataFrame:
    """Count the ``baskets`` containing each itemset in its market, omitting unmatched itemsets."""
    distinct_items = itemsets.view(
        lambda df: df.select("country", explode("itemset").alias("item")).distinct()
    )
    relevant_lines = join_lookup(
        basket_lines, distinct_items, ["country", "item"], "left_semi"
    )
    baskets = collect_items_by_owner(relevant_lines, "country", "invoice_no")
    matches = join_on_containment(baskets, itemsets, "itemset", scope=["country"])
    return matches.groupBy(*itemsets.rows.columns).agg(count("*").alias("baskets"))


def frequent_itemsets(
    lines: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_baskets: int = 1,
    summary: LineSummary | None = None,
) -> DataFrame:
    """Return every sorted ``itemset`` found in at least ``min_support`` of its market's baskets.

    Rows include ``baskets``, ``market_baskets`` and their ratio, ``support``. ``min_baskets``
    prevents every subset of every basket from being frequent in a tiny market. The result is cheap
    to reuse. For a single market's lines, pass its ``summary`` to scan them only once.
    """
    basket_lines = filter_basket_lines(lines)
    if summary is None:
        market_sizes = count_baskets_by_market(basket_lines)
        line_counts = _count_lines_by_item(basket_lines)
    else:
        market_sizes = count_baskets_by_market(summary.invoices)
        line_counts = summary.line_counts
    return _mine_frequent_itemsets(
        basket_lines, market_sizes, line_counts, min_support, min_baskets
    )


def approx_frequent_itemsets(
    lines: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Approximate ``frequent_itemsets``, avoiding the shuffle needed for an exact basket count.

    The count is estimated with a HyperLogLog sketch. Every basket is still mined, so each
    ``support`` is off by the same one or two percent, and only itemsets that close to the threshold
    can be misclassified.
    """
    basket_lines = filter_basket_lines(lines)
    approx_basket_count = approx_count_distinct("invoice_no", ESTIMATE_ERROR).alias(
        "market_baskets"
    )
    market_sizes = basket_lines.groupBy("country").agg(approx_basket_count)
    itemsets = _mine_frequent_itemsets(
        basket_lines,
        market_sizes,
        _count_lines_by_item(basket_lines),
        min_support,
        min_baskets=1,
    )
    return itemsets.select("country", "itemset", "support")


def _count_lines_by_item(basket_lines: DataFrame) -> DataFrame:
    return basket_lines.groupBy("country", "item").count()


def _mine_frequent_itemsets(
    basket_lines: DataFrame,
    market_sizes: DataFrame,
    line_counts: DataFrame,
    min_support: float,
    min_baskets: int,
) -> DataFrame:
    # Use decimal arithmetic so that a count exactly on the threshold passes.
    support_count = ceil(col("market_baskets") * lit(Decimal(str(min_support)))).cast(
        "bigint"
    )
    # An item's line count is an upper bound on its basket count and needs no distinct aggregation.
    markets, line_counts = run_in_parallel(
        basket_lines.sparkSession,
        lambda: Lookup.of(
            market_sizes.withColumn(
                "min_count", greatest(support_count, lit(min_baskets))
            )
        ),
        lambda: checkpoint(line_counts),
    )
    candidate_items = join_lookup(line_counts, markets, ["country"]).filter(
        "count >= min_count"
    )
    candidate_items = Lookup.of(
        candidate_items.withColumn("code", monotonically_increasing_id())
    )
    encoded_lines = join_lookup(
        basket_lines, candidate_items, ["country", "item"]
    ).withColumn("item", col("code"))
    baskets = materialize(
        collect_items_by_owner(encoded_lines, *_BASKET_KEY), "baskets"
    )

    small_itemsets = checkpoint(_mine_singletons_and_pairs(baskets))
    encoded_itemsets = small_itemsets.union(
        _mine_larger_itemsets(_prune_baskets(baskets, small_itemsets))
    )
    decoded_itemsets = (
        join_lookup(
            encoded_itemsets.withColumn("code", explode("items")),
            candidate_items,
            ["code"],
        )
        .groupBy("items", "country", col("freq").alias("baskets"), "market_baskets")
        .agg(sort_array(collect_list("item")).alias("itemset"))
        .select("country", "itemset", "baskets", "market_baskets")
    )
    return checkpoint(
        decoded_itemsets.withColumn("support", col("baskets") / col("market_baskets"))
    )


def _mine_singletons_and_pairs(baskets: DataFrame) -> DataFrame:
    """Mine frequent itemsets of one or two ``items``; an item paired with itself is a singleton."""
    return (
        baskets.withColumn("first", explode("items"))
        .withColumn("second", explode("items"))
        .filter(col("first") <= col("second"))
        .groupBy("first", "second", "min_count")
        .agg(count("*").alias("freq"))
        .filter("freq >= min_count")
        .select(array_distinct(array("first", "second")).alias("items"), "freq")
    )


def _prune_baskets(baskets: DataFrame, small_itemsets: DataFrame) -> DataFrame:
    """Prune each basket to the items that could form a frequent itemset of three or more in it.

    By the Apriori property, all pairs within such an itemset are frequent, so each of its items
    forms at least two frequent pairs in every basket that contains the itemset. Dropping the other
    items therefore does not change the count of any such itemset.
    """
    partner_lookup = Lookup.of(
        small_itemsets.filter(size("items") == 2)
        .withColumn("item", explode("items"))
        .groupBy("item")
        .agg(collect_list(array_remove("items", col("item"))[0]).alias("partners"))
        .filter(size("partners") >= 2)
    )
    exploded_df = baskets.filter(size("items") >= 3).withColumn(
        "item", explode("items")
    )
    num_frequent_pairs = size(array_intersect("items", "partners"))
    pruned_df = join_lookup(exploded_df, partner_lookup, ["item"]).filter(
        num_frequent_pairs >= 2
    )
    return collect_items_by_owner(pruned_df, *_BASKET_KEY).filter(size("items") >= 3)


def _mine_larger_itemsets(baskets: DataFrame) -> DataFrame:
    """Mine frequent itemsets of three or more ``items``."""
    spark = baskets.sparkSession
    baskets = checkpoint(baskets.select("min_count", "items"))
    # Safe to collect: markets with n baskets in total have O(sqrt(n)) distinct thresholds.
    thresholds = baskets.groupBy("min_count").count().collect()
    fit_jobs = (
        partial(_run_fp_growth, baskets, *row)
        for row in thresholds
        if row["min_count"] <= row["count"]
    )
    empty_df = create_small_df(spark, [], "items array<bigint>, freq bigint")
    return reduce(DataFrame.union, run_in_parallel(spark, *fit_jobs), empty_df).filter(
        size("items") >= 3
    )


def _run_fp_growth(baskets: DataFrame, min_count: int, basket_count: int) -> DataFrame:
    """Run FP-Growth on the ``basket_count`` baskets whose market threshold is ``min_count``."""
    # MLlib rounds up when converting support to a count, so subtracting 0.5 gives exactly min_count.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / basket_count)
    return fp_growth.fit(baskets.filter(col("min_count") == min_count)).freqItemsets
