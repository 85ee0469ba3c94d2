"""Batch product recommendations from cross-sell rules, for customers or invoices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.baskets import (
    HOME_MARKET,
    get_catalog_items,
    get_catalog_purchases,
    join_on_containment,
    get_item_lines,
    collect_items_by_owner,
)
from tallyhouse.operators.features import get_history_cutoff
from tallyhouse.operators.grouping import compute_num_partitions
from tallyhouse.operators.itemsets import LineSummary
from tallyhouse.operators.joins import Lookup, join_lookup
from tallyhouse.operators.ordering import get_top_n, with_positions
from tallyhouse.operators.rules import (
    RULE_COLUMNS,
    RULE_METRICS,
    get_rule_items,
    mine_market_rules,
)
from tallyhouse.operators.star import dim_product
from tallyhouse.runtime import checkpoint, run_in_parallel, materialize

SUGGESTIONS = 5
EXAMPLE_RULES = 20
EXAMPLE_PURCHASES = 10
OWNED_ITEMS_PER_TASK = 50_000


class Recommender:
    """Recommends items by matching association rules against purchased items.

    Only items that appear in a rule are collected per owner (a customer or invoice), so the cost
    of even the largest owner is bounded by the number of items in the rules.
    """

    def __init__(self, rules: DataFrame, count: int = SUGGESTIONS):
        self.rules = Lookup.of(rules.select(*RULE_COLUMNS))
        self.count = count
        self._offers = Lookup.of(_rank_candidate_items(self.rules.rows))

    def relevant(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``item`` appears in at least one rule."""
        return join_lookup(rows, get_rule_items(self.rules), ["item"], "left_semi")

    def for_customers(self, sales: DataFrame, products: DataFrame) -> DataFrame:
        """Recommend from each customer's purchase history, using product dimension item names."""
        purchases = get_catalog_purchases(
            sales, self.relevant(get_catalog_items(products))
        )
        return self.for_owners(
            collect_items_by_owner(purchases, "customer_id"), "customer_id"
        )

    def for_owners(self, owners: DataFrame, owner_col: str) -> DataFrame:
        """Return each owner's top recommendations not in its ``items``, with a 1-based ``rank``.

        A rule applies if the owner has all its antecedents. An item takes its position, lift and
        confidence from the strongest rule that recommends it. Ties within a rule are broken by
        item name.
        """
        rank = row_number().over(Window.partitionBy(owner_col).orderBy("position"))
        best_rule_metrics = (
            min_by(name, "position").alias(name) for name in ("lift", "confidence")
        )
        return (
            join_on_containment(
                _repartition_owners(owners, owner_col), self._offers, "antecedents"
            )
            .filter(~array_contains("items", col("item")))
            .groupBy(owner_col, "item")
            .agg(F.min("position").alias("position"), *best_rule_metrics)
            .select(owner_col, rank.alias("rank"), "item", "lift", "confidence")
            .filter(col("rank") <= self.count)
        )


def _repartition_owners(owners: DataFrame, owner_col: str) -> DataFrame:
    """Repartition owners, choosing the partition count from their total number of items.

    Owner rows are small but fan out to many candidates in the join, so partitions that Spark sizes
    by input bytes would have to rank more matches than fit in memory.
    """
    owners = materialize(owners.select(owner_col, "items"), "owners")
    total_items = owners.agg(F.sum(array_size("items"))).first()[0] or 0
    return owners.repartition(
        compute_num_partitions(owners.sparkSession, total_items, OWNED_ITEMS_PER_TASK),
        owner_col,
    )


def _rank_candidate_items(rules: DataFrame) -> DataFrame:
    """Assign each (antecedents, ``item``) pair a global ``position`` by its strongest rule.

    Each owner's matches can then be ranked by one integer instead of sorted by the rules' strings.
    """
    # Structs sort field by field, so with negated metrics the strongest rule has the smallest key.
    sort_key = struct(
        (-col("lift")).alias("lift"),
        (-col("confidence")).alias("confidence"),
        "antecedents",
        "consequents",
    )
    candidates = (
        rules.withColumn("item", explode("consequents"))
        .groupBy("antecedents", "item")
        .agg(F.min(sort_key).alias("weakness"))
    )
    return with_positions(candidates, ["weakness", "item"]).select(
        "antecedents",
        "item",
        "position",
        (-col("weakness.lift")).alias("lift"),
        (-col("weakness.confidence")).alias("confidence"),
    )


def _fit_recommender(lines: DataFrame) -> tuple[Recommender, DataFrame]:
    """Fit a recommender on the home market and build the product dimension from the same lines."""
    summary = LineSummary.of(lines, HOME_MARKET)
    return run_in_parallel(
        lines.sparkSession,
        lambda: Recommender(mine_market_rules(lines, HOME_MARKET, summary)),
        lambda: checkpoint(dim_product(summary.variants)),
    )


def fit_and_recommend(lines: DataFrame) -> DataFrame:
    """Derive rules and a catalog from ``lines`` and return recommendations for every customer."""
    recommender, products = _fit_recommender(lines)
    return recommender.for_customers(lines, products)


def with_recommendation_list(
    customers: DataFrame, recommendations: DataFrame, name: str
) -> DataFrame:
    """Add each customer's recommended items in rank order, as a possibly empty array column."""
    ranked_items = sort_array(collect_list(struct("rank", "item")))["item"]
    item_lists = recommendations.groupBy("customer_id").agg(ranked_items.alias(name))
    joined_df = customers.join(item_lists, "customer_id", "left")
    return joined_df.withColumn(name, coalesce(name, array()))


def recommendation_example(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one example customer and rule, with the supporting purchases and rule metrics.

    Selects the highest-confidence rule that recommends a new item to any customer, and the lowest
    such customer ID. If none of the top ``EXAMPLE_RULES`` rules does, falls back to the top rule
    and the lowest customer ID overall, and sets ``is_fallback``.
    """
    by_confidence = [desc("confidence"), desc("lift"), "antecedents", "consequents"]
    top_rules = Lookup.of(
        get_top_n(rules.select(*RULE_COLUMNS), by_confidence, EXAMPLE_RULES)
    )
    item_lines = get_item_lines(lines)
    relevant_lines = join_lookup(
        item_lines, get_rule_items(top_rules), ["item"], "left_semi"
    )

    def build_examples(
        rows: DataFrame,
        customer_id: Column,
        recommended_items: Column,
        is_fallback: bool,
    ) -> DataFrame:
        return rows.select(
            *top_rules.rows.columns,
            customer_id.alias("customer_id"),
            F.slice(recommended_items, 1, SUGGESTIONS).alias("recommendations"),
            lit(is_fallback).alias("is_fallback"),
        )

    matched_rules = join_on_containment(
        collect_items_by_owner(relevant_lines, "customer_id"), top_rules, "antecedents"
    )
    matches = build_examples(
        matched_rules, col("customer_id"), array_except("consequents", "items"), False
    )
    min_customer_id = item_lines.agg(F.min("customer_id")).scalar()
    fallbacks = build_examples(
        top_rules.rows, min_customer_id, col("consequents"), True
    )
    example_df = checkpoint(
        matches.union(fallbacks)
        .filter((size("recommendations") > 0) & col("customer_id").isNotNull())
        .orderBy("is_fallback", "rank", "customer_id")
        .limit(1)
    )

    customer_lines = item_lines.filter(
        col("customer_id") == example_df.select("customer_id").scalar()
    )
    first_items = (
        customer_lines.select("item")
        .distinct()
        .orderBy("item")
        .limit(EXAMPLE_PURCHASES)
    )
    return example_df.select(
        "customer_id",
        first_items.agg(sort_array(collect_list("item"))).scalar().alias("purchased"),
        col("antecedents").alias("matched_antecedents"),
        "recommendations",
        *RULE_METRICS,
        "is_fallback",
    )


def backtest_recommendations(lines: DataFrame) -> DataFrame:
    """Recommend from history only, and count each customer's hits in the holdout period."""
    is_history = col("invoice_date") < get_history_cutoff(lines)
    history = lines.filter(is_history)
    recommender, products = _fit_recommender(history)
    holdout_purchases = (
        recommender.relevant(get_item_lines(lines.filter(~is_history)))
        .select("customer_id", "item", lit(True).alias("is_hit"))
        .distinct()
    )
    return (
        recommender.for_customers(history, products)
        .join(holdout_purchases, ["customer_id", "item"], "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").cast("int").alias("recommended"),
            F.count("is_hit").cast("int").alias("hits"),
            F.min(when(col("is_hit"), col("rank"))).alias("first_hit_rank"),
        )
    )
