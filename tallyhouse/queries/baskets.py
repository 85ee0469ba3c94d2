"""Market basket analysis, association rule and recommendation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyhouse.operators import baskets, itemsets, recommendations, rules, star
from tallyhouse.plans.training import mine_rules
from tallyhouse.queries import inputs
from tallyhouse.queries.definitions import (
    PRODUCT_CATALOG_CTE,
    CLEAN_LINES_CTE,
    HOME_MARKET_RULES_CTE,
    RECOMMENDATIONS_CTE,
    build_clean_lines_cte,
    build_association_rules_cte,
)
from tallyhouse.sources.workspace import Workspace

SMALL_MARKET_FLOOR = 10


def _load_home_market_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.filter_by_market(inputs.sales(spark, data_dir))


def market_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one basket of distinct items per home market invoice."""
    return baskets.build_invoice_baskets(_load_home_market_lines(spark, data_dir))


MARKET_BASKETS_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT invoice_no, list_sort(list(DISTINCT description)) AS basket, len(basket)::INT AS item_count
FROM clean WHERE country = 'United Kingdom' AND invoice_no IS NOT NULL AND description IS NOT NULL
GROUP BY invoice_no"""


def customer_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of items each customer has purchased in the home market."""
    return baskets.build_customer_item_sets(_load_home_market_lines(spark, data_dir))


CUSTOMER_ITEM_SETS_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT customer_id, list_sort(list(DISTINCT description)) AS item_set,
    len(item_set)::INT AS item_count
FROM clean WHERE country = 'United Kingdom' AND description IS NOT NULL GROUP BY customer_id"""


def purchased_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct catalog products each customer has purchased in any country."""
    lines = inputs.sales(spark, data_dir)
    return baskets.get_purchased_items(lines, star.dim_product(lines))


PURCHASED_ITEMS_SQL = (
    f"WITH {CLEAN_LINES_CTE}, {PRODUCT_CATALOG_CTE} SELECT * FROM owned"
)


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to eight purchased products per customer, plus a count of the rest."""
    lines = inputs.sales(spark, data_dir)
    return baskets.purchase_history(lines, star.dim_product(lines))


PURCHASE_HISTORY_SQL = f"""
WITH {CLEAN_LINES_CTE}, {PRODUCT_CATALOG_CTE}
SELECT customer_id,
    coalesce((list(item ORDER BY item) FILTER (item IS NOT NULL))[:8], []) AS shown_items,
    greatest(count(item) - 8, 0) AS more_items
FROM (SELECT DISTINCT customer_id FROM clean) LEFT JOIN owned USING (customer_id)
GROUP BY customer_id"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets with at least 1.5% support in the home market."""
    itemsets_df = itemsets.frequent_itemsets(_load_home_market_lines(spark, data_dir))
    return itemsets_df.select(
        "itemset", size("itemset").alias("item_count"), "baskets", "support"
    )


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {CLEAN_LINES_CTE}, {HOME_MARKET_RULES_CTE}
SELECT itemset, len(itemset)::INT AS item_count, baskets, baskets / n AS support FROM itemsets"""


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate frequent itemsets from one mining pass, skipping the exact recount."""
    return itemsets.approx_frequent_itemsets(
        _load_home_market_lines(spark, data_dir)
    ).drop("country")


def mine_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine, save and return the home market's association rules, and write a summary report."""
    workspace = Workspace.scratch(spark)
    result = mine_rules(inputs.sales(spark, data_dir), workspace)
    workspace.reports.write(
        "rule_summary", rules.summarise_rules(result.itemsets, result.rules)
    )
    return result.rules


MINE_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {CLEAN_LINES_CTE}, {HOME_MARKET_RULES_CTE}
SELECT antecedents, consequents, support, confidence, lift FROM rules"""


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the home market's itemset and rule counts, support, confidence and lift."""
    itemsets_df = itemsets.frequent_itemsets(_load_home_market_lines(spark, data_dir))
    return rules.summarise_rules(
        itemsets_df, rules.generate_association_rules(itemsets_df)
    )


RULE_SUMMARY_SQL = f"""
WITH RECURSIVE {CLEAN_LINES_CTE}, {HOME_MARKET_RULES_CTE}
SELECT (SELECT count(*) FROM itemsets) AS frequent_itemset_count, count(*) AS rule_count,
    coalesce(avg(support), 0) AS avg_rule_support,
    coalesce(avg(confidence), 0) AS avg_rule_confidence,
    coalesce(avg(lift), 0) AS avg_rule_lift, coalesce(max(lift), 0) AS max_rule_lift
FROM rules"""


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five association rules by lift."""
    return rules.get_top_rules(rules.mine_market_rules(inputs.sales(spark, data_dir)))


TOP_RULES_SQL = f"""
SELECT (row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedents, consequents))::INT
    AS rank, *
FROM ({MINE_ASSOCIATION_RULES_SQL}) QUALIFY rank <= 5"""


def rules_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules per country, with a minimum support count of ten baskets."""
    lines = inputs.sales(spark, data_dir)
    itemsets_df = itemsets.frequent_itemsets(lines, min_baskets=SMALL_MARKET_FLOOR)
    return rules.generate_association_rules(itemsets_df)


RULES_BY_MARKET_SQL = f"""
WITH RECURSIVE {CLEAN_LINES_CTE}, {build_association_rules_cte("country IS NOT NULL", SMALL_MARKET_FLOOR)}
SELECT * FROM rules"""


def rule_transfer_abroad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each home market rule on the baskets from all other countries."""
    lines = inputs.sales(spark, data_dir)
    return rules.evaluate_rules_on_other_markets(rules.mine_market_rules(lines), lines)


RULE_TRANSFER_ABROAD_SQL = f"""
WITH RECURSIVE {CLEAN_LINES_CTE}, {HOME_MARKET_RULES_CTE},
abroad AS (
    SELECT list(description) AS basket FROM clean
    WHERE country <> 'United Kingdom' AND invoice_no IS NOT NULL AND description IS NOT NULL
    GROUP BY invoice_no),
counted AS (
    SELECT antecedents, consequents, lift AS home_lift, (SELECT count(*) FROM abroad) AS n,
        (SELECT count(*) FROM abroad WHERE list_has_all(basket, antecedents)) AS a,
        (SELECT count(*) FROM abroad WHERE list_has_all(basket, consequents)) AS c,
        (SELECT count(*) FROM abroad WHERE list_has_all(basket, antecedents || consequents)) AS b
    FROM rules)
SELECT antecedents, consequents, home_lift, b AS abroad_baskets, b / nullif(n, 0) AS abroad_support,
    b / nullif(a, 0) AS abroad_confidence, b * n / nullif(a * c, 0) AS abroad_lift
FROM counted"""


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unpurchased products per customer using the home market's rules."""
    return inputs.suggestions(spark, data_dir)


RECOMMEND_ITEMS_SQL = (
    f"WITH RECURSIVE {CLEAN_LINES_CTE}, {RECOMMENDATIONS_CTE} SELECT * FROM suggestions"
)


def recommendation_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an example recommendation with the customer's purchases and the rule's metrics."""
    lines = _load_home_market_lines(spark, data_dir)
    return recommendations.recommendation_example(lines, rules.mine_market_rules(lines))


RECOMMENDATION_EXAMPLE_SQL = f"""
WITH candidates AS (
    SELECT *,
        row_number() OVER (ORDER BY confidence DESC, lift DESC, antecedents, consequents) AS nth
    FROM ({MINE_ASSOCIATION_RULES_SQL})),
options AS (
    SELECT *, list_filter(consequents, lambda item: NOT list_contains(item_set, item)) AS lacking,
        NOT list_has_all(item_set, antecedents) OR list_has_all(item_set, consequents)
            AS is_fallback
    FROM candidates JOIN ({CUSTOMER_ITEM_SETS_SQL}) ON nth <= 20)
SELECT customer_id, item_set[:10] AS purchased, antecedents AS matched_antecedents,
    (CASE WHEN is_fallback THEN consequents ELSE lacking END)[:5] AS recommendations,
    support, confidence, lift, is_fallback
FROM options ORDER BY is_fallback, nth, customer_id LIMIT 1"""


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations against each customer's purchases in the last three months."""
    return recommendations.backtest_recommendations(inputs.sales(spark, data_dir))


RECOMMENDATION_BACKTEST_SQL = f"""
WITH RECURSIVE {build_clean_lines_cte("invoice_lines", "all_clean")},
marked AS (
    SELECT *, invoice_date < max(invoice_date) OVER () - INTERVAL 3 MONTH AS is_history
    FROM all_clean),
clean AS (FROM marked WHERE is_history),
{RECOMMENDATIONS_CTE},
bought AS (
    SELECT DISTINCT customer_id, description AS item, true AS hit FROM marked WHERE NOT is_history)
SELECT customer_id, count(*)::INT AS recommended, count(hit)::INT AS hits,
    min(rank) FILTER (hit) AS first_hit_rank
FROM suggestions LEFT JOIN bought USING (customer_id, item) GROUP BY customer_id"""
