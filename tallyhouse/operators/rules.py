"""Association rules for cross-selling: baskets with the antecedents tend to have the consequents."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    desc,
    explode,
    expr,
    getbit,
    lit,
    size,
    sort_array,
    try_divide,
)

from tallyhouse.operators.baskets import HOME_MARKET, filter_by_market
from tallyhouse.operators.itemsets import (
    LineSummary,
    filter_basket_lines,
    count_itemsets,
    frequent_itemsets,
    count_baskets_by_market,
)
from tallyhouse.operators.joins import Lookup, join_lookup, combine_single_rows
from tallyhouse.operators.ordering import get_top_n

MIN_LIFT = 1.5
MAX_SPLITS = 10**9
RULE_METRICS = ("support", "confidence", "lift")
RULE_COLUMNS = ("antecedents", "consequents", *RULE_METRICS)
_POOLED_MARKET = "abroad"


class TooManyRulesError(ValueError):
    """Raised when the frequent itemsets yield too many candidate rules to enumerate."""


def _with_itemset_count(
    rules: DataFrame, counts: Lookup, itemset_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of baskets in the market that contain ``itemset_col``."""
    renamed_counts = counts.view(
        lambda df: df.select("country", "itemset", "baskets").toDF(
            "country", itemset_col, output_col
        )
    )
    return join_lookup(rules, renamed_counts, ["country", itemset_col], "left").fillna(
        0, [output_col]
    )


def _with_rule_metrics(rules: DataFrame, counts: Lookup) -> DataFrame:
    """Add support, confidence and lift.

    Each metric is a single division of whole numbers, so A -> B and B -> A tie exactly on lift.
    """
    rules = _with_itemset_count(rules, counts, "antecedents", "with_antecedents")
    rules = _with_itemset_count(rules, counts, "consequents", "with_consequents")
    joint_count, total_count, antecedent_count, consequent_count = (
        col(name).cast("double")
        for name in (
            "baskets",
            "market_baskets",
            "with_antecedents",
            "with_consequents",
        )
    )
    return rules.withColumns(
        {
            "support": try_divide(joint_count, total_count),
            "confidence": try_divide(joint_count, antecedent_count),
            "lift": try_divide(
                joint_count * total_count, antecedent_count * consequent_count
            ),
        }
    )


def generate_association_rules(
    itemsets: DataFrame, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Generate all rules from the frequent itemsets with a lift of at least ``min_lift``.

    Both sides may have several items, whereas MLlib's rules have a single consequent. There is no
    minimum confidence. More than ``MAX_SPLITS`` candidates raises ``TooManyRulesError`` rather
    than truncating the result.
    """
    candidate_count, max_itemset_size = itemsets.agg(
        F.sum(F.pow(2, size("itemset")) - 2), F.max(size("itemset"))
    ).first()
    if (candidate_count or 0) > MAX_SPLITS:
        raise TooManyRulesError(
            f"Up to {max_itemset_size} items are frequent together, which makes {candidate_count:,.0f}"
            " candidate rules; raise the threshold."
        )

    def filter_by_mask(bit: int) -> Column:
        return F.filter("itemset", lambda _, index: getbit("mask", index) == bit)

    masks = expr("sequence(1L, shiftleft(1L, size(itemset)) - 2)")
    candidates = (
        itemsets.filter(size("itemset") > 1)
        .withColumn("mask", explode(masks))
        .withColumns(
            {"antecedents": filter_by_mask(1), "consequents": filter_by_mask(0)}
        )
    )

    def multiply_as_decimal(left_col: str, right_col: str) -> Column:
        return col(left_col).cast("decimal(15,0)") * col(right_col).cast(
            "decimal(15,0)"
        )

    threshold = Fraction(str(min_lift))
    observed = multiply_as_decimal("baskets", "market_baskets")
    expected = multiply_as_decimal("with_antecedents", "with_consequents")
    return (
        _with_rule_metrics(candidates, Lookup.of(itemsets))
        .filter(observed * threshold.denominator >= expected * threshold.numerator)
        .select("country", *RULE_COLUMNS, "baskets")
    )


def mine_market_rules(
    lines: DataFrame, market: str = HOME_MARKET, summary: LineSummary | None = None
) -> DataFrame:
    """Mine association rules for one market using the default thresholds.

    ``summary`` is an optional precomputed summary of the same lines and market.
    """
    itemsets = frequent_itemsets(filter_by_market(lines, market), summary=summary)
    return generate_association_rules(itemsets).select(*RULE_COLUMNS)


def get_top_rules(rules: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` rules, ranked by lift."""
    sort_order = [desc("lift"), desc("confidence"), "antecedents", "consequents"]
    return get_top_n(rules, sort_order, count)


def summarise_rules(itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row of itemset and rule counts and rule metrics; metrics are 0 without rules."""
    rule_stats = rules.agg(
        F.count("*").alias("rule_count"),
        *(avg(name).alias(f"avg_rule_{name}") for name in RULE_METRICS),
        F.max("lift").alias("max_rule_lift"),
    )
    itemset_stats = itemsets.agg(F.count("*").alias("frequent_itemset_count"))
    return combine_single_rows(itemset_stats, rule_stats.fillna(0))


def get_rule_items(rules: Lookup) -> Lookup:
    """Return each distinct ``item`` in the rules. No other item can affect which rules apply."""
    item = explode(concat("antecedents", "consequents")).alias("item")
    return rules.view(lambda df: df.select(item).distinct())


def evaluate_rules_on_other_markets(
    rules: DataFrame, lines: DataFrame, home_market: str = HOME_MARKET
) -> DataFrame:
    """Evaluate the home market's rules on the pooled baskets of all other countries."""
    pooled_market = lit(_POOLED_MARKET)
    home_rules = Lookup.of(
        rules.select(
            pooled_market.alias("country"),
            "antecedents",
            "consequents",
            sort_array(concat("antecedents", "consequents")).alias("both_sides"),
            col("lift").alias("home_lift"),
        )
    )
    items = filter_basket_lines(lines.filter(col("country") != home_market)).withColumn(
        "country", pooled_market
    )
    itemset = explode(array("antecedents", "consequents", "both_sides")).alias(
        "itemset"
    )
    rule_itemsets = home_rules.view(lambda df: df.select("country", itemset).distinct())
    counts = Lookup.of(count_itemsets(items, rule_itemsets))

    rules_with_counts = _with_itemset_count(
        home_rules.rows, counts, "both_sides", "baskets"
    ).withColumn(
        "market_baskets",
        count_baskets_by_market(items).select("market_baskets").scalar(),
    )
    return _with_rule_metrics(rules_with_counts, counts).select(
        "antecedents",
        "consequents",
        "home_lift",
        *(col(name).alias(f"abroad_{name}") for name in ("baskets", *RULE_METRICS)),
    )
