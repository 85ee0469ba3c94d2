"""Tests for frequent itemsets, association rules and recommendations on hand-checkable baskets."""

import random

import pytest
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id, when

from tallyhouse.operators import itemsets, recommendations, rules, star
from tallyhouse.operators.baskets import HOME_MARKET, filter_by_market
from tallyhouse.operators.recommendations import Recommender
from tallyhouse.runtime import checkpoint, create_small_df
from tests.support import (
    assert_rows_equal,
    with_read_counter,
    make_df,
    make_invoice_line,
)

TEN_BASKETS = ["ABC", "ABC", "ABC", "AB", "A", "D", "D", "DE", "DE", "E"]


def make_basket_lines_df(spark, baskets):
    """Build invoice lines with one invoice and one customer per basket."""
    rows = (
        make_invoice_line(
            invoice_no=str(basket_id), customer_id=basket_id, description=item
        )
        for basket_id, basket in enumerate(baskets)
        for item in basket
    )
    return checkpoint(make_df(spark, "invoice_lines", rows))


def make_random_baskets(count: int) -> list[set[str]]:
    rng = random.Random(9)
    return [
        {
            *rng.choices("ABCDEFGHIJKL", range(1, 13), k=3),
            *rng.choice(["", "", "", "UVWXYZ"]),
        }
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def found(spark):
    return itemsets.frequent_itemsets(
        make_basket_lines_df(spark, TEN_BASKETS), min_support=0.2
    )


def test_min_support_is_inclusive(found):
    counts = {"".join(row.itemset): row.baskets for row in found.collect()}
    single_item_counts = {"A": 5, "B": 4, "C": 3, "D": 4, "E": 3}
    assert counts == single_item_counts | {"AB": 4, "AC": 3, "BC": 3, "DE": 2, "ABC": 3}


def test_rules_can_have_multiple_consequents(found):
    rules_df = rules.generate_association_rules(found)
    multi_consequent_df = rules_df.filter("size(consequents) > 1").select(
        "antecedents", "confidence", "lift"
    )
    assert rules_df.count() == 14
    assert_rows_equal(
        multi_consequent_df, [(["C"], 1, 2.5), (["B"], 0.75, 2.5), (["A"], 0.6, 2)]
    )
    assert rules.generate_association_rules(found, min_lift=2.5).count() == 6


def test_recommends_only_unowned_items_from_matching_rules(spark, found):
    owner_rows = ((name, list(name)) for name in ("C", "A", "D", "ABC", "AD"))
    owners_df = create_small_df(spark, owner_rows, "owner string, items array<string>")
    recommended_df = Recommender(
        rules.generate_association_rules(found), count=2
    ).for_owners(owners_df, "owner")
    expected = {"C": "AB", "A": "BC", "D": "E", "AD": "BC"}
    assert_rows_equal(
        recommended_df.select("owner", "rank", "item"),
        [
            (owner, *ranked_item)
            for owner, items in expected.items()
            for ranked_item in enumerate(items, start=1)
        ],
    )


def test_ranking_matches_avoids_sort_aggregate(spark, found, capsys):
    owners_df = create_small_df(
        spark, [("ann", ["C"])], "owner string, items array<string>"
    )
    recommended_df = Recommender(rules.generate_association_rules(found)).for_owners(
        owners_df, "owner"
    )
    recommended_df.explain()
    assert "SortAggregate(key=[owner" not in capsys.readouterr().out
    assert_rows_equal(
        recommended_df, [("ann", 1, "A", 2.5, 1), ("ann", 2, "B", 2.5, 1)]
    )


@pytest.mark.parametrize("count", [300, 1_200])
def test_partition_size_stays_bounded_as_owner_count_grows(
    spark, found, monkeypatch, count
):
    monkeypatch.setattr(recommendations, "OWNED_ITEMS_PER_TASK", 50)
    owner_rows = ((owner, ["C"]) for owner in range(count))
    owners_df = create_small_df(spark, owner_rows, "owner bigint, items array<string>")
    recommended_df = Recommender(rules.generate_association_rules(found)).for_owners(
        owners_df, "owner"
    )
    ranked_items = [(1, "A", 2.5, 1), (2, "B", 2.5, 1)]
    assert_rows_equal(
        recommended_df,
        [
            (owner, *ranked_item)
            for owner in range(count)
            for ranked_item in ranked_items
        ],
    )
    partition_sizes = recommended_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= 200


def test_rule_requires_all_antecedents(spark):
    itemset_fields = "antecedents array<string>, consequents array<string>"
    ddl = f"{itemset_fields}, support double, confidence double, lift double"
    rules_df = create_small_df(spark, [(list("ABC"), ["D"], 0.1, 0.5, 2.0)], ddl)
    owner_rows = ((name, list(name)) for name in ("AB", "AC", "BC", "CBAE"))
    owners_df = create_small_df(spark, owner_rows, "owner string, items array<string>")
    assert_rows_equal(
        Recommender(rules_df).for_owners(owners_df, "owner"), [("CBAE", 1, "D", 2, 0.5)]
    )


def test_example_falls_back_when_there_is_nothing_to_recommend(spark):
    lines_df = make_basket_lines_df(spark, ["C", "AB", "AB", "C"])
    example_df = recommendations.recommendation_example(
        lines_df, rules.mine_market_rules(lines_df)
    )
    assert_rows_equal(example_df, [(0, ["C"], ["A"], ["B"], 0.5, 1, 2, True)])


def test_large_itemset_just_below_min_support_yields_only_single_items(spark):
    # Of a million baskets, 1.45% contain all 25 items and the rest contain one item each.
    items = when(col("id") % 2_000 < 29, lit(list(range(25))))
    lines_df = spark.range(1_000_000).select(
        lit("United Kingdom").alias("country"),
        col("id").cast("string").alias("invoice_no"),
        explode(items.otherwise(array(col("id") % 25)).cast("array<string>")),
    )
    for mine_itemsets in (
        itemsets.frequent_itemsets,
        itemsets.approx_frequent_itemsets,
    ):
        itemsets_df = mine_itemsets(lines_df.withColumnRenamed("col", "description"))
        assert_rows_equal(
            itemsets_df.select("itemset"), [([str(item)],) for item in range(25)]
        )


def test_rule_generation_fails_fast_on_combinatorial_explosion(spark):
    itemsets_df = itemsets.frequent_itemsets(
        make_basket_lines_df(spark, [map(str, range(19))])
    )
    with pytest.raises(rules.TooManyRulesError, match="19 items.*raise the threshold"):
        rules.generate_association_rules(itemsets_df)


def test_fit_and_recommend_scans_input_three_times(spark):
    rows = [
        make_invoice_line(
            invoice_no=str(basket_id),
            customer_id=basket_id,
            stock_code=item,
            description=item,
        )
        for basket_id, basket in enumerate(TEN_BASKETS)
        for item in basket
    ]
    lines_df, rows_read = with_read_counter(make_df(spark, "invoice_lines", rows))
    recommended_df = recommendations.fit_and_recommend(lines_df).select(
        "customer_id", "item"
    )
    assert_rows_equal(
        recommended_df, [(3, "C"), (4, "B"), (4, "C"), (5, "E"), (6, "E"), (9, "D")]
    )
    assert rows_read.value == 3 * len(rows)


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_line_summary_matches_separate_aggregations_on_edge_cases(spark, copies):
    string_columns = ("invoice_no", "stock_code", "description", "country")
    edge_cases = [
        make_invoice_line(country="France", invoice_no="7", description="CUP"),
        make_invoice_line(),
        make_invoice_line(unit_price="3"),
    ]
    edge_cases += [
        make_invoice_line(**{"stock_code": name, name: value})
        for name in string_columns
        for value in (None, "")
    ]
    edge_cases += [
        make_invoice_line(invoice_no="8", description=None),
        make_invoice_line(**dict.fromkeys([*string_columns, "unit_price"])),
    ]
    rows_with_ids = [
        row | {"line_id": line_id} for line_id, row in enumerate(edge_cases)
    ]
    lines_df = make_df(spark, "invoice_lines", rows_with_ids * copies)

    summary = itemsets.LineSummary.of(lines_df, HOME_MARKET)
    items_df = itemsets.filter_basket_lines(filter_by_market(lines_df))
    assert_rows_equal(
        star.dim_product(summary.variants), star.dim_product(lines_df).collect()
    )
    assert_rows_equal(
        summary.invoices, items_df.select("country", "invoice_no").distinct().collect()
    )
    assert_rows_equal(
        summary.line_counts, items_df.groupBy("country", "item").count().collect()
    )
