"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries."""

from tallyhouse.functions.lines import INVOICE_FIELDS

INVOICE_FIELDS_SQL = ", ".join(INVOICE_FIELDS)
IS_CANCELLED = "coalesce(starts_with(invoice_no, 'C'), false)"
IS_VALID = (
    "coalesce(quantity > 0 AND unit_price > 0 AND invoice_date IS NOT NULL, false)"
)
IS_SALE = f"customer_id IS NOT NULL AND NOT {IS_CANCELLED} AND {IS_VALID}"
SEGMENT_NAME_EXPR = """
    CASE cluster_id WHEN 0 THEN 'Low Value' WHEN 1 THEN 'At Risk' WHEN 2 THEN 'Champions'
        WHEN 3 THEN 'Loyal' ELSE coalesce('Segment ' || cluster_id, 'Unknown') END"""


def build_elapsed_days_expr(start: str, end: str) -> str:
    """Build an expression for the number of complete 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def build_clean_lines_cte(source: str, cte_name: str = "clean") -> str:
    """Build a CTE of deduplicated, valid sale lines from a table or subquery."""
    return f"""
{cte_name} AS (
    SELECT min(line_id) AS line_id, {INVOICE_FIELDS_SQL},
        (quantity * unit_price::DECIMAL(38, 4))::DECIMAL(38, 4) AS total_price
    FROM {source} WHERE {IS_SALE} GROUP BY {INVOICE_FIELDS_SQL})"""


CLEAN_LINES_CTE = build_clean_lines_cte("invoice_lines")

PRODUCT_CATALOG_CTE = """
catalog AS (
    SELECT stock_code, description, unit_price FROM clean
    QUALIFY line_id = min(line_id) OVER (PARTITION BY stock_code)),
owned AS (
    SELECT DISTINCT customer_id, catalog.description AS item
    FROM clean JOIN catalog USING (stock_code) WHERE catalog.description <> '')"""

RFM_CTE = f"""
rfm AS (
    SELECT customer_id,
        1 + {build_elapsed_days_expr("max(invoice_date)", "(SELECT max(invoice_date) FROM clean)")} AS recency,
        count(DISTINCT invoice_no) AS frequency, sum(total_price)::DOUBLE AS monetary
    FROM clean GROUP BY customer_id),
rfm_values AS (UNPIVOT rfm ON recency, frequency, monetary INTO NAME measure VALUE value),
labelled AS (SELECT * FROM rfm LEFT JOIN segment_labels USING (customer_id))"""

TRAINING_SET_CTE = f"""
split AS (SELECT *, max(invoice_date) OVER () - INTERVAL 3 MONTH AS cutoff FROM clean),
later AS (
    SELECT customer_id, sum(total_price)::DOUBLE AS future_spend
    FROM split WHERE invoice_date >= cutoff GROUP BY customer_id),
earlier AS (
    SELECT customer_id, {build_elapsed_days_expr("max(invoice_date)", "max(cutoff)")} AS recency,
        count(DISTINCT invoice_no) AS frequency, sum(total_price)::DOUBLE AS monetary
    FROM split WHERE invoice_date < cutoff GROUP BY customer_id),
training AS (
    SELECT earlier.*, coalesce(future_spend, 0) AS future_spend
    FROM earlier LEFT JOIN later USING (customer_id))"""

SCALER_CTE = """
scaler AS (
    SELECT [avg(recency), avg(frequency), avg(monetary)] AS means,
        [stddev_pop(recency), stddev_pop(frequency), stddev_pop(monetary)] AS deviations
    FROM rfm)"""


def build_scaled_features_sql(source: str) -> str:
    """Build a subquery that adds the RFM z-scores to ``source`` as the list column ``point``."""
    z_scores = ", ".join(
        f"({measure} - (SELECT means[{index}] FROM scaler))"
        f" / (SELECT coalesce(nullif(deviations[{index}], 0), 1) FROM scaler)"
        for index, measure in enumerate(("recency", "frequency", "monetary"), start=1)
    )
    return f"(SELECT *, [{z_scores}] AS point FROM {source})"


def build_association_rules_cte(market_filter: str, min_baskets: int = 1) -> str:
    """Build per-country frequent ``itemsets`` and ``rules`` CTEs by intersecting invoice lists."""
    return f"""
items AS (
    SELECT DISTINCT country, invoice_no, description AS item FROM clean
    WHERE {market_filter} AND invoice_no IS NOT NULL AND description IS NOT NULL),
markets AS (
    SELECT country, count(DISTINCT invoice_no) AS n, greatest(n * 0.015, {min_baskets}) AS needed
    FROM items GROUP BY country),
singles AS (
    SELECT country, item, n, needed, list(invoice_no) AS invoices
    FROM items JOIN markets USING (country) GROUP BY ALL HAVING count(*) >= needed),
grown AS (
    SELECT country, [item] AS itemset, n, invoices FROM singles
    UNION ALL
    SELECT g.country, list_append(g.itemset, s.item), g.n, list_intersect(g.invoices, s.invoices)
    FROM grown g JOIN singles s ON s.country = g.country AND s.item > g.itemset[-1]
    WHERE len(list_intersect(g.invoices, s.invoices)) >= s.needed),
itemsets AS (SELECT country, itemset, len(invoices) AS baskets, n FROM grown),
rules AS (
    SELECT b.country, a.itemset AS antecedents, c.itemset AS consequents,
        b.baskets / b.n AS support, b.baskets / a.baskets AS confidence,
        (b.baskets * b.n) / (a.baskets * c.baskets) AS lift, b.baskets
    FROM itemsets b
    JOIN itemsets a ON a.country = b.country AND list_has_all(b.itemset, a.itemset)
    JOIN itemsets c ON c.country = b.country
        AND c.itemset = list_filter(b.itemset, lambda item: NOT list_contains(a.itemset, item))
    WHERE 2 * b.baskets * b.n >= 3 * a.baskets * c.baskets)"""


HOME_MARKET_RULES_CTE = build_association_rules_cte("country = 'United Kingdom'")


def build_recommendations_cte(items_table: str, key_col: str) -> str:
    """Build CTEs for up to five ``suggestions`` per ``key_col`` from a table of purchased items."""
    return f"""
holdings AS (SELECT {key_col}, list(item) AS held FROM {items_table} GROUP BY {key_col}),
ranked_rules AS (
    SELECT *,
        row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedents, consequents) AS nth
    FROM rules),
offered AS (
    SELECT {key_col}, held, nth, lift, confidence, unnest(consequents) AS item
    FROM holdings JOIN ranked_rules ON list_has_all(held, antecedents)),
first_offers AS (
    SELECT * FROM offered WHERE NOT list_contains(held, item)
    QUALIFY nth = min(nth) OVER (PARTITION BY {key_col}, item)),
suggestions AS (
    SELECT {key_col}, (row_number() OVER (PARTITION BY {key_col} ORDER BY nth, item))::INT AS rank,
        item, lift, confidence
    FROM first_offers QUALIFY rank <= 5),
suggestion_lists AS (
    SELECT {key_col}, list(item ORDER BY rank) AS suggested FROM suggestions GROUP BY {key_col})"""


RECOMMENDATIONS_CTE = f"{PRODUCT_CATALOG_CTE}, {HOME_MARKET_RULES_CTE}, {build_recommendations_cte('owned', 'customer_id')}"


def build_summary_stats_sql(source: str, measures: tuple[str, ...]) -> str:
    """Build SQL for summary statistics of a long-format table of measures and values."""
    return f"""
SELECT measure, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT unnest({list(measures)}) AS measure) LEFT JOIN {source} USING (measure)
GROUP BY measure"""


def build_kernel_density_sql(source: str, group_col: str, bins: int) -> str:
    """Build SQL for kernel density estimates of a long-format table.

    The kernel is evaluated for every value at every grid point.
    """
    return f"""
grid AS (
    SELECT {group_col}, count(*) AS n, min(value) AS low, max(value) - min(value) AS span,
        stddev_samp(value) * pow(count(*), -0.2) AS h, unnest(range(200))::INT AS point_no
    FROM {source} GROUP BY {group_col} HAVING min(value) < max(value)),
heights AS (
    SELECT {group_col}, point_no, n, span, low + span * point_no / 199 AS x,
        avg(exp(-pow((low + span * point_no / 199 - value) / h, 2) / 2) / h / sqrt(2 * pi())) AS y
    FROM grid JOIN {source} USING ({group_col}) GROUP BY {group_col}, point_no, n, low, span)
SELECT {group_col}, point_no, x, CASE WHEN y < 1e-100 THEN 0 ELSE y END AS density,
    density * n * span / {bins} AS scaled_density
FROM heights"""


def build_top_ten_sql(group_col: str, source: str) -> str:
    """Build SQL that ranks the top ten values of ``group_col`` by revenue."""
    return f"""
SELECT (row_number() OVER (ORDER BY sum(total_price) DESC, {group_col} NULLS LAST))::INT AS rank,
    {group_col}, sum(total_price)::DOUBLE AS revenue
FROM {source} GROUP BY {group_col} QUALIFY rank <= 10"""
