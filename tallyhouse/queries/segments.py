"""Customer segmentation queries: training, evaluation of stored labels, and segment reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import (
    customers,
    features,
    kmeans,
    segment_scores,
    segments,
    star,
)
from tallyhouse.operators.scaling import Scaler
from tallyhouse.operators.segments import StoredSegments
from tallyhouse.plans.training import train_segments
from tallyhouse.queries import inputs
from tallyhouse.queries.definitions import (
    PRODUCT_CATALOG_CTE,
    CLEAN_LINES_CTE,
    RFM_CTE,
    SCALER_CTE,
    SEGMENT_NAME_EXPR,
    RECOMMENDATIONS_CTE,
    TRAINING_SET_CTE,
    build_scaled_features_sql,
)
from tallyhouse.runtime import run_in_parallel
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import Workspace

_CENTRES = f"""
{CLEAN_LINES_CTE}, {RFM_CTE}, {SCALER_CTE},
members AS (FROM {build_scaled_features_sql("labelled")} WHERE cluster_id IS NOT NULL),
centres AS (
    SELECT cluster_id, count(*) AS size, [avg(point[1]), avg(point[2]), avg(point[3])] AS centre
    FROM members GROUP BY cluster_id)"""


def _nearest(source: str, key: str) -> str:
    return f"""(
    SELECT {key}, cluster_id, list_distance(point, centre) AS distance
    FROM {build_scaled_features_sql(source)} JOIN centres
        ON isfinite(recency) AND isfinite(frequency) AND isfinite(monetary)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {key} ORDER BY list_distance(point, centre), cluster_id))"""


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = inputs.load_labelled_rfm(spark, data_dir)
    return Scaler.fit(labelled_df).transform(labelled_df)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and report on a four-segment model, and return each customer's named segment."""
    workspace = Workspace.scratch(spark)
    training_result = train_segments(inputs.load_rfm(spark, data_dir), workspace)
    training_result.report(workspace.reports)
    return training_result.customers


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette for k = 2 to 10, to help choose the number of segments."""
    return kmeans.sweep_segment_counts(inputs.load_rfm(spark, data_dir))


def refine_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine stored labels by reassigning customers to the nearest centroid until convergence."""
    return kmeans.refine_labels(inputs.load_labelled_rfm(spark, data_dir))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of the stored labels."""
    return segment_scores.silhouette(_load_labelled_features(spark, data_dir))


def customer_squared_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled customer's squared Euclidean silhouette and nearest other segment."""
    return segment_scores.squared_silhouettes(_load_labelled_features(spark, data_dir))


CUSTOMER_SQUARED_SILHOUETTE_SQL = f"""
WITH {_CENTRES},
means AS (
    SELECT me.customer_id, me.cluster_id, other.cluster_id AS towards,
        avg(pow(list_distance(me.point, other.point), 2)) AS away
    FROM members me JOIN members other ON me.customer_id <> other.customer_id GROUP BY ALL),
sides AS (
    SELECT customer_id, max(away) FILTER (towards = cluster_id) AS a,
        min(away) FILTER (towards <> cluster_id) AS b,
        first(towards ORDER BY away, towards) FILTER (towards <> cluster_id) AS neighbour_cluster_id
    FROM means GROUP BY customer_id)
SELECT customer_id, cluster_id, neighbour_cluster_id,
    CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS score
FROM members LEFT JOIN sides USING (customer_id)"""


def segment_separation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and the Calinski-Harabasz and Davies-Bouldin scores of the stored labels."""
    return segment_scores.separation_scores(_load_labelled_features(spark, data_dir))


SEGMENT_SEPARATION_SCORES_SQL = f"""
WITH {_CENTRES},
shapes AS (
    SELECT cluster_id, size, centre, avg(list_distance(point, centre)) AS spread,
        sum(pow(list_distance(point, centre), 2)) AS squares
    FROM members JOIN centres USING (cluster_id) GROUP BY ALL),
worst AS (
    SELECT max(coalesce((a.spread + b.spread) / nullif(list_distance(a.centre, b.centre), 0), 0))
        AS ratio
    FROM shapes a JOIN shapes b ON a.cluster_id <> b.cluster_id GROUP BY a.cluster_id),
overall AS (SELECT [avg(point[1]), avg(point[2]), avg(point[3])] FROM members),
totals AS (
    SELECT coalesce(sum(size), 0)::BIGINT AS n, count(*) AS k, sum(squares) AS inside,
        sum(size * pow(list_distance(centre, (FROM overall)), 2)) AS across
    FROM shapes)
SELECT n AS customers, k AS segments,
    CASE WHEN k >= 2 AND k < n THEN inside END AS inertia,
    CASE WHEN inertia = 0 THEN 1 ELSE across / (k - 1) / (inertia / (n - k)) END
        AS calinski_harabasz,
    CASE WHEN inertia IS NOT NULL THEN (SELECT avg(ratio) FROM worst) END AS davies_bouldin
FROM totals"""


def assign_prospect_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prospect profile to the nearest stored segment."""
    model = StoredSegments.of(inputs.load_labelled_rfm(spark, data_dir))
    assigned_df = model.assign(read_table(spark, data_dir, "prospect_profiles"))
    return assigned_df.select("profile_id", "cluster_id", "distance")


ASSIGN_PROSPECT_SEGMENTS_SQL = f"""
WITH {_CENTRES}
SELECT profile_id, cluster_id, distance
FROM prospect_profiles LEFT JOIN {_nearest("prospect_profiles", "profile_id")} USING (profile_id)"""


def probe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three synthetic profiles from RFM quantiles, each with its nearest stored segment."""
    labelled_df = inputs.load_labelled_rfm(spark, data_dir)
    return segments.build_probe_profiles(labelled_df, StoredSegments.of(labelled_df))


PROBE_PROFILES_SQL = f"""
WITH {_CENTRES},
probes AS (
    SELECT unnest(['at_risk', 'loyal', 'champion']) AS profile,
        unnest(quantile_cont(recency, [0.9, 0.5, 0.1])) AS recency,
        unnest(quantile_cont(frequency, [0.1, 0.9, 0.9])) AS frequency,
        unnest(quantile_cont(monetary, [0.1, 0.5, 0.9])) AS monetary
    FROM rfm HAVING count(*) > 0)
SELECT probes.*, cluster_id FROM probes LEFT JOIN {_nearest("probes", "profile")} USING (profile)"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments over the last three months."""
    invoices_df = features.compute_invoice_totals(
        inputs.load_clean_lines(spark, data_dir)
    )
    rfm_df = features.customer_rfm(invoices_df)
    model = StoredSegments.of(
        segments.with_cluster_labels(
            rfm_df, inputs.load_segment_labels(spark, data_dir)
        )
    )
    return customers.compute_segment_migration(
        model, features.build_spend_training_set(invoices_df), rfm_df
    )


SEGMENT_MIGRATION_SQL = f"""
WITH {_CENTRES}, {TRAINING_SET_CTE}
SELECT was.cluster_id AS from_cluster, now.cluster_id AS to_cluster, count(*) AS customers,
    sum(monetary) AS monetary
FROM rfm JOIN {_nearest("rfm", "customer_id")} now USING (customer_id)
LEFT JOIN {_nearest("training", "customer_id")} was USING (customer_id) GROUP BY ALL"""


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored segment's name, customer count and mean RFM."""
    return customers.compute_segment_profiles(inputs.load_labelled_rfm(spark, data_dir))


SEGMENT_PROFILES_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_CTE}
SELECT cluster_id, {SEGMENT_NAME_EXPR} AS segment_name, count(*) AS customers,
    avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary
FROM labelled WHERE cluster_id IS NOT NULL GROUP BY cluster_id"""


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with their RFM and stored segment."""
    return customers.build_customer_directory(inputs.load_labelled_rfm(spark, data_dir))


CUSTOMER_DIRECTORY_SQL = f"WITH {CLEAN_LINES_CTE}, {RFM_CTE} SELECT *, {SEGMENT_NAME_EXPR} AS segment_name FROM labelled"


def customer_vs_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's RFM with the averages of their stored segment."""
    return customers.compare_customer_to_segment(
        inputs.load_labelled_rfm(spark, data_dir)
    )


CUSTOMER_VS_SEGMENT_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_CTE},
compared AS (
    SELECT customer_id, upper(measure[1]) || measure[2:] AS metric, value,
        CASE WHEN cluster_id IS NULL THEN value
            ELSE avg(value) OVER (PARTITION BY measure, cluster_id) END AS usual
    FROM rfm_values LEFT JOIN segment_labels USING (customer_id))
SELECT customer_id, metric, unnest(['Customer', 'Segment Avg']) AS target,
    unnest([value, usual]) AS metric_value
FROM compared"""


def customer_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's frequency and spend, tagging the lowest customer ID as selected."""
    return customers.tag_selected_customer(inputs.load_labelled_rfm(spark, data_dir))


CUSTOMER_POSITION_SQL = f"""
WITH {CLEAN_LINES_CTE}, {RFM_CTE}
SELECT customer_id, frequency, monetary, cluster_id,
    CASE WHEN customer_id = min(customer_id) OVER () THEN 'Current' ELSE 'Others' END AS tag
FROM labelled"""


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and revenue share for each stored segment."""
    lines_df = inputs.load_clean_lines(spark, data_dir)
    labels_df = inputs.load_segment_labels(spark, data_dir)
    return customers.compute_segment_monthly_revenue(lines_df, labels_df)


SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH {CLEAN_LINES_CTE},
totals AS (
    SELECT strftime(invoice_date, '%Y-%m') AS month_label, {SEGMENT_NAME_EXPR} AS segment_name,
        count(DISTINCT customer_id) AS customers, sum(total_price)::DOUBLE AS revenue
    FROM clean LEFT JOIN segment_labels USING (customer_id) GROUP BY ALL)
SELECT *, 100 * revenue / sum(revenue) OVER (PARTITION BY month_label) AS share_percent
FROM totals"""


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten catalog products by revenue within each stored segment."""
    products_df = star.dim_product(inputs.sales(spark, data_dir))
    lines_df = inputs.load_clean_lines(spark, data_dir)
    labels_df = inputs.load_segment_labels(spark, data_dir)
    return customers.segment_top_products(lines_df, products_df, labels_df)


SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH {CLEAN_LINES_CTE}, {PRODUCT_CATALOG_CTE},
totals AS (
    SELECT cluster_id, catalog.description AS product, sum(total_price) AS total,
        count(DISTINCT customer_id) AS buyers
    FROM clean JOIN catalog USING (stock_code) JOIN segment_labels USING (customer_id)
    WHERE cluster_id IS NOT NULL AND catalog.description IS NOT NULL GROUP BY ALL)
SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY total DESC, product))::INT AS rank,
    product, total::DOUBLE AS revenue, buyers
FROM totals QUALIFY rank <= 10"""


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank at-risk customers by predicted spend and attach their product recommendations."""
    labelled_df, recommendations_df = run_in_parallel(
        spark,
        lambda: inputs.load_labelled_rfm(spark, data_dir),
        lambda: inputs.suggestions(spark, data_dir),
    )
    forecasts_df = read_table(spark, data_dir, "spend_forecasts")
    return customers.build_win_back_list(labelled_df, forecasts_df, recommendations_df)


WIN_BACK_LIST_SQL = f"""
WITH RECURSIVE {CLEAN_LINES_CTE}, {RFM_CTE}, {RECOMMENDATIONS_CTE},
newest AS (
    SELECT customer_id, arg_max(predicted_spend, forecast_id) AS predicted_spend
    FROM spend_forecasts WHERE isfinite(predicted_spend) GROUP BY customer_id)
SELECT customer_id,
    row_number() OVER (ORDER BY predicted_spend DESC NULLS LAST, customer_id) AS priority,
    recency, monetary, predicted_spend, coalesce(suggested, []) AS offers
FROM labelled LEFT JOIN newest USING (customer_id) LEFT JOIN suggestion_lists USING (customer_id)
WHERE cluster_id = 1"""
