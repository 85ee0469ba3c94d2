"""Scoring with saved models. Nothing is fitted here."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.labels import segment_name
from tallyhouse.operators.baskets import (
    collect_items_by_owner,
    purchase_history,
    materialize_purchased_items,
)
from tallyhouse.operators.customers import (
    build_customer_directory,
    selection_tag,
    with_segment_means,
)
from tallyhouse.operators.features import RFM_COLUMNS
from tallyhouse.operators.recommendations import Recommender, with_recommendation_list
from tallyhouse.operators.scaling import SCALED_RFM_COLUMNS
from tallyhouse.operators.segments import SegmentModel
from tallyhouse.plans.load import is_rfm_current, merge_deliveries, refresh_customer_rfm
from tallyhouse.runtime import checkpoint, materialize
from tallyhouse.sources.models import ModelArtifacts
from tallyhouse.sources.warehouse import Warehouse

SCORE_COLUMNS = ("cluster_id", "segment_name", "predicted_spend")


def _with_scores(profiles: DataFrame, models: ModelArtifacts) -> DataFrame:
    placed = models.segments.assign(profiles)
    return models.spend.predict(
        placed.withColumn("segment_name", segment_name(if_missing=None))
    )


def _read_customer_rows(
    warehouse: Warehouse, table: str, customer_id: int | None
) -> DataFrame:
    rows = warehouse.read(table)
    return (
        rows if customer_id is None else rows.filter(col("customer_id") == customer_id)
    )


def score_prospects(prospects: DataFrame, models: ModelArtifacts) -> DataFrame:
    """Z-scores, segment and spend forecast of what-if profiles; null for an unusable profile."""
    return _with_scores(prospects, models).select(
        "profile_id", *SCALED_RFM_COLUMNS, *SCORE_COLUMNS
    )


def score_customers(
    warehouse: Warehouse, models: ModelArtifacts, customer_id: int | None = None
) -> DataFrame:
    """The full profile of every customer in the warehouse, or of the one asked for.

    A profile is RFM, segment, spend forecast, the number of items bought and what to offer next.
    """
    warehouse.require("customer_rfm", "fact_sales", "dim_product")
    rfm, fact = (
        _read_customer_rows(warehouse, name, customer_id)
        for name in ("customer_rfm", "fact_sales")
    )
    return _build_customer_profiles(
        rfm, materialize_purchased_items(fact, warehouse.read("dim_product")), models
    )


def _build_customer_profiles(
    rfm: DataFrame, owned: DataFrame, models: ModelArtifacts
) -> DataFrame:
    recommender = Recommender(models.rules)
    owners = collect_items_by_owner(recommender.relevant(owned), "customer_id")
    profiles = (
        _with_scores(rfm, models)
        .join(owned.groupBy("customer_id").count(), "customer_id", "left")
        .select(
            "customer_id",
            *RFM_COLUMNS,
            *SCORE_COLUMNS,
            coalesce("count", lit(0)).alias("item_count"),
        )
    )
    suggestions = recommender.for_owners(owners, "customer_id")
    return with_recommendation_list(profiles, suggestions, "recommendations")


def build_customer_pages(
    warehouse: Warehouse,
    models: ModelArtifacts,
    selected: int | None = None,
    others: bool = True,
) -> DataFrame:
    """Every customer's page: their profile, their learned segment's means and their purchases.

    The ``selected`` customer, by default the lowest id, is tagged. Without ``others``, only the
    page of a given customer is built, from only their sales.
    """
    warehouse.require("customer_rfm", "customer_cluster", "fact_sales", "dim_product")
    only = None if others else selected
    sales = _read_customer_rows(warehouse, "fact_sales", only)
    products = warehouse.read("dim_product")
    owned = materialize_purchased_items(sales, products)
    profiles = _build_customer_profiles(
        _read_customer_rows(warehouse, "customer_rfm", only), owned, models
    )
    bought = purchase_history(sales, products, owned=owned)
    return (
        with_segment_means(profiles, warehouse.read("customer_cluster"))
        .join(bought, "customer_id", "left")
        .select(
            "customer_id",
            selection_tag(warehouse.read("customer_rfm"), selected),
            *RFM_COLUMNS,
            "cluster_id",
            "segment_name",
            *(f"segment_avg_{measure}" for measure in RFM_COLUMNS),
            "predicted_spend",
            "recommendations",
            "shown_items",
            "more_items",
        )
    )


def reassign_segments(warehouse: Warehouse, model: SegmentModel) -> None:
    """Bring the stored segments up to date with the stored RFM table, keeping the centres."""
    directory = build_customer_directory(model.assign(warehouse.read("customer_rfm")))
    warehouse.tables.write("customer_cluster", directory)


def rescore_after_deliveries(
    feed: DataFrame, warehouse: Warehouse, models: ModelArtifacts
) -> DataFrame:
    """Merge deliveries and return every customer's fresh profile beside their earlier scores.

    The models stay as they are, so this is the cheap step between two trainings. Applying the same
    deliveries again changes no stored table.
    """
    earlier = _with_scores(warehouse.read("customer_rfm"), models).select(
        "customer_id",
        col("cluster_id").alias("old_cluster_id"),
        col("predicted_spend").alias("old_predicted_spend"),
    )
    earlier = checkpoint(earlier)
    merge_deliveries(feed, warehouse)
    if not is_rfm_current(warehouse):
        refresh_customer_rfm(warehouse)
    reassign_segments(warehouse, models.segments)
    return (
        score_customers(warehouse, models)
        .join(earlier, "customer_id", "left")
        .select(
            "customer_id",
            *RFM_COLUMNS,
            "old_cluster_id",
            "cluster_id",
            "old_predicted_spend",
            "predicted_spend",
            "recommendations",
        )
    )
