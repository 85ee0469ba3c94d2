"""Train, save and evaluate the segmentation, spend and association rule models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.baskets import HOME_MARKET, filter_by_market
from tallyhouse.operators.customers import (
    build_customer_directory,
    compute_segment_profiles,
)
from tallyhouse.operators.forecasts import compute_error_metrics
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.joins import combine_single_rows
from tallyhouse.operators.kmeans import fit_segments
from tallyhouse.operators.recommendations import recommendation_example
from tallyhouse.operators.rules import (
    generate_association_rules,
    summarise_rules,
    get_top_rules,
)
from tallyhouse.operators.segment_scores import separation_scores, silhouette
from tallyhouse.operators.segments import SegmentModel, build_probe_profiles
from tallyhouse.operators.spend_model import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    SpendModel,
    fit_with_holdout,
    sample_holdout_examples,
)
from tallyhouse.runtime import checkpoint, run_in_parallel
from tallyhouse.sources.stores import TableStore
from tallyhouse.sources.workspace import Workspace


@dataclass(frozen=True)
class SegmentTrainingResult:
    """The fitted segment model and the stored table of each customer's RFM and segment."""

    model: SegmentModel
    customers: DataFrame

    def report(self, reports: TableStore) -> None:
        """Write clustering metrics, segment sizes and means, and probe profile assignments."""
        scaled_features = self.model.scaler.transform(self.customers)
        reports.write_all(
            {
                "segment_scores": lambda: combine_single_rows(
                    separation_scores(scaled_features),
                    silhouette(scaled_features).select("silhouette"),
                ),
                "segment_profiles": lambda: compute_segment_profiles(self.customers),
                "probe_profiles": lambda: build_probe_profiles(
                    self.customers, self.model
                ),
            }
        )


def train_segments(rfm: DataFrame, workspace: Workspace) -> SegmentTrainingResult:
    """Fit the four segments, save the scaler and centroids, and overwrite ``customer_cluster``."""
    model = fit_segments(rfm)
    workspace.models.save_segment_model(model)
    directory = build_customer_directory(model.assign(rfm))
    return SegmentTrainingResult(
        model, workspace.warehouse.tables.write("customer_cluster", directory)
    )


@dataclass(frozen=True)
class SpendTrainingResult:
    """The fitted spend model and its training set with holdout flags, predictions and errors."""

    model: SpendModel
    scored: DataFrame

    def holdout_pairs(self) -> DataFrame:
        """Return predicted and actual holdout spend in the ``operators.forecasts`` input schema."""
        pairs = self.scored.filter("is_holdout AND predicted_spend IS NOT NULL").select(
            lit("spend_model").alias("forecaster"),
            "customer_id",
            "predicted_spend",
            col("future_spend").alias("actual_spend"),
        )
        return checkpoint(pairs)

    def holdout_details(self) -> DataFrame:
        """Return each holdout prediction with the six overall error metrics.

        The five rows sampled as examples have an ``example_no``.
        """
        metrics = compute_error_metrics(self.holdout_pairs()).drop(
            "forecaster", "pairs"
        )
        examples = sample_holdout_examples(self.scored).selectExpr(
            "customer_id", "rank AS example_no"
        )
        holdout = self.scored.filter("is_holdout").drop("is_holdout")
        return combine_single_rows(
            examples.join(holdout, "customer_id", "right"), metrics
        )

    def report(self, reports: TableStore) -> None:
        """Write holdout error metrics, example predictions and feature importances."""
        reports.write_all(
            {
                "holdout_metrics": lambda: compute_error_metrics(
                    self.holdout_pairs()
                ).drop("forecaster"),
                "holdout_examples": lambda: sample_holdout_examples(self.scored),
                "feature_importance": lambda: self.model.feature_importance(
                    reports.spark
                ),
            }
        )


def train_spend_model(
    training_set: DataFrame,
    workspace: Workspace,
    boosting_params: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> SpendTrainingResult:
    """Fit the spend model on the customers outside the holdout set and save it."""
    model, scored = fit_with_holdout(checkpoint(training_set), boosting_params)
    workspace.models.save_spend_model(model)
    return SpendTrainingResult(model, checkpoint(scored))


@dataclass(frozen=True)
class RuleMiningResult:
    """A market's invoice lines, frequent itemsets and saved association rules."""

    lines: DataFrame
    itemsets: DataFrame
    rules: DataFrame

    def report(self, reports: TableStore) -> None:
        """Write rule summary statistics, the top rules and an example recommendation."""
        reports.write_all(
            {
                "rule_summary": lambda: summarise_rules(self.itemsets, self.rules),
                "top_rules": lambda: get_top_rules(self.rules),
                "recommendation_example": lambda: recommendation_example(
                    self.lines, self.rules
                ),
            }
        )


def mine_rules(
    lines: DataFrame, workspace: Workspace, market: str = HOME_MARKET
) -> RuleMiningResult:
    """Mine association rules for one market and overwrite the saved rules."""
    lines = filter_by_market(lines, market)
    itemsets = frequent_itemsets(lines)
    return RuleMiningResult(
        lines,
        itemsets,
        workspace.models.save_rules(generate_association_rules(itemsets)),
    )


def train_all_models(
    lines: DataFrame,
    rfm: DataFrame,
    training_set: DataFrame,
    workspace: Workspace,
    boosting_params: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> None:
    """Train and save the three models in parallel, without writing reports."""
    run_in_parallel(
        workspace.spark,
        lambda: train_spend_model(training_set, workspace, boosting_params),
        lambda: train_segments(rfm, workspace),
        lambda: mine_rules(lines, workspace),
    )
