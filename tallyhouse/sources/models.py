"""Storage for the model artifacts that training produces and scoring loads."""

import uuid
from dataclasses import astuple, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.features import RFM_COLUMNS
from tallyhouse.operators.rules import RULE_COLUMNS
from tallyhouse.operators.scaling import Scaler
from tallyhouse.operators.segments import Segment, SegmentModel
from tallyhouse.operators.spend_model import SpendModel
from tallyhouse.runtime import collect_bounded, run_in_parallel, create_small_df
from tallyhouse.sources.stores import TableStore

# Maps each artifact to the table whose presence indicates that it was fully saved.
ARTIFACT_PATHS = {
    "scaler": "scaler",
    "segment_model": "segment_model",
    "spend_model": "spend_model/feature_importance",
    "rules": "rules",
}


class MissingArtifactsError(FileNotFoundError):
    """Raised when artifacts required for scoring have not been saved by training."""


class InconsistentArtifactsError(ValueError):
    """Raised when an interrupted save left the scaler and centroids with different fit IDs."""


@dataclass(frozen=True)
class ModelArtifacts:
    """The trained artifacts required for scoring."""

    segments: SegmentModel
    spend: SpendModel
    rules: DataFrame


class ModelStore:
    """Stores the scaler, centroids and rules as Parquet, and the spend model in MLlib format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = TableStore(spark, path)

    def save_scaler(self, scaler: Scaler) -> str:
        """Save the RFM means and standard deviations under a new fit ID and return the ID."""
        fit_id = uuid.uuid4().hex
        rows = zip(
            [fit_id] * len(RFM_COLUMNS),
            RFM_COLUMNS,
            scaler.means,
            scaler.deviations,
            strict=True,
        )
        schema = "fit_id string, measure string, mean double, deviation double"
        self.tables.write(
            "scaler", create_small_df(self.spark, rows, schema).coalesce(1)
        )
        return fit_id

    def save_segment_model(self, model: SegmentModel) -> None:
        """Save the scaler, then the centroids tagged with the fit ID of that scaler."""
        row = self.save_scaler(model.scaler), list(map(astuple, model.segments))
        segment_type = "struct<cluster_id: int, size: bigint, centre: array<double>, variance: double>"
        model_df = create_small_df(
            self.spark, [row], f"fit_id string, segments array<{segment_type}>"
        )
        self.tables.write("segment_model", model_df.coalesce(1))

    def save_spend_model(self, model: SpendModel) -> None:
        """Save the pipeline, then the feature importances, which act as its completion marker."""
        model.pipeline.write().overwrite().save(self.tables.location("spend_model"))
        importance_df = model.feature_importance(self.spark)
        self.tables.write(ARTIFACT_PATHS["spend_model"], importance_df.coalesce(1))

    def save_rules(self, rules_df: DataFrame) -> DataFrame:
        """Save the association rules and return a DataFrame backed by the saved table."""
        return self.tables.write("rules", rules_df.select(*RULE_COLUMNS))

    def load(self) -> ModelArtifacts:
        """Load all four artifacts, raising a single error that lists any missing ones."""
        self._require(*ARTIFACT_PATHS)
        loaders = (self.load_segment_model, self.load_spend_model, self.load_rules)
        return ModelArtifacts(*run_in_parallel(self.spark, *loaders))

    def load_scaler(self) -> Scaler:
        return self._stamped_scaler()[1]

    def load_segment_model(self) -> SegmentModel:
        self._require("scaler", "segment_model")
        scaler_fit_id, scaler = self._stamped_scaler()
        centroids_fit_id, segment_rows = self.tables.read("segment_model").first()
        if scaler_fit_id != centroids_fit_id:
            raise InconsistentArtifactsError(
                f"The scaler and the centres in {self.tables.path} differ. Train the models again."
            )
        segments = (
            Segment(cluster_id, size, tuple(centroid), variance)
            for cluster_id, size, centroid, variance in segment_rows
        )
        return SegmentModel(scaler, tuple(segments))

    def load_spend_model(self) -> SpendModel:
        self._require("spend_model")
        return SpendModel(PipelineModel.load(self.tables.location("spend_model")))

    def load_rules(self) -> DataFrame:
        self._require("rules")
        return self.tables.read("rules")

    def _stamped_scaler(self) -> tuple[str, Scaler]:
        self._require("scaler")
        rows = collect_bounded(self.tables.read("scaler"), len(RFM_COLUMNS), "measures")
        rows.sort(key=lambda row: RFM_COLUMNS.index(row["measure"]))
        fit_ids, _, means, stddevs = zip(*rows, strict=True)
        return fit_ids[0], Scaler(means, stddevs)

    def _require(self, *artifacts: str) -> None:
        missing = [
            name for name in artifacts if self.tables.missing([ARTIFACT_PATHS[name]])
        ]
        if missing:
            raise MissingArtifactsError(
                f"{self.tables.path} lacks {', '.join(missing)}. Train the models first."
            )
