"""Gradient-boosted trees that predict a customer's future spend from RFM features."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

from tallyhouse.functions.calendar import subtract_months
from tallyhouse.functions.lines import MONEY_TYPE
from tallyhouse.functions.numbers import all_finite
from tallyhouse.operators.features import (
    HORIZON_MONTHS,
    RFM_COLUMNS,
    get_max_timestamp,
    build_spend_training_set,
)
from tallyhouse.operators.ordering import get_top_n
from tallyhouse.runtime import checkpoint, repartition_for_training, create_small_df

SEED = 42
HOLDOUT_FRACTION = 0.2
# Spend is so skewed that MLlib's default of 32 bins would group the top customers together.
MAX_BINS = 256


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. The loss is always squared error."""

    trees: int = 100
    learning_rate: float = 0.1
    depth: int = 5


DEFAULT_BOOSTING_PARAMS = Boosting()


@dataclass(frozen=True)
class SpendModel:
    """An MLlib pipeline that computes ``predicted_spend`` from unscaled RFM features."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, params: Boosting = DEFAULT_BOOSTING_PARAMS
    ) -> "SpendModel":
        """Train on all rows to predict ``future_spend``; empty input gives null predictions."""
        customers = repartition_for_training(
            checkpoint(train_df.select("customer_id", *RFM_COLUMNS, "future_spend"))
        )
        if customers.isEmpty():
            null_prediction_sql = (
                "SELECT *, CAST(NULL AS DOUBLE) AS predicted_spend FROM __THIS__"
            )
            return cls(PipelineModel([SQLTransformer(statement=null_prediction_sql)]))

        assembler = VectorAssembler(
            inputCols=list(RFM_COLUMNS), outputCol="measures", handleInvalid="keep"
        )
        gbt_model = GBTRegressor(
            featuresCol="measures",
            labelCol="future_spend",
            predictionCol="predicted_spend",
            lossType="squared",
            maxIter=params.trees,
            stepSize=params.learning_rate,
            maxDepth=params.depth,
            maxBins=MAX_BINS,
            seed=SEED,
        ).fit(assembler.transform(customers))
        return cls(PipelineModel([assembler, gbt_model]))

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Add ``predicted_spend``, which may be negative and is null unless all features are finite."""
        prediction = when(all_finite(*RFM_COLUMNS), col("predicted_spend")).alias(
            "predicted_spend"
        )
        return self.pipeline.transform(profiles).select(*profiles.columns, prediction)

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total impurity reduction, or no rows if untrained."""
        last_stage = self.pipeline.stages[-1]
        importances = []
        if isinstance(last_stage, GBTRegressionModel):
            importances = zip(
                RFM_COLUMNS,
                last_stage.featureImportances.toArray().tolist(),
                strict=True,
            )
        return create_small_df(spark, importances, "feature string, importance double")


def _customer_hash_fraction(seed: int) -> Column:
    """Hash the seed and ``customer_id`` to a deterministic value in [0, 1)."""
    digest = md5(concat(lit(f"{seed}:"), col("customer_id").cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def with_holdout(
    customers: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Deterministically flag approximately ``fraction`` of the customers as ``is_holdout``."""
    return customers.withColumn("is_holdout", _customer_hash_fraction(seed) < fraction)


def fit_with_holdout(
    training_set: DataFrame, params: Boosting = DEFAULT_BOOSTING_PARAMS
) -> tuple[SpendModel, DataFrame]:
    """Fit on non-holdout customers; return the model and all customers with prediction and ``error``."""
    flagged_df = with_holdout(training_set)
    model = SpendModel.fit(flagged_df.filter(~col("is_holdout")), params)
    error = col("predicted_spend") - col("future_spend")
    return model, model.predict(flagged_df).withColumn("error", error)


def sample_holdout_examples(predictions: DataFrame, count: int = 5) -> DataFrame:
    """Return a deterministic sample of holdout customers with their predictions and errors."""
    holdout_df = predictions.filter("is_holdout").drop("is_holdout")
    return get_top_n(holdout_df, [_customer_hash_fraction(SEED), "customer_id"], count)


def evaluate_out_of_time(
    lines: DataFrame, params: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Train on the second-to-last quarter and predict the last, alongside a mean-spend baseline.

    A customer holdout shares the training period's seasonality. Out-of-time validation does not,
    so it better reflects how the forecast is used in practice. ``lines`` is scanned several times.
    """
    last_sale_ts = get_max_timestamp(lines)
    test_cutoff = subtract_months(last_sale_ts, HORIZON_MONTHS)
    train_cutoff = subtract_months(last_sale_ts, 2 * HORIZON_MONTHS)
    train_df = checkpoint(
        build_spend_training_set(lines, train_cutoff, until=test_cutoff)
    )
    exact_total = F.sum(col("future_spend").cast(MONEY_TYPE)).cast("double")
    baseline = train_df.agg(try_divide(exact_total, F.count("*"))).scalar()
    predictions = SpendModel.fit(train_df, params).predict(
        build_spend_training_set(lines, test_cutoff)
    )
    return predictions.select(
        *train_df.columns, baseline.alias("baseline_spend"), "predicted_spend"
    )
