"""Z-score standardisation of the recency, frequency and monetary features used for segmentation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, sqrt, when

from tallyhouse.functions.numbers import all_finite, mean, population_variance
from tallyhouse.operators.features import RFM_COLUMNS

SCALED_RFM_COLUMNS = tuple(f"{feature}_z" for feature in RFM_COLUMNS)


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler holding means and population standard deviations in ``RFM_COLUMNS`` order.

    MLlib's ``StandardScaler`` uses the sample standard deviation, which gives different scores.
    When fitted on empty input, the means are None and every score is null.
    """

    means: tuple[float | None, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, rfm: DataFrame) -> "Scaler":
        """Fit the scaler on all customers. A constant feature gets a standard deviation of 1."""
        means, stddevs = rfm.agg(
            array(*(mean(feature) for feature in RFM_COLUMNS)),
            array(*(sqrt(population_variance(feature)) for feature in RFM_COLUMNS)),
        ).first()
        return cls(tuple(means), tuple(stddev or 1.0 for stddev in stddevs))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``SCALED_RFM_COLUMNS``; all three are null unless all three features are finite."""
        is_finite = all_finite(*RFM_COLUMNS)
        z_scores = (
            when(is_finite, (col(feature) - lit(feature_mean).cast("double")) / stddev)
            for feature, feature_mean, stddev in zip(
                RFM_COLUMNS, self.means, self.deviations, strict=True
            )
        )
        return df.withColumns(dict(zip(SCALED_RFM_COLUMNS, z_scores, strict=True)))
