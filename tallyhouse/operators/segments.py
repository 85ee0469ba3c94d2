"""Customer segments as centroids in z-score space, and nearest-centroid assignment."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    explode,
    from_json,
    hypot,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from tallyhouse.functions.numbers import mean, population_variance
from tallyhouse.operators.distributions import compute_quantiles, unpivot_measures
from tallyhouse.operators.features import RFM_COLUMNS
from tallyhouse.operators.joins import Lookup, join_lookup
from tallyhouse.operators.scaling import SCALED_RFM_COLUMNS, Scaler
from tallyhouse.runtime import checkpoint

# Approximate number of segments that a point is compared with at a time.
SEGMENTS_PER_PAGE = 2_000

# Representative customer profiles, defined as (recency, frequency, monetary) quantiles.
PROBE_QUANTILES = {
    "at_risk": (0.9, 0.1, 0.1),
    "loyal": (0.5, 0.9, 0.5),
    "champion": (0.1, 0.9, 0.9),
}


@dataclass(frozen=True)
class Segment:
    """Segment statistics: size, centroid and the members' mean squared distance to the centroid."""

    cluster_id: int
    size: int
    centre: tuple[float, ...]
    variance: float


@dataclass(frozen=True)
class SegmentModel:
    """The fitted scaler and centroids needed to assign RFM profiles to segments."""

    scaler: Scaler
    segments: tuple[Segment, ...]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add z-scores, the nearest ``cluster_id`` (the lowest on a tie) and its ``distance``."""
        points = self.scaler.transform(profiles)
        return _assign_nearest_segment(
            points.withColumn("_nearest", nearest_segment(self.segments))
        )


@dataclass(frozen=True)
class SegmentTable:
    """Any number of segments, held in a DataFrame of ``count`` rows with the ``Segment`` fields."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, points: DataFrame) -> "SegmentTable":
        """Build the segment table from the points that have a ``cluster_id``."""
        segment_stats = checkpoint(summarise_segments(points))
        return cls(segment_stats, segment_stats.count())

    @property
    def pages(self) -> int:
        """The number of pages the segments are split into for comparison with each point."""
        return max(-(-self.count // SEGMENTS_PER_PAGE), 1)

    def with_own(self, points: DataFrame) -> DataFrame:
        """Join each point that has a ``cluster_id`` to its segment, added as the struct ``own``."""
        segment_structs = self.rows.select("cluster_id", struct("*").alias("own"))
        lookup = (
            Lookup(segment_structs, is_small=True)
            if self.pages == 1
            else Lookup.of(segment_structs)
        )
        return join_lookup(filter_segmented(points), lookup, ["cluster_id"])

    def with_least(
        self, points: DataFrame, output_col: str, metric_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Add ``output_col``, the minimum non-null value of ``metric_fn`` over all segments."""
        segment_list = collect_list(struct(*self.rows.columns)).alias("_segments")
        min_metric = array_min(transform("_segments", metric_fn)).alias(output_col)
        if self.pages == 1:
            points_with_segments = points.withColumn(
                "_segments", self.rows.agg(segment_list).scalar()
            )
            return points_with_segments.select(*points.columns, min_metric)

        page_id = pmod(F.hash("cluster_id"), lit(self.pages)).alias("_page")
        segment_pages = Lookup.of(self.rows.groupBy(page_id).agg(segment_list))
        indexed_points = checkpoint(points).withColumn(
            "_row", monotonically_increasing_id()
        )
        replicated_points = indexed_points.withColumn(
            "_page", explode(sequence(lit(0), lit(self.pages - 1)))
        )
        min_by_page = join_lookup(replicated_points, segment_pages, ["_page"]).select(
            *indexed_points.columns, min_metric
        )
        return (
            min_by_page.groupBy(*indexed_points.columns)
            .agg(F.min(output_col).alias(output_col))
            .drop("_row")
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``cluster_id`` (the lowest on a tie) and its ``distance``."""
        return _assign_nearest_segment(
            self.with_least(points, "_nearest", _segment_distance_struct)
        )


@dataclass(frozen=True)
class StoredSegments:
    """Assigns profiles like ``SegmentModel``, using any number of stored cluster labels."""

    scaler: Scaler
    segments: SegmentTable

    @classmethod
    def of(cls, labelled_customers: DataFrame) -> "StoredSegments":
        """Fit the scaler on all customers and compute a centroid for each ``cluster_id``."""
        scaler = Scaler.fit(labelled_customers)
        return cls(scaler, SegmentTable.of(scaler.transform(labelled_customers)))

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add z-scores, the nearest ``cluster_id`` (the lowest on a tie) and its ``distance``."""
        return self.segments.assign(self.scaler.transform(profiles))


Segmentation = SegmentModel | StoredSegments


def with_cluster_labels(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each customer's stored ``cluster_id``, or null if they have none."""
    return customers.join(
        labels.select("customer_id", "cluster_id"), "customer_id", "left"
    )


def filter_segmented(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``cluster_id``."""
    return df.filter(col("cluster_id").isNotNull())


def cluster_stats_aggregates() -> list[Column]:
    """Return aggregate expressions for a cluster's ``size``, total ``variance`` and feature means."""
    return [
        F.count("*").alias("size"),
        sum(population_variance(feature) for feature in SCALED_RFM_COLUMNS).alias(
            "variance"
        ),
        *(mean(feature).alias(feature) for feature in SCALED_RFM_COLUMNS),
    ]


def summarise_segments(points: DataFrame) -> DataFrame:
    """Aggregate the points into one row per ``cluster_id`` with the ``Segment`` fields."""
    summaries = (
        filter_segmented(points).groupBy("cluster_id").agg(*cluster_stats_aggregates())
    )
    return summaries.select(
        "cluster_id", "size", array(*SCALED_RFM_COLUMNS).alias("centre"), "variance"
    )


def distance_to_centroid(segment: Column) -> Column:
    """Return the Euclidean distance from the row's scaled features to the segment's centroid."""
    dx, dy, dz = (
        col(feature) - segment["centre"][index]
        for index, feature in enumerate(SCALED_RFM_COLUMNS)
    )
    # Unlike a sum of squares, hypot does not overflow on extremely large feature values.
    return hypot(hypot(dx, dy), dz)


def _segment_distance_struct(segment: Column) -> Column:
    cluster_id = segment["cluster_id"].alias("cluster_id")
    distance_struct = struct(
        distance_to_centroid(segment).alias("distance"), cluster_id
    )
    return when(col(SCALED_RFM_COLUMNS[0]).isNotNull(), distance_struct)


def _assign_nearest_segment(points: DataFrame) -> DataFrame:
    fields = {name: col("_nearest")[name] for name in ("cluster_id", "distance")}
    return points.withColumns(fields).drop("_nearest")


def nearest_segment(segments: Sequence[Segment]) -> Column:
    """Return a struct of the nearest segment's ``distance`` and ``cluster_id``.

    The result is null if the row's z-scores are null or there are no segments.
    """
    centroids = from_json(
        lit(json.dumps([asdict(segment) for segment in segments])),
        "array<struct<cluster_id: int, centre: array<double>>>",
    )
    return array_min(transform(centroids, _segment_distance_struct))


def build_probe_profiles(rfm: DataFrame, model: Segmentation) -> DataFrame:
    """Build three representative profiles from RFM quantiles and assign each to a segment.

    This is a sanity check: a probe may not be assigned to the segment it is named after.
    """
    probabilities = {
        prob for profile_probs in PROBE_QUANTILES.values() for prob in profile_probs
    }
    quantile_cols = {prob: f"p{prob * 100:.0f}" for prob in probabilities}
    quantiles = compute_quantiles(
        unpivot_measures(rfm, RFM_COLUMNS),
        "measure",
        {name: prob for prob, name in quantile_cols.items()},
    )

    def get_quantile(measure: str, prob: float) -> Column:
        return F.max(when(col("measure") == measure, col(quantile_cols[prob]))).alias(
            measure
        )

    probes = [
        struct(
            lit(profile).alias("profile"),
            *map(get_quantile, RFM_COLUMNS, profile_probs),
        )
        for profile, profile_probs in PROBE_QUANTILES.items()
    ]
    profiles = quantiles.agg(when(F.count("*") > 0, array(*probes)).alias("probes"))
    return model.assign(profiles.select(inline("probes"))).select(
        "profile", *RFM_COLUMNS, "cluster_id"
    )
