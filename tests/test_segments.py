"""Tests for fitting and evaluating segments, against pairwise and multi-start NumPy references."""

import threading

import numpy as np
import pytest
from tallyhouse.operators.features import RFM_COLUMNS
from tallyhouse.operators.scaling import SCALED_RFM_COLUMNS, Scaler
from tallyhouse.operators.segments import Segment, SegmentModel, SegmentTable
from tallyhouse.queries import segments
from tallyhouse.runtime import create_small_df
from tests.support import assert_rows_equal

# Typical recency, frequency and monetary value of segments 0 to 3.
TYPICAL_RFM_CENTROIDS = np.array(
    [(44, 4, 1_350), (248, 2, 480), (7, 83, 127_000), (16, 22, 12_700)], float
)


def make_rfm_df(spark, values):
    rows = (
        (customer_id, *row)
        for customer_id, row in enumerate(np.asarray(values, float).tolist())
    )
    return create_small_df(
        spark, rows, f"customer_id bigint, {' double, '.join(RFM_COLUMNS)} double"
    )


def make_features_df(spark, points, labels):
    rows = zip(
        range(len(labels)), *np.asarray(points, float).T, map(int, labels), strict=True
    )
    ddl = f"customer_id bigint, {' double, '.join(SCALED_RFM_COLUMNS)} double, cluster_id int"
    return create_small_df(spark, rows, ddl)


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_empty_input_yields_no_segments(spark, empty_dir):
    assert segments.segment_customers(spark, empty_dir).collect() == []
    assert segments.segment_count_sweep(spark, empty_dir).collect() == []
    assert segments.refine_segment_labels(spark, empty_dir).collect() == []
    assert_rows_equal(segments.segment_silhouette(spark, empty_dir), [(0, 0, None)])


def test_scaler_uses_population_stddev_or_one_for_constant_features(spark):
    scaler = Scaler.fit(
        make_rfm_df(spark, [(value, 3, 0.1) for value in (0, 2, 10, 12)])
    )
    assert scaler.means == (6, 3, 0.1)
    assert scaler.deviations == pytest.approx((5.0990, 1, 1), abs=1e-4)


def test_assign_breaks_ties_by_lowest_cluster_id_and_avoids_overflow(spark):
    centroids = (Segment(5, 1, (-1, 0, 0), 0), Segment(3, 1, (1, 0, 0), 0))
    model = SegmentModel(Scaler((0, 0, 0), (1, 1, 1)), centroids)
    assigned_df = model.assign(
        make_rfm_df(spark, [(0, 0, 0), (-2, 0, 0), (0, 0, 1e200), (0, np.nan, 0)])
    )
    expected = [(0, 3, 1), (1, 5, 1), (2, 3, 1e200), (3, None, None)]
    assert_rows_equal(
        assigned_df.select("customer_id", "cluster_id", "distance"), expected
    )


@pytest.fixture
def paged(monkeypatch) -> tuple[np.ndarray, np.ndarray]:
    """Return noisily labelled points in more segments than fit on a page, one of them spurious."""
    monkeypatch.setattr("tallyhouse.operators.segments.SEGMENTS_PER_PAGE", 3)
    rng = np.random.default_rng(8)
    labels = np.arange(90) % 9
    points = 6 * rng.normal(size=(9, 3))[labels] + rng.normal(size=(90, 3))
    labels[:8] = [9, 9, 9, 0, 0, 1, 2, 3]
    return points, labels


def test_assign_handles_large_segment_count(spark):
    cluster_ids = np.arange(60_000)
    segment_table = SegmentTable.of(
        make_features_df(spark, np.outer(cluster_ids, (1, 0, 0)), cluster_ids)
    )
    rows = [
        (1, 59_998.75, 0.0, 0.0),
        (2, 7.5, 0.0, 0.0),
        (2, 7.5, 0.0, 0.0),
        (3, None, None, None),
    ]
    points_df = create_small_df(
        spark, rows, f"profile_id bigint, {' double, '.join(SCALED_RFM_COLUMNS)} double"
    )
    expected = [(1, 59_999, 0.25), (2, 7, 0.5), (2, 7, 0.5), (3, None, None)]
    assert_rows_equal(
        segment_table.assign(points_df).drop(*SCALED_RFM_COLUMNS), expected
    )
