"""Tests for checkpoint locations, runtime helpers and query plan properties that matter at scale."""

import re
import threading
from types import SimpleNamespace

import pytest

from tallyhouse import runtime
from tallyhouse.queries import catalog


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    """Build a stub SparkSession whose SparkContext has no checkpoint directory set yet."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf={runtime.CHECKPOINT_DIR_KEY: checkpoint_dir},
        chosen=recorded_dirs,
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", "hdfs:///shared")
    assert runtime.new_scratch_path(session, "stage").startswith(
        "hdfs:///shared/stage-"
    )
    assert session.chosen == ["hdfs:///shared"]


def test_checkpoint_dir_is_optional_only_in_local_mode():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(make_fake_session("yarn", None))
    session = make_fake_session("local[2]", None)
    assert [runtime.get_shared_dir(session)] == session.chosen


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(runtime.TooManyRowsError, match="at most 2 numbers"):
        runtime.collect_bounded(spark.range(3), 2, "numbers")


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    failed, finished = threading.Event(), []

    def fail():
        failed.set()
        raise InterruptedError

    with pytest.raises(InterruptedError):
        runtime.run_in_parallel(
            spark, fail, lambda: finished.append(failed.wait(timeout=30))
        )
    assert finished == [True]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        catalog()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan_of("market_baskets"))
    for predicate in (
        "IsNotNull(customer_id)",
        "GreaterThan(quantity,0)",
        "EqualTo(country",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize("name", ["dim_customer", "dim_time", "holdout_split"])
def test_duplicate_insensitive_queries_prune_description_column(plan_of, name):
    assert "description" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("clean_invoice_lines", 1), ("monthly_revenue", 2), ("dim_customer", 1)],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(name))) == shuffles


@pytest.mark.parametrize("name", ["segment_top_products", "purchase_history"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))
