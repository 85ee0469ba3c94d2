"""Tests that streaming jobs match batch results for any micro-batch split and survive restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.customers import build_customer_directory
from tallyhouse.operators.recommendations import with_recommendation_list
from tallyhouse.operators.rules import mine_market_rules
from tallyhouse.queries import inputs, streams
from tallyhouse.queries.definitions import CLEAN_LINES_CTE
from tallyhouse.runtime import SHUFFLE_PARTITIONS_KEY, checkpoint, create_small_df
from tallyhouse.sources import stores
from tallyhouse.sources.stores import IncrementalTable
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming import intake, sales, serving
from tallyhouse.streaming.job import StreamJob
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    make_invoice_line,
    read_rows,
)

DAILY_SALES_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT invoice_date::DATE AS sale_date, count(*) AS line_count, sum(total_price)::DOUBLE AS revenue
FROM clean GROUP BY sale_date"""


def profiles(spark, data_dir):
    directory_df = build_customer_directory(inputs.load_labelled_rfm(spark, data_dir))
    return with_recommendation_list(
        directory_df, inputs.suggestions(spark, data_dir), "recommendations"
    )


@dataclass(frozen=True)
class StreamTestCase:
    job: type[StreamJob]
    statement: str
    at_rest: Callable | None = None
    table: str = "invoice_feed"


CASES = {
    "quality": StreamTestCase(
        intake.DeliveryQuality, streams.STREAM_CLEANING_FUNNEL_SQL
    ),
    "new_lines": StreamTestCase(
        intake.NewCleanLines, streams.STREAM_NEW_CLEAN_LINES_SQL, inputs.sales
    ),
    "hourly": StreamTestCase(sales.HourlyRevenue, streams.STREAM_HOURLY_REVENUE_SQL),
    "top_products": StreamTestCase(sales.TopProducts, streams.STREAM_TOP_PRODUCTS_SQL),
    "rfm": StreamTestCase(sales.CustomerRfm, streams.STREAM_CUSTOMER_RFM_SQL),
    "cross_sell": StreamTestCase(
        serving.BasketCrossSell,
        streams.STREAM_BASKET_CROSS_SELL_SQL,
        lambda spark, data_dir: mine_market_rules(inputs.sales(spark, data_dir)),
    ),
    "lookups": StreamTestCase(
        serving.CustomerLookups,
        streams.STREAM_CUSTOMER_LOOKUPS_SQL,
        profiles,
        "customer_lookups",
    ),
}


def inject_failure_before_commit(job: StreamJob) -> StreamJob:
    """Patch the job to fail after writing its output but before committing the micro-batch."""
    for table in vars(job).values():
        if isinstance(table, IncrementalTable):

            def write_and_fail(df, load_no, write=table.write):
                write(df, load_no)
                raise InterruptedError

            table.write = write_and_fail
    return job


def land_file(
    spark, base_dir: Path, rows: list[dict], table_name: str = "invoice_feed"
):
    """Add a Parquet file to the landing directory and return a stream over that directory."""
    landing_dir = base_dir / "landing"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), base_dir / "unfinished")
    (base_dir / "unfinished").rename(
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    )
    return stream_table(spark, str(landing_dir), table_name)


def run_incrementally(
    spark, case: StreamTestCase, data_dir: str, base_dir: Path
) -> None:
    rows = read_rows(data_dir, case.table)
    if case.job.needs_order:
        rows.sort(key=lambda row: row["received_at"])
    static_dfs = [checkpoint(case.at_rest(spark, data_dir))] if case.at_rest else []

    def create_job() -> StreamJob:
        return case.job(spark, str(base_dir / "job"), *static_dfs)

    batch_size = len(rows) // 3
    create_job().catch_up(land_file(spark, base_dir, rows[:batch_size], case.table))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        inject_failure_before_commit(create_job()).catch_up(
            land_file(spark, base_dir, rows[batch_size:-batch_size], case.table)
        )
    recovered_job = create_job().catch_up(
        land_file(spark, base_dir, rows[-batch_size:], case.table)
    )
    assert_matches_sql(recovered_job.result(), case.statement, data_dir)


def test_export_ingest_handles_empty_input(spark, empty_dir):
    assert streams.stream_export_ingest(spark, empty_dir).collect() == []


def test_running_job_processes_new_files(spark, tmp_path):
    job = intake.DeliveryQuality(spark, str(tmp_path / "job"))
    (query,) = job.start(
        land_file(spark, tmp_path, [make_invoice_line()]),
        processingTime="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        land_file(
            spark,
            tmp_path,
            [
                make_invoice_line(),
                make_invoice_line(batch_no=2),
                make_invoice_line(batch_no=2, quantity=0),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [(1, 2, 1, 0, 0, 0, 1), (2, 2, 1, 0, 0, 1, 0)])


def test_small_replay_uses_few_state_partitions_without_changing_session_config(
    spark, configure, tmp_path
):
    configure(SHUFFLE_PARTITIONS_KEY, "5000")
    job = sales.TopProducts(spark, str(tmp_path / "job")).sized_for(
        spark.range(1, numPartitions=1)
    )
    (query,) = job.start(
        land_file(spark, tmp_path, [make_invoice_line()]),
        processingTime="100 milliseconds",
    )
    try:
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "5000"
        query.processAllAvailable()
    finally:
        query.stop()
    assert 0 < len(list(tmp_path.glob("job/checkpoints/best/state/0/[0-9]*"))) < 500


def test_sales_at_and_before_unix_epoch_are_counted(spark, tmp_path):
    timestamps = [
        "1901-01-01 10:00",
        "1969-12-31 23:00",
        "1970-01-01 00:00",
        "1970-01-01 01:00",
    ]
    rows = [
        make_invoice_line(invoice_date=timestamp, received_at=timestamp)
        for timestamp in timestamps
    ]
    job = sales.HourlyRevenue(spark, str(tmp_path / "job")).catch_up(
        land_file(spark, tmp_path, rows)
    )
    assert_rows_equal(job.result(), [(row["invoice_date"], 1, 2.5) for row in rows])


def test_upsert_table_merges_latest_snapshot_with_later_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "LOADS_PER_SNAPSHOT", 2)
    ddl = "key int, value int"
    table = stores.UpsertTable(spark, str(tmp_path / "table"), ddl, "key")
    for load_no, rows in [
        (0, [(1, 0), (2, 0)]),
        (1, [(9, 9)]),
        (1, [(2, 1)]),
        (2, [(3, 2)]),
    ]:
        table.write(create_small_df(spark, rows, ddl), load_no)
    expected = [(1, 0), (2, 1), (3, 2)]
    assert_rows_equal(table.current(), expected)
    table.write(create_small_df(spark, [], ddl), 0)
    assert_rows_equal(table.current(), expected)


def test_accepts_rows_up_to_72_hours_late_and_quarantines_the_rest(spark, tmp_path):
    def make_sale(sold_at: str | None) -> dict:
        return make_invoice_line(invoice_date=sold_at, received_at="2024-06-04 10:00")

    job = sales.HourlyRevenue(spark, str(tmp_path / "job"))
    job.catch_up(land_file(spark, tmp_path, [make_sale("2024-06-04 10:00")]))
    rejected_rows = [
        make_sale("2024-06-01 09:59:59"),
        make_sale("2024-06-04 10:00:01"),
        make_sale(None),
    ]
    job.catch_up(
        land_file(spark, tmp_path, [make_sale("2024-06-01 10:00"), *rejected_rows])
    )
    expected = [
        (make_sale(f"2024-06-0{day} 10:00")["invoice_date"], 1, 2.5) for day in (1, 4)
    ]
    assert_rows_equal(job.result(), expected)
    quarantined_df = job.set_aside.read().select("invoice_date")
    assert_rows_equal(quarantined_df, [(row["invoice_date"],) for row in rejected_rows])


def test_recommendation_is_retracted_when_item_is_added_to_basket(spark, tmp_path):
    rules_df = create_small_df(
        spark,
        [(["CUP"], ["SAUCER"], 0.1, 0.5, 3.0)],
        "antecedents array<string>, consequents array<string>,"
        " support double, confidence double, lift double",
    )
    job = serving.BasketCrossSell(spark, str(tmp_path / "job"), rules_df)
    job.catch_up(land_file(spark, tmp_path, [make_invoice_line(description="CUP")]))
    assert_rows_equal(job.result(), [("100", 1, "SAUCER", 3.0)])
    job.catch_up(land_file(spark, tmp_path, [make_invoice_line(description="SAUCER")]))
    assert_rows_equal(job.result(), [])
