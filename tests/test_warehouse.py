"""Test that loads and merges are idempotent across interruptions and reruns."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyhouse.functions.lines import INVOICE_FIELDS
from tallyhouse.operators import features, joins, star
from tallyhouse.operators.cleaning import clean_sale_lines
from tallyhouse.operators.revenue import get_recent_sales_from_raw
from tallyhouse.plans import load
from tallyhouse.plans.dashboard import refresh_dashboard
from tallyhouse.queries import catalog, customers, inputs, get_reference_sql
from tallyhouse.runtime import create_small_df
from tallyhouse.sources import stores
from tallyhouse.sources.stores import SalesLedger
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import (
    STAR_TABLES,
    MissingTablesError,
    Warehouse,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    with_read_counter,
    make_df,
    make_invoice_line,
    write_tables,
)


def stop(*_):
    raise InterruptedError


def assert_warehouse_matches_sql(warehouse: Warehouse, data_dir: str) -> None:
    for name in STAR_TABLES:
        assert_matches_sql(
            warehouse.read(name), get_reference_sql(catalog()[name]), data_dir
        )


def test_error_lists_all_missing_tables(workspace):
    with pytest.raises(MissingTablesError, match=", ".join(STAR_TABLES)):
        refresh_dashboard(workspace.warehouse, workspace.reports)


def build_star_tables(spark, rows) -> dict:
    lines_df = clean_sale_lines(make_df(spark, "invoice_lines", rows))
    dimensions = {name: build(lines_df) for name, (build, _) in load.DIMENSIONS.items()}
    rfm_df = features.customer_rfm(lines_df)
    return {
        **dimensions,
        "fact_sales": star.fact_sales(lines_df),
        "customer_rfm": rfm_df,
    }


def test_reconciliation_scans_fact_table_twice(spark):
    tables = build_star_tables(
        spark,
        [
            make_invoice_line(),
            make_invoice_line(invoice_date="2024-06-01 10:00"),
            make_invoice_line(customer_id=2),
        ],
    )
    tables["fact_sales"], rows_read = with_read_counter(tables["fact_sales"])
    reconciled_df = load.reconcile_customers(tables).drop(*features.RFM_COLUMNS)
    assert_rows_equal(reconciled_df, [(1, 1, 2, 5.0, 1, 2), (2, 1, 1, 2.5, 1, 1)])
    assert rows_read.value == 2 * 3


@pytest.mark.parametrize("room", [joins.BROADCAST_BYTES, 0])
def test_reconciliation_does_not_drop_or_duplicate_sales_with_invalid_tables(
    spark, monkeypatch, room
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", room)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    purchases = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 1), (5, 3), (5, 4)]
    rows = (
        make_invoice_line(customer_id=customer_id, invoice_date=f"2024-05-0{day} 10:00")
        for customer_id, day in purchases
    )
    tables = build_star_tables(spark, [*rows, make_invoice_line(customer_id=6)])
    # In dim_time, day 1 is duplicated, day 2 maps to two months, day 3 has a null month,
    # and day 4 is missing.
    date_parts = [
        (1, 2024, 5),
        (1, 2024, 5),
        (2, 2024, 5),
        (2, 2024, 6),
        (3, None, None),
    ]
    dim_time_rows = [
        (date(2024, 5, day), year, month) for day, year, month in date_parts
    ] + [(None, 2024, 7)]
    tables["dim_time"] = create_small_df(
        spark, dim_time_rows, "sale_date date, year int, month int"
    )
    fact_df = tables["fact_sales"].filter("customer_id < 6")
    null_sales_df = create_small_df(spark, [(4,), (None,)], "customer_id bigint")
    tables["fact_sales"] = fact_df.union(fact_df).unionByName(
        null_sales_df, allowMissingColumns=True
    )

    reconciled_df = load.reconcile_customers(tables).drop(
        *features.RFM_COLUMNS, "country_rows"
    )
    expected = [
        (1, 2, 5.0, 1, 1),
        (2, 2, 5.0, 1, 2),
        (3, 2, 5.0, 1, 1),
        (4, 3, 5.0, 1, 0),
    ]
    assert_rows_equal(reconciled_df, [*expected, (5, 6, 15.0, 1, 2), (6, 0, 0.0, 0, 0)])


def test_fact_table_has_fewer_files_than_tasks_plus_partitions(
    spark, workspace, small_dir, as_if_large
):
    ledger = workspace.warehouse.sales
    ledger.replace(inputs.load_clean_lines(spark, small_dir))
    files = list(Path(ledger.path).rglob("*.parquet"))
    partition_dirs = {file.parent for file in files}
    num_tasks = 8
    assert (
        num_tasks < len(partition_dirs) <= len(files) < num_tasks + len(partition_dirs)
    )


def test_load_evaluates_input_once(spark, workspace):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    lines_df = clean_sale_lines(
        make_df(
            spark,
            "invoice_lines",
            (make_invoice_line(quantity=n) for n in range(1, 51)),
        )
    )
    workspace.warehouse.sales.replace(lines_df.mapInArrow(count_rows, lines_df.schema))
    assert workspace.warehouse.sales.read().count() == rows_computed.value == 50


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_large_month_partition_is_written_by_multiple_tasks(
    spark, workspace, configure, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_df = make_df(
        spark,
        "invoice_lines",
        (make_invoice_line(invoice_no=str(n)) for n in range(2_000)),
    )
    ledger = workspace.warehouse.sales
    ledger.replace(clean_sale_lines(raw_df).repartition(8))
    rows_per_file = [
        row_count
        for _, row_count in ledger.read()
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 2_000
    assert max(rows_per_file) <= 500


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_write_shuffle_excludes_derived_columns(spark, configure, capsys, adaptive):
    configure("spark.sql.adaptive.enabled", adaptive)
    SalesLedger._laid_out(
        clean_sale_lines(make_df(spark, "invoice_lines", [make_invoice_line()]))
    ).explain("formatted")
    *_, shuffle_input = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert set(re.findall(r"(\w+)#", shuffle_input)) == {
        "line_id",
        *INVOICE_FIELDS,
        "sale_month",
    }


def test_ledger_preserves_edge_case_values_and_sorts_by_invoice_date(spark, workspace):
    string_columns = ("invoice_no", "stock_code", "description", "country")
    rows = [
        make_invoice_line(**{column: value})
        for column in string_columns
        for value in (None, "")
    ]
    rows += [
        make_invoice_line(invoice_date=f"2024-05-{day:02} 23:59") for day in (31, 2, 17)
    ]
    rows += [
        make_invoice_line(quantity=10**12, unit_price="99999999999999.9999", line_id=1)
    ]
    lines_df = clean_sale_lines(make_df(spark, "invoice_lines", rows))
    ledger = workspace.warehouse.sales
    ledger.replace(lines_df)
    stored_rows = ledger.read().collect()
    sale_month = date(2024, 5, 1)
    assert_rows_equal(
        stored_rows,
        [(*row, row.invoice_date.date(), 0, sale_month) for row in lines_df.collect()],
    )
    assert [row.invoice_date for row in stored_rows] == sorted(
        row["invoice_date"] for row in rows
    )


@pytest.mark.parametrize(("room", "compared"), [(joins.BROADCAST_BYTES, 5), (0, 25)])
def test_deduplication_compares_only_lines_of_existing_invoices(
    spark, workspace, monkeypatch, room, compared
):
    ledger = workspace.warehouse.sales
    existing_rows = [
        make_invoice_line(),
        make_invoice_line(invoice_no="7", country=None),
        make_invoice_line(invoice_no=None, description=None),
    ]
    # Spark's hash skips nulls, so the second row's hash collides with an existing invoice's.
    new_rows = [
        make_invoice_line(quantity=2),
        make_invoice_line(invoice_no=None, country="7"),
    ]
    new_rows += [
        make_invoice_line(invoice_no=str(number)) for number in range(200, 220)
    ]
    incoming_df = clean_sale_lines(
        make_df(spark, "invoice_lines", (existing_rows + new_rows) * 2)
    )
    assert ledger.unseen(incoming_df, 1).count() == 25

    ledger.replace(clean_sale_lines(make_df(spark, "invoice_lines", existing_rows)))
    anti_join_spy = Mock(wraps=joins.not_yet_in)
    monkeypatch.setattr(stores, "not_yet_in", anti_join_spy)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", room)
    assert_rows_equal(
        ledger.unseen(incoming_df, 1), incoming_df.filter("line_id > 3").collect()
    )
    assert anti_join_spy.call_args.args[0].count() == compared
    assert ledger.unseen(incoming_df.limit(0), 1).isEmpty()


def test_recent_sales_preview_pushes_down_date_filter(spark, tmp_path, capsys):
    # The last day's lines are all duplicates, so the preview must widen its lookback window.
    rows = [
        make_invoice_line(invoice_date=f"2024-05-{day:02} 10:00")
        for day in [*range(1, 31), *[31] * 5]
    ]
    raw_df = read_table(
        spark, write_tables(tmp_path, invoice_lines=rows), "invoice_lines"
    )
    preview_df = get_recent_sales_from_raw(raw_df, count=3)
    assert [row.sale_date.day for row in preview_df.collect()] == [31, 30, 29]
    preview_df.explain("formatted")
    assert "GreaterThanOrEqual(invoice_date,2024-05-26" in capsys.readouterr().out
    assert (
        get_recent_sales_from_raw(
            make_df(spark, "invoice_lines", rows), count=50
        ).count()
        == 31
    )
