"""Tests that small updates and lookups stay cheap on a synthetic portfolio of many small files."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from loanlens import Warehouse
from loanlens.jobs import aggregates, enquiries, loading, payments
from loanlens.jobs.change_logs import apply_change_logs
from loanlens.jobs.verification import verify_warehouse
from loanlens.operators import measures
from loanlens.sources import tables
from loanlens.sources.files import path_of
from loanlens.sources.parquet import stream_table
from loanlens.streaming.payments import start_repayment_stream
from tests.example import NOON, SENT_AT
from tests.support import (
    arrow_table,
    assert_same_rows,
    delivery_plans,
    create_df,
    normalize_rows,
    get_operator_row_counts,
    settings,
    write_extract,
    written_plans,
)

LOAN_IDS = range(600)


def date_from_offset(offset_days):
    return date(2024, 1, 1) + timedelta(days=offset_days)


def make_loan_row(loan_id, customer_id=None, status="active"):
    return (
        loan_id,
        customer_id or loan_id // 2,
        "personal",
        1000,
        5,
        date_from_offset(0),
        date_from_offset(365 + loan_id % 360),
        status,
    )


@pytest.fixture(scope="module")
def arranged(spark, tmp_path_factory):
    extract_dir = tmp_path_factory.mktemp("book")
    installments = [
        (i, month, date_from_offset(30 * month + i % 28))
        for i in LOAN_IDS
        for month in range(4)
    ]
    write_extract(
        extract_dir,
        bank_customers=[(i, "Name", None, str(i)) for i in range(300)],
        bank_loan_accounts=[make_loan_row(i) for i in LOAN_IDS],
        bank_loan_schedule=[
            (n, i, month + 1, due, 100)
            for n, (i, month, due) in enumerate(installments)
        ],
        bank_repayments=[
            (n, i, due, 100 - (n == 9), False, False, n)
            for n, (i, _, due) in enumerate(installments)
        ],
        bank_penalties=[
            (n, i, None, 1, "late_fee", due)
            for n, (i, _, due) in enumerate(installments)
        ],
        bank_transactions=[
            (n, i, "repayment", 100, due) for n, (i, _, due) in enumerate(installments)
        ],
    )
    warehouse = Warehouse.over_extract(
        spark, f"{extract_dir}/100% a warehouse", str(extract_dir)
    )
    warehouse.run("build", aggregates.build_aggregates)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        large_tables = (*loading.LOOKUP_TABLES, tables.DAILY_BALANCE)
        warehouse.run("cluster", loading.write_clustered_tables, large_tables)
    return warehouse.snapshot()


@pytest.fixture
def warehouse(spark, arranged, tmp_path):
    shallow_clone = Warehouse(spark, str(tmp_path / "warehouse"))
    shallow_clone.run("adopt", lambda draft: draft.parts.update(arranged.parts))
    with delivery_plans(spark):
        yield shallow_clone


def count_replaced_files(before, after):
    replaced_counts = {
        name: len(
            set(before.read(table).inputFiles()) - set(after.read(table).inputFiles())
        )
        for name, table in tables.TABLES_BY_NAME.items()
    }
    return {name: n for name, n in replaced_counts.items() if n}


def append_to_stream(spark, base_dir, table, rows):
    """Write a file to the table's landing directory and return a streaming DataFrame over it."""
    landing_dir = base_dir / f"{table.name}.parquet"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table(table, rows), landing_dir / f"{rows[0][0]}.parquet")
    return stream_table(spark, str(base_dir), table)


def test_backdated_changes_rewrite_only_affected_files(spark, warehouse, arranged):
    ledger_update = (
        1,
        SENT_AT,
        "update",
        1201,
        300,
        "repayment",
        70,
        date_from_offset(20),
    )
    penalty_delete = (
        1,
        SENT_AT,
        "delete",
        7,
        1,
        None,
        1,
        "late_fee",
        date_from_offset(91),
    )
    warehouse.run(
        "merge",
        apply_change_logs,
        ledger_log=create_df(spark, tables.LEDGER_CHANGES, [ledger_update]),
        penalty_log=create_df(spark, tables.PENALTY_CHANGES, [penalty_delete]),
    )
    assert len(arranged.read(tables.LEDGER).inputFiles()) > 8
    assert count_replaced_files(arranged, warehouse) == {
        "bank_transactions": 1,
        "daily_balance": 2,
        "bank_penalties": 1,
        "penalty_analysis": 1,
    }
    assert verify_warehouse(warehouse.snapshot()).isEmpty()


def test_flagging_payments_rewrites_one_file_and_is_idempotent(warehouse, arranged):
    assert normalize_rows(warehouse.run("flag", payments.flag_stored_payments)) == [
        (9,)
    ]
    flagged_snapshot = warehouse.snapshot()
    assert count_replaced_files(arranged, flagged_snapshot) == {"bank_repayments": 1}
    for file in flagged_snapshot.read(tables.REPAYMENTS).inputFiles():
        file_schema = pq.read_schema(path_of(file).removeprefix("file:"))
        assert file_schema.names == tables.REPAYMENTS.columns
    assert (
        normalize_rows(warehouse.run("flag again", payments.flag_stored_payments)) == []
    )
    assert warehouse.snapshot().parts == flagged_snapshot.parts


def test_repayment_micro_batch_scans_schedule_once(
    spark, warehouse, arranged, tmp_path
):
    feed_rows = [
        (9000 + i, i, date_from_offset(200), 5, i == 7, False, 4 * i, 1, SENT_AT)
        for i in (7, 300, 599)
    ]
    stream_df = append_to_stream(spark, tmp_path, tables.REPAYMENT_FEED, feed_rows)
    with written_plans() as plans, settings(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    ):
        start_repayment_stream(warehouse, stream_df, lambda: NOON).awaitTermination()
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "/bank_loan_schedule/" in line
    ]
    assert len(scans) == 1 and "In(loan_id" in scans[0]
    assert count_replaced_files(arranged, warehouse) == {"bank_loan_accounts": 1}


def test_one_week_maturity_query_skips_most_data_after_updates(spark, warehouse):
    changes = [
        (i, SENT_AT, *make_loan_row(i, status=["overdue", "closed"][i % 2]))
        for i in LOAN_IDS[::3]
    ]
    warehouse.run(
        "update", apply_change_logs, create_df(spark, tables.LOAN_CHANGES, changes)
    )
    snapshot = warehouse.snapshot()
    date_range = (date_from_offset(500), date_from_offset(506))
    scanned_files = map(
        path_of, snapshot.read_between(tables.LOANS, *date_range).inputFiles()
    )
    assert spark.read.parquet(*scanned_files).count() < len(LOAN_IDS) / 8
    expected = [(i,) for i in LOAN_IDS if 135 <= i % 360 <= 141 and i % 6 != 3]
    assert (
        normalize_rows(enquiries.get_maturing_loans(snapshot, *date_range), "loan_id")
        == expected
    )


def test_single_customer_statement_and_scorecard_process_few_rows(warehouse):
    for run_id in ("write", "replace"):
        warehouse.run(run_id, enquiries.write_customer_statements)
    statement_df = enquiries.get_customer_statement(warehouse.snapshot(), 150)
    assert sum(get_operator_row_counts(statement_df, "FileScan")) < 300 * 18 / 4
    assert normalize_rows(statement_df, "line_no") == [(n + 1,) for n in range(18)]
    assert enquiries.get_customer_statement(warehouse.snapshot(), 999).isEmpty()

    portfolio = warehouse.snapshot().portfolio()
    scorecard_df = measures.get_customer_scorecard(portfolio, 150, 2024)
    assert (
        max(get_operator_row_counts(scorecard_df, "Exchange", "shuffleRecordsWritten"))
        <= 16
    )
    assert_same_rows(
        scorecard_df,
        measures.customer_scorecard(portfolio, 2024).filter("customer_id = 150"),
    )
