"""Tests for each job's effect on warehouse tables, including failure recovery and idempotency."""

from datetime import date, datetime
from pathlib import Path

import pytest

from loanlens import Portfolio, Warehouse
from loanlens.jobs import (
    aggregates,
    intake,
    loading,
    payments,
    penalties,
    servicing,
    statuses,
)
from loanlens.jobs.month_end import month_end_close
from loanlens.jobs.report_pack import analysis_report_pack, standard_reports
from loanlens.jobs.verification import verify_warehouse
from loanlens.jobs.writes import append_with_defaults
from loanlens.operators import views
from loanlens.sources import tables
from loanlens.sources.parquet import read_table
from loanlens.sources.tables import quarantine_of
from tests.example import NOON, LOAN_PAYLOAD, NOON_TEXT, write_example_extract
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    normalize_rows,
    stopping_after,
    write_extract,
    written_plans,
)


@pytest.fixture
def warehouse(example_warehouse):
    return example_warehouse


@pytest.fixture
def incoming(spark, example_extract):
    return lambda table: read_table(spark, example_extract, table)


def run_twice(warehouse, job, *args):
    """Run a job under two run IDs to simulate replayed input, and return both reports."""
    return [warehouse.run(run_id, job, *args) for run_id in ("first", "second")]


def read_status_history(warehouse):
    return [row[:6] for row in normalize_rows(warehouse.read(tables.STATUS_HISTORY))]


def assert_penalty_totals_are_current(warehouse):
    recomputed_df = views.penalty_analysis(warehouse.snapshot().portfolio())
    assert_same_rows(warehouse.read(tables.PENALTY_ANALYSIS), recomputed_df)


def test_onboard_customers_inserts_each_customer_once(warehouse, incoming):
    reports = run_twice(
        warehouse, intake.onboard_customers, incoming(tables.CUSTOMER_INTAKE), NOON
    )
    assert_same_rows(*reports)
    assert normalize_rows(warehouse.read(tables.CUSTOMERS))[5:] == [
        (6, "Khoa", "1990-02-28", None, None, None, NOON_TEXT),
        (7, "Hà", None, "9", "555 0100", "ha@example.test", NOON_TEXT),
    ]
    rejected_df = warehouse.read(quarantine_of(tables.CUSTOMER_INTAKE))
    assert normalize_rows(rejected_df, "intake_id", "dob", "outcome") == [
        (10, "1990-02-30", "bad_dob"),
        (40, None, "duplicate_id_card"),
        (50, None, "duplicate_id_card"),
    ]


def test_book_new_loans_inserts_each_loan_once(warehouse, incoming):
    assert_same_rows(
        *run_twice(warehouse, intake.book_new_loans, incoming(tables.LOAN_INTAKE))
    )
    assert normalize_rows(warehouse.read(tables.LOANS))[6:] == [
        (7, 4, None, 700.01, 8, "2025-09-01", "2026-09-01", "active")
    ]
    assert normalize_rows(warehouse.read(quarantine_of(tables.LOAN_INTAKE))) == [
        (2, 99, LOAN_PAYLOAD, "unknown_customer"),
        (3, 4, LOAN_PAYLOAD[:-1], "malformed"),
    ]


def test_post_repayments_updates_flags_statuses_and_history_once(warehouse, incoming):
    run_twice(
        warehouse, payments.post_repayments, incoming(tables.REPAYMENT_FEED), NOON
    )
    stored = normalize_rows(
        warehouse.read(tables.REPAYMENTS), "repayment_id", "is_partial"
    )
    assert stored[5:] == [(6, True), (7, False), (8, False)]
    overdue_df = warehouse.read(tables.LOANS).filter("status = 'overdue'")
    assert normalize_rows(overdue_df, "loan_id") == [(1,), (2,), (4,), (5,)]
    assert read_status_history(warehouse) == [
        (1, 1, "active", "overdue", NOON_TEXT, None),
        (2, 4, "closed", "overdue", NOON_TEXT, None),
    ]
    rejected_df = warehouse.read(quarantine_of(tables.REPAYMENT_FEED))
    assert normalize_rows(rejected_df, "repayment_id", "outcome") == [
        *((repayment_id, "already_stored") for repayment_id in (6, 7, 8)),
        (9, "unknown_loan"),
    ]


def test_invalid_payment_quarantines_entire_batch(warehouse, incoming):
    warehouse.run(
        "post", payments.post_repayment_batches, incoming(tables.REPAYMENT_FEED), NOON
    )
    stored = normalize_rows(
        warehouse.read(tables.REPAYMENTS), "repayment_id", "is_partial"
    )
    assert stored[5:] == [(6, True), (7, False)]
    rejected_df = warehouse.read(quarantine_of(tables.REPAYMENT_FEED))
    assert normalize_rows(rejected_df, "repayment_id", "outcome") == [
        (8, "batch_rejected"),
        (9, "unknown_loan"),
    ]
    assert read_status_history(warehouse) == [
        (1, 4, "closed", "overdue", NOON_TEXT, None)
    ]


def test_post_penalties_updates_alerts_and_totals_once(warehouse, incoming):
    warehouse.run("build", aggregates.build_penalty_analysis)
    run_twice(
        warehouse, penalties.post_penalties, incoming(tables.PENALTY_CHANGES), NOON
    )
    assert normalize_rows(warehouse.read(tables.PENALTIES), "penalty_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    alerts = normalize_rows(
        warehouse.read(tables.ALERTS), "alert_id", "loan_id", "penalty_id", "created_at"
    )
    assert alerts == [(1, 4, 3, NOON_TEXT)]
    rejected_df = warehouse.read(quarantine_of(tables.PENALTY_CHANGES))
    assert (
        normalize_rows(rejected_df, "penalty_id", "outcome").count(
            (5, "unknown_repayment")
        )
        == 1
    )
    assert_penalty_totals_are_current(warehouse)


def test_alert_on_stored_penalties_is_idempotent(warehouse):
    run_twice(warehouse, penalties.alert_on_stored_penalties, NOON)
    assert normalize_rows(warehouse.read(tables.ALERTS), "alert_id", "penalty_id") == [
        (1, 2)
    ]


def test_mark_overdue_loans_is_idempotent(warehouse):
    first_report_df, second_report_df = run_twice(
        warehouse, statuses.mark_overdue_loans, NOON
    )
    assert normalize_rows(first_report_df.filter("changed"), "loan_id") == [(1,)]
    assert second_report_df.filter("changed").isEmpty()


def test_status_transition_to_or_from_null_is_stored_but_not_audited(spark, warehouse):
    updates = [(1, None), (2, "overdue"), (5, "prepaid"), (6, "active"), (99, "closed")]
    updates_df = spark.createDataFrame(updates, "loan_id long, new_status string")
    warehouse.run("set", statuses.set_statuses, updates_df, NOON)
    stored = normalize_rows(warehouse.read(tables.LOANS), "loan_id", "status")
    assert stored == sorted([*updates[:4], (3, "prepaid"), (4, "closed")])
    assert read_status_history(warehouse) == [
        (1, 5, "overdue", "prepaid", NOON_TEXT, None)
    ]


def test_stored_payments_are_linked_and_flagged_in_place(warehouse):
    expected = normalize_rows(warehouse.read(tables.REPAYMENTS))
    warehouse.run("link", payments.link_stored_payments)
    expected[3] = (4, 3, "2024-01-20", 799.75, False, True, 4)
    assert normalize_rows(warehouse.read(tables.REPAYMENTS)) == expected
    warehouse.run("flag", payments.flag_stored_payments)
    expected[2] = (3, 2, "2024-02-01", 1000, None, True, 3)
    assert normalize_rows(warehouse.read(tables.REPAYMENTS)) == expected


def test_closes_selected_then_all_fully_paid_loans(spark, warehouse):
    loan_ids_df = spark.createDataFrame([(1,), (1,), (99,)], "loan_id long")
    report_df = warehouse.run(
        "chosen", servicing.close_fully_paid_loans, NOON, loan_ids_df
    )
    assert normalize_rows(report_df) == [
        (1, 1000, 1000, "active", "closed", "closed"),
        (99, 0, 0, None, None, "not_fully_paid"),
    ]
    run_twice(warehouse, servicing.close_fully_paid_loans, NOON)
    assert read_status_history(warehouse) == [
        (1, 1, "active", "closed", NOON_TEXT, None),
        (2, 5, "overdue", "closed", NOON_TEXT, None),
    ]


def test_prepayment_fee_is_charged_once_per_day_and_can_trigger_alert(spark, warehouse):
    reversal_df = create_df(spark, tables.REPAYMENTS, [(6, 3, "2024-05-01", -9000)])
    warehouse.run(
        "reverse", append_with_defaults, tables.REPAYMENTS, [reversal_df], NOON
    )
    assert_same_rows(*run_twice(warehouse, servicing.apply_prepayment_penalty, NOON))
    assert normalize_rows(warehouse.read(tables.PENALTIES))[2:] == [
        (3, 3, None, 204.01, "prepayment_fee", "2025-09-30")
    ]
    assert normalize_rows(warehouse.read(tables.ALERTS), "loan_id", "penalty_id") == [
        (3, 3)
    ]
    assert_penalty_totals_are_current(warehouse)


def count_statements_by_timestamp(warehouse):
    summary_df = warehouse.read(tables.MONTHLY_SUMMARY)
    assert summary_df.select("summary_id").distinct().count() == summary_df.count()
    return normalize_rows(summary_df.groupBy("report_month", "created_at").count())


def test_statements_overwrite_only_target_month(warehouse):
    february = date(2024, 2, 29)
    march = date(2024, 3, 15)
    rerun_at = datetime(2025, 10, 1)
    warehouse.run("both", servicing.write_monthly_statements, [february, march], NOON)
    warehouse.run("march", servicing.write_monthly_statements, [march], rerun_at)
    assert count_statements_by_timestamp(warehouse) == [
        ("2024-02", NOON_TEXT, 6),
        ("2024-03", str(rerun_at), 6),
    ]


def test_interrupted_backfill_resumes_without_rewriting_committed_months(warehouse):
    start_month = date(2024, 1, 1)
    end_month = date(2024, 3, 1)
    resumed_at = datetime(2025, 10, 1)
    with stopping_after(1):
        servicing.backfill_monthly_statements(
            warehouse, start_month, end_month, NOON, months_per_run=2
        )
    servicing.backfill_monthly_statements(warehouse, start_month, end_month, resumed_at)
    assert count_statements_by_timestamp(warehouse) == [
        ("2024-01", NOON_TEXT, 6),
        ("2024-02", NOON_TEXT, 6),
        ("2024-03", str(resumed_at), 6),
    ]


def test_month_end_interrupted_at_every_stage_matches_uninterrupted_run(
    spark, warehouse, incoming, example_extract, tmp_path
):
    feed_df = incoming(tables.REPAYMENT_FEED)
    baseline = Warehouse.over_extract(
        spark, str(tmp_path / "unbroken"), example_extract
    )
    expected_df = month_end_close(baseline, feed_df, NOON)
    for _ in range(4):
        with stopping_after(1):
            month_end_close(warehouse, feed_df, NOON)
    assert_same_rows(month_end_close(warehouse, feed_df, NOON), expected_df)
    for table in (
        *tables.CORE_TABLES,
        *tables.OUTPUT_TABLES,
        quarantine_of(tables.REPAYMENT_FEED),
    ):
        assert_same_rows(warehouse.read(table), baseline.read(table))
    assert [row[1:4] for row in read_status_history(warehouse)] == [
        (1, "active", "overdue"),
        (4, "closed", "overdue"),
        (1, "overdue", "closed"),
        (4, "overdue", "closed"),
        (5, "overdue", "closed"),
    ]
    assert verify_warehouse(warehouse.snapshot()).isEmpty()


def test_resumed_month_end_keeps_original_as_of_and_rejects_different_feed(
    warehouse, incoming
):
    feed_df = incoming(tables.REPAYMENT_FEED)
    resumed_at = datetime(2025, 9, 30, 20)
    with stopping_after(2):
        month_end_close(warehouse, feed_df, NOON)
    with pytest.raises(ValueError, match="another feed"):
        month_end_close(warehouse, feed_df.filter("repayment_id != 7"), NOON)
    month_end_close(warehouse, feed_df.distinct(), resumed_at)
    assert count_statements_by_timestamp(warehouse) == [("2025-09", NOON_TEXT, 6)]


def test_file_load_overwrites_tables_and_keeps_rows_violating_constraints(
    spark, warehouse, awkward_extract, tmp_path
):
    source = Portfolio.from_folder(spark, awkward_extract)
    loading.export_portfolio_files(source, str(tmp_path / "csv"))
    warehouse.run("build", aggregates.build_penalty_analysis)
    report_df = warehouse.run(
        "load", loading.load_portfolio_files, str(tmp_path / "csv")
    )
    for table in tables.CORE_TABLES:
        assert_same_rows(warehouse.read(table), source.table(table))
    assert {
        ("bank_customers", "full_name", "too_long"),
        ("bank_customers", "id_card", "unique"),
        ("bank_repayments", "schedule_id", "foreign_key"),
    } <= set(normalize_rows(report_df, "table_name", "column_name", "rule"))
    assert_penalty_totals_are_current(warehouse)


def test_ledger_append_assigns_ids_in_content_order_and_updates_daily_balance(
    spark, warehouse
):
    rows = [(None, 1, "repayment", 5, "2025-10-02")] * 2 + [
        (None, 2, None, 9, "2024-02-01")
    ]
    dated_df = create_df(spark, tables.LEDGER, rows).drop("transaction_id")
    undated_df = dated_df.filter("loan_id = 2").drop("transaction_date")
    warehouse.run("build", aggregates.build_daily_balance)
    warehouse.run("append", loading.append_ledger_entries, [dated_df, undated_df], NOON)
    assert normalize_rows(warehouse.read(tables.LEDGER))[9:] == [
        (10, 2, None, 9, "2024-02-01"),
        (11, 2, None, 9, "2025-09-30"),
        (12, 1, "repayment", 5, "2025-10-02"),
        (13, 1, "repayment", 5, "2025-10-02"),
    ]
    recomputed_df = views.daily_balance(warehouse.snapshot().portfolio())
    assert_same_rows(warehouse.read(tables.DAILY_BALANCE), recomputed_df)


def test_schema_evolution_does_not_backfill_column_defaults(spark, warehouse):
    shared_values = (1, "2024-01-01", 1, None, True, 2)
    legacy_df = create_df(spark, tables.REPAYMENTS, [(1, *shared_values)])
    new_df = create_df(spark, tables.REPAYMENTS, [(2, *shared_values)]).drop(
        "is_partial"
    )
    warehouse.run("store", loading.store_table, tables.LEGACY_REPAYMENTS, legacy_df)
    warehouse.run("append", loading.evolve_repayments, new_df, NOON)
    assert [row[4:] for row in normalize_rows(warehouse.read(tables.REPAYMENTS))] == [
        (None, None, None),
        (None, False, 2),
    ]


def test_verification_detects_violations_from_unvalidated_write(spark, warehouse):
    warehouse.run("build", aggregates.build_penalty_analysis)
    invalid_df = create_df(
        spark, tables.PENALTIES, [(2, 1, 77, 1, None, "2024-04-01"), (3, None, None, 1)]
    )
    warehouse.run("raw", lambda txn: txn.append(tables.PENALTIES, invalid_df))
    assert normalize_rows(
        verify_warehouse(warehouse.snapshot()), "table_name", "column_name", "rule"
    ) == [
        ("bank_penalties", "loan_id", "not_null"),
        ("bank_penalties", "penalty_id", "unique"),
        ("bank_penalties", "repayment_id", "foreign_key"),
        ("penalty_analysis", None, "missing_row"),
        ("penalty_analysis", None, "stale_row"),
    ]


def test_interrupted_report_pack_has_no_manifest_and_resumes(
    spark, example_extract, tmp_path
):
    def list_published_files():
        return set(Path(tmp_path).glob("*/*.parquet"))

    with stopping_after(10):
        analysis_report_pack(spark, example_extract, str(tmp_path), NOON)
    files_before = list_published_files()
    assert files_before and not (tmp_path / "manifest").exists()
    with pytest.raises(ValueError, match="another clock"):
        analysis_report_pack(
            spark, example_extract, str(tmp_path), datetime(2026, 1, 1)
        )

    manifest = normalize_rows(
        analysis_report_pack(spark, example_extract, str(tmp_path), NOON)
    )
    assert len(manifest) == 22 and ("outstanding_by_loan_type", 3, 11000) in manifest
    assert files_before < list_published_files()


@pytest.mark.parametrize("extract", ["awkward_extract", "empty_extract"])
def test_report_pack_scans_ledger_twice_and_matches_standalone_reports(
    spark, request, extract, tmp_path
):
    def scans_ledger(plan):
        return "transaction_type:string,amount:decimal(18,2)" in plan

    folder = request.getfixturevalue(extract)
    with written_plans() as plans:
        analysis_report_pack(spark, folder, str(tmp_path), NOON)
    assert sum(map(scans_ledger, plans)) == 2

    portfolio = Portfolio.from_folder(spark, folder)
    standalone_reports = {
        name: build_report(portfolio)
        for name, build_report in standard_reports(NOON).items()
    }
    ledger_reports = {
        name: df
        for name, df in standalone_reports.items()
        if scans_ledger(physical_plan(df))
    }
    assert len(ledger_reports) == 7
    for name, expected_df in ledger_reports.items():
        published_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert published_df.dtypes == expected_df.dtypes
        assert_same_rows(published_df, expected_df)


def test_resumed_report_pack_rejects_overwritten_input_files(spark, tmp_path):
    extract = write_example_extract(tmp_path / "extract")
    output_dir = str(tmp_path / "pack")
    with stopping_after(3):
        analysis_report_pack(spark, extract, output_dir, NOON)
    write_extract(extract)
    with pytest.raises(ValueError, match="other input files"):
        analysis_report_pack(spark, extract, output_dir, NOON)
