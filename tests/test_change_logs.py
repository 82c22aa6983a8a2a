"""Tests for merging change logs that arrive in multiple out-of-order batches."""

import pytest
from pyspark.sql import functions as F

from loanlens.jobs import aggregates, loading, penalties, statuses
from loanlens.jobs.change_logs import apply_change_logs, with_last_change_id
from loanlens.queries import maintenance
from loanlens.sources import tables
from loanlens.sources.parquet import read_table
from tests.example import NOON, SENT_AT
from tests.support import assert_same_rows, create_df, normalize_rows, run_sql

LOGS = {
    "loan_log": tables.LOAN_CHANGES,
    "ledger_log": tables.LEDGER_CHANGES,
    "penalty_log": tables.PENALTY_CHANGES,
}
TRANSITION_COLUMNS = ["change_id", "loan_id", "old_status", "new_status", "changed_at"]


def loan_change(change_id, status, amount=1000):
    terms = (1, "personal", amount, 12, "2024-01-01", "2025-09-30")
    return change_id, f"2025-09-{change_id:02d} 09:00:00", 1, *terms, status


def test_out_of_order_and_replayed_batches_match_single_batch(
    spark, awkward_warehouse, awkward_extract
):
    awkward_warehouse.run("build", aggregates.build_aggregates)
    in_first_batch = F.hash("change_id") % 2 == 0
    logs = {
        name: read_table(spark, awkward_extract, table) for name, table in LOGS.items()
    }
    for run_id, predicate in {
        "one half": in_first_batch,
        "the other": ~in_first_batch,
        "all again": F.lit(True),
    }.items():
        batch = {name: log_df.filter(predicate) for name, log_df in logs.items()}
        awkward_warehouse.run(run_id, apply_change_logs, **batch)

    snapshot = awkward_warehouse.snapshot()
    history_df = snapshot.read(tables.STATUS_HISTORY).select(TRANSITION_COLUMNS)
    for actual_df, sql in (
        (history_df, maintenance.AUDIT_STATUS_CHANGES_SQL),
        (
            with_last_change_id(snapshot, tables.LEDGER),
            maintenance.MERGE_LEDGER_CHANGES_SQL,
        ),
        (snapshot.read(tables.DAILY_BALANCE), maintenance.REFRESH_DAILY_BALANCE_SQL),
        (
            snapshot.read(tables.PENALTY_ANALYSIS),
            maintenance.REFRESH_PENALTY_ANALYSIS_SQL,
        ),
    ):
        assert_same_rows(actual_df, run_sql(awkward_extract, sql))
    ids_df = snapshot.read(tables.STATUS_HISTORY).select("history_id")
    assert ids_df.distinct().count() == history_df.count()


def test_changing_entry_date_rewrites_only_affected_partitions(
    spark, example_warehouse
):
    example_warehouse.run("cluster", loading.write_clustered_tables, [tables.LEDGER])
    example_warehouse.run("build", aggregates.build_daily_balance)
    before = example_warehouse.snapshot()
    changes = [(1, SENT_AT, "update", 2, 1, "repayment", 500, "2024-01-01")]
    log_df = create_df(spark, tables.LEDGER_CHANGES, changes)
    example_warehouse.run("move", apply_change_logs, ledger_log=log_df)
    after = example_warehouse.snapshot()

    def get_rewritten_periods(table):
        replaced = set(before.parts[table.name]) - set(after.parts[table.name])
        return {part.period for part in replaced}

    assert get_rewritten_periods(tables.LEDGER) == {202402}
    assert get_rewritten_periods(tables.DAILY_BALANCE) == {202401, 202402}
    assert normalize_rows(after.read(tables.DAILY_BALANCE))[:2] == [
        (1, 1, "2024-01-01", 500, 2),
        (1, 1, "2024-02-01", 0, 1),
    ]


def test_audit_then_apply_records_each_change_once(
    spark, awkward_warehouse, awkward_extract
):
    log_df = read_table(spark, awkward_extract, tables.LOAN_CHANGES)
    awkward_warehouse.run("audit", statuses.audit_loan_log, log_df)
    for run_id in ("apply", "apply again"):
        awkward_warehouse.run(run_id, apply_change_logs, loan_log=log_df)

    history_df = awkward_warehouse.read(tables.STATUS_HISTORY)
    expected = run_sql(awkward_extract, maintenance.AUDIT_STATUS_CHANGES_SQL)
    assert_same_rows(history_df.select(expected.column_names), expected)
    expected_audit_fields = [(n + 1, None) for n in range(len(expected))]
    assert (
        normalize_rows(history_df, "history_id", "changed_by") == expected_audit_fields
    )


def test_late_arriving_changes_are_merged_into_history_in_order(
    spark, example_warehouse
):
    def apply_and_read_history(*change):
        log_df = create_df(spark, tables.LOAN_CHANGES, [loan_change(*change)])
        example_warehouse.run(str(change), apply_change_logs, log_df)
        history_df = example_warehouse.read(tables.STATUS_HISTORY).filter(
            "change_id IS NOT NULL"
        )
        return normalize_rows(history_df, "change_id", "old_status", "new_status")

    assert apply_and_read_history(5, "closed") == [(5, "active", "closed")]
    assert apply_and_read_history(1, "overdue") == [
        (1, "active", "overdue"),
        (5, "overdue", "closed"),
    ]
    assert apply_and_read_history(3, "closed")[1:] == [(3, "overdue", "closed")]
    manual_update_df = spark.createDataFrame(
        [(1, "prepaid")], "loan_id long, new_status string"
    )
    example_warehouse.run("by hand", statuses.set_statuses, manual_update_df, NOON)
    assert apply_and_read_history(9, "active")[2:] == [(9, "prepaid", "active")]
    assert apply_and_read_history(7, None)[2:] == []


PENALTY_ENTRY_POINTS = {
    "post": lambda txn, log_df: penalties.post_penalties(txn, log_df, NOON),
    "merge": lambda txn, log_df: apply_change_logs(txn, penalty_log=log_df),
    "stream": penalties.alert_on_logged_inserts,
    "sweep": lambda txn, _log_df: penalties.alert_on_stored_penalties(txn, NOON),
}


@pytest.mark.parametrize(
    "ways", ["post stream merge sweep", "merge sweep stream", "stream post"]
)
def test_excessive_penalty_alerts_once_across_entry_points(
    spark, example_warehouse, example_extract, ways
):
    log_df = read_table(spark, example_extract, tables.PENALTY_CHANGES)
    for entry_point in ways.split():
        example_warehouse.run(entry_point, PENALTY_ENTRY_POINTS[entry_point], log_df)
        alerts_df = example_warehouse.read(tables.ALERTS).filter("penalty_id = 3")
        assert normalize_rows(alerts_df, "loan_id", "change_id") == [(4, 1)]


def test_penalty_alerts_use_point_in_time_principal(spark, example_warehouse):
    changes = [
        loan_change(10, "active", amount=100),
        loan_change(20, "active", amount=9000),
    ]
    example_warehouse.run(
        "loans", apply_change_logs, create_df(spark, tables.LOAN_CHANGES, changes)
    )
    fees = [
        (d, f"2025-09-{d:02d} 09:00:00", "insert", d, 1, None, 150)
        for d in (9, 10, 19, 20)
    ]
    log_df = create_df(spark, tables.PENALTY_CHANGES, fees)
    example_warehouse.run("fees", apply_change_logs, penalty_log=log_df)
    alerts = normalize_rows(
        example_warehouse.read(tables.ALERTS), "penalty_id", "alert_message"
    )
    principals = [(penalty_id, message.split()[-1]) for penalty_id, message in alerts]
    assert principals == [(9, "1000.00"), (10, "100.00"), (19, "100.00")]
