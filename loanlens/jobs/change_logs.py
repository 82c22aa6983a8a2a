"""Merge change data capture (CDC) logs into warehouse tables and update downstream tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.money import TOTAL, coalesce_zero
from loanlens.jobs.aggregates import maintain_aggregates
from loanlens.jobs.penalties import alert_on_logged_inserts
from loanlens.jobs.statuses import log_transitions
from loanlens.jobs.writes import apply_row_changes, locate_rows, filter_new_rows
from loanlens.operators.changes import (
    DELETE,
    RowChanges,
    latest_changes,
    merge_loan_change_history,
)
from loanlens.operators.incremental import PortfolioChanges
from loanlens.plans.concurrency import run_concurrently
from loanlens.plans.joins import prune
from loanlens.plans.sieve import split_by_bloom_filter
from loanlens.plans.sizing import is_small
from loanlens.plans.unions import union_by_name
from loanlens.sources.schema import Table
from loanlens.sources.tables import (
    ALERTS,
    DAILY_BALANCE,
    LEDGER,
    LOAN_TRANSITIONS,
    LOANS,
    PENALTIES,
    STATUS_HISTORY,
    versions_of,
)
from loanlens.sources.warehouse import Transaction, Snapshot


def apply_change_logs(
    draft: Transaction,
    loan_log: DataFrame | None = None,
    ledger_log: DataFrame | None = None,
    penalty_log: DataFrame | None = None,
) -> None:
    """Merge the given change logs and update the status history, alerts and aggregates.

    The highest change_id per key wins. It is persisted even for deleted rows, so an older,
    late-arriving change does not modify the row. Such a change is still recorded in the status
    history, and still raises an alert if it inserts a penalty above the alert threshold.
    """
    input_logs = {LOANS: loan_log, LEDGER: ledger_log, PENALTIES: penalty_log}
    logs = {table: log for table, log in input_logs.items() if log is not None}
    portfolio_before = draft.portfolio()

    def merge_changes() -> None:
        resolve_tasks = (
            partial(_resolve_changes, draft, *item) for item in logs.items()
        )
        changes_by_table, write_tasks = {}, []
        for table, (resolved_df, row_changes) in zip(
            logs, run_concurrently(draft.spark, *resolve_tasks)
        ):
            changes_by_table[table] = row_changes
            write_tasks.append(partial(apply_row_changes, draft, table, row_changes))
            write_tasks.append(partial(draft.append, versions_of(table), resolved_df))
        changes = PortfolioChanges(
            portfolio_before, *map(changes_by_table.get, input_logs)
        )
        run_concurrently(
            draft.spark, partial(maintain_aggregates, draft, changes), *write_tasks
        )

    def audit_changes() -> None:
        if loan_log is not None:
            _audit_loan_changes(draft, portfolio_before.loans, loan_log)
        if penalty_log is not None:
            alert_on_logged_inserts(draft, penalty_log, portfolio_before.loans)

    run_concurrently(draft.spark, merge_changes, audit_changes)


def _audit_loan_changes(
    draft: Transaction, loans_df: DataFrame, log: DataFrame
) -> None:
    """Record a transition for each new change and correct those after a late-arriving change."""
    if draft.has(LOAN_TRANSITIONS):
        new_changes_df = draft.stage(
            filter_new_rows(draft, LOAN_TRANSITIONS, log.distinct(), "change_id")
        )
        transitions_df = draft.stage(
            merge_loan_change_history(
                loans_df, draft.read(LOAN_TRANSITIONS), new_changes_df
            )
        )
        stale_df = locate_rows(
            draft, LOAN_TRANSITIONS, transitions_df.filter(~F.col("is_new"))
        )
        write_transitions = partial(
            apply_row_changes,
            draft,
            LOAN_TRANSITIONS,
            RowChanges(stale_df, transitions_df),
        )
    else:
        transitions_df = draft.stage(
            merge_loan_change_history(loans_df, None, log.distinct())
        )
        write_transitions = partial(draft.append, LOAN_TRANSITIONS, transitions_df)
    run_concurrently(
        draft.spark, write_transitions, partial(log_transitions, draft, transitions_df)
    )


def _resolve_changes(
    draft: Transaction, table: Table, log: DataFrame
) -> tuple[DataFrame, RowChanges]:
    """Return each key's latest change, if newer than its stored version, and the net row changes."""
    latest_df = latest_changes(log, table.key)
    if draft.has(versions_of(table)):
        applied_df = _get_last_change_ids(
            prune(draft.read(versions_of(table)), log, table.key), table.key
        )
        last_change_id = F.col("last_change_id")
        is_newer = last_change_id.isNull() | (F.col("change_id") > last_change_id)
        latest_df = latest_df.join(applied_df, table.key, "left").filter(is_newer)
    resolved_df = draft.stage(latest_df)
    upserts_df = (
        resolved_df.filter(F.col("op") != DELETE)
        if "op" in log.columns
        else resolved_df
    )
    return resolved_df, RowChanges(
        locate_rows(draft, table, resolved_df), table.conform(upserts_df)
    )


def _get_last_change_ids(versions_df: DataFrame, key_col: str) -> DataFrame:
    return versions_df.groupBy(key_col).agg(F.max("change_id").alias("last_change_id"))


def with_last_change_id(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return a merged table with each row's last_change_id, null if no change was applied."""
    table_df = snapshot.read(table)
    versions_df = snapshot.read(versions_of(table))
    applied_df = _get_last_change_ids(versions_df, table.key)
    if is_small(table_df) or is_small(applied_df):
        return table_df.join(applied_df, table.key, "left")
    candidates_df, unchanged_df = split_by_bloom_filter(
        table_df, versions_df, [table.key]
    )
    return union_by_name(
        [candidates_df.join(applied_df, table.key, "left"), unchanged_df]
    )


def loan_change_counts(snapshot: Snapshot, log: DataFrame) -> DataFrame:
    """Return all loans with counts of changes and audited status changes in an applied ``log``."""
    history_df = prune(snapshot.read(STATUS_HISTORY), log, "change_id").select(
        "change_id", "history_id"
    )
    counts_df = (
        log.select("change_id", "loan_id")
        .distinct()
        .join(history_df, "change_id", "left")
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("n_changes"),
            F.count("history_id").alias("n_status_changes"),
        )
    )
    return (
        snapshot.read(LOANS)
        .join(counts_df, "loan_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("n_changes", "n_status_changes")}
        )
    )


def totals_by_loan(snapshot: Snapshot) -> DataFrame:
    """Return each loan's status change count, stored balance, penalty total and alert count."""
    metrics = {
        "n_status_changes": (STATUS_HISTORY, F.count("*")),
        "balance": (DAILY_BALANCE, F.sum("net_change")),
        "total_penalty": (PENALTIES, F.sum("penalty_amount").cast(TOTAL)),
        "n_alerts": (ALERTS, F.count("*")),
    }
    loans_df = snapshot.read(LOANS).select("loan_id", "loan_amount", "status")
    for name, (table, agg_expr) in metrics.items():
        metric_df = snapshot.read(table).groupBy("loan_id").agg(agg_expr.alias(name))
        loans_df = loans_df.join(metric_df, "loan_id", "left").withColumn(
            name, coalesce_zero(name)
        )
    return loans_df


def ledger_by_day(snapshot: Snapshot) -> DataFrame:
    """Aggregate the merged ledger by loan and day, alongside the stored daily balance."""
    entries_df = with_last_change_id(snapshot, LEDGER).withColumnRenamed(
        "transaction_date", "balance_date"
    )
    key_cols = DAILY_BALANCE.identity
    daily_totals_df = entries_df.groupBy(*key_cols).agg(
        F.count("transaction_id").alias("n_entries"),
        F.sum("amount").cast(TOTAL).alias("gross_amount"),
        F.max("last_change_id").alias("last_change_id"),
    )
    # Balances are already unique per key, so partial aggregation before the shuffle would only spill.
    balances_df = snapshot.read(DAILY_BALANCE).repartition(*key_cols)
    passthrough_cols = ("gross_amount", "last_change_id", "customer_id")
    return (
        union_by_name([daily_totals_df, balances_df])
        .groupBy(*key_cols)
        .agg(
            coalesce_zero(F.max("n_entries")).alias("n_entries"),
            *(F.max(name).alias(name) for name in passthrough_cols),
            *(F.sum(name).alias(name) for name in ("net_change", "cnt")),
        )
    )
