"""Update loan statuses and maintain the status history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.jobs.writes import apply_row_changes, with_unique_ids
from loanlens.operators import rules
from loanlens.operators.changes import (
    RowChanges,
    null_safe_filter_join,
    status_transitions,
)
from loanlens.plans.concurrency import run_concurrently
from loanlens.plans.joins import prune
from loanlens.sources.tables import LOANS, STATUS_HISTORY
from loanlens.sources.warehouse import Transaction


def set_statuses(draft: Transaction, statuses: DataFrame, as_of: datetime) -> None:
    """Update loans from ``statuses`` (loan_id, new_status), and add the changes to the history."""
    loans = draft.stage(
        prune(draft.read_located(LOANS), statuses, "loan_id")
        .join(statuses.select("loan_id", "new_status"), "loan_id")
        .filter(~F.col("status").eqNullSafe(F.col("new_status")))
    )
    changes = RowChanges(loans, loans.withColumn("status", F.col("new_status")))
    transitions = loans.select(
        "loan_id", F.col("status").alias("old_status"), "new_status"
    )
    history = STATUS_HISTORY.with_defaults(
        transitions.filter(rules.status_changed()), as_of
    )
    run_concurrently(
        draft.spark,
        lambda: apply_row_changes(draft, LOANS, changes),
        lambda: draft.append(
            STATUS_HISTORY, _assign_history_ids(draft, history, "loan_id")
        ),
    )


def mark_overdue_loans(
    draft: Transaction, as_of: datetime, payments: DataFrame | None = None
) -> None:
    """Apply the overdue rule to bulk-loaded ``payments`` (default: all stored payments).

    Records every loan's old and new status.
    """
    portfolio = draft.portfolio()
    payments = portfolio.repayments if payments is None else payments
    decisions = draft.record(
        rules.mark_overdue(portfolio.loans, payments, portfolio.schedule)
    )
    set_statuses(draft, decisions.filter("changed"), as_of)


def audit_loan_log(draft: Transaction, log: DataFrame) -> None:
    """Record the status transitions in a loan change ``log``, and add them to the history."""
    log_transitions(draft, draft.record(status_transitions(draft.read(LOANS), log)))


def log_transitions(draft: Transaction, steps: DataFrame) -> None:
    """Merge ``steps`` (change events with their old and new status) into the status history.

    Existing history rows are kept unless a late-arriving event changes the preceding status. In
    that case the row is replaced, or deleted if it no longer represents a status change.
    """
    transitions = steps.filter(rules.status_changed())
    if not draft.has(STATUS_HISTORY):
        draft.append(
            STATUS_HISTORY, _assign_history_ids(draft, transitions, "change_id")
        )
        return
    candidates = prune(draft.read_located(STATUS_HISTORY), steps, "change_id")
    existing = draft.stage(candidates.join(steps, "change_id", "left_semi"))
    join_keys = ["change_id", "old_status", "new_status"]
    stale = null_safe_filter_join(existing, transitions, join_keys, "left_anti")
    missing = _assign_history_ids(
        draft,
        null_safe_filter_join(transitions, existing, join_keys, "left_anti"),
        "change_id",
    )
    apply_row_changes(draft, STATUS_HISTORY, RowChanges(stale, draft.stage(missing)))


def _assign_history_ids(
    draft: Transaction, history: DataFrame, unique_col: str
) -> DataFrame:
    history_with_ids = with_unique_ids(draft, STATUS_HISTORY, history, unique_col)
    return STATUS_HISTORY.conform(
        history_with_ids.withColumn("changed_by", F.lit(None))
    )
