"""Materialize the dashboard aggregates and update them incrementally when their inputs change."""

from loanlens.jobs.writes import apply_row_changes, locate_rows
from loanlens.operators import incremental, views
from loanlens.operators.changes import RowChanges
from loanlens.operators.incremental import PortfolioChanges
from loanlens.sources.tables import DAILY_BALANCE, PENALTY_ANALYSIS
from loanlens.sources.warehouse import Transaction, collect_periods


def build_daily_balance(draft: Transaction) -> None:
    """Rebuild the daily balance from the full ledger."""
    draft.replace(DAILY_BALANCE, views.daily_balance(draft.portfolio()))


def build_penalty_analysis(draft: Transaction) -> None:
    """Rebuild the monthly penalty totals from all penalties."""
    draft.replace(PENALTY_ANALYSIS, views.penalty_analysis(draft.portfolio()))


def build_aggregates(draft: Transaction) -> None:
    """Rebuild the daily balance and penalty analysis aggregates."""
    build_daily_balance(draft)
    build_penalty_analysis(draft)


def maintain_aggregates(draft: Transaction, changes: PortfolioChanges) -> None:
    """Incrementally update each materialized aggregate that depends on a changed table."""
    if draft.has(DAILY_BALANCE) and (changes.loans or changes.ledger):
        maintain_daily_balance(draft, changes)
    if draft.has(PENALTY_ANALYSIS) and (changes.loans or changes.penalties):
        totals_df = incremental.refresh_penalty_analysis(
            draft.read(PENALTY_ANALYSIS), changes
        )
        draft.replace(PENALTY_ANALYSIS, totals_df)


def maintain_daily_balance(draft: Transaction, changes: PortfolioChanges) -> None:
    """Update the daily balance, reaggregating only changed days and rewriting only their files."""
    delta_df = incremental.daily_balance_delta(changes)
    if not draft.has(DAILY_BALANCE):
        draft.replace(DAILY_BALANCE, delta_df)
        return
    if changes.loans:
        delta_df = delta_df.union(
            incremental.ownership_transfer_delta(
                draft.read(DAILY_BALANCE), changes.loans
            )
        )
    staged_df = draft.stage(delta_df)
    before_df = locate_rows(
        draft, DAILY_BALANCE, staged_df, collect_periods(DAILY_BALANCE, staged_df)
    )
    after_df = incremental.refresh_daily_balance(
        DAILY_BALANCE.conform(before_df), staged_df
    )
    apply_row_changes(draft, DAILY_BALANCE, RowChanges(before_df, after_df))
