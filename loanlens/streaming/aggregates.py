"""Incrementally update the dashboard aggregates from streaming inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanlens.jobs.aggregates import (
    build_daily_balance,
    build_penalty_analysis,
    maintain_daily_balance,
)
from loanlens.jobs.change_logs import apply_change_logs
from loanlens.operators.changes import RowChanges
from loanlens.operators.incremental import PortfolioChanges
from loanlens.sources.tables import DAILY_BALANCE, PENALTY_ANALYSIS
from loanlens.sources.warehouse import Transaction, Warehouse
from loanlens.streaming.runner import follow


def start_daily_balance_stream(
    warehouse: Warehouse, ledger: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Aggregate an externally stored ``ledger`` into the daily balance.

    Backdated entries update the row for their transaction date. The stream must contain only
    entries that are not already included in the stored balance.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        changes = PortfolioChanges(txn.portfolio(), ledger=RowChanges.inserting(batch))
        maintain_daily_balance(txn, changes)

    return follow(warehouse, "daily_balance", ledger, process_batch, interval)


def start_ledger_change_stream(
    warehouse: Warehouse, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge a ledger change ``log`` into the warehouse's ledger and daily balance."""
    if not warehouse.snapshot().has(DAILY_BALANCE):
        warehouse.run("streams/ledger_changes/start", build_daily_balance)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        apply_change_logs(txn, ledger_log=batch)

    return follow(warehouse, "ledger_changes", log, process_batch, interval)


def start_penalty_analysis_stream(
    warehouse: Warehouse, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge a penalty change ``log`` into the stored penalties and their monthly totals."""
    if not warehouse.snapshot().has(PENALTY_ANALYSIS):
        warehouse.run("streams/penalty_analysis/start", build_penalty_analysis)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        apply_change_logs(txn, penalty_log=batch)

    return follow(warehouse, "penalty_analysis", log, process_batch, interval)
