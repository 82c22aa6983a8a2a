"""Post penalties and raise high-penalty alerts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.jobs.aggregates import build_penalty_analysis, maintain_aggregates
from loanlens.jobs.writes import filter_new_rows, quarantine, with_unique_ids
from loanlens.operators.changes import INSERT, RowChanges, with_principal_as_of
from loanlens.operators.incremental import PortfolioChanges
from loanlens.operators.rules import high_penalty_alerts, filter_high_penalties
from loanlens.operators.screening import POSTED, validate_penalties
from loanlens.plans.concurrency import run_concurrently
from loanlens.sources.tables import (
    ALERTS,
    LOAN_TRANSITIONS,
    LOANS,
    PENALTIES,
    PENALTY_ANALYSIS,
    PENALTY_CHANGES,
)
from loanlens.sources.warehouse import Transaction


def post_penalties(draft: Transaction, log: DataFrame, as_of: datetime) -> None:
    """Post the penalty inserts in a change ``log``, and record the outcome and alert for each."""
    validated = draft.stage(validate_penalties(log, draft.portfolio()))
    is_posted = F.col("outcome") == POSTED
    alerts, _ = run_concurrently(
        draft.spark,
        lambda: add_penalties(draft, validated.filter(is_posted), as_of),
        lambda: quarantine(draft, PENALTY_CHANGES, validated.filter(~is_posted)),
    )
    draft.record(
        validated.select("penalty_id", "loan_id", "penalty_amount", "outcome").join(
            alerts.select("penalty_id", "alert_message"), "penalty_id", "left"
        )
    )


def add_penalties(
    draft: Transaction, penalties: DataFrame, as_of: datetime
) -> DataFrame:
    """Append valid ``penalties``, update the monthly aggregates and return the resulting alerts.

    Penalties from a change log keep their change_id, which other jobs use to identify their alerts.
    """
    inserts = RowChanges.inserting(PENALTIES.conform(penalties))
    changes = PortfolioChanges(draft.portfolio(), penalties=inserts)

    def write() -> None:
        draft.append(PENALTIES, penalties)
        if draft.has(PENALTY_ANALYSIS):
            maintain_aggregates(draft, changes)
        else:
            build_penalty_analysis(draft)

    alerts, _ = run_concurrently(
        draft.spark, lambda: raise_alerts(draft, penalties, as_of), write
    )
    return alerts


def raise_alerts(
    draft: Transaction, penalties: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the high-penalty alerts for ``penalties``, appending any not already stored."""
    input_cols = ["change_id", "penalty_id", "loan_id", "penalty_amount"]
    amounts = penalties.select(
        [name for name in input_cols if name in penalties.columns]
    )
    alerts = draft.stage(high_penalty_alerts(amounts, draft.read(LOANS)))
    dedup_key = "change_id" if "change_id" in alerts.columns else "penalty_id"
    _append_new_alerts(draft, ALERTS.with_defaults(alerts, as_of), dedup_key)
    return alerts


def alert_on_logged_inserts(
    draft: Transaction, log: DataFrame, loans: DataFrame | None = None
) -> None:
    """Raise one alert per high-penalty insert in ``log``, using the loan's principal at that time.

    Updates and deletes neither raise nor retract alerts.
    """
    inserts = (
        log.filter(F.col("op") == INSERT)
        .select("change_id", "penalty_id", "loan_id", "penalty_amount", "changed_at")
        .distinct()
    )
    transitions = draft.read(LOAN_TRANSITIONS) if draft.has(LOAN_TRANSITIONS) else None
    enriched = with_principal_as_of(
        inserts, draft.read(LOANS) if loans is None else loans, transitions
    )
    alerts = filter_high_penalties(enriched).withColumnRenamed(
        "changed_at", "created_at"
    )
    _append_new_alerts(draft, draft.stage(alerts), "change_id")


def alert_on_stored_penalties(draft: Transaction, as_of: datetime) -> None:
    """Backfill missing alerts for all stored penalties."""
    raise_alerts(draft, draft.read(PENALTIES), as_of)


def _append_new_alerts(draft: Transaction, alerts: DataFrame, dedup_key: str) -> None:
    """Append the ``alerts`` whose ``dedup_key`` (change_id or penalty_id) has no stored alert."""
    if draft.has(ALERTS):
        # Alerts raised on stored penalties have no change_id, so match on penalty and message.
        join_keys = ["penalty_id", "alert_message"]
        unlogged = draft.read(ALERTS).filter(F.isnull("change_id")).select(join_keys)
        new_alerts = filter_new_rows(draft, ALERTS, alerts, dedup_key).join(
            unlogged, join_keys, "left_anti"
        )
        alerts = draft.stage(new_alerts)
        if alerts.isEmpty():
            return
    draft.append(ALERTS, with_unique_ids(draft, ALERTS, alerts, dedup_key))
