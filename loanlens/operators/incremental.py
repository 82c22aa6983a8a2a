"""Incrementally maintain the two materialized views so that they match a full recompute.

Both views aggregate facts joined to loans. The delta is the changed facts joined to the new loans,
plus the old facts joined to the changed loans, with deleted rows weighted negatively. A group
is removed when its count reaches zero, not when its sum does.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import truncate_to_month
from loanlens.functions.lending import principal_movement
from loanlens.operators.changes import RowChanges
from loanlens.plans.joins import lookup, prune
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import DAILY_BALANCE


@dataclass(frozen=True)
class PortfolioChanges:
    """A portfolio snapshot (``before``) and the subsequent changes to the views' source tables."""

    before: Portfolio
    loans: RowChanges | None = None
    ledger: RowChanges | None = None
    penalties: RowChanges | None = None


def daily_balance_delta(changes: PortfolioChanges) -> DataFrame:
    """Compute the daily balance delta from ledger changes and new loans, using current owners."""
    signed_dfs = [changes.ledger.signed()] if changes.ledger else []
    if changes.loans:
        # Include early-arriving ledger entries once their loan is inserted.
        new_loans = changes.loans.inserted.join(
            changes.loans.deleted, "loan_id", "left_anti"
        )
        signed_dfs.append(_get_signed_facts(changes.before.ledger, new_loans))
    entries = union_by_name(signed_dfs)
    sign = F.col("sign")
    return DAILY_BALANCE.conform(
        entries.groupBy("loan_id", F.col("transaction_date").alias("balance_date"))
        .agg(
            F.sum(principal_movement() * sign).alias("net_change"),
            F.sum(sign).alias("cnt"),
        )
        .filter((F.col("net_change") != 0) | (F.col("cnt") != 0))
        .join(_get_current_values(changes, "customer_id", entries), "loan_id")
    )


def ownership_transfer_delta(
    daily_balance: DataFrame, loan_changes: RowChanges
) -> DataFrame:
    """Compute the delta that reassigns ``daily_balance`` rows when a loan's owner changes."""
    weight = F.col("weight")
    transfers = _reassignments(loan_changes, "customer_id")
    return DAILY_BALANCE.conform(
        prune(daily_balance.drop("customer_id"), transfers, "loan_id")
        .join(transfers, "loan_id")
        .withColumns({name: F.col(name) * weight for name in ("net_change", "cnt")})
    )


def refresh_daily_balance(daily_balance: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge ``delta`` into ``daily_balance``, which only needs to cover the affected dates."""
    return _merge_aggregates([daily_balance, delta], "net_change")


def refresh_penalty_analysis(
    monthly_totals: DataFrame, changes: PortfolioChanges
) -> DataFrame:
    """Apply ``changes`` to ``monthly_totals``, reassigning penalties when a loan's type changes."""
    deltas = []
    if changes.penalties:
        signed_penalties = changes.penalties.signed()
        current_types = _get_current_values(
            changes, "loan_type", signed_penalties
        ).withColumn("weight", F.lit(1))
        deltas.append(_penalty_delta(signed_penalties, current_types))
    if changes.loans:
        type_changes = _reassignments(changes.loans, "loan_type")
        deltas.append(
            _penalty_delta(
                _get_signed_facts(changes.before.penalties, type_changes), type_changes
            )
        )
    return _merge_aggregates([monthly_totals, *deltas], "total_penalty")


def _merge_aggregates(dfs: list[DataFrame], amount_col: str) -> DataFrame:
    combined = union_by_name(dfs)
    return (
        combined.groupBy(combined.drop(amount_col, "cnt").columns)
        .agg(F.sum(amount_col).alias(amount_col), F.sum("cnt").alias("cnt"))
        .filter(F.col("cnt") != 0)
    )


def _penalty_delta(signed_penalties: DataFrame, weighted_types: DataFrame) -> DataFrame:
    sign, weight = F.col("sign"), F.col("weight")
    return (
        signed_penalties.groupBy(
            "loan_id", truncate_to_month("applied_date").alias("month")
        )
        .agg(
            F.sum(F.col("penalty_amount") * sign).alias("amount"),
            F.sum(sign).alias("n"),
        )
        .join(weighted_types, "loan_id")
        .select(
            "loan_type",
            F.year("month").alias("penalty_year"),
            F.month("month").alias("penalty_month"),
            (F.col("amount") * weight).alias("total_penalty"),
            (F.col("n") * weight).alias("cnt"),
        )
    )


def _get_current_values(
    changes: PortfolioChanges, column: str, loan_keys: DataFrame
) -> DataFrame:
    """Return (loan_id, column) after the changes, for at least the loans in ``loan_keys``."""
    previous = prune(
        changes.before.loans.select("loan_id", column), loan_keys, "loan_id"
    )
    return changes.loans.applied_to(previous, "loan_id") if changes.loans else previous


def _reassignments(loan_changes: RowChanges, column: str) -> DataFrame:
    """Return (loan_id, column, weight), weighting a loan's old value -1 and its new value 1."""
    return (
        loan_changes.signed()
        .groupBy("loan_id", column)
        .agg(F.sum("sign").alias("weight"))
        .filter(F.col("weight") != 0)
    )


def _get_signed_facts(facts: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the ``facts`` for the given loans, marked as inserts (sign = 1)."""
    loan_ids = loans.select("loan_id").distinct()
    matched_facts = lookup(
        prune(facts, loan_ids, "loan_id"), loan_ids, "loan_id", "left_semi"
    )
    return matched_facts.withColumn("sign", F.lit(1))
