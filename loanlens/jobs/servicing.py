"""Close paid loans, charge prepayment fees and write monthly statements."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import month_end, month_range, month_start
from loanlens.functions.lending import PREPAYMENT_FEE
from loanlens.jobs.penalties import add_penalties
from loanlens.jobs.statuses import set_statuses
from loanlens.jobs.writes import get_max_id, with_unique_ids
from loanlens.operators.rules import status_changed
from loanlens.operators.servicing import (
    PREPAYMENT_FEE_RATE,
    closure_decisions,
    monthly_statements,
    prepayment_decisions,
)
from loanlens.plans.numbering import assign_unique_ids
from loanlens.sources.layout import WriteDistribution
from loanlens.sources.tables import (
    LEDGER,
    LOANS,
    MONTHLY_SUMMARY,
    PENALTIES,
    REPAYMENTS,
)
from loanlens.sources.warehouse import Transaction, Snapshot, Warehouse


def close_fully_paid_loans(
    draft: Transaction, as_of: datetime, loan_ids: DataFrame | None = None
) -> None:
    """Close loans whose payments cover their schedule, and record the decision for each loan."""
    decisions = draft.record(closure_decisions(draft.portfolio(), loan_ids))
    set_statuses(draft, decisions.filter(status_changed()), as_of)


def apply_prepayment_penalty(
    draft: Transaction,
    as_of: datetime,
    loan_ids: DataFrame | None = None,
    rate: Decimal = PREPAYMENT_FEE_RATE,
) -> None:
    """Charge a fee on prepaid loans, at most once per loan per day, and record each decision."""
    as_of_date = as_of.date()
    decisions = draft.record(
        prepayment_decisions(draft.portfolio(), as_of, loan_ids, rate)
    )
    already_charged = (
        draft.read_between(PENALTIES, as_of_date, as_of_date)
        .filter(F.col("penalty_type") == PREPAYMENT_FEE)
        .select("loan_id")
        .distinct()
    )
    fees = (
        decisions.filter(F.col("penalty_amount").isNotNull())
        .join(already_charged, "loan_id", "left_anti")
        .select(
            "loan_id", "penalty_amount", F.lit(PREPAYMENT_FEE).alias("penalty_type")
        )
    )
    penalties = with_unique_ids(
        draft, PENALTIES, PENALTIES.with_defaults(fees, as_of), "loan_id"
    )
    add_penalties(draft, draft.stage(penalties), as_of)


def write_monthly_statements(
    draft: Transaction, months: Sequence[date], as_of: datetime
) -> None:
    """Write every loan's statement for each of ``months``, overwriting only those months."""
    report_months = sorted({f"{month:%Y-%m}" for month in months})
    ledger = draft.read_between(
        LEDGER, month_start(min(months)), month_end(max(months))
    )
    # Reserve a block of ids per loan. This also leaves the loans partitioned by the join key.
    principals = draft.read(LOANS).select("loan_id", "loan_amount")
    loans = assign_unique_ids(principals, "block", "loan_id", after=-1)
    summary_id = (
        get_max_id(draft, MONTHLY_SUMMARY)
        + F.col("block") * len(report_months)
        + F.array_position(F.lit(report_months), F.col("report_month"))
    )
    statements = monthly_statements(loans, draft.read(REPAYMENTS), ledger, months)
    new_rows = MONTHLY_SUMMARY.with_defaults(statements, as_of).withColumn(
        "summary_id", summary_id
    )
    is_replaced = F.col("report_month").isin(report_months)
    draft.rewrite(
        MONTHLY_SUMMARY,
        {MONTHLY_SUMMARY.layout.period_of(month) for month in months},
        lambda existing: existing.filter(~is_replaced).unionByName(
            new_rows.drop("block")
        ),
        WriteDistribution.AS_COMPUTED,
    )


def backfill_monthly_statements(
    warehouse: Warehouse,
    first_month: date,
    last_month: date,
    as_of: datetime,
    months_per_run: int = 6,
) -> None:
    """Backfill statements for the months in the range that have none.

    Each run scans the payments once and commits ``months_per_run`` months. Lower values lose less
    work on interruption; higher values finish sooner.
    """
    existing_periods = warehouse.snapshot().periods(MONTHLY_SUMMARY)
    missing_months = [
        month
        for month in month_range(first_month, last_month)
        if MONTHLY_SUMMARY.layout.period_of(month) not in existing_periods
    ]
    for start in range(0, len(missing_months), months_per_run):
        months = missing_months[start : start + months_per_run]
        run_id = f"backfill/{months[0]:%Y-%m}/{months[-1]:%Y-%m}/{as_of.isoformat()}"
        warehouse.run(run_id, write_monthly_statements, months, as_of)


def read_statements(
    snapshot: Snapshot, first_month: date, last_month: date
) -> DataFrame:
    """Read the statements for a range of months, without summary_id and created_at."""
    df = snapshot.read_between(
        MONTHLY_SUMMARY, month_start(first_month), month_end(last_month)
    )
    return df.drop("summary_id", "created_at")
