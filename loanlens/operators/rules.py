"""Business rules applied on write, shared by the batch and streaming jobs."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import timestamp_literal
from loanlens.functions.lending import OVERDUE
from loanlens.plans.joins import lookup

OVERDUE_AFTER_DAYS = 30
ALERT_PERCENT = Decimal(10)
ALERT_MESSAGE = (
    "Penalty exceeds %s%% of loan principal. Penalty: %s / Loan principal: %s"
)


def partial_flag() -> Column:
    """Derive is_partial by comparing a payment to its installment. A set flag is never cleared."""
    is_underpaid = F.col("repayment_amount") < F.col("expected_amount")
    return F.when(is_underpaid, True).otherwise(F.col("is_partial"))


def status_changed() -> Column:
    """Check whether old_status and new_status differ. Changes to or from null are not audited."""
    return F.col("old_status") != F.col("new_status")


def unflagged_short_payments(payments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return ``payments`` that underpay their linked installment and are not yet marked partial."""
    candidates = payments.filter(
        F.isnotnull("schedule_id") & ~F.col("is_partial").eqNullSafe(True)
    )
    return (
        lookup(
            candidates, schedule.select("schedule_id", "expected_amount"), "schedule_id"
        )
        .filter(partial_flag())
        .select(payments.columns)
    )


def mark_overdue(
    loans: DataFrame,
    payments: DataFrame,
    schedule: DataFrame,
    days: int = OVERDUE_AFTER_DAYS,
) -> DataFrame:
    """Return (loan_id, old_status, new_status, changed) for each loan after applying ``payments``.

    A loan with a non-null status, including closed, becomes overdue when a late payment is made
    more than ``days`` after any of its due dates. It is enough to compare its latest late payment
    with its earliest due date.
    """
    late_payments = payments.filter("is_late")
    last_late = late_payments.groupBy("loan_id").agg(
        F.max("repayment_date").alias("paid")
    )
    first_due = schedule.groupBy("loan_id").agg(F.min("due_date").alias("due"))
    overdue_loans = (
        last_late.join(first_due, "loan_id")
        .filter(F.datediff("paid", "due") > days)
        .select("loan_id", F.lit(True).alias("behind"))
    )
    status = F.col("status")
    new_status = F.when(F.col("behind") & status.isNotNull(), OVERDUE).otherwise(status)
    return (
        loans.join(overdue_loans, "loan_id", "left")
        .select("loan_id", status.alias("old_status"), new_status.alias("new_status"))
        .withColumn("changed", status_changed().eqNullSafe(True))
    )


def audit_status_changes(
    before: DataFrame, after: DataFrame, as_of: datetime
) -> DataFrame:
    """Build history rows for status changes between the ``before`` and ``after`` loan snapshots."""
    return (
        before.select("loan_id", F.col("status").alias("old_status"))
        .join(after.select("loan_id", F.col("status").alias("new_status")), "loan_id")
        .filter(status_changed())
        .withColumn("changed_at", timestamp_literal(as_of))
    )


def high_penalty_alerts(
    penalties: DataFrame, loans: DataFrame, threshold_pct: Decimal = ALERT_PERCENT
) -> DataFrame:
    """Return each penalty above ``threshold_pct`` of its loan principal, with an alert message."""
    with_principal = lookup(
        penalties, loans.select("loan_id", "loan_amount"), "loan_id"
    )
    return filter_high_penalties(with_principal, threshold_pct).select(
        *penalties.columns, "alert_message"
    )


def filter_high_penalties(
    penalties: DataFrame, threshold_pct: Decimal = ALERT_PERCENT
) -> DataFrame:
    """Like ``high_penalty_alerts``, for ``penalties`` that already have a loan_amount column."""
    amount = F.col("penalty_amount")
    principal = F.col("loan_amount")
    message = F.format_string(
        ALERT_MESSAGE,
        F.lit(str(threshold_pct)),
        amount.cast("string"),
        principal.cast("string"),
    )
    return penalties.filter(amount * 100 > principal * threshold_pct).withColumn(
        "alert_message", message
    )
