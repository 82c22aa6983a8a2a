"""Post incoming payments, and backfill partial flags and installment links on stored payments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.jobs.statuses import set_statuses
from loanlens.jobs.writes import apply_row_changes, quarantine
from loanlens.operators import allocation, rules
from loanlens.operators.changes import RowChanges
from loanlens.operators.screening import (
    POSTED,
    batch_outcomes,
    reject_invalid_batches,
    validate_payments,
)
from loanlens.plans.concurrency import run_concurrently
from loanlens.plans.joins import lookup, prune
from loanlens.plans.sizing import is_small
from loanlens.sources.tables import REPAYMENT_FEED, REPAYMENTS, SCHEDULE
from loanlens.sources.warehouse import Transaction


def post_repayments(draft: Transaction, feed: DataFrame, as_of: datetime) -> None:
    """Post each valid payment in ``feed`` independently, and record every payment's outcome.

    For posted payments, the result also includes the partial flag and the loan's status before
    (old_status) and after (loan_status) the whole feed is applied.
    """
    validated, schedule = validate_payment_feed(draft, feed)
    newly_overdue = post_validated_payments(draft, validated, schedule, as_of)
    is_posted = F.col("outcome") == POSTED
    draft.record(
        lookup(validated, newly_overdue, "loan_id", "left").select(
            "repayment_id",
            "loan_id",
            "outcome",
            F.when(is_posted, F.col("flagged_partial")).alias("is_partial"),
            F.when(is_posted, F.coalesce("new_status", "loan_status")).alias(
                "loan_status"
            ),
            F.when(is_posted, F.col("loan_status")).alias("old_status"),
        )
    )


def post_repayment_batches(
    draft: Transaction, feed: DataFrame, as_of: datetime
) -> None:
    """Post the batches in ``feed`` whose payments are all valid, and record each batch outcome."""
    validated, schedule = validate_payment_feed(draft, feed)

    def post_batches() -> None:
        post_validated_payments(
            draft, draft.stage(reject_invalid_batches(validated)), schedule, as_of
        )

    run_concurrently(
        draft.spark, post_batches, lambda: draft.record(batch_outcomes(validated))
    )


def validate_payment_feed(
    draft: Transaction, feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the payments with validation outcomes, and a schedule with all relevant installments.

    For a small feed, the stored schedule is scanned only once.
    """
    portfolio = draft.portfolio()
    schedule = portfolio.schedule
    if is_small(feed) and not is_small(schedule):
        schedule = draft.stage(prune(schedule, feed, "schedule_id", "loan_id"))
    return (
        draft.stage(validate_payments(feed, portfolio.with_table(SCHEDULE, schedule))),
        schedule,
    )


def post_validated_payments(
    draft: Transaction, validated: DataFrame, schedule: DataFrame, as_of: datetime
) -> DataFrame:
    """Append valid payments, update loan statuses and quarantine rejected payments.

    Returns (loan_id, new_status) for the loans that became overdue.
    """
    is_posted = F.col("outcome") == POSTED
    posted = validated.filter(is_posted).withColumn(
        "is_partial", F.col("flagged_partial")
    )
    late = posted.filter("is_late")
    loans = late.select("loan_id", F.col("loan_status").alias("status")).distinct()
    schedule = prune(schedule, late, "loan_id")
    newly_overdue = draft.stage(
        rules.mark_overdue(loans, late, schedule)
        .filter("changed")
        .select("loan_id", "new_status")
    )
    run_concurrently(
        draft.spark,
        lambda: set_statuses(draft, newly_overdue, as_of),
        lambda: draft.append(REPAYMENTS, posted),
        lambda: quarantine(draft, REPAYMENT_FEED, validated.filter(~is_posted)),
    )
    return newly_overdue


def flag_stored_payments(draft: Transaction) -> None:
    """Apply the partial-payment rule to all stored payments, and record the newly flagged ids."""
    payments = draft.read_located(REPAYMENTS)
    underpayments = draft.stage(
        rules.unflagged_short_payments(payments, draft.read(SCHEDULE))
    )
    changes = RowChanges(
        underpayments, underpayments.withColumn("is_partial", F.lit(True))
    )
    run_concurrently(
        draft.spark,
        lambda: apply_row_changes(draft, REPAYMENTS, changes),
        lambda: draft.record(underpayments.select("repayment_id")),
    )


def link_stored_payments(draft: Transaction) -> None:
    """Link stored payments with no schedule_id to the nearest installment, and record them."""
    portfolio = draft.portfolio()
    relinked = draft.record(
        allocation.link_unassigned_payments(portfolio.repayments, portfolio.schedule)
    )
    already_linked = portfolio.repayments.filter(F.col("schedule_id").isNotNull())
    draft.replace(REPAYMENTS, already_linked.unionByName(REPAYMENTS.conform(relinked)))
