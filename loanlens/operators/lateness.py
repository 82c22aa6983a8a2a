"""Per-loan lateness metrics. A gap is the number of days from a due date to a late payment."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.functions.money import coalesce_zero
from loanlens.operators.rollups import aggregate_penalties_by
from loanlens.plans.joins import lookup
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio

# "all_due" measures a late payment against every installment of its loan that was due by then.
# "linked" measures it only against the installment referenced by its schedule_id.
MatchMode = Literal["all_due", "linked"]


def late_gaps_per_loan(book: Portfolio, match: MatchMode = "all_due") -> DataFrame:
    """Return (loan_id, n_gaps, gap_days): the count and sum of late payment gaps per loan."""
    compute_gaps = {"all_due": _gaps_to_all_due, "linked": linked_gaps_per_loan}[match]
    return compute_gaps(book).select("loan_id", "n_gaps", "gap_days")


def _gaps_to_all_due(book: Portfolio) -> DataFrame:
    late_payments = book.repayments.filter("is_late")
    last_late_date = late_payments.agg(F.max("repayment_date")).scalar()
    return total_gaps(
        late_payments,
        book.schedule.filter(F.col("due_date") <= last_late_date),
        "loan_id",
    )


def total_gaps(
    late_payments: DataFrame, schedule: DataFrame, *key_cols: str
) -> DataFrame:
    """Aggregate gaps by the loan key ``key_cols``, without joining payments to installments.

    A payment on day d contributes k * d - s gap days, where k installments were due by then and s
    is the sum of their due days. Both are running totals over at most one row per calendar day.
    """
    due_events = schedule.select(
        *key_cols, F.unix_date("due_date").alias("day"), F.lit(True).alias("due")
    )
    payment_events = late_payments.select(
        *key_cols, F.unix_date("repayment_date").alias("day"), F.lit(True).alias("late")
    )
    daily_counts = (
        union_by_name([due_events, payment_events])
        .groupBy(*key_cols, "day")
        .agg(F.count("due").alias("n_due"), F.count("late").alias("n_late"))
    )
    window = (
        Window.partitionBy(*key_cols)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_late = F.col("n_late").cast(DecimalType(18, 0))
    return (
        daily_counts.withColumns(
            {
                "due_so_far": F.sum("n_due").over(window),
                "due_day_sum": F.sum(F.col("n_due") * F.col("day")).over(window),
            }
        )
        .filter(F.col("n_late") > 0)
        .withColumn(
            "days_each", F.col("due_so_far") * F.col("day") - F.col("due_day_sum")
        )
        .groupBy(*key_cols)
        .agg(
            F.sum(n_late * F.col("due_so_far")).alias("n_gaps"),
            F.sum(n_late * F.col("days_each")).alias("gap_days"),
        )
    )


def linked_gaps_per_loan(book: Portfolio) -> DataFrame:
    """Aggregate gaps to linked installments already due, for each loan with a late payment."""
    late_payments = book.repayments.filter("is_late").select(
        "repayment_id", "loan_id", "repayment_date", "schedule_id"
    )
    due_dates = book.schedule.select("schedule_id", "due_date")
    days_after_due = F.datediff("repayment_date", "due_date")
    gap = F.when(days_after_due >= 0, days_after_due)
    return (
        lookup(late_payments, due_dates, "schedule_id", "left")
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("n_late"),
            F.count(gap).alias("n_gaps"),
            F.sum(gap).alias("gap_days"),
            F.max(gap).alias("longest_gap"),
        )
    )


def late_charges_per_loan(book: Portfolio, count_once: bool) -> DataFrame:
    """Return (loan_id, late_count, late_penalty): late payment counts and their penalty totals.

    Unless ``count_once`` is set, a payment with several penalties is counted once per penalty.
    """
    weight = F.lit(1) if count_once else F.coalesce("n_penalties", F.lit(1))
    return (
        book.repayments.filter("is_late")
        .join(
            aggregate_penalties_by("repayment_id", book.penalties),
            "repayment_id",
            "left",
        )
        .groupBy("loan_id")
        .agg(
            F.sum(weight).alias("late_count"),
            coalesce_zero(F.sum("penalties")).alias("late_penalty"),
        )
    )
