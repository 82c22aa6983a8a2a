"""Repayment behaviour metrics. A payment with a null is_late flag is neither late nor on time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import (
    month_label,
    truncate_to_month,
    calendar_months_between,
)
from loanlens.functions.lending import PREPAID
from loanlens.functions.money import (
    MEAN_DAYS,
    TOTAL,
    coalesce_zero,
    percent,
    divide_and_round,
    unrounded_percent,
    integer_divide,
)
from loanlens.operators.lateness import (
    MatchMode,
    late_charges_per_loan,
    late_gaps_per_loan,
    linked_gaps_per_loan,
)
from loanlens.operators.rollups import paid_per_loan, sum_by_customer, top_customers
from loanlens.plans.ordered import running_totals
from loanlens.sources.portfolio import Portfolio


def _share_of_paying_loans(book: Portfolio, condition: Column, alias: str) -> DataFrame:
    loans = book.repayments.groupBy("loan_id").agg(
        F.bool_or("is_late").alias("ever_late")
    )
    return loans.agg(percent(F.count_if(condition), F.count("*")).alias(alias))


def pct_on_time_loans(book: Portfolio) -> DataFrame:
    """Among loans with a payment, return the percentage paid on time and never late."""
    return _share_of_paying_loans(book, ~F.col("ever_late"), "pct_on_time_loans")


def pct_loans_with_late(book: Portfolio) -> DataFrame:
    """Among loans with a payment, return the percentage paid late at least once."""
    return _share_of_paying_loans(book, F.col("ever_late"), "pct_loans_with_late")


def most_late_customer(
    book: Portfolio, n: int = 1, count_once: bool = False
) -> DataFrame:
    """Return the top ``n`` customers by late payment count, with the resulting penalties.

    A payment with multiple penalties is counted once per penalty, unless ``count_once`` is set.
    """
    charges = sum_by_customer(
        late_charges_per_loan(book, count_once), book.loans
    ).select(
        "customer_id",
        "late_count",
        F.col("late_penalty").cast(TOTAL).alias("total_penalty_paid"),
    )
    return top_customers(charges, book.customers, n)


def avg_days_late(book: Portfolio, match: MatchMode = "all_due") -> DataFrame:
    """Return the mean delay of late payments relative to their installments, in whole days."""
    mean_days = integer_divide(F.sum("gap_days"), F.sum("n_gaps"))
    return late_gaps_per_loan(book, match).agg(
        mean_days.cast("int").alias("avg_days_late")
    )


def linked_days_late(book: Portfolio) -> DataFrame:
    """Summarize days late per loan, measuring each late payment against its linked installment."""
    mean_days = divide_and_round(F.col("gap_days"), F.col("n_gaps"))
    return (
        linked_gaps_per_loan(book)
        .join(book.loans, "loan_id")
        .select(
            "loan_id",
            "customer_id",
            "n_late",
            F.col("n_gaps").alias("n_measured"),
            mean_days.cast(MEAN_DAYS).alias("avg_days_late"),
            F.col("longest_gap").alias("max_days_late"),
            (coalesce_zero("longest_gap") > 30).alias("over_30_days"),
        )
    )


def prepaid_pct_repaid(book: Portfolio) -> DataFrame:
    """Return the mean percentage of principal repaid on prepaid loans.

    The full amount of each payment counts toward principal.
    """
    pct_repaid = unrounded_percent(F.col("total_paid"), F.col("loan_amount"))
    return (
        book.loans.filter(F.col("status") == PREPAID)
        .join(paid_per_loan(book.repayments), "loan_id")
        .agg(F.avg(pct_repaid).alias("avg_pct_principal_repaid"))
    )


def late_payment_streaks(book: Portfolio) -> DataFrame:
    """Summarize streaks of consecutive late payments per loan: count, longest and current."""
    is_late = F.coalesce("is_late", F.lit(False))
    # Gaps and islands: each non-late payment starts a new run, grouping the late payments after it.
    payments = running_totals(
        book.repayments.select("loan_id", "repayment_date", "repayment_id", "is_late"),
        ["loan_id"],
        ["repayment_date", "repayment_id"],
        run=(~is_late).cast("int"),
    )
    late_date = F.when(is_late, F.col("repayment_date"))
    streaks = payments.groupBy("loan_id", "run").agg(
        F.count(late_date).alias("length"),
        F.min(late_date).alias("streak_start"),
        F.max(late_date).alias("streak_end"),
    )
    longest_then_earliest = F.struct("length", -F.col("run"))
    return (
        streaks.groupBy("loan_id")
        .agg(
            F.count_if(F.col("length") > 0).alias("n_streaks"),
            F.max("length").alias("longest_streak"),
            F.max_by(
                F.struct("streak_start", "streak_end"), longest_then_earliest
            ).alias("dates"),
            F.max_by("length", "run").alias("current_streak"),
        )
        .filter(F.col("n_streaks") > 0)
        .select("loan_id", "n_streaks", "longest_streak", "dates.*", "current_streak")
    )


def vintage_late_curves(book: Portfolio, as_of: datetime) -> DataFrame:
    """Return the percentage of loans ever paid late, by origination month and months on book."""
    as_of_date = F.lit(as_of.date())
    first_late_dates = (
        book.repayments.filter("is_late")
        .groupBy("loan_id")
        .agg(F.min("repayment_date").alias("first_late"))
    )
    months_until_late = calendar_months_between("first_late", "start_date")
    first_late_month = F.when(months_until_late < 0, 0).otherwise(months_until_late)
    cohorts = (
        book.loans.filter(F.col("start_date") <= as_of_date)
        .join(first_late_dates, "loan_id", "left")
        .groupBy(
            truncate_to_month("start_date").alias("cohort"),
            coalesce_zero(first_late_month).alias("month"),
        )
        .agg(F.count("*").alias("loans"), F.count(first_late_month).alias("turned"))
        .groupBy("cohort")
        .agg(
            F.sum("loans").alias("n_loans"),
            F.map_from_entries(F.collect_list(F.struct("month", "turned"))).alias(
                "turned_in"
            ),
        )
    )
    cohort_window = Window.partitionBy("cohort").orderBy("months_on_book")
    newly_late_count = coalesce_zero(F.try_element_at("turned_in", "months_on_book"))
    return (
        cohorts.withColumn(
            "months_on_book",
            F.explode(
                F.sequence(F.lit(0), calendar_months_between(as_of_date, "cohort"))
            ),
        )
        .withColumn("n_ever_late", F.sum(newly_late_count).over(cohort_window))
        .select(
            month_label("cohort").alias("cohort"),
            "months_on_book",
            "n_loans",
            "n_ever_late",
            percent(F.col("n_ever_late"), F.col("n_loans")).alias("pct_ever_late"),
        )
    )
