"""Delinquency aging based on amounts paid versus due, rather than on flags and installment links.

Payments are applied to the oldest installments first (FIFO). A loan is past due from the first due
date on which the cumulative amount due exceeds the total paid.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import month_end, month_label, month_range, month_start
from loanlens.functions.lending import PREPAID, aging_band, is_in_repayment
from loanlens.functions.money import TOTAL, coalesce_zero, sum_where, to_hundredths
from loanlens.operators.rollups import paid_per_loan
from loanlens.sources.portfolio import Portfolio


def _due_by_day(schedule: DataFrame, end_date: date) -> DataFrame:
    """Sum amounts by loan and due date, limiting the running total's window to one row per day."""
    grouped = schedule.filter(F.col("due_date") <= end_date).groupBy(
        "loan_id", "due_date"
    )
    return grouped.agg(F.sum("expected_amount").alias("due"))


def _running_total(amount: Column) -> Column:
    window = Window.partitionBy("loan_id").orderBy("due_date")
    return F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def arrears_aging(portfolio: Portfolio, as_of: datetime) -> DataFrame:
    """Return the arrears, days past due and aging band of each loan in repayment on ``as_of``."""
    as_of_date = as_of.date()
    payment_totals = paid_per_loan(
        portfolio.repayments.filter(F.col("repayment_date") <= as_of_date)
    )
    is_unpaid = F.col("due_so_far") > coalesce_zero("total_paid")
    return (
        portfolio.loans.filter(is_in_repayment())
        .select("loan_id")
        .join(payment_totals, "loan_id", "left")
        .join(_due_by_day(portfolio.schedule, as_of_date), "loan_id", "left")
        .withColumn("due_so_far", _running_total(F.col("due")))
        .groupBy("loan_id")
        .agg(
            coalesce_zero(F.sum("due")).cast(TOTAL).alias("due_to_date"),
            coalesce_zero(F.max("total_paid")).cast(TOTAL).alias("paid_to_date"),
            F.min(F.when(is_unpaid, F.col("due_date"))).alias("oldest_unpaid"),
        )
        .select(
            "loan_id",
            "due_to_date",
            "paid_to_date",
            F.greatest(F.col("due_to_date") - F.col("paid_to_date"), F.lit(0)).alias(
                "arrears"
            ),
            "oldest_unpaid",
            coalesce_zero(F.datediff(F.lit(as_of_date), "oldest_unpaid")).alias(
                "days_past_due"
            ),
        )
        .withColumn("band", aging_band(F.col("days_past_due")))
    )


def days_past_due_on(portfolio: Portfolio, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return (loan_id, days_past_due), with one array element per snapshot date.

    ``snapshot_dates`` must be ascending. Loans with nothing due by the last date are omitted. Each
    table is scanned once, and no installment or payment is duplicated per date.
    """
    payment_date = F.col("repayment_date")
    first_snapshot = F.coalesce(
        *(
            F.when(payment_date <= day, index)
            for index, day in enumerate(snapshot_dates)
        )
    )
    payment_totals = (
        portfolio.repayments.filter(payment_date <= snapshot_dates[-1])
        .groupBy("loan_id", first_snapshot.alias("first_counted"))
        .agg(to_hundredths(F.sum("repayment_amount")).alias("paid"))
        .groupBy("loan_id")
        .agg(
            *(
                sum_where(F.col("first_counted") <= index, "paid").alias(
                    f"paid_{index}"
                )
                for index in range(len(snapshot_dates))
            )
        )
    )
    past_due_exprs = [
        F.max(
            F.when(
                (F.col("due_date") <= day)
                & (F.col("due_so_far") > coalesce_zero(f"paid_{index}")),
                F.datediff(F.lit(day), "due_date"),
            ).otherwise(0)
        )
        for index, day in enumerate(snapshot_dates)
    ]
    return (
        _due_by_day(portfolio.schedule, snapshot_dates[-1])
        .withColumn("due_so_far", _running_total(to_hundredths(F.col("due"))))
        .join(payment_totals, "loan_id", "left")
        .groupBy("loan_id")
        .agg(F.array(*past_due_exprs).alias("days_past_due"))
    )


def delinquency_roll_rates(
    portfolio: Portfolio, first_month: date, last_month: date
) -> DataFrame:
    """Compute monthly roll rates between aging bands for loans within their term.

    Prepaid loans are excluded, because their schedules stay in place after they are settled.
    """
    opening_month = month_start(first_month, -1)
    months = month_range(opening_month, last_month)
    step, month = F.col("step"), F.col("month")
    transitions = (
        portfolio.loans.filter(
            ~F.col("status").eqNullSafe(PREPAID)
            & (F.col("start_date") < months[-1])
            & (F.col("due_date") >= months[1])
        )
        .join(
            days_past_due_on(portfolio, list(map(month_end, months))), "loan_id", "left"
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(months) - 1))))
        .withColumn("month", F.add_months(F.lit(opening_month), step))
        .filter((F.col("start_date") < month) & (F.col("due_date") >= month))
        .groupBy(
            "month",
            aging_band(coalesce_zero(F.get("days_past_due", step - 1))).alias(
                "from_band"
            ),
            aging_band(coalesce_zero(F.get("days_past_due", step))).alias("to_band"),
        )
        .agg(
            F.count("*").alias("n_loans"),
            F.sum("loan_amount").cast(TOTAL).alias("principal"),
        )
    )
    from_band_total = F.sum("n_loans").over(Window.partitionBy("month", "from_band"))
    return transitions.withColumn(
        "roll_rate", F.col("n_loans") / from_band_total
    ).withColumn("month", month_label("month"))
