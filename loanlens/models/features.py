"""Point-in-time numeric loan features, using only data available on the cutoff date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.lending import BUSINESS, MORTGAGE, PERSONAL
from loanlens.functions.money import coalesce_zero, sum_where

HALF_YEAR_DAYS = 182


def _log(value: Column) -> Column:
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def _clamped_ratio(numerator: Column, denominator: Column, fallback: float) -> Column:
    ratio = F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    ).otherwise(fallback)
    return F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))


def with_history(
    loans: DataFrame, payments: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Add the aggregates used by ``loan_features``. Each input needs a ``cutoff`` column."""
    days_since_payment = F.datediff("cutoff", "repayment_date")
    is_recent = days_since_payment < HALF_YEAR_DAYS
    payment_stats = (
        payments.filter(F.col("repayment_date") <= F.col("cutoff"))
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("n_payments"),
            F.count("is_late").alias("n_flagged"),
            F.count_if("is_late").alias("n_late"),
            F.count_if(is_recent).alias("n_recent"),
            F.count_if(is_recent & F.col("is_late")).alias("n_recent_late"),
            F.sum("repayment_amount").alias("paid"),
            F.min(days_since_payment).alias("days_since_payment"),
        )
    )
    days_until_due = F.datediff("due_date", "cutoff")
    schedule_stats = schedule.groupBy("loan_id").agg(
        sum_where(days_until_due <= 0, "expected_amount").alias("due"),
        sum_where(days_until_due <= -30, "expected_amount").alias("due_a_month_ago"),
        F.count_if(days_until_due.between(1, HALF_YEAR_DAYS)).alias("n_upcoming"),
    )
    return loans.join(payment_stats, "loan_id", "left").join(
        schedule_stats, "loan_id", "left"
    )


def loan_features() -> dict[str, Column]:
    """Return non-null feature expressions for loan terms and repayment history."""
    paid = coalesce_zero("paid")
    due = coalesce_zero("due")
    n_late = coalesce_zero("n_late")
    days_on_book = F.datediff("cutoff", "start_date")
    days_inactive = F.coalesce("days_since_payment", days_on_book)
    return {
        "principal": _log(F.col("loan_amount")),
        "rate": F.col("interest_rate"),
        "term": _log(F.datediff("due_date", "start_date")),
        **{
            name: F.col("loan_type").eqNullSafe(name)
            for name in (PERSONAL, MORTGAGE, BUSINESS)
        },
        "payments": _log(coalesce_zero("n_payments")),
        "ever_late": n_late > 0,
        "late_odds": F.log((n_late + 0.5) / (coalesce_zero("n_flagged") - n_late + 3)),
        "recent_late_share": _clamped_ratio(
            F.col("n_recent_late"), F.col("n_recent"), 0
        ),
        "flagged_share": _clamped_ratio(F.col("n_flagged"), F.col("n_payments"), 1),
        "covered": _clamped_ratio(paid, due, 1),
        "a_month_behind": paid < coalesce_zero("due_a_month_ago"),
        "paid_ahead": _clamped_ratio(paid - due, F.col("loan_amount"), 0),
        "silence": _log(days_inactive),
        "dormant": days_inactive > 90,
        "upcoming": _log(F.least(coalesce_zero("n_upcoming"), F.lit(6))),
    }
