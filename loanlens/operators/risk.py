"""Risk metrics based on the share of principal marked overdue."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.lending import OVERDUE, age_group, is_in_repayment
from loanlens.functions.money import TOTAL, percent, sum_where, unrounded_percent
from loanlens.sources.portfolio import Portfolio


def _overdue_and_total(loans: DataFrame, group_col: str) -> DataFrame:
    return loans.groupBy(group_col).agg(
        sum_where(F.col("status") == OVERDUE, "loan_amount")
        .cast(TOTAL)
        .alias("overdue_amount"),
        F.sum("loan_amount").cast(TOTAL).alias("total_amount"),
    )


def _overdue_percent() -> Column:
    return percent(F.col("overdue_amount"), F.col("total_amount"))


def overdue_ratio(book: Portfolio, as_of: datetime, days: int = 30) -> DataFrame:
    """Return the percentage of principal in repayment overdue more than ``days`` past maturity.

    The result is null, not 0, when no loan exceeds the threshold.
    """
    cutoff = as_of.date() - timedelta(days=days)
    is_at_risk = (F.col("status") == OVERDUE) & (F.col("due_date") < cutoff)
    principal_at_risk = F.sum(F.when(is_at_risk, F.col("loan_amount")))
    return book.loans.filter(is_in_repayment()).agg(
        unrounded_percent(principal_at_risk, F.sum("loan_amount")).alias(
            f"pct_overdue_{days}d"
        )
    )


def overdue_by_age_group(book: Portfolio, as_of: date) -> DataFrame:
    """Compute the overdue share of total originated principal per age group."""
    return (
        _overdue_and_total(book.loans, "customer_id")
        .join(book.customers, "customer_id")
        .groupBy(age_group(as_of).alias("age_group"))
        .agg(*(F.sum(name).alias(name) for name in ("overdue_amount", "total_amount")))
        .withColumn("pct_overdue", _overdue_percent())
    )


def overdue_by_loan_type(book: Portfolio) -> DataFrame:
    """Compute the overdue share of total originated principal per loan type, highest first."""
    return (
        _overdue_and_total(book.loans, "loan_type")
        .withColumn("pct_overdue", _overdue_percent())
        .orderBy(F.desc_nulls_last("pct_overdue"), "loan_type")
    )
