"""Forecast monthly interest income per loan type with a least-squares linear trend."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import (
    month_end,
    month_label,
    month_range,
    calendar_months_between,
)
from loanlens.functions.lending import INTEREST, has_transaction_type
from loanlens.sources.portfolio import Portfolio


def interest_income_forecast(
    portfolio: Portfolio, first_month: date, last_month: date, months_ahead: int = 6
) -> DataFrame:
    """Return the forecast and monthly trend per loan type for the months after ``last_month``.

    A month without entries counts as 0. The fit needs only two sums, of the amounts and of the
    amounts times their centered month index, so no monthly series is built and the ledger is
    pre-aggregated to one row per loan before the join.
    """
    months = month_range(first_month, last_month)
    n = len(months)
    if n < 2:
        raise ValueError("a trend needs at least two months of history")
    # Half-month units make the offset from the midpoint an integer, which keeps the sums exact.
    half_month_offset = 2 * calendar_months_between(
        "transaction_date", F.lit(months[0])
    ) - (n - 1)
    in_history = F.col("transaction_date").between(months[0], month_end(last_month))
    trends = (
        portfolio.ledger.filter(has_transaction_type(INTEREST) & in_history)
        .groupBy("loan_id")
        .agg(
            F.sum("amount").alias("income"),
            F.sum(F.col("amount") * half_month_offset).alias("moment"),
        )
        .join(portfolio.loans, "loan_id")
        .groupBy("loan_type")
        .agg(
            (F.sum("income").cast("double") / n).alias("mean"),
            (F.sum("moment").cast("double") * 6 / (n**3 - n)).alias("monthly_trend"),
        )
    )
    months_from_midpoint = F.col("ahead") + (n - 1) / 2
    return trends.withColumn(
        "ahead", F.explode(F.lit(list(range(1, months_ahead + 1))))
    ).select(
        "loan_type",
        month_label(F.add_months(F.lit(months[-1]), "ahead")).alias("month"),
        (F.col("mean") + F.col("monthly_trend") * months_from_midpoint).alias(
            "forecast"
        ),
        "monthly_trend",
    )
