"""Portfolio income metrics. Penalties count as a loss when netted against interest."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.functions.dates import in_year, truncate_to_month
from loanlens.functions.lending import (
    INTEREST,
    MORTGAGE,
    PENALTY,
    PERSONAL,
    has_transaction_type,
)
from loanlens.functions.money import TOTAL, coalesce_zero, percent
from loanlens.operators.rollups import (
    interest_per_loan,
    aggregate_penalties_by,
    top_customers,
)
from loanlens.plans.joins import lookup
from loanlens.sources.portfolio import Portfolio


def interest_collected(book: Portfolio, year: int) -> DataFrame:
    """Sum the interest posted to the ledger in ``year`` as ``total_interest_<year>``."""
    entries = book.ledger.filter(
        has_transaction_type(INTEREST) & in_year("transaction_date", year)
    )
    return entries.agg(F.sum("amount").cast(TOTAL).alias(f"total_interest_{year}"))


def highest_rate_loan(book: Portfolio, n: int = 1) -> DataFrame:
    """Return the top ``n`` loans of any status by nominal rate, breaking ties by lower loan_id."""
    rates = book.loans.select("loan_id", "interest_rate")
    return rates.orderBy(F.desc("interest_rate"), "loan_id").limit(n)


def avg_monthly_interest(book: Portfolio, loan_type: str = PERSONAL) -> DataFrame:
    """Return the mean interest entry for ``loan_type``, weighting each customer-month equally."""
    entries = book.ledger.filter(has_transaction_type(INTEREST)).drop(
        "transaction_type"
    )
    borrowers = book.loans.filter(F.col("loan_type") == loan_type).select(
        "loan_id", "customer_id"
    )
    customer_totals = (
        lookup(entries, borrowers, "loan_id")
        .groupBy("customer_id", truncate_to_month("transaction_date"))
        .agg((F.sum("amount").cast("double") / F.count("*")).alias("monthly_mean"))
        .groupBy("customer_id")
        .agg(
            F.sum("monthly_mean").alias("sum_of_means"), F.count("*").alias("n_months")
        )
    )
    return customer_totals.join(book.customers, "customer_id", "left_semi").agg(
        (F.sum("sum_of_means") / F.sum("n_months")).alias(
            f"avg_monthly_interest_{loan_type}"
        )
    )


def trailing_penalties(book: Portfolio, as_of: datetime, months: int = 12) -> DataFrame:
    """Sum ledger penalties since ``months`` months before ``as_of``, including post-dated ones."""
    start_date = F.add_months(F.lit(as_of.date()), -months)
    entries = book.ledger.filter(
        has_transaction_type(PENALTY) & (F.col("transaction_date") >= start_date)
    )
    return entries.agg(
        F.sum("amount").cast(TOTAL).alias(f"total_penalty_last_{months}_months")
    )


def monthly_net_interest(book: Portfolio) -> DataFrame:
    """Return interest net of penalties for each month with interest entries.

    ``tran_date`` holds the month number.
    """
    interest = (
        book.ledger.filter(has_transaction_type(INTEREST))
        .groupBy(truncate_to_month("transaction_date").alias("month"))
        .agg(F.sum("amount").alias("interest"))
    )
    penalties = book.penalties.groupBy(
        truncate_to_month("applied_date").alias("month")
    ).agg(F.sum("penalty_amount").alias("penalties"))
    return (
        interest.join(penalties, "month", "left")
        .select(
            F.year("month").alias("year"),
            F.month("month").alias("tran_date"),
            (F.col("interest") - coalesce_zero("penalties"))
            .cast(TOTAL)
            .alias("net_interest_income"),
        )
        .orderBy("year", "tran_date")
    )


def interest_margin_by_loan_type(book: Portfolio) -> DataFrame:
    """Return lifetime interest as a percentage of total principal, per loan type with interest."""
    return (
        book.loans.filter(F.col("loan_type").isNotNull())
        .join(interest_per_loan(book.ledger), "loan_id", "left")
        .groupBy("loan_type")
        .agg(
            F.sum("interest").cast(TOTAL).alias("total_interest"),
            F.sum("loan_amount").cast(TOTAL).alias("total_principal"),
        )
        .filter(F.col("total_interest").isNotNull())
        .withColumn(
            "profit_margin_pct",
            percent(F.col("total_interest"), F.col("total_principal")),
        )
    )


def top_customers_by_profit(book: Portfolio, n: int = 5) -> DataFrame:
    """Return the top ``n`` customers by interest net of penalties, among those charged interest."""
    net_profit = F.sum("interest") - coalesce_zero(F.sum("penalties"))
    profits = (
        book.loans.join(interest_per_loan(book.ledger), "loan_id", "left")
        .join(aggregate_penalties_by("loan_id", book.penalties), "loan_id", "left")
        .groupBy("customer_id")
        .agg(net_profit.cast(TOTAL).alias("net_profit"))
        .filter(F.col("net_profit").isNotNull())
    )
    return top_customers(profits, book.customers, n)


def rate_cut_impact(
    book: Portfolio, loan_type: str = MORTGAGE, cut: Decimal = Decimal("0.01")
) -> DataFrame:
    """Estimate the annual interest lost if the rates for ``loan_type`` fell by ``cut``.

    ``pct_loss`` is that loss as a percentage of the loan type's lifetime interest.
    """
    return (
        book.loans.filter(F.col("loan_type") == loan_type)
        .join(interest_per_loan(book.ledger), "loan_id", "left")
        .agg(
            F.sum("interest").cast(TOTAL).alias("total_interest"),
            (F.sum("loan_amount") * cut)
            .cast(DecimalType(38, 4))
            .alias("estimated_interest_loss"),
        )
        .withColumn(
            "pct_loss",
            percent(F.col("estimated_interest_loss"), F.col("total_interest")),
        )
    )
