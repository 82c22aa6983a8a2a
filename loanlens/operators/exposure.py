"""Borrower and exposure metrics. "Outstanding" means the original principal of open loans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.lending import MORTGAGE, PERSONAL, age, is_open
from loanlens.functions.money import TOTAL, integer_divide
from loanlens.operators.rollups import top_customers
from loanlens.sources.portfolio import Portfolio


def _outstanding(alias: str = "total_outstanding_principal") -> Column:
    return F.sum("loan_amount").cast(TOTAL).alias(alias)


def active_borrowers(book: Portfolio) -> DataFrame:
    """Count the distinct customers with an open loan."""
    return book.loans.filter(is_open()).agg(
        F.count_distinct("customer_id").alias("active_borrowers")
    )


def avg_age_by_loan_type(
    book: Portfolio, as_of: date, loan_types: Sequence[str] = (PERSONAL, MORTGAGE)
) -> DataFrame:
    """Return the mean borrower age across the open loans of each type, in whole years."""
    loan_counts = (
        book.loans.filter(is_open() & F.col("loan_type").isin(*loan_types))
        .groupBy("customer_id", "loan_type")
        .agg(F.count("*").alias("n_loans"))
    )
    weighted_age_sum = F.sum(age(as_of) * F.col("n_loans"))
    n_loans_with_age = F.sum(F.when(F.col("dob").isNotNull(), F.col("n_loans")))
    return (
        loan_counts.join(book.customers, "customer_id")
        .groupBy("loan_type")
        .agg(
            integer_divide(weighted_age_sum, n_loans_with_age)
            .cast("int")
            .alias("avg_age")
        )
    )


def top_borrower_by_loan_count(book: Portfolio, n: int = 1) -> DataFrame:
    """Return the top ``n`` customers by open loan count, breaking ties by higher principal."""
    customer_totals = (
        book.loans.filter(is_open())
        .groupBy("customer_id")
        .agg(F.count("*").alias("loan_count"), _outstanding("total_outstanding"))
    )
    return top_customers(customer_totals, book.customers, n)


def total_outstanding(book: Portfolio) -> DataFrame:
    """Sum the principal of all open loans. The total is null if there are none."""
    return book.loans.filter(is_open()).agg(_outstanding())


def outstanding_by_loan_type(book: Portfolio) -> DataFrame:
    """Sum the principal of open loans by loan type."""
    return book.loans.filter(is_open()).groupBy("loan_type").agg(_outstanding())


def top_customers_by_outstanding(book: Portfolio, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by outstanding principal."""
    customer_totals = (
        book.loans.filter(is_open()).groupBy("customer_id").agg(_outstanding())
    )
    return top_customers(customer_totals, book.customers, n)


def exposure_concentration(book: Portfolio) -> DataFrame:
    """Measure the borrower concentration of outstanding principal for each loan type.

    ``herfindahl`` is the Herfindahl-Hirschman index (HHI), the sum of squared borrower shares. Its
    inverse is the number of equally sized borrowers that would give the same concentration.
    """
    exposure = F.col("held").cast("double")
    return (
        book.loans.filter(is_open() & (F.col("loan_amount") > 0))
        .groupBy("loan_type", "customer_id")
        .agg(_outstanding("held"))
        .groupBy("loan_type")
        .agg(
            F.count("*").alias("n_borrowers"),
            F.sum("held").alias("principal"),
            (F.max(exposure) / F.sum(exposure)).alias("largest_share"),
            (F.sum(exposure**2) / F.sum(exposure) ** 2).alias("herfindahl"),
        )
    )
