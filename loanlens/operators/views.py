"""Reporting views: two computed on demand and two materialized for dashboards.

The underlying tables can change after a view is defined, so none uses a data-dependent plan.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.functions.dates import truncate_to_month
from loanlens.functions.lending import (
    OVERDUE,
    is_open,
    principal_movement,
    yearly_interest,
)
from loanlens.functions.money import TOTAL
from loanlens.operators.lateness import late_charges_per_loan
from loanlens.operators.rollups import (
    join_customer_measures,
    aggregate_penalties_by,
    sum_by_customer,
)
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import DAILY_BALANCE, PENALTY_ANALYSIS


def _loan_totals_by_customer(book: Portfolio, count_once: bool) -> DataFrame:
    weight = F.lit(1) if count_once else F.coalesce("n_penalties", F.lit(1))
    open_weight = F.when(is_open(), weight)
    return (
        book.loans.join(
            aggregate_penalties_by("loan_id", book.penalties), "loan_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            F.sum(open_weight * F.col("loan_amount"))
            .cast(TOTAL)
            .alias("total_principal"),
            F.sum(open_weight * yearly_interest())
            .cast(DecimalType(38, 6))
            .alias("total_interest"),
            F.sum("penalties").cast(TOTAL).alias("total_penalty"),
        )
    )


def customer_loan_summary(book: Portfolio, count_once: bool = False) -> DataFrame:
    """Return each customer's open principal, its nominal annual interest, and total penalties.

    A loan with multiple penalties is counted once per penalty unless ``count_once`` is set.
    """
    customer_names = book.customers.select("customer_id", "full_name")
    return join_customer_measures(
        customer_names, _loan_totals_by_customer(book, count_once)
    )


def customer_totals_counted_once(book: Portfolio) -> DataFrame:
    """Return exposure and lateness per customer, counting each loan, payment and penalty once."""
    late_charges = sum_by_customer(
        late_charges_per_loan(book, count_once=True), book.loans
    )
    return join_customer_measures(
        book.customers.select("customer_id"),
        _loan_totals_by_customer(book, count_once=True),
        late_charges,
    )


def overdue_loans(book: Portfolio, as_of: datetime) -> DataFrame:
    """Return loans that are marked overdue or are still open after 00:00 on their due date."""
    as_of_date = as_of.date()
    cutoff_date = (
        as_of_date if as_of.time() > time.min else as_of_date - timedelta(days=1)
    )
    overdue = book.loans.drop("interest_rate").filter(
        (F.col("status") == OVERDUE) | (is_open() & (F.col("due_date") <= cutoff_date))
    )
    return overdue.join(
        book.customers.select("customer_id", "full_name"), "customer_id"
    ).select(
        "loan_id",
        "customer_id",
        "full_name",
        "loan_type",
        "loan_amount",
        "start_date",
        "due_date",
        "status",
        F.datediff(F.lit(as_of_date), "due_date").alias("days_overdue"),
    )


def daily_movements(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by loan and day into (loan_id, balance_date, net_change, cnt)."""
    return ledger.groupBy(
        "loan_id", F.col("transaction_date").alias("balance_date")
    ).agg(
        F.sum(principal_movement()).cast(TOTAL).alias("net_change"),
        F.count("*").alias("cnt"),
    )


def daily_balance(book: Portfolio) -> DataFrame:
    """Return the daily principal change and ledger entry count for each known loan."""
    return DAILY_BALANCE.conform(
        daily_movements(book.ledger).join(book.loans, "loan_id")
    )


def penalty_analysis(book: Portfolio) -> DataFrame:
    """Return the penalty total and count by loan type and month."""
    totals = (
        book.penalties.groupBy(
            "loan_id", truncate_to_month("applied_date").alias("month")
        )
        .agg(F.sum("penalty_amount").alias("amount"), F.count("*").alias("penalties"))
        .join(book.loans, "loan_id")
        .groupBy(
            "loan_type",
            F.year("month").alias("penalty_year"),
            F.month("month").alias("penalty_month"),
        )
        .agg(F.sum("amount").alias("total_penalty"), F.sum("penalties").alias("cnt"))
    )
    return PENALTY_ANALYSIS.conform(totals)
