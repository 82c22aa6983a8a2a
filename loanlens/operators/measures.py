"""Measures of single customers and loan types, computed for all of them at once.

``loanlens.sql`` offers the same measures as SQL functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import in_year
from loanlens.functions.lending import (
    INTEREST,
    LATE_FEE,
    PREPAYMENT_FEE,
    has_transaction_type,
)
from loanlens.functions.money import (
    MEAN_DAYS,
    MONEY,
    PERCENT,
    percent,
    divide_and_round,
    sum_where,
)
from loanlens.operators.lateness import MatchMode, late_gaps_per_loan, total_gaps
from loanlens.operators.rollups import (
    join_customer_measures,
    interest_per_loan,
    aggregate_penalties_by,
    sum_by_customer,
    top_customers,
)
from loanlens.plans.joins import prune
from loanlens.plans.lineage import materialize_if_large
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import CUSTOMERS, LOANS


def _on_time_counts_per_loan(repayments: DataFrame) -> DataFrame:
    return repayments.groupBy("loan_id").agg(
        F.count_if(~F.col("is_late")).alias("n_on_time"),
        F.count("*").alias("n_payments"),
    )


def _avg_days_late() -> Column:
    mean = divide_and_round(F.sum("gap_days"), F.sum("n_gaps"))
    return mean.cast(MEAN_DAYS).alias("avg_days_late")


def _on_time_ratio() -> Column:
    return percent(F.sum("n_on_time"), F.sum("n_payments")).alias("on_time_ratio")


def _aggregate_per_customer(
    book: Portfolio, per_loan: list[DataFrame], *measures: Column
) -> DataFrame:
    loans = book.loans.select("loan_id", "customer_id")
    for frame in per_loan:
        loans = loans.join(frame, "loan_id", "left")
    measured = loans.groupBy("customer_id").agg(*measures)
    return join_customer_measures(book.customers.select("customer_id"), measured)


def total_interest_paid(book: Portfolio, year: int) -> DataFrame:
    """The interest booked on each customer's loans during ``year``."""
    interest = interest_per_loan(book.ledger.filter(in_year("transaction_date", year)))
    return _aggregate_per_customer(
        book, [interest], F.sum("interest").cast(MONEY).alias("total_interest")
    )


def total_penalty_by_type(book: Portfolio, penalty_type: str, year: int) -> DataFrame:
    """The penalties of one type applied to each customer's loans during ``year``."""
    chosen = (F.col("penalty_type") == penalty_type) & in_year("applied_date", year)
    penalties = aggregate_penalties_by("loan_id", book.penalties.filter(chosen))
    return _aggregate_per_customer(
        book, [penalties], F.sum("penalties").cast(MONEY).alias("total_penalty")
    )


def avg_days_late_customer(book: Portfolio, match: MatchMode = "all_due") -> DataFrame:
    """The mean gap in days between each customer's late payments and their installments."""
    return _aggregate_per_customer(
        book, [late_gaps_per_loan(book, match)], _avg_days_late()
    )


def repayment_on_time_ratio(book: Portfolio) -> DataFrame:
    """The percentage of each customer's payments that is flagged as on time."""
    return _aggregate_per_customer(
        book, [_on_time_counts_per_loan(book.repayments)], _on_time_ratio()
    )


def customer_scorecard(book: Portfolio, year: int) -> DataFrame:
    """All customer measures side by side, sharing one pass over the loans and the customers."""
    penalty_type = F.col("penalty_type")
    fees = (
        book.penalties.filter(in_year("applied_date", year))
        .groupBy("loan_id")
        .agg(
            sum_where(penalty_type == LATE_FEE, "penalty_amount").alias("late_fees"),
            sum_where(penalty_type == PREPAYMENT_FEE, "penalty_amount").alias(
                "prepayment_fees"
            ),
        )
    )
    interest = interest_per_loan(book.ledger.filter(in_year("transaction_date", year)))
    return _aggregate_per_customer(
        book,
        [
            interest,
            fees,
            late_gaps_per_loan(book),
            _on_time_counts_per_loan(book.repayments),
        ],
        F.sum("interest").cast(MONEY).alias("interest_paid"),
        F.sum("late_fees").cast(MONEY).alias("late_fees"),
        F.sum("prepayment_fees").cast(MONEY).alias("prepayment_fees"),
        _avg_days_late(),
        _on_time_ratio(),
    )


def get_customer_scorecard(book: Portfolio, customer_id: int, year: int) -> DataFrame:
    """One customer's row of the scorecard. Their loan ids are found first, to narrow the scans."""
    is_theirs = F.col("customer_id") == customer_id
    loans = materialize_if_large(book.loans.filter(is_theirs))
    theirs = Portfolio(lambda table: prune(book.table(table), loans, "loan_id"))
    theirs = theirs.with_table(LOANS, loans).with_table(
        CUSTOMERS, book.customers.filter(is_theirs)
    )
    return customer_scorecard(theirs, year)


def avg_interest_rate_by_loan_type(book: Portfolio) -> DataFrame:
    """The unweighted mean nominal rate of each loan type, over loans in any status."""
    mean = divide_and_round(
        F.sum(F.col("interest_rate").cast(MONEY)), F.count("interest_rate")
    )
    return (
        book.loans.filter(F.col("loan_type").isNotNull())
        .groupBy("loan_type")
        .agg(mean.cast(PERCENT).alias("avg_rate"))
    )


def top_late_customers(book: Portfolio, n: int, year: int) -> DataFrame:
    """The ``n`` customers with the most late payments during ``year``."""
    late = book.repayments.filter(F.col("is_late") & in_year("repayment_date", year))
    per_loan = late.groupBy("loan_id").agg(F.count("*").alias("late_count"))
    return top_customers(sum_by_customer(per_loan, book.loans), book.customers, n)


# The following give each fact its owner before they aggregate. A filter on customer_id then
# reaches the loans, and only that customer's facts go on.


def yearly_interest_by_customer(book: Portfolio) -> DataFrame:
    """(customer_id, year, amount): the interest booked for each known customer in each year."""
    entries = _join_customer_id(
        book, book.ledger.filter(has_transaction_type(INTEREST))
    )
    yearly = entries.groupBy("customer_id", F.year("transaction_date").alias("year"))
    return yearly.agg(F.sum("amount").alias("amount"))


def yearly_penalties_by_customer(book: Portfolio) -> DataFrame:
    """(customer_id, penalty_type, year, amount): each known customer's penalties."""
    penalties = _join_customer_id(book, book.penalties)
    yearly = penalties.groupBy(
        "customer_id", "penalty_type", F.year("applied_date").alias("year")
    )
    return yearly.agg(F.sum("penalty_amount").alias("amount"))


def days_late_by_customer(book: Portfolio) -> DataFrame:
    """(customer_id, avg_days_late) for each known customer with a late payment."""
    late = _join_customer_id(book, book.repayments.filter("is_late"))
    schedule = _join_customer_id(book, book.schedule)
    per_loan = total_gaps(late, schedule, "customer_id", "loan_id")
    return per_loan.groupBy("customer_id").agg(_avg_days_late())


def on_time_ratio_by_customer(book: Portfolio) -> DataFrame:
    """(customer_id, on_time_ratio) for each known customer with a payment."""
    ratio = percent(F.count_if(~F.col("is_late")), F.count("*")).alias("on_time_ratio")
    return _join_customer_id(book, book.repayments).groupBy("customer_id").agg(ratio)


def _join_customer_id(book: Portfolio, facts: DataFrame) -> DataFrame:
    loans = book.loans.select("loan_id", "customer_id")
    return facts.join(loans.join(book.customers, "customer_id", "left_semi"), "loan_id")
