"""Portfolio-wide loan servicing: closures, fees, maturities and monthly statements."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import month_start
from loanlens.functions.lending import (
    CLOSED,
    INTEREST,
    PENALTY,
    PREPAID,
    has_transaction_type,
    is_in_repayment,
)
from loanlens.functions.money import (
    MONEY,
    TOTAL,
    from_cents,
    coalesce_zero,
    sum_where,
    to_hundredths,
)
from loanlens.operators.rollups import due_per_loan, paid_per_loan
from loanlens.plans.joins import lookup, prune
from loanlens.plans.lineage import materialize_if_large
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.schema import Table
from loanlens.sources.tables import LOANS

PREPAYMENT_FEE_RATE = Decimal("0.02")


def _select_loans(portfolio: Portfolio, loan_ids: DataFrame | None) -> Portfolio:
    """Filter the portfolio to ``loan_ids``. An unknown ID yields a loan with all-null terms."""
    if loan_ids is None:
        return portfolio
    selected_ids = loan_ids.select("loan_id").distinct()

    def filter_table(table: Table) -> DataFrame:
        pruned = prune(portfolio.table(table), selected_ids, "loan_id")
        return (
            selected_ids.join(pruned, "loan_id", "left") if table is LOANS else pruned
        )

    return Portfolio(filter_table)


def closure_decisions(
    portfolio: Portfolio, loan_ids: DataFrame | None = None
) -> DataFrame:
    """Determine whether payments cover the schedule for all loans, or those in ``loan_ids``.

    Penalties are ignored, and a loan without a schedule has nothing due.
    """
    portfolio = _select_loans(portfolio, loan_ids)
    status = F.col("status")
    total_due = coalesce_zero("total_due").cast(MONEY)
    total_paid = coalesce_zero("total_paid").cast(MONEY)
    is_settled = status.isin(CLOSED, PREPAID)
    should_close = ~is_settled & (total_paid >= total_due)
    return (
        portfolio.loans.join(due_per_loan(portfolio.schedule), "loan_id", "left")
        .join(paid_per_loan(portfolio.repayments), "loan_id", "left")
        .select(
            "loan_id",
            total_due.alias("total_due"),
            total_paid.alias("total_paid"),
            status.alias("old_status"),
            F.when(should_close, CLOSED).otherwise(status).alias("new_status"),
            F.when(should_close, "closed")
            .when(is_settled, "already_settled")
            .otherwise("not_fully_paid")
            .alias("outcome"),
        )
    )


def prepayment_decisions(
    portfolio: Portfolio,
    as_of: datetime,
    loan_ids: DataFrame | None = None,
    fee_rate: Decimal = PREPAYMENT_FEE_RATE,
) -> DataFrame:
    """Determine whether a prepayment fee applies for all loans, or those in ``loan_ids``.

    A prepaid loan that has not reached its due date owes ``fee_rate`` times its unpaid principal.
    """
    portfolio = _select_loans(portfolio, loan_ids)
    total_paid = coalesce_zero("total_paid").cast(MONEY)
    unpaid_principal = F.col("loan_amount") - total_paid
    is_prepaid = F.col("status") == PREPAID
    fee_applies = (
        is_prepaid & (unpaid_principal > 0) & (F.col("due_date") > as_of.date())
    )
    return portfolio.loans.join(
        paid_per_loan(portfolio.repayments), "loan_id", "left"
    ).select(
        "loan_id",
        "loan_amount",
        total_paid.alias("total_paid"),
        "status",
        F.when(fee_applies, F.round(unpaid_principal * fee_rate, 2))
        .cast(MONEY)
        .alias("penalty_amount"),
        F.when(fee_applies, "applied")
        .when(is_prepaid, "not_eligible")
        .otherwise("not_prepaid")
        .alias("outcome"),
    )


def loans_falling_due(
    portfolio: Portfolio, start_date: date, end_date: date
) -> DataFrame:
    """Return loans in repayment that mature in the date range, with due week and unpaid balance."""
    maturing = portfolio.loans.filter(
        is_in_repayment() & F.col("due_date").between(start_date, end_date)
    )
    loans = materialize_if_large(maturing.select("loan_id", "customer_id", "due_date"))
    total_due = coalesce_zero("total_due").cast(TOTAL)
    total_paid = coalesce_zero("total_paid").cast(TOTAL)
    return (
        lookup(
            loans,
            portfolio.customers.select("customer_id", "full_name"),
            "customer_id",
            "left",
        )
        .join(
            due_per_loan(prune(portfolio.schedule, loans, "loan_id")), "loan_id", "left"
        )
        .join(
            paid_per_loan(prune(portfolio.repayments, loans, "loan_id")),
            "loan_id",
            "left",
        )
        .select(
            "loan_id",
            "customer_id",
            "full_name",
            "due_date",
            F.trunc("due_date", "week").alias("due_week"),
            total_due.alias("total_due"),
            total_paid.alias("total_paid"),
            (total_due - total_paid).alias("left_to_pay"),
        )
    )


def monthly_statements(
    loans: DataFrame, repayments: DataFrame, ledger: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Build one statement per loan for the calendar month of each date in ``months``.

    The opening balance is the principal minus all earlier payments. Earlier interest and penalties
    are not carried forward, so it may differ from the previous closing balance. Each table is
    scanned once and aggregated per loan, then exploded to one row per month after the joins.
    Extra columns that the caller added to ``loans`` are passed through.
    """
    periods = sorted({(month_start(day), month_start(day, 1)) for day in months})
    boundaries = sorted({boundary for period in periods for boundary in period})
    paid_on = F.col("repayment_date")
    booked_on = F.col("transaction_date")
    payment_aggs = [
        sum_where(paid_on < boundary, "cents").alias(f"paid_{boundary}")
        for boundary in boundaries
    ]
    charge_aggs = [
        sum_where(
            has_transaction_type(charge_type)
            & (booked_on >= start)
            & (booked_on < end),
            "cents",
        ).alias(f"{charge_type}_{start}")
        for start, end in periods
        for charge_type in (INTEREST, PENALTY)
    ]
    payments = (
        repayments.filter(paid_on < boundaries[-1])
        .withColumn("cents", to_hundredths(F.col("repayment_amount")))
        .groupBy("loan_id")
        .agg(*payment_aggs)
    )
    charges = (
        ledger.filter((booked_on >= boundaries[0]) & (booked_on < boundaries[-1]))
        .filter(has_transaction_type(INTEREST) | has_transaction_type(PENALTY))
        .withColumn("cents", to_hundredths(F.col("amount")))
        .groupBy("loan_id")
        .agg(*charge_aggs)
    )

    def build_statement(start: date, end: date) -> Column:
        opening_balance = to_hundredths(F.col("loan_amount")) - coalesce_zero(
            f"paid_{start}"
        )
        repayment = coalesce_zero(f"paid_{end}") - coalesce_zero(f"paid_{start}")
        interest = coalesce_zero(f"{INTEREST}_{start}")
        penalty = coalesce_zero(f"{PENALTY}_{start}")
        return F.struct(
            F.lit(f"{start:%Y-%m}").alias("report_month"),
            from_cents(opening_balance).alias("opening_balance"),
            from_cents(repayment).alias("repayment"),
            from_cents(interest).alias("interest"),
            from_cents(penalty).alias("penalty"),
            from_cents(opening_balance - repayment + interest + penalty).alias(
                "closing_balance"
            ),
        )

    return (
        loans.join(payments, "loan_id", "left")
        .join(charges, "loan_id", "left")
        .select(
            *loans.columns,
            F.inline(F.array(*(build_statement(*period) for period in periods))),
        )
        .drop(*LOANS.columns[1:])
    )
