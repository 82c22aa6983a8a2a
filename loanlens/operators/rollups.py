"""Shared rollups: aggregate facts by loan, aggregate loans by customer, and rank customers.

Each level is pre-aggregated before it is joined to the next, so a skewed key (a loan with many
facts or a customer with many loans) enters every join as a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.lending import INTEREST, PENALTY, has_transaction_type
from loanlens.functions.money import coalesce_zero


def interest_per_loan(ledger: DataFrame) -> DataFrame:
    """Return (loan_id, interest) for each loan with an interest entry."""
    entries = ledger.filter(has_transaction_type(INTEREST))
    return entries.groupBy("loan_id").agg(F.sum("amount").alias("interest"))


def income_totals(ledger: DataFrame) -> DataFrame:
    """Sum the ledger's interest and penalties per day (is_daily) and per loan in a single scan."""
    type_col = "transaction_type"
    date_col = "transaction_date"
    return (
        ledger.filter(has_transaction_type(INTEREST) | has_transaction_type(PENALTY))
        .groupingSets(
            [[type_col, date_col], [type_col, "loan_id"]], type_col, date_col, "loan_id"
        )
        .agg(
            F.sum("amount").alias("amount"),
            (F.grouping("loan_id") == 1).alias("is_daily"),
        )
    )


def aggregate_penalties_by(key: str, penalties: DataFrame) -> DataFrame:
    """Return (key, n_penalties, penalties) for each non-null ``key`` (loan_id or repayment_id)."""
    return (
        penalties.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("n_penalties"),
            F.sum("penalty_amount").alias("penalties"),
        )
    )


def paid_per_loan(repayments: DataFrame) -> DataFrame:
    """Return (loan_id, total_paid) for each loan with a payment."""
    return repayments.groupBy("loan_id").agg(
        F.sum("repayment_amount").alias("total_paid")
    )


def due_per_loan(schedule: DataFrame) -> DataFrame:
    """Return (loan_id, total_due) for each loan with an installment."""
    return schedule.groupBy("loan_id").agg(F.sum("expected_amount").alias("total_due"))


def sum_by_customer(
    per_loan: DataFrame, loans: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum the measures in ``per_loan``, grouped by customer and ``group_cols``."""
    measures = [
        name for name in per_loan.columns if name not in ("loan_id", *group_cols)
    ]
    return (
        per_loan.join(loans.select("loan_id", "customer_id"), "loan_id")
        .groupBy("customer_id", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def join_customer_measures(
    customers: DataFrame, *per_customer_dfs: DataFrame
) -> DataFrame:
    """Left join each DataFrame's measures onto ``customers``, filling nulls with 0."""
    result = customers
    for df in per_customer_dfs:
        measures = [field for field in df.schema if field.name != "customer_id"]
        result = result.join(df, "customer_id", "left").withColumns(
            {
                field.name: coalesce_zero(field.name).cast(field.dataType)
                for field in measures
            }
        )
    return result


def top_customers(per_customer: DataFrame, customers: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` known customers, sorted descending by each measure in column order.

    Ties are broken by ascending customer_id.
    """
    measures = [name for name in per_customer.columns if name != "customer_id"]
    return (
        customers.select("customer_id", "full_name")
        .join(per_customer, "customer_id")
        .orderBy(*map(F.desc, measures), "customer_id")
        .limit(n)
    )
