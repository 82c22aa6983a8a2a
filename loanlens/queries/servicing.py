"""Servicing queries: loan closures, prepayment fees, statements and the month-end close."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs import month_end, servicing
from loanlens.queries.defaults import (
    AS_OF,
    THIS_MONTH,
    TRAILING_YEAR_START,
    create_scratch_warehouse,
)
from loanlens.queries.sql_fragments import POSTING, TODAY, rounded_divide_sql
from loanlens.sources.parquet import read_table
from loanlens.sources.tables import REPAYMENT_FEED


def _loan_total_sql(amount: str, fact_table: str, condition: str = "true") -> str:
    return f"""(
    SELECT coalesce(sum({amount}), 0) FROM {fact_table} f WHERE f.loan_id = l.loan_id AND {condition}
)::DECIMAL(18, 2)"""


_TOTAL_DUE = _loan_total_sql("expected_amount", "bank_loan_schedule")
_TOTAL_PAID = _loan_total_sql("repayment_amount", "bank_repayments")
_FEE = rounded_divide_sql("2 * (loan_amount::DECIMAL(24, 2) - total_paid)", "100", 18)


def close_fully_paid_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Close fully paid loans and return the outcome for every loan."""
    return create_scratch_warehouse(spark, folder).run(
        "close", servicing.close_fully_paid_loans, AS_OF
    )


CLOSE_FULLY_PAID_LOANS_SQL = f"""
SELECT * EXCLUDE (outcome), if(outcome = 'closed', 'closed', old_status) AS new_status, outcome
FROM (
    SELECT *, CASE
        WHEN old_status IN ('closed', 'prepaid') THEN 'already_settled'
        WHEN old_status IS NOT NULL AND total_paid >= total_due THEN 'closed'
        ELSE 'not_fully_paid'
    END AS outcome
    FROM (
        SELECT loan_id, {_TOTAL_DUE} AS total_due, {_TOTAL_PAID} AS total_paid, status AS old_status
        FROM bank_loan_accounts l
    )
)
"""


def apply_prepayment_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Charge a penalty on eligible prepaid loans and return the outcome for every loan."""
    return create_scratch_warehouse(spark, folder).run(
        "charge", servicing.apply_prepayment_penalty, AS_OF
    )


APPLY_PREPAYMENT_PENALTY_SQL = f"""
SELECT loan_id, loan_amount, total_paid, status,
    if(status = 'prepaid' AND loan_amount > total_paid AND due_date > {TODAY}, {_FEE}, NULL)
        AS penalty_amount,
    if(penalty_amount IS NULL, if(status = 'prepaid', 'not_eligible', 'not_prepaid'), 'applied')
        AS outcome
FROM (SELECT *, {_TOTAL_PAID} AS total_paid FROM bank_loan_accounts l)
"""


def _statements_sql(first_month: date, n_months: int) -> str:
    paid_in_month = "date_trunc('month', repayment_date) = first_day"
    booked_in_month = (
        "date_trunc('month', transaction_date) = first_day AND transaction_type ="
    )
    paid_before_month = _loan_total_sql(
        "repayment_amount", "bank_repayments", "repayment_date < first_day"
    )
    return f"""
SELECT *, (opening_balance - repayment + interest + penalty)::DECIMAL(18, 2) AS closing_balance
FROM (
    SELECT loan_id, strftime(first_day, '%Y-%m') AS report_month,
        (loan_amount - {paid_before_month})::DECIMAL(18, 2) AS opening_balance,
        {_loan_total_sql("repayment_amount", "bank_repayments", paid_in_month)} AS repayment,
        {_loan_total_sql("amount", "bank_transactions", booked_in_month + " 'interest'")} AS interest,
        {_loan_total_sql("amount", "bank_transactions", booked_in_month + " 'penalty'")} AS penalty
    FROM (
        SELECT *,
            (DATE '{first_month}' + to_months(unnest(range({n_months}))::INT))::DATE AS first_day
        FROM bank_loan_accounts
    ) l
)
"""


def monthly_loan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write this month's statement for every loan and return the stored statements."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.run("statements", servicing.write_monthly_statements, [THIS_MONTH], AS_OF)
    return servicing.read_statements(warehouse.snapshot(), THIS_MONTH, THIS_MONTH)


MONTHLY_LOAN_REPORT_SQL = _statements_sql(THIS_MONTH, 1)


def monthly_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill statements for the trailing twelve months and return the stored statements."""
    warehouse = create_scratch_warehouse(spark, folder)
    servicing.backfill_monthly_statements(
        warehouse, TRAILING_YEAR_START, THIS_MONTH, AS_OF
    )
    return servicing.read_statements(
        warehouse.snapshot(), TRAILING_YEAR_START, THIS_MONTH
    )


MONTHLY_REPORT_BACKFILL_SQL = _statements_sql(TRAILING_YEAR_START, 12)


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Run the month-end close with the pending payments and return the outcome for each loan."""
    feed = read_table(spark, folder, REPAYMENT_FEED)
    return month_end.month_end_close(
        create_scratch_warehouse(spark, folder), feed, AS_OF
    )


_CHARGED_THIS_MONTH = (
    "transaction_type IN ('interest', 'penalty')"
    f" AND date_trunc('month', transaction_date) = DATE '{THIS_MONTH}'"
)

MONTH_END_CLOSE_SQL = f"""
WITH {POSTING}, payments AS (
    FROM bank_repayments UNION ALL BY NAME FROM posted
), totals AS (
    SELECT *, {_TOTAL_DUE} AS total_due,
        {_loan_total_sql("repayment_amount", "payments")} AS total_paid,
        {_loan_total_sql("repayment_amount", "payments", f"repayment_date <= {TODAY}")} AS paid_so_far,
        {_loan_total_sql("amount", "bank_transactions", _CHARGED_THIS_MONTH)} AS charged
    FROM loans_after_posting l
)
SELECT loan_id, status AS old_status,
    if(posted_status != 'prepaid' AND total_paid >= total_due, 'closed', posted_status)
        AS new_status,
    (status IS DISTINCT FROM posted_status)::INT + (posted_status IS DISTINCT FROM new_status)::INT
        AS n_status_changes,
    if(new_status = 'prepaid' AND due_date > {TODAY} AND loan_amount > total_paid, {_FEE}, NULL)
        AS prepayment_fee,
    (loan_amount - paid_so_far + charged)::DECIMAL(18, 2) AS closing_balance
FROM totals
"""
