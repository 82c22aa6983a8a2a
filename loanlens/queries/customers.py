"""Queries for per-customer metrics and the views and functions exposed to SQL callers."""

from pyspark.sql import DataFrame, SparkSession

from loanlens import sql
from loanlens.functions.lending import LATE_FEE
from loanlens.operators import measures, views
from loanlens.queries.defaults import AS_OF, LAST_YEAR
from loanlens.queries.sql_fragments import (
    INTEREST_ENTRIES,
    LATE_PAIRS,
    TODAY,
    percentage_sql,
    rounded_divide_sql,
)
from loanlens.sources.portfolio import Portfolio


def _customer_subquery_sql(value: str, fact_table: str, condition: str = "true") -> str:
    return f"""coalesce((
    SELECT {value} FROM {fact_table} JOIN bank_loan_accounts l USING (loan_id)
    WHERE l.customer_id = c.customer_id AND {condition}
), 0)"""


def _penalty_total_sql(penalty_type: str) -> str:
    condition = f"penalty_type = '{penalty_type}' AND year(applied_date) = {LAST_YEAR}"
    return (
        _customer_subquery_sql("sum(penalty_amount)", "bank_penalties", condition)
        + "::DECIMAL(18, 2)"
    )


_INTEREST = (
    _customer_subquery_sql(
        "sum(amount)", INTEREST_ENTRIES, f"year(transaction_date) = {LAST_YEAR}"
    )
    + "::DECIMAL(18, 2)"
)
_DAYS_LATE = (
    _customer_subquery_sql(rounded_divide_sql("sum(gap)", "count(*)", 10), LATE_PAIRS)
    + "::DECIMAL(10, 2)"
)
_ON_TIME = (
    _customer_subquery_sql(
        percentage_sql("count(*) FILTER (NOT is_late)", "count(*)"), "bank_repayments"
    )
    + "::DECIMAL(5, 2)"
)


def total_interest_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total interest charged to each customer last year."""
    return measures.total_interest_paid(Portfolio.from_folder(spark, folder), LAST_YEAR)


TOTAL_INTEREST_PAID_SQL = (
    f"SELECT customer_id, {_INTEREST} AS total_interest FROM bank_customers c"
)


def total_penalty_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total late fees charged to each customer last year."""
    return measures.total_penalty_by_type(
        Portfolio.from_folder(spark, folder), LATE_FEE, LAST_YEAR
    )


TOTAL_PENALTY_BY_TYPE_SQL = f"""
SELECT customer_id, {_penalty_total_sql("late_fee")} AS total_penalty FROM bank_customers c
"""


def avg_days_late_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return average days late per customer, over all installments due by each late payment."""
    return measures.avg_days_late_customer(Portfolio.from_folder(spark, folder))


AVG_DAYS_LATE_CUSTOMER_SQL = f"""
SELECT customer_id, {_DAYS_LATE} AS avg_days_late FROM bank_customers c
"""


def repayment_on_time_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's percentage of on-time payments."""
    return measures.repayment_on_time_ratio(Portfolio.from_folder(spark, folder))


REPAYMENT_ON_TIME_RATIO_SQL = f"""
SELECT customer_id, {_ON_TIME} AS on_time_ratio FROM bank_customers c
"""


def customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Register the measures as SQL functions and return all measures for each customer."""
    portfolio = Portfolio.from_folder(spark, folder)
    sql.register_measures(portfolio)
    return measures.customer_scorecard(portfolio, LAST_YEAR)


CUSTOMER_SCORECARD_SQL = f"""
SELECT customer_id, {_INTEREST} AS interest_paid,
    {_penalty_total_sql("late_fee")} AS late_fees, {_penalty_total_sql("prepayment_fee")} AS prepayment_fees,
    {_DAYS_LATE} AS avg_days_late, {_ON_TIME} AS on_time_ratio
FROM bank_customers c
"""


def top_late_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL table function and return last year's top ten customers by late payments."""
    sql.register_top_late_customers(Portfolio.from_folder(spark, folder))
    return spark.sql(f"SELECT * FROM fn_top_late_customers(10, {LAST_YEAR})")


TOP_LATE_CUSTOMERS_SQL = f"""
SELECT customer_id, full_name, count(*) AS late_count
FROM bank_repayments JOIN bank_loan_accounts USING (loan_id) JOIN bank_customers USING (customer_id)
WHERE is_late AND year(repayment_date) = {LAST_YEAR}
GROUP BY ALL ORDER BY 3 DESC, customer_id LIMIT 10
"""


def customer_loan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Register and read the view of principal, interest and penalties per customer."""
    sql.register_customer_loan_summary(Portfolio.from_folder(spark, folder))
    return spark.table("vw_customer_loan_summary")


_OPEN_TOTALS = """
    coalesce(sum(loan_amount) FILTER (status != 'closed'), 0) AS total_principal,
    coalesce(sum(loan_amount::DECIMAL(24, 2) * interest_rate * 0.01) FILTER (status != 'closed'), 0)
        AS total_interest
"""

CUSTOMER_LOAN_SUMMARY_SQL = f"""
SELECT customer_id, full_name, {_OPEN_TOTALS}, coalesce(sum(penalty_amount), 0) AS total_penalty
FROM bank_customers LEFT JOIN bank_loan_accounts USING (customer_id)
LEFT JOIN bank_penalties USING (loan_id)
GROUP BY 1, 2
"""


def customer_totals_counted_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return exposure and late payment totals per customer, avoiding penalty join fan-out."""
    return views.customer_totals_counted_once(Portfolio.from_folder(spark, folder))


_LATE_CHARGES = """(
    SELECT r.loan_id, penalty_amount
    FROM bank_repayments r JOIN bank_penalties USING (repayment_id) WHERE is_late
)"""

CUSTOMER_TOTALS_COUNTED_ONCE_SQL = f"""
SELECT *, {_customer_subquery_sql("sum(penalty_amount)", "bank_penalties")} AS total_penalty,
    {_customer_subquery_sql("count(*)", "bank_repayments", "is_late")} AS late_count,
    {_customer_subquery_sql("sum(penalty_amount)", _LATE_CHARGES)} AS late_penalty
FROM (
    SELECT customer_id, {_OPEN_TOTALS}
    FROM bank_customers LEFT JOIN bank_loan_accounts USING (customer_id) GROUP BY 1
) c
"""


def overdue_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Register and read the view of overdue loans for collections follow-up."""
    sql.register_overdue_loans(Portfolio.from_folder(spark, folder), AS_OF)
    return spark.table("vw_overdue_loans")


OVERDUE_LOANS_SQL = f"""
SELECT loan_id, customer_id, full_name, l.* EXCLUDE (loan_id, customer_id, interest_rate),
    ({TODAY} - due_date)::INT AS days_overdue
FROM bank_loan_accounts l JOIN bank_customers USING (customer_id)
WHERE status = 'overdue' OR (status != 'closed' AND days_overdue >= 0)
"""
