"""Queries for balance history, dashboard totals and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import balances, estimates
from loanlens.queries.defaults import AS_OF
from loanlens.queries.sql_fragments import AGE_GROUP, INTEREST_ENTRIES, MOVEMENT, TODAY
from loanlens.sources.portfolio import Portfolio


def running_loan_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's closing balance for every day with ledger activity."""
    return balances.running_loan_balance(Portfolio.from_folder(spark, folder))


RUNNING_LOAN_BALANCE_SQL = f"""
SELECT *, sum(net_change) OVER days AS balance, lead(balance_date) OVER days AS next_date
FROM (
    SELECT loan_id, transaction_date AS balance_date, sum({MOVEMENT}) AS net_change
    FROM bank_transactions SEMI JOIN bank_loan_accounts USING (loan_id)
    WHERE transaction_date IS NOT NULL GROUP BY ALL
)
WINDOW days AS (PARTITION BY loan_id ORDER BY balance_date)
"""


def portfolio_daily_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outstanding balance per loan type and calendar day, up to the reporting date."""
    return balances.portfolio_daily_outstanding(
        Portfolio.from_folder(spark, folder), AS_OF
    )


PORTFOLIO_DAILY_OUTSTANDING_SQL = f"""
SELECT loan_type, balance_date + days_later::INT AS balance_date,
    sum(if(days_later = 0, net_change, 0)) AS net_change, sum(balance) AS outstanding,
    count(*) FILTER (balance > 0) AS n_loans_owing
FROM (
    SELECT *, unnest(range(least(next_date, {TODAY} + 1) - balance_date)) AS days_later
    FROM ({RUNNING_LOAN_BALANCE_SQL}) JOIN bank_loan_accounts USING (loan_id)
)
GROUP BY 1, 2
"""


def monthly_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Compare collected and scheduled amounts by loan type and month."""
    return balances.monthly_collections(Portfolio.from_folder(spark, folder))


MONTHLY_COLLECTIONS_SQL = """
SELECT *, sum(scheduled - collected) OVER (PARTITION BY loan_type ORDER BY month) AS cumulative_gap
FROM (
    SELECT loan_type, strftime(dated, '%Y-%m') AS month, sum(due) AS scheduled,
        sum(paid) AS collected, sum(if(is_late, paid, 0)) AS collected_late
    FROM (
        SELECT loan_id, due_date AS dated, expected_amount AS due, 0 AS paid, false AS is_late
        FROM bank_loan_schedule
        UNION ALL SELECT loan_id, repayment_date, 0, repayment_amount, is_late FROM bank_repayments
    ) JOIN bank_loan_accounts USING (loan_id)
    GROUP BY 1, 2
)
"""


def dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exposure and income cube for the dashboard."""
    return balances.dashboard_totals(Portfolio.from_folder(spark, folder), AS_OF)


DASHBOARD_TOTALS_SQL = f"""
SELECT grouping(loan_type, status, age_group)::INT AS rollup_level, loan_type, status, age_group,
    count(*) AS n_loans, count(DISTINCT customer_id) AS n_borrowers, sum(loan_amount) AS principal,
    coalesce(sum(earned), 0) AS interest, coalesce(sum(fined), 0) AS penalties
FROM (
    SELECT *, {AGE_GROUP} AS age_group,
        (SELECT sum(amount) FROM {INTEREST_ENTRIES} WHERE loan_id = l.loan_id) AS earned,
        (SELECT sum(penalty_amount) FROM bank_penalties WHERE loan_id = l.loan_id) AS fined
    FROM bank_loan_accounts l JOIN bank_customers USING (customer_id)
)
GROUP BY CUBE (loan_type, status, age_group) HAVING count(*) > 0
"""


def approx_paying_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct paying customers for each month and its trailing year."""
    return estimates.approx_paying_borrowers(Portfolio.from_folder(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of ledger amounts by loan type and transaction type."""
    return estimates.approx_amount_quantiles(Portfolio.from_folder(spark, folder))
