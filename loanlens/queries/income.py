"""Queries for interest, penalties and profitability."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import income, measures
from loanlens.queries.defaults import AS_OF, LAST_YEAR
from loanlens.queries.sql_fragments import (
    INTEREST_ENTRIES,
    TODAY,
    percentage_sql,
    rounded_divide_sql,
)
from loanlens.sources.portfolio import Portfolio


def interest_collected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total interest posted to the ledger last year."""
    return income.interest_collected(Portfolio.from_folder(spark, folder), LAST_YEAR)


INTEREST_COLLECTED_SQL = f"""
SELECT sum(amount) FILTER (year(transaction_date) = {LAST_YEAR}) AS total_interest_{LAST_YEAR}
FROM {INTEREST_ENTRIES}
"""


def highest_rate_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loan with the highest nominal interest rate."""
    return income.highest_rate_loan(Portfolio.from_folder(spark, folder))


HIGHEST_RATE_LOAN_SQL = """
SELECT loan_id, interest_rate FROM bank_loan_accounts ORDER BY 2 DESC, loan_id LIMIT 1
"""


def avg_interest_rate_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average interest rate by loan type."""
    return measures.avg_interest_rate_by_loan_type(Portfolio.from_folder(spark, folder))


AVG_INTEREST_RATE_BY_LOAN_TYPE_SQL = f"""
SELECT loan_type, {rounded_divide_sql("sum(interest_rate)", "count(*)", 5)} AS avg_rate
FROM bank_loan_accounts WHERE loan_type IS NOT NULL GROUP BY 1
"""


def avg_monthly_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean interest charge on personal loans, averaged across customer-months."""
    return income.avg_monthly_interest(Portfolio.from_folder(spark, folder))


AVG_MONTHLY_INTEREST_SQL = f"""
SELECT avg(mean) AS avg_monthly_interest_personal FROM (
    SELECT avg(amount) AS mean
    FROM {INTEREST_ENTRIES} JOIN bank_loan_accounts USING (loan_id)
    SEMI JOIN bank_customers USING (customer_id)
    WHERE loan_type = 'personal'
    GROUP BY customer_id, date_trunc('month', transaction_date)
)
"""


def trailing_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total penalties posted to the ledger in the trailing twelve months."""
    return income.trailing_penalties(Portfolio.from_folder(spark, folder), AS_OF)


TRAILING_PENALTIES_SQL = f"""
SELECT sum(amount) FILTER (transaction_date >= {TODAY} - INTERVAL 12 MONTH)
    AS total_penalty_last_12_months
FROM bank_transactions WHERE transaction_type = 'penalty'
"""


def monthly_net_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly interest income net of penalties."""
    return income.monthly_net_interest(Portfolio.from_folder(spark, folder))


MONTHLY_NET_INTEREST_SQL = f"""
SELECT year(m)::INT AS year, month(m)::INT AS tran_date, earned - (
    SELECT coalesce(sum(penalty_amount), 0) FROM bank_penalties
    WHERE date_trunc('month', applied_date) = m
) AS net_interest_income
FROM (
    SELECT date_trunc('month', transaction_date) AS m, sum(amount) AS earned
    FROM {INTEREST_ENTRIES} GROUP BY 1
)
ORDER BY m NULLS FIRST
"""


def interest_margin_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return interest income as a percentage of principal by loan type."""
    return income.interest_margin_by_loan_type(Portfolio.from_folder(spark, folder))


INTEREST_MARGIN_BY_LOAN_TYPE_SQL = f"""
SELECT *, {percentage_sql("total_interest", "total_principal")} AS profit_margin_pct FROM (
    SELECT loan_type, sum(amount) AS total_interest,
        (SELECT sum(loan_amount) FROM bank_loan_accounts WHERE loan_type = l.loan_type)
            AS total_principal
    FROM {INTEREST_ENTRIES} JOIN bank_loan_accounts l USING (loan_id)
    WHERE loan_type IS NOT NULL GROUP BY loan_type
)
"""


def top_customers_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five customers by interest net of penalties."""
    return income.top_customers_by_profit(Portfolio.from_folder(spark, folder))


TOP_CUSTOMERS_BY_PROFIT_SQL = f"""
SELECT customer_id, full_name, sum(amount) AS net_profit
FROM (
    SELECT loan_id, amount, true AS is_interest FROM {INTEREST_ENTRIES}
    UNION ALL SELECT loan_id, -penalty_amount, false FROM bank_penalties
) JOIN bank_loan_accounts USING (loan_id) JOIN bank_customers USING (customer_id)
GROUP BY ALL HAVING bool_or(is_interest) ORDER BY 3 DESC, customer_id LIMIT 5
"""


def rate_cut_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the interest lost by cutting all mortgage rates by one percentage point."""
    return income.rate_cut_impact(Portfolio.from_folder(spark, folder))


RATE_CUT_IMPACT_SQL = f"""
WITH mortgages AS (FROM bank_loan_accounts WHERE loan_type = 'mortgage')
SELECT *, {percentage_sql("estimated_interest_loss", "total_interest")} AS pct_loss FROM (
    SELECT
        (SELECT sum(amount) FROM {INTEREST_ENTRIES} SEMI JOIN mortgages USING (loan_id))
            AS total_interest,
        (SELECT sum(loan_amount) * 0.01 FROM mortgages) AS estimated_interest_loss
)
"""
