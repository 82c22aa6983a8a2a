"""Queries for risk scores, borrower segments, income forecasts and loss provisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlens.models import credit_loss, forecast, scoring, segments
from loanlens.queries.defaults import AS_OF, LAST_YEAR, THIS_MONTH
from loanlens.queries.sql_fragments import INTEREST_ENTRIES
from loanlens.sources.portfolio import Portfolio

HISTORY_START = date(2019, 1, 1)


def overdue_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score overdue risk at six months on book for loans from the last two full calendar years."""
    portfolio = Portfolio.from_folder(spark, folder)
    return scoring.overdue_risk(
        portfolio, date(LAST_YEAR - 1, 1, 1), date(LAST_YEAR, 12, 31)
    )


def late_payment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict, as of 1 January, each loan's probability of a late payment by midyear."""
    return scoring.late_payment_risk(
        Portfolio.from_folder(spark, folder), date(AS_OF.year, 1, 1)
    )


def borrower_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each borrower to one of five segments."""
    return segments.borrower_segments(Portfolio.from_folder(spark, folder))


def expected_credit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected credit loss provision for each active or overdue loan."""
    return credit_loss.expected_credit_loss(Portfolio.from_folder(spark, folder), AS_OF)


def interest_income_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next six months of interest income by loan type using a linear trend."""
    portfolio = Portfolio.from_folder(spark, folder)
    return forecast.interest_income_forecast(portfolio, HISTORY_START, THIS_MONTH)


_MONTHS_KNOWN = f"(date_diff('month', DATE '{HISTORY_START}', DATE '{THIS_MONTH}') + 1)"

INTEREST_INCOME_FORECAST_SQL = f"""
WITH earned AS (
    SELECT loan_type, date_diff('month', DATE '{HISTORY_START}', transaction_date) AS x, amount
    FROM {INTEREST_ENTRIES} JOIN bank_loan_accounts USING (loan_id)
    WHERE x >= 0 AND x < {_MONTHS_KNOWN}
), series AS (
    SELECT loan_type, x, sum(amount) AS y FROM (
        FROM earned
        UNION ALL SELECT loan_type, unnest(range({_MONTHS_KNOWN})), 0 FROM earned GROUP BY loan_type
    ) GROUP BY ALL
), lines AS (
    SELECT loan_type, regr_intercept(y, x) AS base, regr_slope(y, x) AS monthly_trend,
        unnest(range({_MONTHS_KNOWN}, {_MONTHS_KNOWN} + 6)) AS future
    FROM series GROUP BY loan_type
)
SELECT loan_type, strftime(DATE '{HISTORY_START}' + to_months(future::INT), '%Y-%m') AS month,
    base + monthly_trend * future AS forecast, monthly_trend
FROM lines
"""
