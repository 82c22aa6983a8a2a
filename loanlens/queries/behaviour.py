"""Queries for on-time and late repayment behaviour."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import behaviour
from loanlens.queries.defaults import AS_OF
from loanlens.queries.sql_fragments import (
    LATE_PAIRS,
    TODAY,
    percentage_sql,
    rounded_divide_sql,
)
from loanlens.sources.portfolio import Portfolio

_PAYING_LOANS = """(
    SELECT count(*) FILTER (is_late) AS n_late, count(*) FILTER (NOT is_late) AS n_on_time
    FROM bank_repayments GROUP BY loan_id
)"""


def pct_on_time_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of loans with repayments that have never been paid late."""
    return behaviour.pct_on_time_loans(Portfolio.from_folder(spark, folder))


PCT_ON_TIME_LOANS_SQL = f"""
SELECT {percentage_sql("count(*) FILTER (n_on_time > 0 AND n_late = 0)", "count(*)")}
    AS pct_on_time_loans
FROM {_PAYING_LOANS}
"""


def pct_loans_with_late(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of loans with repayments that have been paid late at least once."""
    return behaviour.pct_loans_with_late(Portfolio.from_folder(spark, folder))


PCT_LOANS_WITH_LATE_SQL = f"""
SELECT {percentage_sql("count(*) FILTER (n_late > 0)", "count(*)")} AS pct_loans_with_late
FROM {_PAYING_LOANS}
"""


def most_late_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer with the most late payments and the penalty total for those payments."""
    return behaviour.most_late_customer(Portfolio.from_folder(spark, folder))


MOST_LATE_CUSTOMER_SQL = """
SELECT customer_id, full_name, count(*) AS late_count,
    coalesce(sum(penalty_amount), 0) AS total_penalty_paid
FROM bank_repayments JOIN bank_loan_accounts USING (loan_id) JOIN bank_customers USING (customer_id)
LEFT JOIN bank_penalties USING (repayment_id)
WHERE is_late GROUP BY ALL ORDER BY 3 DESC, 4 DESC, customer_id LIMIT 1
"""


def avg_days_late(spark: SparkSession, folder: str) -> DataFrame:
    """Return average days late, pairing each late payment with every installment due by then."""
    return behaviour.avg_days_late(Portfolio.from_folder(spark, folder))


AVG_DAYS_LATE_SQL = (
    f"SELECT (sum(gap) // count(*))::INT AS avg_days_late FROM {LATE_PAIRS}"
)


def linked_days_late(spark: SparkSession, folder: str) -> DataFrame:
    """Return days late per loan, measuring each late payment against its linked installment."""
    return behaviour.linked_days_late(Portfolio.from_folder(spark, folder))


LINKED_DAYS_LATE_SQL = f"""
SELECT loan_id, customer_id, count(*) AS n_late, count(gap) AS n_measured,
    {rounded_divide_sql("sum(gap)", "count(gap)", 10)} AS avg_days_late,
    max(gap)::INT AS max_days_late, coalesce(max(gap) > 30, false) AS over_30_days
FROM (
    SELECT r.loan_id, repayment_date - due_date AS gap
    FROM bank_repayments r
    LEFT JOIN bank_loan_schedule s ON s.schedule_id = r.schedule_id AND due_date <= repayment_date
    WHERE is_late
) JOIN bank_loan_accounts USING (loan_id)
GROUP BY 1, 2
"""


def prepaid_pct_repaid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average percentage of principal repaid on prepaid loans."""
    return behaviour.prepaid_pct_repaid(Portfolio.from_folder(spark, folder))


PREPAID_PCT_REPAID_SQL = """
SELECT avg(share) AS avg_pct_principal_repaid FROM (
    SELECT 100 * sum(repayment_amount)::DOUBLE / any_value(loan_amount) AS share
    FROM bank_repayments JOIN bank_loan_accounts USING (loan_id)
    WHERE status = 'prepaid' AND loan_amount != 0 GROUP BY loan_id
)
"""


def late_payment_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest and current streaks of consecutive late payments per loan."""
    return behaviour.late_payment_streaks(Portfolio.from_folder(spark, folder))


LATE_PAYMENT_STREAKS_SQL = """
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY loan_id) AS n_payments,
        row_number() OVER (PARTITION BY loan_id ORDER BY repayment_date, repayment_id) AS turn,
        row_number() OVER (PARTITION BY loan_id, is_late ORDER BY repayment_date, repayment_id)
            AS late_turn
    FROM bank_repayments
), streaks AS (
    SELECT loan_id, count(*) AS n, min(turn) AS first_turn, max(turn) = max(n_payments) AS ongoing,
        min(repayment_date) AS began, max(repayment_date) AS ended
    FROM numbered WHERE is_late GROUP BY loan_id, turn - late_turn
)
SELECT loan_id, count(*) AS n_streaks, max(n) AS longest_streak,
    first(began ORDER BY n DESC, first_turn) AS streak_start,
    first(ended ORDER BY n DESC, first_turn) AS streak_end,
    max(if(ongoing, n, 0)) AS current_streak
FROM streaks GROUP BY loan_id
"""


def vintage_late_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of loans ever paid late, by origination month and months on book."""
    return behaviour.vintage_late_curves(Portfolio.from_folder(spark, folder), AS_OF)


VINTAGE_LATE_CURVES_SQL = f"""
SELECT strftime(start_date, '%Y-%m') AS cohort, months_on_book::INT AS months_on_book,
    count(*) AS n_loans,
    count(*) FILTER (date_diff('month', start_date, first_late) <= months_on_book) AS n_ever_late,
    {percentage_sql("n_ever_late", "n_loans")} AS pct_ever_late
FROM (
    SELECT start_date, unnest(range(date_diff('month', start_date, {TODAY}) + 1)) AS months_on_book,
        (SELECT min(repayment_date) FROM bank_repayments WHERE loan_id = l.loan_id AND is_late)
            AS first_late
    FROM bank_loan_accounts l WHERE start_date <= {TODAY}
)
GROUP BY 1, 2
"""
