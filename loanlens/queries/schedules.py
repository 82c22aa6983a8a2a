"""Schedule queries: payment allocation, arrears aging, amortization and effective yield."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import aging, allocation, amortization, yields
from loanlens.queries.defaults import AS_OF, THIS_MONTH, TRAILING_YEAR_START
from loanlens.queries.sql_fragments import TODAY, rounded_divide_sql
from loanlens.sources.portfolio import Portfolio


def allocate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each payment to installments, oldest due first (FIFO)."""
    return allocation.allocate_payments(Portfolio.from_folder(spark, folder))


ALLOCATE_PAYMENTS_SQL = """
WITH payments AS (
    SELECT * EXCLUDE (schedule_id), sum(repayment_amount)
        OVER (PARTITION BY loan_id ORDER BY repayment_date, repayment_id) AS paid
    FROM bank_repayments WHERE repayment_amount > 0
), installments AS (
    SELECT *, sum(expected_amount) OVER (PARTITION BY loan_id ORDER BY due_date, schedule_id) AS due
    FROM bank_loan_schedule WHERE expected_amount > 0
)
SELECT * REPLACE (allocated::DECIMAL(18, 2) AS allocated) FROM (
    SELECT repayment_id, schedule_id, loan_id,
        least(paid, due) - greatest(paid - repayment_amount, due - expected_amount) AS allocated,
        (repayment_date - due_date)::INT AS days_after_due
    FROM payments JOIN installments USING (loan_id)
    UNION ALL
    SELECT repayment_id, NULL, loan_id, least(repayment_amount, paid - (
        SELECT coalesce(max(due), 0) FROM installments WHERE loan_id = payments.loan_id
    )), NULL
    FROM payments
) WHERE allocated > 0
"""


def _aging_band_sql(days: str) -> str:
    return f"['current', '1-30', '31-60', '61-90', '>90'][1 + least(({days} + 29) // 30, 4)]"


def _arrears_sql(loan_dates: str) -> str:
    """Build SQL for the arrears of each row in ``loan_dates`` as of its ``checked_on`` date."""
    return f"""(
    SELECT *, coalesce(checked_on - oldest_unpaid, 0)::INT AS days_past_due FROM (
        SELECT *, (
            SELECT min(s.due_date) FROM (
                SELECT *, sum(expected_amount) OVER (PARTITION BY loan_id ORDER BY due_date) AS due
                FROM bank_loan_schedule
            ) s WHERE s.loan_id = p.loan_id AND s.due_date <= checked_on AND due > paid_to_date
        ) AS oldest_unpaid
        FROM (
            SELECT *, (
                SELECT coalesce(sum(repayment_amount), 0) FROM bank_repayments
                WHERE loan_id = l.loan_id AND repayment_date <= checked_on
            ) AS paid_to_date
            FROM {loan_dates} l
        ) p
    )
)"""


def arrears_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arrears and aging band of each active or overdue loan on the as-of date."""
    return aging.arrears_aging(Portfolio.from_folder(spark, folder), AS_OF)


ARREARS_AGING_SQL = f"""
WITH running AS (
    SELECT loan_id, {TODAY} AS checked_on, (
        SELECT coalesce(sum(expected_amount), 0) FROM bank_loan_schedule s
        WHERE s.loan_id = a.loan_id AND s.due_date <= {TODAY}
    ) AS due_to_date
    FROM bank_loan_accounts a WHERE status IN ('active', 'overdue')
)
SELECT loan_id, due_to_date, paid_to_date, greatest(due_to_date - paid_to_date, 0) AS arrears,
    oldest_unpaid, days_past_due, {_aging_band_sql("days_past_due")} AS band
FROM {_arrears_sql("running")}
"""


def delinquency_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly roll rates between aging bands for the trailing twelve months."""
    portfolio = Portfolio.from_folder(spark, folder)
    return aging.delinquency_roll_rates(portfolio, TRAILING_YEAR_START, THIS_MONTH)


DELINQUENCY_ROLL_RATES_SQL = f"""
WITH loan_months AS (
    SELECT *, (DATE '{TRAILING_YEAR_START}' + to_months(unnest(range(12))::INT))::DATE AS first_day
    FROM bank_loan_accounts WHERE status IS DISTINCT FROM 'prepaid'
), checks AS (
    SELECT loan_id, loan_amount, first_day,
        unnest([first_day - 1, last_day(first_day)]) AS checked_on
    FROM loan_months WHERE start_date < first_day AND due_date >= first_day
), moves AS (
    SELECT first_day, loan_amount, arg_min(days_past_due, checked_on) AS was,
        arg_max(days_past_due, checked_on) AS became
    FROM {_arrears_sql("checks")} GROUP BY loan_id, first_day, loan_amount
)
SELECT *, n_loans / sum(n_loans) OVER (PARTITION BY month, from_band) AS roll_rate FROM (
    SELECT strftime(first_day, '%Y-%m') AS month, {_aging_band_sql("was")} AS from_band,
        {_aging_band_sql("became")} AS to_band, count(*) AS n_loans, sum(loan_amount) AS principal
    FROM moves GROUP BY ALL
)
"""


def amortize_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Split each installment into interest and principal."""
    return amortization.amortize_schedule(Portfolio.from_folder(spark, folder))


AMORTIZE_SCHEDULE_SQL = f"""
WITH RECURSIVE turns AS (
    SELECT schedule_id, loan_id, expected_amount, interest_rate,
        row_number() OVER (PARTITION BY loan_id ORDER BY s.due_date, schedule_id) AS turn
    FROM bank_loan_schedule s JOIN bank_loan_accounts USING (loan_id)
), walk AS (
    SELECT NULL::BIGINT AS schedule_id, loan_id, loan_amount AS opening, loan_amount AS interest,
        loan_amount AS closing, 0::BIGINT AS turn
    FROM bank_loan_accounts
    UNION ALL
    SELECT schedule_id, loan_id, balance, charge,
        balance - greatest(least(expected_amount::DECIMAL(20, 2) - charge, balance), 0), turn
    FROM (
        SELECT t.*, w.closing AS balance,
            {rounded_divide_sql("w.closing::DECIMAL(24, 2) * interest_rate", "1200", 18)} AS charge
        FROM walk w JOIN turns t ON t.loan_id = w.loan_id AND t.turn = w.turn + 1
    )
)
SELECT schedule_id, loan_id, opening AS opening_balance, interest,
    (opening - closing)::DECIMAL(18, 2) AS principal, closing AS closing_balance
FROM walk WHERE turn > 0
"""


def loan_effective_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective annual yield of each loan's schedule alongside its nominal rate."""
    return yields.loan_effective_yield(Portfolio.from_folder(spark, folder))
