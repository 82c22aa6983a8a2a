"""Queries for customer statements, upcoming maturities and recoveries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs import enquiries, loading
from loanlens.operators import recoveries
from loanlens.queries.defaults import AS_OF, create_scratch_warehouse
from loanlens.queries.sql_fragments import INTEREST_ENTRIES, TODAY
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import CUSTOMER_STATEMENTS, LOANS


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Write customer statements with running balances and return the statement lines."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.run("statements", enquiries.write_customer_statements)
    return warehouse.read(CUSTOMER_STATEMENTS)


CUSTOMER_STATEMENTS_SQL = f"""
SELECT customer_id, row_number() OVER so_far AS line_no, lines.* EXCLUDE (rank),
    sum(amount) OVER so_far AS balance
FROM (
    SELECT 1, loan_id, 'loan', loan_id, start_date, loan_amount FROM bank_loan_accounts
    UNION ALL
    SELECT 2, loan_id, 'interest', transaction_id, transaction_date, amount FROM {INTEREST_ENTRIES}
    UNION ALL
    SELECT 3, loan_id, 'penalty', penalty_id, applied_date, penalty_amount FROM bank_penalties
    UNION ALL
    SELECT 4, loan_id, 'payment', repayment_id, repayment_date, -repayment_amount
    FROM bank_repayments
) AS lines(rank, loan_id, kind, source_id, line_date, amount)
JOIN bank_loan_accounts USING (loan_id) SEMI JOIN bank_customers USING (customer_id)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY line_date NULLS LAST, rank, source_id)
"""


def loans_falling_due(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster loans by maturity and return unmatured active or overdue loans with amounts owed."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.run("cluster", loading.write_clustered_tables, [LOANS])
    return enquiries.get_maturing_loans(
        warehouse.snapshot(), AS_OF.date() + timedelta(days=1)
    )


LOANS_FALLING_DUE_SQL = f"""
SELECT loan_id, customer_id, full_name, due_date, date_trunc('week', due_date)::DATE AS due_week,
    coalesce(due, 0) AS total_due, coalesce(paid, 0) AS total_paid,
    total_due - total_paid AS left_to_pay
FROM bank_loan_accounts LEFT JOIN bank_customers USING (customer_id)
LEFT JOIN (SELECT loan_id, sum(expected_amount) AS due FROM bank_loan_schedule GROUP BY 1)
    USING (loan_id)
LEFT JOIN (SELECT loan_id, sum(repayment_amount) AS paid FROM bank_repayments GROUP BY 1)
    USING (loan_id)
WHERE status IN ('active', 'overdue') AND due_date > {TODAY}
"""


def recovery_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative monthly recoveries by loan type and write-off cohort."""
    return recoveries.recovery_curves(Portfolio.from_folder(spark, folder), AS_OF)


RECOVERY_CURVES_SQL = f"""
WITH known AS (
    SELECT *, date_trunc('month', min(resolution_date) FILTER (resolution_type = 'write_off')
        OVER (PARTITION BY loan_id)) AS first_month
    FROM loan_resolutions JOIN bank_loan_accounts USING (loan_id) WHERE resolution_date <= {TODAY}
), monthly AS (
    SELECT *, if(date_diff('month', first_month, resolution_date) <= step, amount, 0) AS counted
    FROM (SELECT *, unnest(generate_series(date_diff('month', first_month, {TODAY}))) AS step
          FROM known)
)
SELECT loan_type, strftime(first_month, '%Y-%m') AS cohort, step::INT AS months_since,
    count(DISTINCT loan_id) AS n_loans,
    sum(if(resolution_type = 'write_off', counted, 0)) AS written_off,
    sum(if(resolution_type = 'recovery', counted, 0)) AS recovered,
    written_off - recovered AS net_loss, recovered / nullif(written_off, 0) AS recovery_rate
FROM monthly GROUP BY 1, 2, 3
"""
