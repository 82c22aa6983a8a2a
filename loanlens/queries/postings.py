"""Queries for posting payments and penalties, and the business rules triggered on insert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.jobs import payments, penalties, statuses
from loanlens.queries.defaults import AS_OF, create_scratch_warehouse
from loanlens.queries.sql_fragments import ALERT_TEXT, LATE_PAIRS, NOW, POSTING
from loanlens.sources.parquet import read_table
from loanlens.sources.tables import ALERTS, PENALTY_CHANGES, REPAYMENT_FEED, REPAYMENTS


def post_repayments(spark: SparkSession, folder: str) -> DataFrame:
    """Post the feed's valid payments and return the outcome of each payment."""
    feed = read_table(spark, folder, REPAYMENT_FEED)
    report = create_scratch_warehouse(spark, folder).run(
        "post", payments.post_repayments, feed, AS_OF
    )
    return report.drop("old_status")


POST_REPAYMENTS_SQL = f"""
WITH {POSTING}
SELECT repayment_id, loan_id, outcome, if(outcome = 'posted', flagged, NULL) AS is_partial,
    if(outcome = 'posted', posted_status, NULL) AS loan_status
FROM screened LEFT JOIN loans_after_posting USING (loan_id)
"""


def post_repayment_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Post the feed's batches that have no invalid rows and return the outcome of each batch."""
    feed = read_table(spark, folder, REPAYMENT_FEED)
    return create_scratch_warehouse(spark, folder).run(
        "post", payments.post_repayment_batches, feed, AS_OF
    )


POST_REPAYMENT_BATCHES_SQL = f"""
WITH {POSTING}
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (outcome != 'posted') AS n_faulty,
    n_faulty = 0 AS accepted, if(accepted, sum(repayment_amount), 0) AS posted_amount,
    if(accepted, count(*) FILTER (flagged), 0) AS n_partial
FROM screened GROUP BY batch_id
"""


def mark_overdue(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the overdue rule to all stored payments and return each loan's old and new status."""
    return create_scratch_warehouse(spark, folder).run(
        "mark", statuses.mark_overdue_loans, AS_OF
    )


MARK_OVERDUE_SQL = f"""
SELECT *, coalesce(old_status != new_status, false) AS changed FROM (
    SELECT loan_id, status AS old_status,
        if(status IS NOT NULL AND loan_id IN (SELECT loan_id FROM {LATE_PAIRS} WHERE gap > 30),
            'overdue', status) AS new_status
    FROM bank_loan_accounts
)
"""


def flag_partial_repayments(spark: SparkSession, folder: str) -> DataFrame:
    """Flag stored payments below their installment amount as partial and return all payments."""
    warehouse = create_scratch_warehouse(spark, folder)
    flagged = warehouse.run("flag", payments.flag_stored_payments)
    return (
        warehouse.read(REPAYMENTS)
        .select(
            "repayment_id", "loan_id", "schedule_id", "repayment_amount", "is_partial"
        )
        .join(flagged.withColumn("newly_flagged", F.lit(True)), "repayment_id", "left")
        .fillna({"newly_flagged": False})
    )


FLAG_PARTIAL_REPAYMENTS_SQL = """
SELECT repayment_id, r.loan_id, schedule_id, repayment_amount,
    if(repayment_amount < expected_amount, true, r.is_partial) AS is_partial,
    (repayment_amount < expected_amount) IS TRUE AND r.is_partial IS NOT TRUE AS newly_flagged
FROM bank_repayments r LEFT JOIN bank_loan_schedule USING (schedule_id)
"""


def link_unassigned_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Link unassigned stored payments to the nearest installment by due date and return them."""
    report = create_scratch_warehouse(spark, folder).run(
        "link", payments.link_stored_payments
    )
    return report.select(
        "repayment_id", "loan_id", "schedule_id", "days_after_due", "is_partial"
    )


LINK_UNASSIGNED_PAYMENTS_SQL = """
SELECT repayment_id, loan_id, s.schedule_id, (repayment_date - due_date)::INT AS days_after_due,
    if(repayment_amount < expected_amount, true, is_partial) AS is_partial
FROM bank_repayments r LEFT JOIN bank_loan_schedule s USING (loan_id)
WHERE r.schedule_id IS NULL
QUALIFY row_number()
    OVER (PARTITION BY repayment_id ORDER BY abs(days_after_due), due_date, s.schedule_id) = 1
"""


def post_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Post the penalty inserts from the change log and return the outcome of each."""
    change_log = read_table(spark, folder, PENALTY_CHANGES)
    return create_scratch_warehouse(spark, folder).run(
        "post", penalties.post_penalties, change_log, AS_OF
    )


POST_PENALTIES_SQL = f"""
SELECT penalty_id, loan_id, penalty_amount, outcome,
    if(outcome = 'posted' AND penalty_amount::DECIMAL(24, 2) * 10 > loan_amount, {ALERT_TEXT}, NULL)
        AS alert_message
FROM (
    SELECT *, CASE
        WHEN penalty_id IN (SELECT penalty_id FROM bank_penalties) THEN 'already_stored'
        WHEN loan_amount IS NULL THEN 'unknown_loan'
        WHEN repayment_id IS NOT NULL
            AND repayment_id NOT IN (SELECT repayment_id FROM bank_repayments)
            THEN 'unknown_repayment'
        ELSE 'posted'
    END AS outcome
    FROM penalty_changes LEFT JOIN bank_loan_accounts USING (loan_id)
    WHERE op = 'insert'
    QUALIFY row_number() OVER (PARTITION BY penalty_id ORDER BY change_id) = 1
)
"""


def high_penalty_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Create an alert for each stored penalty above 10% of principal and return the alert table."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.run("alert", penalties.alert_on_stored_penalties, AS_OF)
    return warehouse.read(ALERTS).select(
        "penalty_id", "loan_id", "alert_message", "created_at"
    )


HIGH_PENALTY_ALERTS_SQL = f"""
SELECT penalty_id, loan_id, {ALERT_TEXT} AS alert_message, {NOW} AS created_at
FROM bank_penalties JOIN bank_loan_accounts USING (loan_id)
WHERE penalty_amount::DECIMAL(24, 2) * 10 > loan_amount
"""
