"""Queries that merge change logs and build, refresh and cluster warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs import aggregates, change_logs, loading, statuses
from loanlens.queries.defaults import create_scratch_warehouse
from loanlens.queries.sql_fragments import (
    MERGED_LEDGER,
    MERGED_LOANS,
    MERGED_PENALTIES,
    MOVEMENT,
    STATUS_TRANSITIONS,
)
from loanlens.sources.parquet import read_table
from loanlens.sources.tables import (
    DAILY_BALANCE,
    LEDGER,
    LEDGER_CHANGES,
    LOAN_CHANGES,
    LOANS,
    PENALTY_ANALYSIS,
    PENALTY_CHANGES,
    REPAYMENTS,
)


def audit_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the status history derived from the loan change log and return its entries."""
    change_log = read_table(spark, folder, LOAN_CHANGES)
    return create_scratch_warehouse(spark, folder).run(
        "audit", statuses.audit_loan_log, change_log
    )


AUDIT_STATUS_CHANGES_SQL = f"""
SELECT change_id, loan_id, old_status, new_status, changed_at
FROM {STATUS_TRANSITIONS} WHERE old_status != new_status
"""


def apply_loan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the loan change log and return the loans with their change counts."""
    warehouse = create_scratch_warehouse(spark, folder)
    change_log = read_table(spark, folder, LOAN_CHANGES)
    warehouse.run("merge", change_logs.apply_change_logs, loan_log=change_log)
    return change_logs.loan_change_counts(warehouse.snapshot(), change_log)


APPLY_LOAN_CHANGES_SQL = f"""
SELECT l.* EXCLUDE (last_change_id), count(change_id) AS n_changes,
    count(*) FILTER (old_status != new_status) AS n_status_changes
FROM {MERGED_LOANS} l LEFT JOIN {STATUS_TRANSITIONS} USING (loan_id) GROUP BY ALL
"""


def merge_ledger_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger partitioned by month, merge its change log and return the result."""
    warehouse = create_scratch_warehouse(spark, folder)
    change_log = read_table(spark, folder, LEDGER_CHANGES)
    warehouse.run(
        "store", loading.store_table, LEDGER, read_table(spark, folder, LEDGER)
    )
    warehouse.run("merge", change_logs.apply_change_logs, ledger_log=change_log)
    return change_logs.with_last_change_id(warehouse.snapshot(), LEDGER)


MERGE_LEDGER_CHANGES_SQL = f"SELECT * FROM {MERGED_LEDGER}"


def daily_balance_sql(loans: str, ledger: str) -> str:
    """Build SQL that recomputes the daily balance from the given relations."""
    return f"""
SELECT loan_id, customer_id, transaction_date AS balance_date, sum({MOVEMENT}) AS net_change,
    count(*) AS cnt
FROM {ledger} JOIN {loans} USING (loan_id) GROUP BY ALL
"""


def penalty_analysis_sql(loans: str, penalties: str) -> str:
    """Build SQL that recomputes the monthly penalty totals from the given relations."""
    return f"""
SELECT loan_type, year(applied_date)::INT AS penalty_year,
    month(applied_date)::INT AS penalty_month, sum(penalty_amount) AS total_penalty, count(*) AS cnt
FROM {penalties} JOIN {loans} USING (loan_id) GROUP BY ALL
"""


def daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return each loan's daily net change in principal."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.run("build", aggregates.build_daily_balance)
    return warehouse.read(DAILY_BALANCE)


DAILY_BALANCE_SQL = daily_balance_sql("bank_loan_accounts", "bank_transactions")


def penalty_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the penalty totals by loan type and month."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.run("build", aggregates.build_penalty_analysis)
    return warehouse.read(PENALTY_ANALYSIS)


PENALTY_ANALYSIS_SQL = penalty_analysis_sql("bank_loan_accounts", "bank_penalties")


def refresh_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily balance, refresh it from the loan and ledger change logs and return it."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.run("build", aggregates.build_daily_balance)
    warehouse.run(
        "refresh",
        change_logs.apply_change_logs,
        loan_log=read_table(spark, folder, LOAN_CHANGES),
        ledger_log=read_table(spark, folder, LEDGER_CHANGES),
    )
    return warehouse.read(DAILY_BALANCE)


REFRESH_DAILY_BALANCE_SQL = daily_balance_sql(MERGED_LOANS, MERGED_LEDGER)


def refresh_penalty_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Build penalty totals, refresh them from the loan and penalty change logs and return them."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.run("build", aggregates.build_penalty_analysis)
    warehouse.run(
        "refresh",
        change_logs.apply_change_logs,
        loan_log=read_table(spark, folder, LOAN_CHANGES),
        penalty_log=read_table(spark, folder, PENALTY_CHANGES),
    )
    return warehouse.read(PENALTY_ANALYSIS)


REFRESH_PENALTY_ANALYSIS_SQL = penalty_analysis_sql(MERGED_LOANS, MERGED_PENALTIES)


def replay_change_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all change logs, update history, alerts and aggregates, and return per-loan totals."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.run("build", aggregates.build_aggregates)
    change_tables = LOAN_CHANGES, LEDGER_CHANGES, PENALTY_CHANGES
    logs = (read_table(spark, folder, table) for table in change_tables)
    warehouse.run("replay", change_logs.apply_change_logs, *logs)
    return change_logs.totals_by_loan(warehouse.snapshot())


REPLAY_CHANGE_LOGS_SQL = f"""
WITH alerted AS (
    SELECT DISTINCT change_id, loan_id FROM penalty_changes p
    WHERE op = 'insert' AND penalty_amount::DECIMAL(24, 2) * 10 > coalesce(
        (SELECT arg_max(loan_amount, c.change_id) FROM loan_changes c
         WHERE c.loan_id = p.loan_id AND c.changed_at <= p.changed_at),
        (SELECT loan_amount FROM bank_loan_accounts s WHERE s.loan_id = p.loan_id))
)
SELECT loan_id, loan_amount, status,
    (SELECT count(*) FROM {STATUS_TRANSITIONS} f WHERE f.loan_id = m.loan_id AND old_status != new_status)
        AS n_status_changes,
    (SELECT coalesce(sum({MOVEMENT}), 0) FROM {MERGED_LEDGER} f WHERE f.loan_id = m.loan_id)
        AS balance,
    (SELECT coalesce(sum(penalty_amount), 0) FROM {MERGED_PENALTIES} f WHERE f.loan_id = m.loan_id)
        AS total_penalty,
    (SELECT count(*) FROM alerted f WHERE f.loan_id = m.loan_id) AS n_alerts
FROM {MERGED_LOANS} m
"""


def write_clustered_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the loan, repayment and ledger tables for lookups and return a monthly summary."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.run(
        "cluster", loading.write_clustered_tables, (LOANS, REPAYMENTS, LEDGER)
    )
    return loading.summarize_by_month(warehouse.snapshot().portfolio())


WRITE_CLUSTERED_TABLES_SQL = """
SELECT table_name, category, strftime(dated, '%Y-%m') AS month, count(*) AS n_rows,
    count(DISTINCT loan_id) AS n_loans, sum(amount) AS total_amount
FROM (
    SELECT 'bank_loan_accounts', status, due_date, loan_id, loan_amount FROM bank_loan_accounts
    UNION ALL
    SELECT 'bank_repayments', NULL, repayment_date, loan_id, repayment_amount FROM bank_repayments
    UNION ALL
    SELECT 'bank_transactions', transaction_type, transaction_date, loan_id, amount
    FROM bank_transactions
) AS stored(table_name, category, dated, loan_id, amount)
GROUP BY ALL
"""
