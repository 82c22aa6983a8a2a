"""Data quality checks and cross-table reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import anomalies, quality, reconciliation
from loanlens.queries.sql_fragments import INTEREST_ENTRIES, LOAN_REQUESTS, PLAIN_NUMBER
from loanlens.sources import tables
from loanlens.sources.portfolio import Portfolio

_UNION = "\nUNION\n"


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find not-null, length and range violations in incoming rows and tables with text columns."""
    tables_to_check = (
        tables.CUSTOMERS,
        tables.LOANS,
        tables.PENALTIES,
        tables.LEDGER,
        tables.CUSTOMER_INTAKE,
        tables.LOAN_INTAKE,
        tables.REPAYMENT_FEED,
    )
    return quality.check_column_rules(
        Portfolio.from_folder(spark, folder), tables_to_check
    )


def _violations_sql(
    table: str, column: str, rule: str, condition: str, source: str = ""
) -> str:
    return f"""
SELECT '{table}' AS table_name, #1 AS row_id, '{column}' AS column_name, '{rule}' AS rule
FROM {source or table} WHERE {condition}"""


_CONTACT_LIMITS = {"full_name": 200, "id_card": 20, "phone": 20, "email": 100}
_LOAN_LIMITS = {"loan_type": 50, "status": 20}
_LIMITS = {
    "bank_customers": _CONTACT_LIMITS,
    "customer_intake": _CONTACT_LIMITS,
    "bank_loan_accounts": _LOAN_LIMITS,
    "bank_penalties": {"penalty_type": 50},
    "bank_transactions": {"transaction_type": 50},
}
_REQUIRED = {
    "customer_intake": ["full_name"],
    "loan_intake": ["customer_id"],
    "repayment_feed": ["loan_id", "repayment_date", "repayment_amount"],
}

CHECK_COLUMN_RULES_SQL = _UNION.join(
    [
        *(
            _violations_sql(table, column, "not_null", f"{column} IS NULL")
            for table, columns in _REQUIRED.items()
            for column in columns
        ),
        *(
            _violations_sql(table, column, "too_long", f"length({column}) > {limit}")
            for table, limits in _LIMITS.items()
            for column, limit in limits.items()
        ),
        *(
            _violations_sql(
                "loan_intake",
                key,
                "too_long",
                f"length(doc ->> '{key}') > {limit}",
                LOAN_REQUESTS,
            )
            for key, limit in _LOAN_LIMITS.items()
        ),
        *(
            _violations_sql(
                "loan_intake",
                key,
                "out_of_range",
                f"regexp_full_match(doc ->> '{key}', {PLAIN_NUMBER})"
                f" AND coalesce(abs(TRY_CAST(doc ->> '{key}' AS DECIMAL(38, 2))) >= {limit}, true)",
                LOAN_REQUESTS,
            )
            for key, limit in {"loan_amount": 10**16, "interest_rate": 10**3}.items()
        ),
    ]
)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys and ID card numbers across stored and incoming rows."""
    return quality.check_unique_keys(Portfolio.from_folder(spark, folder))


_HOLDERS = {
    "customer_id": ["bank_customers"],
    "id_card": ["bank_customers", "customer_intake"],
    "loan_id": ["bank_loan_accounts"],
    "schedule_id": ["bank_loan_schedule"],
    "repayment_id": ["bank_repayments", "repayment_feed"],
    "penalty_id": ["bank_penalties"],
    "transaction_id": ["bank_transactions"],
}
_KEY_VALUES = " UNION ALL ".join(
    f"SELECT '{key}' AS key_name, {key}::VARCHAR AS key_value, '{table}' AS holder FROM {table}"
    for key, table_names in _HOLDERS.items()
    for table in table_names
)

CHECK_UNIQUE_KEYS_SQL = f"""
SELECT key_name, key_value, count(*) AS n, count(*) FILTER (holder LIKE 'bank%') AS n_stored
FROM ({_KEY_VALUES}) GROUP BY ALL HAVING n > 1
"""


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored and incoming rows whose foreign keys have no stored parent row."""
    return quality.check_foreign_keys(Portfolio.from_folder(spark, folder))


_CHILDREN = {
    ("bank_customers", "customer_id"): "bank_loan_accounts loan_intake loan_changes",
    (
        "bank_loan_accounts",
        "loan_id",
    ): "bank_loan_schedule bank_repayments bank_penalties"
    " bank_transactions repayment_feed ledger_changes penalty_changes",
    ("bank_loan_schedule", "schedule_id"): "bank_repayments repayment_feed",
    ("bank_repayments", "repayment_id"): "bank_penalties penalty_changes",
}

CHECK_FOREIGN_KEYS_SQL = _UNION.join(
    f"""
SELECT '{child}' AS table_name, #1 AS row_id, '{key}' AS column_name, {key} AS missing_value
FROM {child} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent})"""
    for (parent, key), children in _CHILDREN.items()
    for child in children.split()
)


def loan_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find loans that are inconsistent with their schedule, payments or ledger entries."""
    return quality.loan_consistency_audit(Portfolio.from_folder(spark, folder))


_OWN_SCHEDULE = "FROM bank_loan_schedule WHERE loan_id = l.loan_id"
_ISSUES = {
    "no_schedule": f"NOT EXISTS ({_OWN_SCHEDULE})",
    "repeated_installment": f"(SELECT count(*) > count(DISTINCT installment_no) {_OWN_SCHEDULE})",
    "missing_installment": f"""(
        SELECT NOT list_has_all(list(installment_no), generate_series(1, max(installment_no)))
        {_OWN_SCHEDULE})""",
    "foreign_installment": """EXISTS (
        FROM bank_repayments r JOIN bank_loan_schedule s USING (schedule_id)
        WHERE r.loan_id = l.loan_id AND s.loan_id != r.loan_id)""",
    "closed_underpaid": f"""status = 'closed' AND (
        SELECT coalesce(sum(repayment_amount), 0) FROM bank_repayments WHERE loan_id = l.loan_id
    ) < (SELECT coalesce(sum(expected_amount), 0) {_OWN_SCHEDULE})""",
    "disbursement_mismatch": """loan_amount != (
        SELECT coalesce(sum(amount), 0) FROM bank_transactions
        WHERE loan_id = l.loan_id AND transaction_type = 'disbursement')""",
}

LOAN_CONSISTENCY_AUDIT_SQL = _UNION.join(
    f"SELECT loan_id, '{issue}' AS issue FROM bank_loan_accounts l WHERE {condition}"
    for issue, condition in _ISSUES.items()
)


def reconcile_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Find discrepancies between the ledger's penalty entries and the penalty table."""
    return reconciliation.reconcile_penalties(Portfolio.from_folder(spark, folder))


RECONCILE_PENALTIES_SQL = """
WITH charged AS (
    SELECT loan_id, strftime(applied_date, '%Y-%m') AS month, count(*) AS n,
        sum(penalty_amount) AS total
    FROM bank_penalties GROUP BY ALL
), booked AS (
    SELECT loan_id, strftime(transaction_date, '%Y-%m') AS month, count(*) AS n,
        sum(amount) AS total
    FROM bank_transactions WHERE transaction_type = 'penalty' GROUP BY ALL
)
SELECT coalesce(c.loan_id, b.loan_id) AS loan_id, coalesce(c.month, b.month) AS month,
    coalesce(c.n, 0) AS n_penalties, coalesce(c.total, 0) AS penalty_total,
    coalesce(b.n, 0) AS n_entries, coalesce(b.total, 0) AS ledger_total,
    penalty_total - ledger_total AS difference
FROM charged c FULL JOIN booked b ON c.loan_id = b.loan_id AND c.month IS NOT DISTINCT FROM b.month
WHERE n_penalties != n_entries OR difference != 0
"""


def reconcile_repayments(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments without a matching ledger entry, and entries without a matching payment."""
    return reconciliation.reconcile_repayments(Portfolio.from_folder(spark, folder))


RECONCILE_REPAYMENTS_SQL = """
WITH sides AS (
    SELECT *,
        row_number() OVER (PARTITION BY side, loan_id, entry_date, amount ORDER BY row_id) AS turn
    FROM (
        SELECT 'payment' AS side, repayment_id AS row_id, loan_id, repayment_date AS entry_date,
            repayment_amount AS amount
        FROM bank_repayments
        UNION ALL
        SELECT 'ledger', transaction_id, loan_id, transaction_date, amount
        FROM bank_transactions WHERE transaction_type = 'repayment'
    )
), counted AS (
    SELECT *, (
        SELECT count(*) FROM sides o
        WHERE o.side != s.side AND o.loan_id = s.loan_id AND o.entry_date = s.entry_date
            AND o.amount = s.amount
    ) AS partners
    FROM sides s
)
SELECT side, row_id, loan_id, entry_date, amount, if(partners > 0, 'surplus', 'unmatched') AS reason
FROM counted WHERE turn > partners
"""


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find suspected duplicate payments, penalties and ledger entries."""
    return anomalies.double_postings(Portfolio.from_folder(spark, folder))


DOUBLE_POSTINGS_SQL = _UNION.join(
    f"""
SELECT '{table}' AS table_name, first_id, loan_id, {date_col} AS posted_on, {amount_col} AS amount, copies,
    (total - {amount_col})::DECIMAL(38, 2) AS excess
FROM (
    SELECT * EXCLUDE ({key}), min({key}) AS first_id, count(*) AS copies, sum({amount_col}) AS total
    FROM {table} GROUP BY ALL HAVING copies > 1
)"""
    for table, key, date_col, amount_col in (
        ("bank_repayments", "repayment_id", "repayment_date", "repayment_amount"),
        ("bank_penalties", "penalty_id", "applied_date", "penalty_amount"),
        ("bank_transactions", "transaction_id", "transaction_date", "amount"),
    )
)


def implausible_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Find interest entries above the loan's annual interest or 20x its geometric mean entry."""
    return anomalies.implausible_interest(Portfolio.from_folder(spark, folder))


IMPLAUSIBLE_INTEREST_SQL = f"""
SELECT transaction_id, loan_id, amount, transaction_date, most::DECIMAL(38, 2) AS yearly_interest
FROM {INTEREST_ENTRIES} JOIN (
    SELECT loan_id, abs(loan_amount::DECIMAL(24, 2) * interest_rate * 0.01) AS most
    FROM bank_loan_accounts
) USING (loan_id)
QUALIFY abs(amount) > most
    OR abs(amount) > 20 * exp(avg(ln(nullif(abs(amount), 0))) OVER (PARTITION BY loan_id))
"""
