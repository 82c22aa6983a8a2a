"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from loanlens.queries.defaults import AS_OF

NOW = f"TIMESTAMP '{AS_OF}'"
TODAY = f"DATE '{AS_OF.date()}'"
OPEN_LOANS = "(FROM bank_loan_accounts WHERE status != 'closed')"
INTEREST_ENTRIES = "(FROM bank_transactions WHERE transaction_type = 'interest')"
AGE = f"({AS_OF.year} - year(dob))"
AGE_GROUP = (
    f"CASE WHEN {AGE} < 30 THEN '<30' WHEN {AGE} <= 50 THEN '30-50' ELSE '>50' END"
)
MOVEMENT = "amount * CASE transaction_type WHEN 'disbursement' THEN 1 WHEN 'repayment' THEN -1 ELSE 0 END"
ALERT_TEXT = (
    "'Penalty exceeds 10% of loan principal. Penalty: ' || penalty_amount"
    " || ' / Loan principal: ' || loan_amount"
)

# Each late payment joined to every installment of its loan due on or before the payment date.
LATE_PAIRS = """(
    SELECT loan_id, repayment_date - due_date AS gap
    FROM bank_repayments JOIN bank_loan_schedule USING (loan_id)
    WHERE is_late AND due_date <= repayment_date
)"""

# CTEs for the outcome of each feed row and the loan statuses after posting.
POSTING = """
screened AS (
    SELECT f.*,
        CASE
            WHEN repayment_id IN (SELECT repayment_id FROM bank_repayments) THEN 'already_stored'
            WHEN f.loan_id IS NULL OR repayment_date IS NULL OR repayment_amount IS NULL
                THEN 'missing_value'
            WHEN f.loan_id NOT IN (SELECT loan_id FROM bank_loan_accounts) THEN 'unknown_loan'
            WHEN f.schedule_id IS NOT NULL AND s.schedule_id IS NULL THEN 'unknown_schedule'
            ELSE 'posted'
        END AS outcome,
        if(repayment_amount < expected_amount, true, is_partial) AS flagged
    FROM (SELECT DISTINCT * FROM repayment_feed) f
    LEFT JOIN bank_loan_schedule s ON s.schedule_id = f.schedule_id
), posted AS (
    FROM screened WHERE outcome = 'posted'
), loans_after_posting AS (
    SELECT *, if(status IS NOT NULL AND loan_id IN (
        SELECT loan_id FROM posted JOIN bank_loan_schedule USING (loan_id)
        WHERE is_late AND repayment_date - due_date > 30
    ), 'overdue', status) AS posted_status
    FROM bank_loan_accounts
)"""


def rounded_divide_sql(dividend: str, divisor: str, precision: int) -> str:
    """Build SQL to divide and round half away from zero to two decimals, in exact integer math."""
    a, b = (
        f"(({term})::DECIMAL(30, 4) * 10000)::HUGEINT" for term in (dividend, divisor)
    )
    hundredths = f"sign({a}) * sign({b}) * ((200 * abs({a}) + abs({b})) // nullif(2 * abs({b}), 0))"
    return f"TRY_CAST(({hundredths})::DECIMAL(30, 0) * 0.01 AS DECIMAL({precision}, 2))"


def percentage_sql(numerator: str, denominator: str) -> str:
    """Build SQL for ``numerator`` as a rounded percentage of ``denominator``."""
    return rounded_divide_sql(f"100 * ({numerator})", denominator, 5)


def merge_changes_sql(
    table: str, change_log: str, key: str, has_op: bool = True
) -> str:
    """Build SQL to merge ``change_log`` into ``table``, recording each key's ``last_change_id``."""
    op = "op" if has_op else "'upsert'"
    return f"""(
    SELECT * EXCLUDE (op) FROM (
        SELECT *, NULL::BIGINT AS last_change_id, 'stored' AS op FROM {table}
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_id, changed_at{", op" if has_op else ""}),
            change_id AS last_change_id, {op} AS op
        FROM {change_log}
    )
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY last_change_id DESC NULLS LAST) = 1
        AND op != 'delete'
)"""


MERGED_LOANS = merge_changes_sql(
    "bank_loan_accounts", "loan_changes", "loan_id", has_op=False
)
MERGED_LEDGER = merge_changes_sql(
    "bank_transactions", "ledger_changes", "transaction_id"
)
MERGED_PENALTIES = merge_changes_sql("bank_penalties", "penalty_changes", "penalty_id")

# Deduplicated loan changes with the previous status and a flag for changes that create the loan.
STATUS_TRANSITIONS = """(
    SELECT change_id, loan_id, changed_at, c.status AS new_status,
        if(row_number() OVER turns = 1, l.status, lag(c.status) OVER turns) AS old_status,
        row_number() OVER turns = 1 AND l.loan_amount IS NULL AS creates_loan
    FROM (SELECT DISTINCT * FROM loan_changes) c LEFT JOIN bank_loan_accounts l USING (loan_id)
    WINDOW turns AS (PARTITION BY loan_id ORDER BY change_id)
)"""

# Deduplicated loan requests, where doc is the payload if it is a JSON object and null otherwise.
LOAN_REQUESTS = """(
    SELECT DISTINCT intake_id, customer_id,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
            AS doc
    FROM loan_intake
)"""
PLAIN_NUMBER = r"'-?[0-9]+(\.[0-9]+)?'"


def strict_date_sql(text: str) -> str:
    """Build SQL to parse ``text`` strictly as a yyyy-MM-dd date, returning null if invalid."""
    well_formed = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"if({well_formed} AND {text} >= '0001', TRY_CAST({text} AS DATE), NULL)"
