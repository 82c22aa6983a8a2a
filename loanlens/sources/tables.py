"""Definitions of all tables that the library reads or writes."""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from loanlens.functions.lending import ACTIVE
from loanlens.functions.money import MONEY, PERCENT, TOTAL
from loanlens.sources.schema import CURRENT_TIME_DEFAULT, Field, Layout, Table

LONG = LongType()
INTEGER = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Core loan portfolio tables.

CUSTOMERS = Table(
    "bank_customers",
    (
        Field("customer_id", LONG, required=True, unique=True),
        Field("full_name", TEXT, required=True, max_length=200),
        Field("dob", DATE),
        Field("id_card", TEXT, max_length=20, unique=True),
        Field("phone", TEXT, max_length=20),
        Field("email", TEXT, max_length=100),
        Field("created_at", TIMESTAMP, default=CURRENT_TIME_DEFAULT),
    ),
)

LOANS = Table(
    "bank_loan_accounts",
    (
        Field("loan_id", LONG, required=True, unique=True),
        Field("customer_id", LONG, required=True, references=CUSTOMERS.name),
        Field("loan_type", TEXT, max_length=50),
        Field("loan_amount", MONEY, required=True),
        Field("interest_rate", PERCENT, required=True),
        Field("start_date", DATE, required=True),
        Field("due_date", DATE, required=True),
        Field("status", TEXT, max_length=20, default=ACTIVE),
    ),
    Layout(
        "due_date",
        sort_by=("status", "customer_id", "loan_id"),
        bloom_filters=("loan_id",),
    ),
)

_LOAN_FOREIGN_KEY = Field("loan_id", LONG, required=True, references=LOANS.name)

SCHEDULE = Table(
    "bank_loan_schedule",
    (
        Field("schedule_id", LONG, required=True, unique=True),
        _LOAN_FOREIGN_KEY,
        Field("installment_no", INTEGER, required=True),
        Field("due_date", DATE, required=True),
        Field("expected_amount", MONEY, required=True),
    ),
    Layout(
        "due_date", sort_by=("loan_id",), yearly=True, bloom_filters=("schedule_id",)
    ),
)

REPAYMENTS = Table(
    "bank_repayments",
    (
        Field("repayment_id", LONG, required=True, unique=True),
        _LOAN_FOREIGN_KEY,
        Field("repayment_date", DATE, required=True),
        Field("repayment_amount", MONEY, required=True),
        Field("is_late", BOOLEAN, default=False),
        Field("is_partial", BOOLEAN, default=False),
        Field("schedule_id", LONG, references=SCHEDULE.name),
    ),
    Layout("repayment_date", sort_by=("loan_id", "repayment_id")),
)

# The repayments schema before is_partial and schedule_id were added.
LEGACY_REPAYMENTS = Table(REPAYMENTS.name, REPAYMENTS.fields[:5])

PENALTIES = Table(
    "bank_penalties",
    (
        Field("penalty_id", LONG, required=True, unique=True),
        _LOAN_FOREIGN_KEY,
        Field("repayment_id", LONG, references=REPAYMENTS.name),
        Field("penalty_amount", MONEY, required=True),
        Field("penalty_type", TEXT, max_length=50),
        Field("applied_date", DATE, default=CURRENT_TIME_DEFAULT),
    ),
    Layout("applied_date", sort_by=("penalty_id",), yearly=True),
)

LEDGER = Table(
    "bank_transactions",
    (
        Field("transaction_id", LONG, required=True, unique=True),
        _LOAN_FOREIGN_KEY,
        Field("transaction_type", TEXT, max_length=50),
        Field("amount", MONEY, required=True),
        Field("transaction_date", DATE, default=CURRENT_TIME_DEFAULT),
    ),
    Layout(
        "transaction_date",
        sort_by=("transaction_type", "loan_id", "transaction_id"),
        bloom_filters=("transaction_id",),
    ),
)

CORE_TABLES = (CUSTOMERS, LOANS, SCHEDULE, REPAYMENTS, PENALTIES, LEDGER)

# Early settlements, write-offs and recoveries. Only the recovery analysis needs this table.
RESOLUTIONS = Table(
    "loan_resolutions",
    (
        Field("resolution_id", LONG, required=True, unique=True),
        _LOAN_FOREIGN_KEY,
        Field("resolution_type", TEXT, max_length=50),
        Field("amount", MONEY, required=True),
        Field("resolution_date", DATE, required=True),
    ),
)

# Incoming feeds and change logs. Delivery is at-least-once and unordered; rows with the same
# value in the first column are duplicates.

_INTAKE_ID = Field("intake_id", LONG)
_CHANGE_ID = Field("change_id", LONG)
_CHANGED_AT = Field("changed_at", TIMESTAMP, default=CURRENT_TIME_DEFAULT)
_OPERATION = Field("op", TEXT)

CUSTOMER_INTAKE = Table(
    "customer_intake",
    (
        _INTAKE_ID,
        CUSTOMERS.field("full_name"),
        replace(CUSTOMERS.field("dob"), type=TEXT),
        CUSTOMERS.field("id_card"),
        CUSTOMERS.field("phone"),
        CUSTOMERS.field("email"),
    ),
)
LOAN_INTAKE = Table(
    "loan_intake", (_INTAKE_ID, LOANS.field("customer_id"), Field("payload", TEXT))
)
REPAYMENT_FEED = Table(
    "repayment_feed",
    (*REPAYMENTS.fields, Field("batch_id", LONG), Field("sent_at", TIMESTAMP)),
)
LOAN_CHANGES = Table("loan_changes", (_CHANGE_ID, _CHANGED_AT, *LOANS.fields))
LEDGER_CHANGES = Table(
    "ledger_changes", (_CHANGE_ID, _CHANGED_AT, _OPERATION, *LEDGER.fields)
)
PENALTY_CHANGES = Table(
    "penalty_changes", (_CHANGE_ID, _CHANGED_AT, _OPERATION, *PENALTIES.fields)
)

INCOMING_TABLES = (
    CUSTOMER_INTAKE,
    LOAN_INTAKE,
    REPAYMENT_FEED,
    LOAN_CHANGES,
    LEDGER_CHANGES,
    PENALTY_CHANGES,
)

# Job output tables. In the status history and alerts, change_id references the change log entry
# that produced the row, if any.

MONTHLY_SUMMARY = Table(
    "bank_loan_monthly_summary",
    (
        Field("summary_id", LONG, required=True, unique=True),
        _LOAN_FOREIGN_KEY,
        Field("report_month", TEXT, max_length=7),
        Field("opening_balance", MONEY),
        Field("repayment", MONEY),
        Field("interest", MONEY),
        Field("penalty", MONEY),
        Field("closing_balance", MONEY),
        Field("created_at", TIMESTAMP, default=CURRENT_TIME_DEFAULT),
    ),
    Layout("report_month", sort_by=("loan_id",)),
)

STATUS_HISTORY = Table(
    "bank_loan_status_history",
    (
        Field("history_id", LONG, required=True, unique=True),
        Field("loan_id", LONG, required=True),
        Field("old_status", TEXT, max_length=20),
        Field("new_status", TEXT, max_length=20),
        _CHANGED_AT,
        Field("changed_by", TEXT, max_length=100),
        _CHANGE_ID,
    ),
)

ALERTS = Table(
    "bank_alerts",
    (
        Field("alert_id", LONG, required=True, unique=True),
        _LOAN_FOREIGN_KEY,
        Field("penalty_id", LONG, required=True, references=PENALTIES.name),
        Field("alert_message", TEXT, max_length=500),
        Field("created_at", TIMESTAMP, default=CURRENT_TIME_DEFAULT),
        _CHANGE_ID,
    ),
)

DAILY_BALANCE = Table(
    "daily_balance",
    (
        Field("loan_id", LONG),
        Field("customer_id", LONG),
        Field("balance_date", DATE),
        Field("net_change", TOTAL),
        Field("cnt", LONG),
    ),
    Layout("balance_date", sort_by=("loan_id", "balance_date")),
    grouped_by=("loan_id", "balance_date"),
)

PENALTY_ANALYSIS = Table(
    "penalty_analysis",
    (
        Field("loan_type", TEXT),
        Field("penalty_year", INTEGER),
        Field("penalty_month", INTEGER),
        Field("total_penalty", TOTAL),
        Field("cnt", LONG),
    ),
    grouped_by=("loan_type", "penalty_year", "penalty_month"),
)

# Partitioned by valid_to, so open periods share a partition and closed ones need no rewrite.
STATUS_PERIODS = Table(
    "loan_status_periods",
    (
        _CHANGE_ID,
        Field("loan_id", LONG),
        Field("status", TEXT),
        Field("valid_from", TIMESTAMP),
        Field("valid_to", TIMESTAMP),
    ),
    Layout("valid_to", sort_by=("loan_id", "change_id")),
)

CUSTOMER_STATEMENTS = Table(
    "customer_statements",
    (
        Field("customer_id", LONG),
        Field("line_no", LONG),
        Field("loan_id", LONG),
        Field("kind", TEXT),
        Field("source_id", LONG),
        Field("line_date", DATE),
        Field("amount", MONEY),
        Field("balance", TOTAL),
    ),
    grouped_by=("customer_id", "line_no"),
)

OUTPUT_TABLES = (
    CUSTOMER_STATEMENTS,
    MONTHLY_SUMMARY,
    STATUS_HISTORY,
    ALERTS,
    DAILY_BALANCE,
    PENALTY_ANALYSIS,
    STATUS_PERIODS,
)

# Job state tables, used to detect redelivered rows.

_OUTCOME = Field("outcome", TEXT)

CUSTOMER_DECISIONS = Table(
    "customer_intake_decisions",
    (_INTAKE_ID, _OUTCOME, *CUSTOMERS.fields[:4], CUSTOMERS.field("created_at")),
)
LOAN_DECISIONS = Table("loan_intake_decisions", (_INTAKE_ID, _OUTCOME, *LOANS.fields))
# For each streamed payment: the loan's prior status, and whether that commit marked it overdue.
PAYMENT_DECISIONS = Table(
    "repayment_feed_decisions",
    (
        REPAYMENTS.fields[0],
        _OUTCOME,
        Field("commit_number", LONG),
        Field("loan_status", TEXT),
        Field("turned_overdue", BOOLEAN),
    ),
)
# Every loan change received, with the previous status and principal.
LOAN_TRANSITIONS = Table(
    "loan_change_steps",
    (
        _CHANGE_ID,
        LOANS.fields[0],
        _CHANGED_AT,
        Field("old_status", TEXT),
        Field("new_status", TEXT),
        Field("old_amount", MONEY),
        Field("new_amount", MONEY),
    ),
)
MONTH_END_RUNS = Table(
    "month_end_runs",
    (Field("month", TEXT), Field("as_of", TEXT), Field("feed_digest", TEXT)),
)
STATUS_UPDATES = Table("loan_status_updates", (*STATUS_PERIODS.fields[:3], _CHANGED_AT))
STARTING_STATUSES = Table("loan_starting_statuses", STATUS_PERIODS.fields[1:3])

TABLES_BY_NAME = {
    table.name: table for table in (*CORE_TABLES, *INCOMING_TABLES, *OUTPUT_TABLES)
}


def quarantine_of(incoming: Table) -> Table:
    """Return the quarantine table for ``incoming``: raw rejected rows and the rejection reason."""
    return Table(f"{incoming.name}_quarantine", (*incoming.fields, _OUTCOME))


def versions_of(table: Table) -> Table:
    """Return the table that tracks changes applied to each row of ``table``, including deletes."""
    return Table(f"{table.name}_versions", (table.fields[0], _CHANGE_ID))


WAREHOUSE_TABLES = (
    *CORE_TABLES,
    *OUTPUT_TABLES,
    CUSTOMER_DECISIONS,
    LOAN_DECISIONS,
    PAYMENT_DECISIONS,
    LOAN_TRANSITIONS,
    MONTH_END_RUNS,
    STATUS_UPDATES,
    STARTING_STATUSES,
    *map(
        quarantine_of, (CUSTOMER_INTAKE, LOAN_INTAKE, REPAYMENT_FEED, PENALTY_CHANGES)
    ),
    *map(versions_of, (LOANS, LEDGER, PENALTIES)),
)
