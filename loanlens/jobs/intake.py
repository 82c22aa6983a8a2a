"""Validate and ingest new customers and loans.

Ingestion is idempotent because the decision for each intake_id is persisted. A request redelivered
in any later run gets the same outcome and id, and inserts no new rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.parsing import parse_date
from loanlens.jobs.aggregates import maintain_aggregates
from loanlens.jobs.writes import filter_new_rows, quarantine, with_sequential_ids
from loanlens.operators.changes import RowChanges
from loanlens.operators.incremental import PortfolioChanges
from loanlens.operators.screening import (
    BOOKED,
    INSERTED,
    validate_customers,
    validate_loan_requests,
)
from loanlens.plans.concurrency import run_concurrently
from loanlens.plans.joins import prune
from loanlens.plans.unions import union_by_name
from loanlens.sources.schema import Table
from loanlens.sources.tables import (
    CUSTOMER_DECISIONS,
    CUSTOMER_INTAKE,
    CUSTOMERS,
    LOAN_DECISIONS,
    LOAN_INTAKE,
    LOANS,
)
from loanlens.sources.warehouse import Transaction


def onboard_customers(draft: Transaction, intake: DataFrame, as_of: datetime) -> None:
    """Append valid ``intake`` rows to the customers table and report each row's outcome."""
    pending_df = _get_pending_intake(draft, CUSTOMER_DECISIONS, intake)
    outcomes_df = draft.stage(validate_customers(pending_df, draft.read(CUSTOMERS)))
    rejected_df = outcomes_df.filter(F.col("outcome") != INSERTED)
    valid_df = outcomes_df.filter(F.col("outcome") == INSERTED).withColumn(
        "dob", parse_date(F.col("dob"))
    )
    new_customers_df = with_sequential_ids(
        draft, CUSTOMERS, CUSTOMERS.with_defaults(valid_df, as_of), ["intake_id"]
    )
    decisions_df = union_by_name([new_customers_df, rejected_df.drop("dob")])
    run_concurrently(
        draft.spark,
        lambda: draft.append(CUSTOMERS, new_customers_df),
        lambda: quarantine(draft, CUSTOMER_INTAKE, rejected_df),
        lambda: _save_and_report_decisions(
            draft, CUSTOMER_DECISIONS, decisions_df, intake
        ),
    )


def book_new_loans(draft: Transaction, intake: DataFrame) -> None:
    """Append valid ``intake`` requests to the loans table and report each request's outcome."""
    pending_df = _get_pending_intake(draft, LOAN_DECISIONS, intake)
    outcomes_df = draft.stage(validate_loan_requests(pending_df, draft.read(CUSTOMERS)))
    rejected_df = outcomes_df.filter(F.col("outcome") != BOOKED)
    new_loans_df = with_sequential_ids(
        draft, LOANS, outcomes_df.filter(F.col("outcome") == BOOKED), ["intake_id"]
    )
    decisions_df = union_by_name(
        [new_loans_df, rejected_df.select("intake_id", "outcome")]
    )
    changes = PortfolioChanges(
        draft.portfolio(), loans=RowChanges.inserting(LOANS.conform(new_loans_df))
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(LOANS, new_loans_df),
        lambda: maintain_aggregates(draft, changes),
        lambda: quarantine(draft, LOAN_INTAKE, rejected_df),
        lambda: _save_and_report_decisions(draft, LOAN_DECISIONS, decisions_df, intake),
    )


def _get_pending_intake(
    draft: Transaction, decisions_table: Table, intake: DataFrame
) -> DataFrame:
    if not draft.has(decisions_table):
        return intake
    deduplicated_df = intake.dropDuplicates(["intake_id"])
    return draft.stage(
        filter_new_rows(draft, decisions_table, deduplicated_df, "intake_id")
    )


def _save_and_report_decisions(
    draft: Transaction, table: Table, decisions_df: DataFrame, intake: DataFrame
) -> None:
    draft.append(table, decisions_df)
    intake_ids_df = intake.select("intake_id").distinct()
    stored_decisions_df = prune(draft.read(table), intake_ids_df, "intake_id")
    draft.record(stored_decisions_df.join(intake_ids_df, "intake_id", "left_semi"))
