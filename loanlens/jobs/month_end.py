"""Month-end close: runs four servicing jobs in sequence, each in its own transaction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.money import coalesce_zero
from loanlens.jobs.payments import post_repayments
from loanlens.jobs.servicing import (
    apply_prepayment_penalty,
    close_fully_paid_loans,
    read_statements,
    write_monthly_statements,
)
from loanlens.operators.profile import compute_digest
from loanlens.operators.rules import status_changed
from loanlens.sources.tables import MONTH_END_RUNS
from loanlens.sources.warehouse import Warehouse


def month_end_close(
    warehouse: Warehouse, feed: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Post ``feed``, close paid loans, charge prepayment fees and write the month's statements.

    Each month is closed once, using the ``as_of`` and feed of the first call. Later calls resume
    after the last committed stage, and raise ValueError if the feed has changed. If ``as_of`` is
    omitted, the latest run is reused when it is incomplete or had the same non-empty feed;
    otherwise the current month is used. Returns a per-loan summary of the whole run.
    """
    as_of = _start_or_resume_run(warehouse, feed, as_of)
    run_name = _run_name(f"{as_of:%Y-%m}")
    as_of_date = as_of.date()
    payments = warehouse.run(f"{run_name}/payments", post_repayments, feed, as_of)
    closures = warehouse.run(f"{run_name}/closures", close_fully_paid_loans, as_of)
    fees = warehouse.run(f"{run_name}/fees", apply_prepayment_penalty, as_of)
    warehouse.run(
        f"{run_name}/statements", write_monthly_statements, [as_of_date], as_of
    )

    newly_overdue = (
        payments.filter(F.col("old_status") != F.col("loan_status"))
        .select("loan_id", F.col("old_status").alias("before_payments"))
        .distinct()
    )
    statements = read_statements(warehouse.snapshot(), as_of_date, as_of_date)
    changed_by_payments = F.col("before_payments").isNotNull().cast("int")
    changed_by_closure = coalesce_zero(status_changed().cast("int"))
    return (
        closures.join(newly_overdue, "loan_id", "left")
        .join(fees.select("loan_id", "penalty_amount"), "loan_id")
        .join(statements.select("loan_id", "closing_balance"), "loan_id")
        .select(
            "loan_id",
            F.coalesce("before_payments", "old_status").alias("old_status"),
            "new_status",
            (changed_by_payments + changed_by_closure).alias("n_status_changes"),
            F.col("penalty_amount").alias("prepayment_fee"),
            "closing_balance",
        )
    )


def _run_name(month: str) -> str:
    return f"month-end/{month}"


def _start_or_resume_run(
    warehouse: Warehouse, feed: DataFrame, as_of: datetime | None
) -> datetime:
    """Return the run's ``as_of`` timestamp, registering the run if new (one row per month)."""
    digest = compute_digest(feed.distinct())
    runs_by_month = {run.month: run for run in warehouse.read(MONTH_END_RUNS).collect()}
    if as_of is None and runs_by_month:
        latest_run = runs_by_month[max(runs_by_month)]
        is_rerun = latest_run.feed_digest == digest and not feed.isEmpty()
        if is_rerun or not warehouse.has_run(
            f"{_run_name(latest_run.month)}/statements"
        ):
            as_of = datetime.fromisoformat(latest_run.as_of)
    as_of = as_of or datetime.now()
    month = f"{as_of:%Y-%m}"
    if month not in runs_by_month:
        values = map(F.lit, (month, as_of.isoformat(), digest))
        single_row = warehouse.spark.range(1, numPartitions=1)
        row = single_row.select(*values).toDF(*MONTH_END_RUNS.columns)
        warehouse.run(
            f"{_run_name(month)}/start", lambda draft: draft.append(MONTH_END_RUNS, row)
        )
        return as_of
    if runs_by_month[month].feed_digest != digest:
        raise ValueError(
            f"{month} was begun with another feed; post new payments on their own"
        )
    return datetime.fromisoformat(runs_by_month[month].as_of)
