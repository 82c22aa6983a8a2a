"""Post payments from a streaming feed."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.functions.money import TOTAL
from loanlens.jobs.payments import post_validated_payments, validate_payment_feed
from loanlens.jobs.writes import filter_new_rows
from loanlens.operators.screening import POSTED
from loanlens.plans.joins import lookup, prune
from loanlens.sources.tables import LOANS, PAYMENT_DECISIONS, REPAYMENTS
from loanlens.sources.warehouse import Transaction, Snapshot, Warehouse
from loanlens.streaming.runner import follow


def start_repayment_stream(
    warehouse: Warehouse,
    feed: DataFrame,
    clock: Callable[[], datetime] = datetime.now,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate, flag and store payments, mark loans overdue and log the status changes.

    Each repayment_id is processed once, so a duplicate in a later batch is neither posted nor
    quarantined. ``clock`` is called once per batch to timestamp the status history.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        deduplicated = batch.dropDuplicates(["repayment_id"])
        new_payments = txn.stage(
            filter_new_rows(txn, PAYMENT_DECISIONS, deduplicated, "repayment_id")
        )
        validated, schedule = validate_payment_feed(txn, new_payments)
        newly_overdue = post_validated_payments(txn, validated, schedule, clock())
        audit_columns = {
            "commit_number": F.lit(txn.commit_number),
            "turned_overdue": F.isnotnull("new_status"),
        }
        decisions = lookup(validated, newly_overdue, "loan_id", "left").withColumns(
            audit_columns
        )
        txn.append(PAYMENT_DECISIONS, decisions)

    return follow(warehouse, "repayments", feed, process_batch, interval)


def streamed_payments_by_loan(snapshot: Snapshot) -> DataFrame:
    """Summarize the payments posted by the stream and the resulting status changes, per loan.

    old_status is the status before the first streamed payment was posted. n_history counts only
    the status changes logged by the stream.
    """
    posted = snapshot.read(PAYMENT_DECISIONS).filter(F.col("outcome") == POSTED)
    return (
        prune(snapshot.read(REPAYMENTS), posted, "repayment_id")
        .join(posted, "repayment_id")
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("n_posted"),
            F.sum("repayment_amount").cast(TOTAL).alias("posted_amount"),
            F.count_if("is_partial").alias("n_partial"),
            F.min_by("loan_status", "commit_number").alias("old_status"),
            F.count_distinct(
                F.when(F.col("turned_overdue"), F.col("commit_number"))
            ).alias("n"),
        )
        .join(
            snapshot.read(LOANS).select("loan_id", F.col("status").alias("new_status")),
            "loan_id",
        )
        .withColumn("n_history", F.col("n"))
        .drop("n")
    )
