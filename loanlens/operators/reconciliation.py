"""Reconcile the payment and penalty tables against the ledger, which may be out of sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import month_label, truncate_to_month
from loanlens.functions.lending import PENALTY, REPAYMENT, has_transaction_type
from loanlens.functions.money import TOTAL, coalesce_zero
from loanlens.plans.joins import lookup
from loanlens.plans.lineage import materialize
from loanlens.plans.ordered import running_totals
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio


def reconcile_penalties(book: Portfolio) -> DataFrame:
    """Return the loans and months whose penalty count or total differs from the ledger."""
    penalties = book.penalties.select(
        "loan_id", truncate_to_month("applied_date").alias("month"), "penalty_amount"
    )
    entries = book.ledger.filter(has_transaction_type(PENALTY)).select(
        "loan_id", truncate_to_month("transaction_date").alias("month"), "amount"
    )
    return (
        union_by_name([penalties, entries])
        .groupBy("loan_id", "month")
        .agg(
            F.count("penalty_amount").alias("n_penalties"),
            coalesce_zero(F.sum("penalty_amount")).cast(TOTAL).alias("penalty_total"),
            F.count("amount").alias("n_entries"),
            coalesce_zero(F.sum("amount")).cast(TOTAL).alias("ledger_total"),
        )
        .withColumn("difference", F.col("penalty_total") - F.col("ledger_total"))
        .filter(
            (F.col("n_penalties") != F.col("n_entries")) | (F.col("difference") != 0)
        )
        .withColumn("month", month_label("month"))
    )


def reconcile_repayments(book: Portfolio) -> DataFrame:
    """Return the payments and ledger repayment entries left unmatched by one-to-one matching.

    Rows match on loan, date and amount, lowest ids first. Comparing counts reconciles most groups,
    so only the larger side of a mismatched group is ranked, and no pairwise join is needed.
    """
    match_keys = ["loan_id", "entry_date", "amount"]
    payments = book.repayments.select(
        F.lit(True), "repayment_id", "loan_id", "repayment_date", "repayment_amount"
    )
    entries = book.ledger.filter(has_transaction_type(REPAYMENT)).select(
        F.lit(False), "transaction_id", "loan_id", "transaction_date", "amount"
    )
    combined = payments.union(entries).toDF("is_payment", "row_id", *match_keys)
    dated_rows = combined.filter(F.col("entry_date").isNotNull())

    n_payments = F.col("n_payments")
    n_entries = F.col("n_entries")
    mismatched_groups = (
        dated_rows.groupBy(match_keys)
        .agg(
            F.count_if("is_payment").alias("n_payments"),
            F.count_if(~F.col("is_payment")).alias("n_entries"),
        )
        .filter(n_payments != n_entries)
        .select(
            *match_keys,
            (n_payments > n_entries).alias("is_payment"),
            F.least(n_payments, n_entries).alias("n_pairs"),
        )
    )
    candidates = materialize(
        lookup(dated_rows, mismatched_groups, [*match_keys, "is_payment"])
    )
    ranked = running_totals(candidates, match_keys, ["row_id"], rank=F.lit(1))
    unmatched = union_by_name(
        [
            ranked.filter(F.col("rank") > F.col("n_pairs")),
            combined.filter(F.col("entry_date").isNull()),
        ]
    )
    return unmatched.select(
        F.when(F.col("is_payment"), "payment").otherwise("ledger").alias("side"),
        "row_id",
        *match_keys,
        F.when(F.col("n_pairs") > 0, "surplus").otherwise("unmatched").alias("reason"),
    )
