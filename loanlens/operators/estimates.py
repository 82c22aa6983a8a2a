"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import month_label, truncate_to_month
from loanlens.functions.money import from_cents, to_hundredths
from loanlens.plans.joins import lookup
from loanlens.sources.portfolio import Portfolio

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size is within 0.02% of the true rank at 99% confidence.
_KLL_SIZE = 16384
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_paying_borrowers(book: Portfolio) -> DataFrame:
    """Estimate distinct paying customers for each month and the twelve months ending with it.

    Payments are scanned once. The twelve-month estimate merges the monthly sketches.
    """
    payments = book.repayments.select("repayment_id", "loan_id", "repayment_date")
    monthly_sketches = (
        lookup(payments, book.loans.select("loan_id", "customer_id"), "loan_id")
        .groupBy(truncate_to_month("repayment_date").alias("paid_in"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("payers"),
        )
    )
    is_same_month = F.col("months_later") == 0
    return (
        monthly_sketches.withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.lit(11)))
        )
        .groupBy(month_label(F.add_months("paid_in", "months_later")).alias("month"))
        .agg(
            F.max(F.when(is_same_month, F.col("n"))).alias("n_payments"),
            F.max(F.when(is_same_month, F.hll_sketch_estimate("payers"))).alias(
                "borrowers_month"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("borrowers_12m"),
        )
        .filter(F.col("n_payments").isNotNull())
    )


def approx_amount_quantiles(book: Portfolio) -> DataFrame:
    """Return the range and approximate quantiles of ledger amounts by loan and transaction type.

    The sketch stores integer cents, so every quantile is an amount present in the data.
    """
    entries = book.ledger.drop("transaction_date")
    sketches = (
        lookup(entries, book.loans.select("loan_id", "loan_type"), "loan_id")
        .groupBy("loan_type", "transaction_type")
        .agg(
            F.count("*").alias("n"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.kll_sketch_agg_bigint(to_hundredths(F.col("amount")), _KLL_SIZE).alias(
                "cents"
            ),
        )
    )
    quantiles = {
        name: from_cents(F.kll_sketch_get_quantile_bigint("cents", F.lit(rank)))
        for name, rank in _QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("cents")
