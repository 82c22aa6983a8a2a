"""Detect postings that satisfy all table constraints but are likely errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.lending import INTEREST, has_transaction_type, yearly_interest
from loanlens.functions.money import TOTAL
from loanlens.plans.joins import lookup
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import LEDGER, PENALTIES, REPAYMENTS

_AMOUNT_COLUMNS = {
    REPAYMENTS: "repayment_amount",
    PENALTIES: "penalty_amount",
    LEDGER: "amount",
}


def double_postings(book: Portfolio) -> DataFrame:
    """Find groups of duplicate payments, penalties or ledger entries that differ only by id.

    Reports do not deduplicate these rows. ``excess`` is the amount overstated, assuming only the
    first row of each group is valid.
    """
    return union_by_name(
        book.table(table)
        .groupBy(table.columns[1:])
        .agg(F.min(table.key).alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            F.lit(table.name).alias("table_name"),
            "first_id",
            "loan_id",
            F.col(table.layout.date_column).alias("posted_on"),
            F.col(amount_column).alias("amount"),
            "copies",
            (F.col(amount_column) * (F.col("copies") - 1)).cast(TOTAL).alias("excess"),
        )
        for table, amount_column in _AMOUNT_COLUMNS.items()
    )


def implausible_interest(book: Portfolio, outlier_factor: float = 20) -> DataFrame:
    """Find interest entries far too large for their loan, likely from a misplaced decimal point.

    An entry is flagged if it exceeds a full year's interest on the original principal, or
    ``outlier_factor`` times the geometric mean of the loan's entries. The second check covers
    loans with many small entries. The geometric mean is used because it is robust to outliers.
    """
    entries = book.ledger.filter(has_transaction_type(INTEREST)).drop(
        "transaction_type"
    )
    geo_means = entries.groupBy("loan_id").agg(
        F.exp(F.avg(F.ln(F.abs("amount")))).alias("usual")
    )
    upper_bounds = book.loans.select(
        "loan_id", F.abs(yearly_interest()).alias("ceiling")
    )
    return (
        lookup(entries, upper_bounds.join(geo_means, "loan_id"), "loan_id")
        .filter(
            (F.abs("amount") > F.col("ceiling"))
            | (F.abs("amount") > outlier_factor * F.col("usual"))
        )
        .select(*entries.columns, F.col("ceiling").cast(TOTAL).alias("yearly_interest"))
    )
