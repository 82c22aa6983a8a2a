"""Customer statements: disbursements, charges and payments across all of a customer's loans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.lending import INTEREST, has_transaction_type
from loanlens.plans.joins import lookup
from loanlens.plans.lineage import materialize_if_large
from loanlens.plans.ordered import running_totals
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import CUSTOMER_STATEMENTS

# Statement line types, in sort order for lines with the same date.
LINE_TYPES = ["loan", "interest", "penalty", "payment"]


def customer_statements(portfolio: Portfolio) -> DataFrame:
    """Build numbered lines with a running balance per known customer. Null dates sort last."""

    def to_lines(
        df: DataFrame, line_type: str, id_col: str, date_col: str, amount: Column
    ) -> DataFrame:
        rank = F.lit(LINE_TYPES.index(line_type))
        projected = df.select(
            "loan_id", rank, F.col(id_col).alias("source_id"), date_col, amount
        )
        return projected.toDF("loan_id", "rank", "source_id", "line_date", "amount")

    interest = portfolio.ledger.filter(has_transaction_type(INTEREST))
    payment_credit = -F.col("repayment_amount")
    lines = union_by_name(
        [
            to_lines(
                portfolio.loans, "loan", "loan_id", "start_date", F.col("loan_amount")
            ),
            to_lines(
                interest,
                "interest",
                "transaction_id",
                "transaction_date",
                F.col("amount"),
            ),
            to_lines(
                portfolio.penalties,
                "penalty",
                "penalty_id",
                "applied_date",
                F.col("penalty_amount"),
            ),
            to_lines(
                portfolio.repayments,
                "payment",
                "repayment_id",
                "repayment_date",
                payment_credit,
            ),
        ]
    )
    customer_loans = portfolio.loans.join(
        portfolio.customers, "customer_id", "left_semi"
    )
    customer_lines = materialize_if_large(
        lookup(lines, customer_loans.select("loan_id", "customer_id"), "loan_id")
    )
    numbered = running_totals(
        customer_lines.withColumn("is_undated", F.isnull("line_date")),
        ["customer_id"],
        ["is_undated", "line_date", "rank", "source_id"],
        line_no=F.lit(1),
        balance=F.col("amount"),
    )
    return CUSTOMER_STATEMENTS.conform(
        numbered.withColumn("kind", F.lit(LINE_TYPES)[F.col("rank")])
    )
