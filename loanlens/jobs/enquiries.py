"""Materialize and serve customer service lookups: customer statements and loan maturities."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators import servicing
from loanlens.operators.statements import customer_statements
from loanlens.plans.sizing import shuffle_partitions
from loanlens.sources.tables import CUSTOMER_STATEMENTS, LOANS
from loanlens.sources.warehouse import Transaction, Snapshot

# Only statements with more lines than this can be split across files.
_STATEMENT_CHUNK_SIZE = 1000


def write_customer_statements(draft: Transaction) -> None:
    """Overwrite all statements, range-partitioned by customer so that lookups scan few files."""
    statements_df = customer_statements(draft.portfolio())
    sort_cols = CUSTOMER_STATEMENTS.identity
    chunk_id = F.ceil(F.col("line_no") / _STATEMENT_CHUNK_SIZE)
    partitioned_df = statements_df.repartitionByRange(
        shuffle_partitions(statements_df), "customer_id", chunk_id
    )
    draft.replace(CUSTOMER_STATEMENTS, partitioned_df.sortWithinPartitions(*sort_cols))


def get_customer_statement(snapshot: Snapshot, customer_id: int) -> DataFrame:
    """Return a customer's stored statement, empty if the customer is unknown or has no loans."""
    return snapshot.read(CUSTOMER_STATEMENTS).filter(
        F.col("customer_id") == customer_id
    )


def get_maturing_loans(
    snapshot: Snapshot, start_date: date, end_date: date = date.max
) -> DataFrame:
    """Return loans in repayment maturing in the inclusive date range, reading only those months."""
    portfolio = snapshot.portfolio().with_table(
        LOANS, snapshot.read_between(LOANS, start_date, end_date)
    )
    return servicing.loans_falling_due(portfolio, start_date, end_date)
