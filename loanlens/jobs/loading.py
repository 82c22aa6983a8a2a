"""Bulk-load warehouse tables and optimize their layout for reads."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import month_label, truncate_to_month
from loanlens.functions.money import TOTAL
from loanlens.jobs import aggregates
from loanlens.jobs.writes import append_with_defaults, with_sequential_ids
from loanlens.operators.changes import RowChanges
from loanlens.operators.incremental import PortfolioChanges
from loanlens.operators.quality import table_rule_violations
from loanlens.plans.concurrency import run_concurrently
from loanlens.plans.unions import union_by_name
from loanlens.sources.delimited import read_csv, write_csv
from loanlens.sources.files import FileSystemClient
from loanlens.sources.layout import WriteDistribution
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.schema import Table
from loanlens.sources.tables import (
    CORE_TABLES,
    DAILY_BALANCE,
    LEDGER,
    LOANS,
    PENALTIES,
    PENALTY_ANALYSIS,
    REPAYMENTS,
    SCHEDULE,
    WAREHOUSE_TABLES,
)
from loanlens.sources.warehouse import Transaction, Warehouse

LOOKUP_TABLES = (LOANS, SCHEDULE, REPAYMENTS, PENALTIES, LEDGER)
LEDGER_ID_ORDER = ("transaction_date", "loan_id", "transaction_type", "amount")


def load_portfolio_files(draft: Transaction, folder: str, **dialect: str) -> None:
    """Overwrite the core tables from CSVs in ``folder``/<table> and rebuild existing aggregates.

    All rows are loaded. Rows that violate a table constraint are listed in the report.
    """

    def load_table(table: Table) -> None:
        draft.replace(
            table, read_csv(draft.spark, f"{folder}/{table.name}", table, **dialect)
        )

    run_concurrently(
        draft.spark, *(partial(load_table, table) for table in CORE_TABLES)
    )
    draft.record(table_rule_violations(draft.portfolio()))
    if draft.has(DAILY_BALANCE):
        aggregates.build_daily_balance(draft)
    if draft.has(PENALTY_ANALYSIS):
        aggregates.build_penalty_analysis(draft)


def export_portfolio_files(portfolio: Portfolio, folder: str, **dialect: str) -> None:
    """Export the core tables as CSV files that round-trip through ``load_portfolio_files``."""
    export_tasks = [
        partial(write_csv, portfolio.table(table), f"{folder}/{table.name}", **dialect)
        for table in CORE_TABLES
    ]
    run_concurrently(portfolio.loans.sparkSession, *export_tasks)


def store_table(draft: Transaction, table: Table, rows: DataFrame) -> None:
    """Overwrite ``table`` with ``rows``, using its declared schema and layout."""
    draft.replace(table, rows)


def append_ledger_entries(
    draft: Transaction, batches: Sequence[DataFrame], as_of: datetime
) -> None:
    """Assign ids to new ledger entries, append them, and update the daily balance if it exists.

    Ids are assigned in ``LEDGER_ID_ORDER``, so they do not depend on batch boundaries.
    """
    portfolio_before = draft.portfolio()
    combined_df = union_by_name(LEDGER.with_defaults(batch, as_of) for batch in batches)
    entries_df = LEDGER.conform(
        with_sequential_ids(draft, LEDGER, combined_df, LEDGER_ID_ORDER)
    )
    draft.append(LEDGER, entries_df)
    aggregates.maintain_aggregates(
        draft,
        PortfolioChanges(portfolio_before, ledger=RowChanges.inserting(entries_df)),
    )


def evolve_repayments(draft: Transaction, batch: DataFrame, as_of: datetime) -> None:
    """Append repayments with schema evolution, as older files may lack is_partial and schedule_id.

    Adding the two columns rewrites no files. Existing rows read as null in both, and defaults for
    missing columns apply only to the rows in ``batch``.
    """
    append_with_defaults(draft, REPAYMENTS, [batch], as_of)


def write_clustered_tables(
    draft: Transaction, tables: Sequence[Table] = LOOKUP_TABLES
) -> None:
    """Rewrite ``tables`` clustered by their declared layout, also compacting any appended files."""

    def cluster_table(table: Table) -> None:
        draft.replace(table, draft.read(table), WriteDistribution.BY_RANGE)

    run_concurrently(draft.spark, *(partial(cluster_table, table) for table in tables))


def compact_tables(draft: Transaction, most_appends: int = 32) -> None:
    """Compact partitions with over ``most_appends`` writes. Streams write once per micro-batch."""
    for table in WAREHOUSE_TABLES:
        writes = {
            (part.period, part.folder) for part in draft.parts.get(table.name, [])
        }
        write_counts = Counter(period for period, _ in writes)
        periods_to_compact = {
            period for period, count in write_counts.items() if count > most_appends
        }
        if periods_to_compact and table.layout:
            draft.rewrite(
                table, periods_to_compact, lambda rows: rows, WriteDistribution.BY_RANGE
            )
        elif periods_to_compact:
            draft.rewrite(
                table, periods_to_compact, lambda rows: rows.hint("rebalance")
            )


def find_unreferenced_files(warehouse: Warehouse) -> DataFrame:
    """Return the path, length and modificationTime of data files not in the latest commit.

    These files are safe to delete once no job is running and no reader uses an older snapshot.
    Deletion is left to the operator.
    """
    spark = warehouse.spark
    parts = warehouse.snapshot().parts
    table_dirs = [f"{warehouse.root}/{name}" for name in parts]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        list(filter(FileSystemClient(spark).exists, table_dirs))
    ).drop("content")
    referenced_paths = [
        part.path for table_parts in parts.values() for part in table_parts
    ]
    referenced_df = spark.createDataFrame(zip(referenced_paths), "used string")
    for join_key in (F.col("path"), F.regexp_replace("path", "/[^/]*$", "")):
        files_df = files_df.join(referenced_df, join_key == F.col("used"), "left_anti")
    return files_df


def summarize_by_month(portfolio: Portfolio) -> DataFrame:
    """Compute counts and total amounts by category and month for loans, repayments and ledger."""
    summary_specs = (
        (LOANS, F.col("status"), "loan_amount"),
        (REPAYMENTS, F.lit(None).cast("string"), "repayment_amount"),
        (LEDGER, F.col("transaction_type"), "amount"),
    )
    return union_by_name(
        portfolio.table(table)
        .groupBy(
            category.alias("category"),
            truncate_to_month(table.layout.date_column).alias("month"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("loan_id").alias("n_loans"),
            F.sum(amount_col).cast(TOTAL).alias("total_amount"),
        )
        .withColumn("month", month_label("month"))
        .select(F.lit(table.name).alias("table_name"), "*")
        for table, category, amount_col in summary_specs
    )
