"""Access the six tables of a loan portfolio through a single object."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources import tables
from loanlens.sources.parquet import read_table
from loanlens.sources.schema import Table


class Portfolio:
    """A loan portfolio. Tables are loaded lazily, so a query requires only those it reads."""

    def __init__(self, open_table: Callable[[Table], DataFrame]) -> None:
        self._open_table = cache(open_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Portfolio":
        """Create a portfolio from an extract folder."""
        return cls(lambda table: read_table(spark, folder, table))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Portfolio":
        """Create a portfolio from a catalog database, casting to the declared types."""
        return cls(lambda table: table.conform(spark.table(f"{database}.{table.name}")))

    @classmethod
    def from_frames(cls, dataframes: Mapping[str, DataFrame]) -> "Portfolio":
        """Create a portfolio from DataFrames keyed by table name, casting to the declared types."""
        return cls(lambda table: table.conform(dataframes[table.name]))

    def reopened(self) -> "Portfolio":
        """Return a new portfolio from the same source, with refreshed file listings."""
        return Portfolio(self._open_table.__wrapped__)

    def with_table(self, target_table: Table, df: DataFrame) -> "Portfolio":
        """Return a new portfolio with ``target_table`` replaced by ``df``."""
        return Portfolio(
            lambda table: df if table is target_table else self.table(table)
        )

    def table(self, table: Table) -> DataFrame:
        """Load any declared table from the portfolio's source."""
        return self._open_table(table)

    @property
    def customers(self) -> DataFrame:
        """One row per customer."""
        return self.table(tables.CUSTOMERS)

    @property
    def loans(self) -> DataFrame:
        """One row per loan."""
        return self.table(tables.LOANS)

    @property
    def schedule(self) -> DataFrame:
        """One row per installment."""
        return self.table(tables.SCHEDULE)

    @property
    def repayments(self) -> DataFrame:
        """One row per payment received."""
        return self.table(tables.REPAYMENTS)

    @property
    def penalties(self) -> DataFrame:
        """One row per fee charged or waived."""
        return self.table(tables.PENALTIES)

    @property
    def ledger(self) -> DataFrame:
        """One row per ledger entry."""
        return self.table(tables.LEDGER)
