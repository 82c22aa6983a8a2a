"""Table definitions: columns, constraints and storage layout."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from loanlens.functions.dates import timestamp_literal

# Sentinel column default that resolves to the as_of time of the job inserting the row.
CURRENT_TIME_DEFAULT = object()

UNDATED_PERIOD = 0


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``references`` names the parent table of a foreign key."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    references: str | None = None
    default: object = None

    def default_value(self, as_of: datetime) -> Column:
        """Return the default expression used when a batch omits this column."""
        value = (
            timestamp_literal(as_of)
            if self.default is CURRENT_TIME_DEFAULT
            else F.lit(self.default)
        )
        return value.cast(self.type)


@dataclass(frozen=True)
class Layout:
    """Storage layout: sorted files, partitioned by the month or year of ``date_column``.

    Partition pruning speeds up date range queries. Parquet statistics speed up lookups on the
    ``sort_by`` columns, and bloom filters cover columns that the sort order does not help.
    """

    date_column: str
    sort_by: tuple[str, ...]
    yearly: bool = False
    bloom_filters: tuple[str, ...] = ()

    def period(self) -> Column:
        """Return each row's partition value, e.g. 202509 (monthly) or 2025 (yearly)."""
        date_col = F.col(self.date_column).cast("date")
        period_col = (
            F.year(date_col)
            if self.yearly
            else F.year(date_col) * 100 + F.month(date_col)
        )
        return F.coalesce(period_col, F.lit(UNDATED_PERIOD))

    def period_of(self, day: date) -> int:
        """Return the partition value for ``day``."""
        return day.year if self.yearly else day.year * 100 + day.month


@dataclass(frozen=True)
class Table:
    """A table definition. Files are always read with this schema, never an inferred one.

    Aggregate tables list their grouping keys in ``grouped_by``.
    """

    name: str
    fields: tuple[Field, ...]
    layout: Layout | None = None
    grouped_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The first column, which is the primary key except in aggregate tables."""
        return self.fields[0].name

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row under null-safe equality."""
        return self.grouped_by or (self.key,)

    @property
    def columns(self) -> list[str]:
        """The column names, in declared order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All fields are nullable so that validation can detect nulls."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        """Return the definition of the named column."""
        return self.fields[self.columns.index(name)]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from plans."""
        null_columns = [
            F.lit(None).cast(field.type).alias(field.name) for field in self.fields
        ]
        return spark.range(0).select(null_columns).filter(F.lit(False))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in schema order and cast them to their types."""
        return df.select([F.col(field.name).cast(field.type) for field in self.fields])

    def with_defaults(self, batch: DataFrame, as_of: datetime) -> DataFrame:
        """Add defaults for non-key columns missing from ``batch``. Explicit nulls stay null."""
        missing = [
            field for field in self.fields[1:] if field.name not in batch.columns
        ]
        return batch.withColumns(
            {field.name: field.default_value(as_of) for field in missing}
        )
