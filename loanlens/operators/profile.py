"""Column statistics and control totals for verifying that a load preserved every value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, TimestampNTZType

from loanlens.functions.bits import bit_mask, word_index
from loanlens.functions.money import TOTAL, coalesce_zero, to_hundredths
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.schema import Field, Table
from loanlens.sources.tables import CORE_TABLES

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def profile_columns(
    book: Portfolio, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Compute the row count, null count, distinct count and control total of each column.

    The total sums decimal values or string lengths. Compare it with the source after a load.
    """
    all_fields = [(table, field) for table in tables for field in table.fields]
    stats_dfs, encoded_dfs = [], []
    for table in tables:
        df = book.table(table)
        columns = [(all_fields.index((table, field)), field) for field in table.fields]
        stats = df.agg(
            F.array(*(_column_stats(*column) for column in columns)).alias("columns")
        )
        stats_dfs.append(
            stats.select(F.lit(table.name).alias("table_name"), F.inline("columns"))
        )
        encoded_dfs.append(
            df.select(
                F.inline(F.array(*(_encode_value(*column) for column in columns)))
            )
        )
    return (
        union_by_name(stats_dfs)
        .join(_distinct_counts(union_by_name(encoded_dfs)), "column", "left")
        .withColumn("n_distinct", coalesce_zero("n_distinct"))
        .select("table_name", "column_name", "n_rows", "n_null", "n_distinct", "total")
    )


def _column_stats(column_index: int, field: Field) -> Column:
    """Build an aggregate expression for a column's row count, null count and control total."""
    value, total = F.col(field.name), F.lit(None)
    if isinstance(field.type, DecimalType):
        total = coalesce_zero(F.sum(value))
    elif isinstance(field.type, StringType):
        total = coalesce_zero(F.sum(F.length(value)))
    return F.struct(
        F.lit(column_index).alias("column"),
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        total.cast(TOTAL).alias("total"),
    )


def _distinct_counts(encoded_values: DataFrame) -> DataFrame:
    """Compute exact distinct counts, with one bitmap per 64 consecutive ids, days or cents."""
    number = F.col("number")
    return (
        encoded_values.filter(number.isNotNull())
        .groupBy("column", word_index(number), "text")
        .agg(F.bit_or(bit_mask(number)).alias("seen"))
        .groupBy("column")
        .agg(F.sum(F.bit_count("seen")).alias("n_distinct"))
    )


def _encode_value(column_index: int, field: Field) -> Column:
    """Encode a value as a long, or as 0 and a string, so that all types share one aggregation."""
    value, text = F.col(field.name), F.lit(None)
    if isinstance(field.type, (StringType, TimestampNTZType)):
        number, text = F.when(value.isNotNull(), 0), value
    elif isinstance(field.type, DecimalType):
        number = to_hundredths(value)
    elif isinstance(field.type, DateType):
        number = F.unix_date(value)
    else:
        number = value
    return F.struct(
        F.lit(column_index).alias("column"),
        number.cast("long").alias("number"),
        text.cast("string").alias("text"),
    )


def compute_digest(df: DataFrame) -> str:
    """Compute an order-independent checksum of the rows in ``df``."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"), _TIMESTAMP_OPTIONS)).cast(
        "decimal(20,0)"
    )
    return "{}:{}".format(*df.agg(F.count("*"), F.sum(row_hash)).first())
