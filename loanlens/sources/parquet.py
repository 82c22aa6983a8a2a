"""Read an extract: a folder that holds each table as a file or folder named <table>.parquet."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.schema import Table


def table_path(folder: str, table: Table) -> str:
    """Return the path of ``table`` in an extract folder."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``table`` with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``table`` as a file stream with its declared schema."""
    # A literal stream path must be a folder, but a glob pattern also matches a single file.
    pattern = f"{folder}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
