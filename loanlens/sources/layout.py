"""Write table data to a new folder, partitioned and sorted for the table's access patterns."""

from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import LongType

from loanlens.sources.files import FileSystemClient
from loanlens.sources.schema import Layout

_PERIOD = "period"


class Part(NamedTuple):
    """A Parquet file or folder in one ``period`` partition, or unpartitioned if that is None."""

    path: str
    period: int | None = None

    @property
    def folder(self) -> str:
        """The parent folder if the part is a file, otherwise its own path."""
        return (
            self.path.rpartition("/")[0]
            if self.path.endswith(".parquet")
            else self.path
        )


class WriteDistribution(Enum):
    """How rows are distributed across write tasks. A large period always spans multiple tasks."""

    # No shuffle. Best for data with few periods, since each task writes one file per period.
    AS_COMPUTED = auto()
    # One rebalance shuffle, producing a small number of evenly sized files.
    BALANCED = auto()
    # A sampling pass and a shuffle, producing disjoint key ranges so lookups can skip most files.
    BY_RANGE = auto()


def repartition_by_period(df: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance ``df`` by period so it can be written alongside rows that need no shuffle."""
    return (
        df.withColumn(_PERIOD, layout.period()).hint("rebalance", _PERIOD).drop(_PERIOD)
    )


def write_unpartitioned(df: DataFrame, folder: str) -> list[Part]:
    """Write ``df`` as unpartitioned Parquet, without a shuffle."""
    _writer(df).parquet(folder)
    return [Part(folder)]


def write_by_period(
    df: DataFrame, folder: str, layout: Layout, distribution: WriteDistribution
) -> list[Part]:
    """Write ``df`` as sorted Parquet files partitioned by period."""
    with_period = df.withColumn(_PERIOD, layout.period())
    sort_cols = [_PERIOD, *layout.sort_by]
    if distribution is WriteDistribution.BALANCED:
        with_period = with_period.hint("rebalance", _PERIOD)
    elif distribution is WriteDistribution.BY_RANGE:
        with_period = with_period.repartitionByRange(*sort_cols)
    writer = _writer(with_period.sortWithinPartitions(*sort_cols)).partitionBy(_PERIOD)
    for column in layout.sort_by:
        # Sorted IDs compress better without dictionary encoding.
        if isinstance(df.schema[column].dataType, LongType):
            writer = writer.option(f"parquet.enable.dictionary#{column}", False)
    for column in layout.bloom_filters:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    writer.option("parquet.bloom.filter.adaptive.enabled", True).parquet(folder)

    prefix = f"{_PERIOD}="
    return [
        Part(f"{folder}/{name}", int(name.removeprefix(prefix)))
        for name in FileSystemClient(df.sparkSession).names_in(folder)
        if name.startswith(prefix)
    ]


def _writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with the session's codec, defaulting to zstd as updates are copy-on-write."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)
