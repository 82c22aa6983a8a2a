"""Assign IDs to new rows without a single-partition bottleneck."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.plans.lineage import checkpoint
from loanlens.plans.sizing import is_small, shuffle_partitions

# monotonically_increasing_id stores the row offset within a partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33


def assign_surrogate_keys(
    df: DataFrame, id_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Add ``id_col`` with consecutive IDs from ``after`` + 1, ascending by ``order_by``.

    Rows are sorted (nulls first) and checkpointed. Each ID is derived from the row's offset in its
    partition plus the sizes of the preceding partitions; only those sizes are collected to the
    driver. Tied rows get consecutive IDs, and large ties are split by source partition.
    """
    sorted_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(*df.columns, F.monotonically_increasing_id().alias("_place"))
    )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    first_ids = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    first_id = F.split(F.lit(",".join(map(str, first_ids))), ",").cast("array<bigint>")[
        partition_id
    ]
    row_offset = F.col("_place").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumn(id_col, first_id + row_offset).drop("_place")


def assign_unique_ids(
    df: DataFrame, id_col: str, key: str, after: int = 0
) -> DataFrame:
    """Add ``id_col`` with unique, nearly consecutive IDs above ``after``. ``key`` must be unique.

    Rows are hash-partitioned by ``key`` and IDs are interleaved across partitions. This needs no
    global sort or checkpoint, since the numbering is deterministic across task retries.
    """
    n_partitions = 1 if is_small(df) else shuffle_partitions(df)
    partitioned = (
        df.coalesce(1) if n_partitions == 1 else df.repartition(n_partitions, key)
    )
    row_offset = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    row_id = after + 1 + row_offset * n_partitions + F.spark_partition_id()
    return partitioned.sortWithinPartitions(key).withColumn(id_col, row_id)
