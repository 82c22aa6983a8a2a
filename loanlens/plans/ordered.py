"""Skew-safe running aggregates and lag over groups of any size.

A window processes a whole group in one task, and a single loan can hold a third of a table. Only
groups without a hot key use a plain window. Hot groups are range-partitioned into consecutive
slices. Windows run within each slice, and a one-row summary per slice carries the result into later
slices. There is at most one summary per partition plus one per hot key, so they are broadcast.

In every function, ``order_by`` must be unique within a group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.plans.hot_keys import estimate_hot_key_shares, is_hot
from loanlens.plans.lineage import checkpoint
from loanlens.plans.sizing import is_small, shuffle_partitions


@dataclass(frozen=True)
class _RunningAggregate:
    """Functions to aggregate sorted rows, summarize an unsorted slice, and merge across slices."""

    over_sorted: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    continued: Callable[[Column, Column], Column]


_TOTAL = _RunningAggregate(
    over_sorted=F.sum,
    over_slice=lambda value, _sort_key: F.sum(value),
    continued=lambda current, prefix: F.coalesce(current + prefix, current, prefix),
)
_LATEST = _RunningAggregate(
    over_sorted=lambda value: F.last(value, ignorenulls=True),
    over_slice=lambda value, sort_key: F.max_by(
        value, F.when(value.isNotNull(), sort_key)
    ),
    continued=F.coalesce,
)
_MAXIMUM = _RunningAggregate(
    over_sorted=F.max,
    over_slice=lambda value, _sort_key: F.max(value),
    continued=F.greatest,
)


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a per-group running sum for each named value, including the current row."""
    return _scan(df, keys, order_by, values, _TOTAL, through=Window.currentRow)


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column for each named value, filling nulls with the group's last non-null value."""
    return _scan(df, keys, order_by, values, _LATEST, through=Window.currentRow)


def running_maximum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a per-group running maximum for each named value, including the current row."""
    return _scan(df, keys, order_by, values, _MAXIMUM, through=Window.currentRow)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``columns``, null on a group's first row."""
    return _scan(
        df, keys, order_by, {"previous": F.struct(*columns)}, _LATEST, through=-1
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    aggregate: _RunningAggregate,
    through: int,
) -> DataFrame:
    def build_window_cols(*partition_by: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, through)
        return {
            name: aggregate.over_sorted(value).over(frame)
            for name, value in values.items()
        }

    hot_key_shares = {} if is_small(df) else estimate_hot_key_shares(df.select(*keys))
    if not hot_key_shares:
        return df.withColumns(build_window_cols(*keys))

    n_slices = shuffle_partitions(df)
    # Range boundaries are sampled, so checkpoint to give both downstream reads the same slices.
    sliced = checkpoint(
        df.filter(is_hot(keys, hot_key_shares))
        .repartitionByRange(n_slices, *keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    group_key = F.struct(*keys)
    sort_key = F.struct(*order_by)
    summaries = sliced.groupBy(group_key.alias("_group"), "_slice").agg(
        *(
            aggregate.over_slice(value, sort_key).alias(name)
            for name, value in values.items()
        )
    )
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = [
        aggregate.over_sorted(F.col(name)).over(preceding_slices).alias(name)
        for name in values
    ]
    prefixes = summaries.select(
        "_group", "_slice", F.struct(*prefix_cols).alias("_carried")
    )
    hot_key_results = (
        sliced.repartitionById(n_slices, "_slice")
        .withColumns(build_window_cols(*keys, "_slice"))
        .withColumn("_group", group_key)
        .join(F.broadcast(prefixes), ["_group", "_slice"])
        .withColumns(
            {n: aggregate.continued(F.col(n), F.col("_carried")[n]) for n in values}
        )
        .drop("_group", "_slice", "_carried")
    )
    return (
        df.filter(~is_hot(keys, hot_key_shares))
        .withColumns(build_window_cols(*keys))
        .unionByName(hot_key_results)
    )
