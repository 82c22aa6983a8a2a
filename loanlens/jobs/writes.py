"""Table write helpers shared across jobs."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.changes import RowChanges, null_safe_filter_join
from loanlens.plans.concurrency import run_concurrently
from loanlens.plans.joins import prune
from loanlens.plans.numbering import assign_surrogate_keys, assign_unique_ids
from loanlens.plans.sieve import split_by_bloom_filter
from loanlens.plans.sizing import estimated_bytes, is_small, sql_settings
from loanlens.plans.unions import union_by_name
from loanlens.sources.files import FileSystemClient, path_of
from loanlens.sources.layout import WriteDistribution, repartition_by_period
from loanlens.sources.schema import Table
from loanlens.sources.tables import quarantine_of
from loanlens.sources.warehouse import FILE_COLUMN, Transaction

# Each task sorts the rows it rewrites. The on-disk byte limit bounds memory for wide rows. Narrow
# rows also need a row limit: however well they compress, each takes over 100 bytes to sort.
REWRITE_BYTES_PER_CORE = 32 * 2**20
REWRITE_ROWS_PER_CORE = 2_000_000


def get_max_id(draft: Transaction, table: Table) -> int:
    """Return the maximum key in ``table``, or 0 if the table is missing or empty."""
    if not draft.has(table):
        return 0
    return draft.read(table).agg(F.max(table.key)).first()[0] or 0


def with_sequential_ids(
    draft: Transaction, table: Table, df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Add consecutive surrogate keys to ``df``, continuing from the maximum key in ``table``."""
    return assign_surrogate_keys(df, table.key, order, after=get_max_id(draft, table))


def with_unique_ids(
    draft: Transaction, table: Table, df: DataFrame, unique: str
) -> DataFrame:
    """Add keys above the maximum in ``table``. The ``unique`` column must have no duplicates."""
    return assign_unique_ids(df, table.key, unique, after=get_max_id(draft, table))


def append_with_defaults(
    draft: Transaction,
    table: Table,
    batches: Sequence[DataFrame],
    as_of: datetime,
    order: Sequence[str] | None = None,
) -> None:
    """Append ``batches``, filling each batch's missing columns with their defaults.

    If the key is absent, ids are assigned across all batches by ``order`` (default: column order).
    """
    key_presence = {table.key in batch.columns for batch in batches}
    if len(key_presence) > 1:
        raise ValueError(f"either all batches or none must have {table.key}")
    df = union_by_name(table.with_defaults(batch, as_of) for batch in batches)
    if table.key not in df.columns:
        df = with_sequential_ids(draft, table, df, order or table.columns[1:])
    draft.append(table, df)


def filter_new_rows(
    draft: Transaction, table: Table, df: DataFrame, *join_keys: str
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``table``. The first join key should be an id."""
    if not draft.has(table):
        return df
    existing_keys = prune(draft.read(table).select(*join_keys), df, join_keys[0])
    return df.join(existing_keys, list(join_keys), "left_anti").select(df.columns)


def quarantine(draft: Transaction, incoming: Table, rejected: DataFrame) -> None:
    """Append rejected rows to the quarantine table, skipping existing (key, outcome) pairs."""
    table = quarantine_of(incoming)
    draft.append(
        table, filter_new_rows(draft, table, rejected, incoming.key, "outcome")
    )


def locate_rows(
    draft: Transaction,
    table: Table,
    keys: DataFrame,
    periods: Collection[int] | None = None,
) -> DataFrame:
    """Return the stored rows matching ``keys`` on the identity columns, with ``FILE_COLUMN``."""
    candidates = prune(draft.read_located(table, periods), keys, table.key)
    if not is_small(candidates) and not is_small(keys.select(*table.identity)):
        candidates = split_by_bloom_filter(candidates, keys, table.identity).possible
    return draft.stage(
        null_safe_filter_join(candidates, keys, table.identity, "left_semi")
    )


def apply_row_changes(draft: Transaction, table: Table, changes: RowChanges) -> None:
    """Apply deletes and inserts, rewriting only the files that contain deleted rows.

    Deleted rows must include ``FILE_COLUMN``. The other rows in those files are not shuffled,
    except for a few Bloom filter false positives when the change set is large.
    """
    deleted, inserted = changes
    files = sorted(deleted.agg(F.collect_set(FILE_COLUMN)).first()[0])
    if not files:
        if not inserted.isEmpty():
            draft.append(table, inserted)
        return
    rewrites = []
    for batch in _batch_files(draft, table, files):
        batch_deletes = deleted.filter(F.col(FILE_COLUMN).between(batch[0], batch[-1]))
        transform = partial(
            _apply_changes_by_period, table, RowChanges(batch_deletes, inserted)
        )
        rewrites.append(
            partial(
                draft.rewrite_files,
                table,
                batch,
                transform,
                WriteDistribution.AS_COMPUTED,
            )
        )
        inserted = inserted.limit(0)
    run_concurrently(draft.spark, *rewrites)


def _batch_files(draft: Transaction, table: Table, files: list[str]) -> list[list[str]]:
    """Split ``files`` into contiguous batches that can be sorted across all cores without spilling.

    Uses individual file sizes, since the large files of a growing table tend to be adjacent.
    """
    df = draft.spark.read.schema(table.schema).parquet(*map(path_of, files))
    total_bytes = estimated_bytes(df)
    if total_bytes <= REWRITE_BYTES_PER_CORE:
        return [files]
    bytes_per_core = min(
        REWRITE_BYTES_PER_CORE, REWRITE_ROWS_PER_CORE * total_bytes / df.count()
    )
    max_batch_bytes = bytes_per_core * draft.spark.sparkContext.defaultParallelism
    # Spark adds a per-file open cost when sizing splits, so small files enlarge large files' tasks.
    open_cost = sql_settings(draft.spark).filesOpenCostInBytes()
    fs = FileSystemClient(draft.spark)
    batches, remaining_bytes = [], 0
    for file in files:
        cost = fs.size_of(path_of(file)) + open_cost
        if cost > remaining_bytes:
            batches.append([])
            remaining_bytes = max_batch_bytes
        batches[-1].append(file)
        remaining_bytes -= cost
    return batches


def _apply_changes_by_period(
    table: Table, changes: RowChanges, old: DataFrame
) -> DataFrame:
    """Apply ``changes`` to ``old``, keeping each output partition to only a few periods."""
    if is_small(changes.deleted.select(*table.identity)):
        passthrough = null_safe_filter_join(
            old, changes.deleted, table.identity, "left_anti"
        )
        to_repartition = changes.inserted.select(old.columns)
    else:
        candidates, passthrough = split_by_bloom_filter(
            old, changes.deleted, table.identity
        )
        to_repartition = changes.applied_to(candidates, *table.identity)
    if is_small(to_repartition):
        to_repartition = to_repartition.coalesce(1)
    elif table.layout:
        to_repartition = repartition_by_period(to_repartition, table.layout)
    return passthrough.unionByName(to_repartition)
