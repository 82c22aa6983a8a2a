"""Row-level joins for cases where pre-aggregation is not possible.

These functions inspect the join keys eagerly and embed the results in the query plan. The input
tables must not change until the plan has run, so never use them in view definitions.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import chain
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.plans.hot_keys import estimate_hot_key_shares, is_hot, key_hash
from loanlens.plans.sizing import is_small, shuffle_partitions

# Salted keys are hash-partitioned, so an even distribution needs many salts per partition.
_SALTS_PER_PARTITION = 32
# Maximum number of keys pushed down to the file scan, which checks them against its Bloom filters.
MAX_PUSHDOWN_KEYS = 500


def prune(table: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Cheaply drop rows of a large ``table`` that match ``keys_df`` on none of the ``keys``.

    Some non-matching rows may remain. A short key list is pushed down to the file scan to skip row
    groups. For a longer list only the min/max range is pushed down, and the keys are broadcast if
    they fit the broadcast threshold; that rarely reduces I/O, but it reduces shuffle volume.
    """
    if is_small(table):
        return table
    df = table
    pushdown_filters = []
    match_filters = []
    for key in keys:
        key_values = keys_df.select(key)
        can_broadcast = is_small(key_values)
        condition, is_exact = _scan_filter(key_values, can_broadcast)
        pushdown_filters.append(condition)
        if can_broadcast and not is_exact:
            marked_keys = key_values.distinct().withColumn(
                f"_wanted_{key}", F.lit(True)
            )
            df = df.join(F.broadcast(marked_keys), key, "left")
            condition = F.col(f"_wanted_{key}")
        match_filters.append(condition)
    return df.filter(reduce(or_, pushdown_filters) & reduce(or_, match_filters)).select(
        get_columns(table)
    )


def _scan_filter(key_values: DataFrame, can_broadcast: bool) -> tuple[Column, bool]:
    """Return a predicate matching all ``key_values``, and whether it matches only those values."""
    [(key, data_type)] = key_values.dtypes
    can_use_in_list = can_broadcast and data_type in ("int", "bigint")
    in_list_expr = (
        F.slice(F.collect_set(key), 1, MAX_PUSHDOWN_KEYS + 1)
        if can_use_in_list
        else F.lit(None)
    )
    min_key, max_key, in_list = key_values.agg(
        F.min(key), F.max(key), in_list_expr
    ).first()
    if in_list and len(in_list) <= MAX_PUSHDOWN_KEYS:
        return F.expr(f"{key} IN ({', '.join(map(str, in_list))})"), True
    return F.col(key).between(F.lit(min_key), F.lit(max_key)), min_key is None


def get_columns(rows: DataFrame) -> list[Column]:
    """Return the columns of ``rows``, quoting names to handle special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows per key.

    Unless one side is small, rows with a hot key (including null) are salted across partitions,
    and the matching lookup rows are replicated per salt. The salt is a hash of the row, so it is
    deterministic across task retries; ``rows`` should therefore include a unique ID.

    ``how`` is inner, left, left_semi or left_anti. If ``rows`` is expensive to compute, pass a
    cheaper DataFrame with the same join keys as ``keys_from``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(table):
        return rows.join(table, join_keys, how)
    keys_df = (rows if keys_from is None else keys_from).select(join_keys)
    if is_small(keys_df):
        return rows.join(prune(table, keys_df, join_keys[0]), join_keys, how)
    hot_key_shares = estimate_hot_key_shares(keys_df)
    if not hot_key_shares:
        return rows.join(table, join_keys, how)

    share = F.create_map(*map(F.lit, chain.from_iterable(hot_key_shares.items())))[
        key_hash(join_keys)
    ]
    total_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows)
    n_salts = (
        F.when(is_hot(join_keys, hot_key_shares), F.ceil(share * total_salts))
        .otherwise(1)
        .cast("int")
    )
    salt_col = f"_salt_{uuid4().hex}"
    hashable_cols = (
        c
        for c, (_, data_type) in zip(get_columns(rows), rows.dtypes)
        if _is_hashable(data_type)
    )
    salted = rows.withColumn(salt_col, F.pmod(F.hash(*hashable_cols), n_salts))
    key_casts = {
        key: F.col(key).cast(keys_df.schema[key].dataType) for key in join_keys
    }
    replicated = table.withColumns(key_casts).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*join_keys, salt_col], how).drop(salt_col)


def _is_hashable(data_type: str) -> bool:
    return "map<" not in data_type and "variant" not in data_type
