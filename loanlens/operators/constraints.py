"""Find rows that violate the constraints declared in ``loanlens.sources.tables``."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loanlens.functions.bits import bit_mask, word_index
from loanlens.functions.money import coalesce_zero
from loanlens.plans.joins import lookup
from loanlens.plans.lineage import materialize
from loanlens.plans.sieve import split_by_bloom_filter
from loanlens.plans.sizing import is_small
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.schema import Field, Table
from loanlens.sources.tables import TABLES_BY_NAME

NOT_NULL = "not_null"
TOO_LONG = "too_long"


def is_missing(field: Field) -> Column:
    """Check whether a required column is null."""
    return F.col(field.name).isNull() if field.required else F.lit(False)


def is_too_long(field: Field) -> Column:
    """Check whether a string column exceeds its maximum length in code points."""
    return F.length(field.name) > field.max_length if field.max_length else F.lit(False)


def any_missing(fields: Iterable[Field]) -> Column:
    """Check whether any required field in ``fields`` is null."""
    return reduce(or_, map(is_missing, fields))


def any_too_long(fields: Iterable[Field]) -> Column:
    """Check whether any of ``fields`` exceeds its maximum length."""
    return reduce(or_, map(is_too_long, fields))


def collect_violations(
    table: Table, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one (table_name, row_id, column_name, rule) row per violation.

    ``rules`` maps each column name to an expression giving the violated rule, or null if valid.
    """
    rule_results = [
        F.struct(F.lit(name).alias("column_name"), rule.alias("rule"))
        for name, rule in rules.items()
    ]
    return (
        df.filter(F.coalesce(*rules.values()).isNotNull())
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            F.inline(F.array(*rule_results)),
        )
        .filter(F.col("rule").isNotNull())
    )


def column_violations(table: Table, df: DataFrame) -> DataFrame:
    """Find not-null and length violations in a single scan of ``df``."""
    rules = {
        field.name: F.when(is_missing(field), NOT_NULL).when(
            is_too_long(field), TOO_LONG
        )
        for field in table.fields
        if field.required or field.max_length
    }
    return collect_violations(table, df, rules)


def find_duplicate_values(
    column: str, stored: DataFrame, incoming: DataFrame | None = None
) -> DataFrame:
    """Find duplicate values of a unique ``column`` across ``stored`` and any ``incoming`` rows.

    Nulls are treated as equal, so multiple nulls count as duplicates.
    """
    values = stored.select(column, F.lit(True).alias("stored"))
    if incoming is not None:
        values = union_by_name([values, incoming.select(column)])
    if isinstance(values.schema[column].dataType, LongType) and not is_small(values):
        values = _find_duplicate_candidates(values, column)
    return (
        values.groupBy(column)
        .agg(F.count("*").alias("n"), F.count("stored").alias("n_stored"))
        .filter(F.col("n") > 1)
        .select(
            F.lit(column).alias("key_name"),
            F.col(column).cast("string").alias("key_value"),
            "n",
            "n_stored",
        )
    )


def _find_duplicate_candidates(values: DataFrame, column: str) -> DataFrame:
    """Return all rows with a duplicate id, plus a few false positives, without grouping by id.

    Adjacent ids share a bitmap word, which contains a duplicate if it has more rows than set bits.
    """
    id_value = coalesce_zero(column)
    with_word_index = values.withColumn("_word", word_index(id_value))
    words_with_duplicates = (
        with_word_index.groupBy("_word")
        .agg(
            (F.count("*") > F.bit_count(F.bit_or(bit_mask(id_value)))).alias(
                "has_repeat"
            )
        )
        .filter("has_repeat")
    )
    return split_by_bloom_filter(
        with_word_index, materialize(words_with_duplicates), ["_word"]
    ).possible.drop("_word")


def dangling_references(book: Portfolio, child_tables: Iterable[Table]) -> DataFrame:
    """Return (table_name, row_id, column_name, missing_value) for each orphaned foreign key.

    Foreign keys to the same parent table are checked together so that each parent is read once.
    """
    references_by_parent: dict[str, list[DataFrame]] = {}
    for table in child_tables:
        for field in table.fields:
            if field.references:
                references_by_parent.setdefault(field.references, []).append(
                    book.table(table).select(
                        F.lit(table.name).alias("table_name"),
                        F.col(table.key).alias("row_id"),
                        F.col(field.name).alias("missing_value"),
                    )
                )

    return union_by_name(
        _find_orphans(union_by_name(references), book, TABLES_BY_NAME[parent_name])
        for parent_name, references in references_by_parent.items()
    ).distinct()


def _find_orphans(references: DataFrame, book: Portfolio, parent: Table) -> DataFrame:
    join_key = "missing_value"
    references = references.filter(F.col(join_key).isNotNull())
    parent_keys = book.table(parent).select(F.col(parent.key).alias(join_key))
    if is_small(parent_keys):
        orphans = references.join(parent_keys, join_key, "left_anti")
    else:
        # Shuffle only the distinct keys, then semi-join on the few missing ones to get their rows.
        missing_keys = materialize(
            references.select(join_key)
            .distinct()
            .join(parent_keys, join_key, "left_anti")
        )
        orphans = lookup(references, missing_keys, join_key, "left_semi")
    return orphans.select(
        "table_name", "row_id", F.lit(parent.key).alias("column_name"), join_key
    )
