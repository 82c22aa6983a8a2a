"""Session setup and DataFrame helpers shared by the text operators."""

import io
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans.joins import get_columns
from loanlens.plans.lineage import (
    materialize,
    new_shared_path,
    new_staging_path,
    staging,
)
from loanlens.plans.sizing import estimated_bytes, sql_settings
from loanlens.sources.files import FileSystemClient

TEXT_KEY = ["text_high", "text_low"]

# A task's arrays use about 40 times as much memory as the text batch being processed.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to the Python workers and cap the Arrow batch size."""
    if sql_settings(spark).arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    package_dir = Path(__file__).parents[1]
    # If the library was imported from an archive, it was already shipped via --py-files.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    fs = FileSystemClient(spark)
    path = fs.qualify(new_shared_path(spark, package_dir.name) + ".zip")
    fs.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Prepare the session for Python UDFs and repartition a single-split input across cores."""
    spark = df.sparkSession
    prepare_session(spark)
    size = estimated_bytes(df)
    if size > sql_settings(spark).filesMaxPartitionBytes():
        return df
    return df.repartition(
        min(spark.sparkContext.defaultParallelism, 1 + 4 * size // BATCH_BYTES)
    )


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def text_key() -> dict[str, Column]:
    """Return the ``TEXT_KEY`` columns, a 128-bit hash of the text used as a join key."""
    return {name: F.xxhash64(F.lit(name), "text") for name in TEXT_KEY}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def extend(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, however often downstream filters and projections use it.
    """
    unpacked = F.inline(F.array(fields))
    new_names = {name.lower() for name in df.select(unpacked).columns}
    retained = [
        c
        for name, c in zip(df.columns, get_columns(df))
        if name.lower() not in new_names
    ]
    return df.select(*retained, unpacked)


def enrich_from_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    build_fields: Callable[[Column], Column],
    join: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Left join ``lookup_df`` and ``extend`` each row with ``build_fields(match)``.

    ``match`` is a struct of the lookup values, or null for an unmatched row. ``on`` maps the unique
    key of ``lookup_df`` to expressions over ``df``. Lookup columns are aliased before the join to
    avoid name collisions.
    """
    match = f"match_{uuid4().hex}"
    keys = {f"{match}_{name}": name for name in on}
    values = F.struct(*(name for name in lookup_df.columns if name not in on))
    joined = join(
        df.withColumns({alias: on[name] for alias, name in keys.items()}),
        lookup_df.select(
            *(F.col(n).alias(alias) for alias, n in keys.items()), values.alias(match)
        ),
        list(keys),
        "left",
    )
    return extend(joined, build_fields(F.col(match))).drop(match, *keys)


def apply_operator(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    keep: Column | None = None,
    text: Column | None = None,
) -> DataFrame:
    """Apply ``operator``, then optionally filter on ``keep`` and replace the text with ``text``.

    Both expressions may reference columns added by the operator. The result has the original
    columns of ``docs``, even if the operator outputs columns with the same names.
    """
    original = f"original_{uuid4().hex}"
    annotated = operator(docs.withColumn(original, F.struct(*get_columns(docs))))
    updates = (
        {} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    )
    return (annotated if keep is None else annotated.filter(keep)).select(
        *(updates.get(name, F.col(original)[name]).alias(name) for name in docs.columns)
    )


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately delete its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def join_aggregate_skew_aware(df: DataFrame, agg_df: DataFrame, *on: str) -> DataFrame:
    """Join ``df`` to its own aggregate in a way that lets AQE split skewed partitions.

    A plain join would reuse the aggregate's partitions, which cannot be split. An extra join key
    forces a separate shuffle for the join.
    """
    df, agg_df = (side.withColumn("_group", F.hash(*on)) for side in (df, agg_df))
    return df.join(agg_df, ["_group", *on]).drop("_group")


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate data it staged."""
    path = new_staging_path(spark)
    with staging(spark):
        return stage(compute(), path)
