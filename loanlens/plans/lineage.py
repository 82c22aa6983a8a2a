"""Truncate lineage by writing to shared storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans.sizing import is_small
from loanlens.sources.files import Scratch

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staging_area: ContextVar[Scratch | None] = ContextVar("staging_area", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="loanlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def staging(spark: SparkSession) -> Iterator[Scratch]:
    """Delete data materialized in this block on exit. Read or save results inside the block."""
    with Scratch(spark, get_shared_folder(spark)) as scratch:
        token = _staging_area.set(scratch)
        try:
            yield scratch
        finally:
            _staging_area.reset(token)


def new_staging_path(spark: SparkSession, prefix: str = "stage") -> str:
    """Return a unique path, scoped to the enclosing ``staging`` block if there is one."""
    scratch = _staging_area.get()
    return scratch.new_path() if scratch else new_shared_path(spark, prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike a checkpoint, this gives the planner its true size."""
    spark = df.sparkSession
    path = path or new_staging_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough to recompute cheaply."""
    return df if is_small(df) else materialize(df)
