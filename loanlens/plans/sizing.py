"""Size checks for choosing between a simple plan and one that splits hot keys."""

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df`` in bytes.

    The estimate is based on file sizes and ignores filter selectivity, so it tends to be too high.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Whether the planner puts ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``.

    Setting the threshold to -1 makes every operator take its large-data plan.
    """
    return (
        estimated_bytes(df)
        <= sql_settings(df.sparkSession).autoBroadcastJoinThreshold()
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return sql_settings(df.sparkSession).numShufflePartitions()


def sql_settings(spark: SparkSession):
    """Return the session's JVM SQLConf, which parses sizes and applies defaults."""
    return spark._jsparkSession.sessionState().conf()
