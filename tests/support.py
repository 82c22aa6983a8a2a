"""Helpers for building small tables and for comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens.plans.hot_keys import MIN_ROWS_SETTING
from loanlens.sources.files import FileSystemClient
from loanlens.sources.tables import CORE_TABLES, INCOMING_TABLES, RESOLUTIONS

EXTRACT_TABLES = (*CORE_TABLES, *INCOMING_TABLES, RESOLUTIONS)

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def arrow_table(table, rows):
    """Build an Arrow table with the schema of ``table``.

    Dates and amounts may be given as strings, and trailing nulls may be omitted.
    """

    def cast_value(field, value):
        parse = _PARSERS.get(field.type.typeName())
        return parse(str(value)) if parse and value is not None else value

    records = [
        {f.name: cast_value(f, value) for f, value in zip(table.fields, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(spark, table, rows):
    return spark.createDataFrame(arrow_table(table, rows), table.schema)


def write_extract(folder, **rows_by_table):
    """Write an extract with the given rows; the other tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in EXTRACT_TABLES:
        rows = arrow_table(table, rows_by_table.pop(table.name, []))
        pq.write_table(rows, f"{folder}/{table.name}.parquet")
    assert not rows_by_table, "unknown tables"
    return str(folder)


def run_sql(folder, sql):
    """Run a DuckDB query against an extract and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in EXTRACT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table into a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    selected = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in selected.columns)))


def normalize_rows(result, *columns):
    """Return sorted tuples for comparison with literals: dates as strings, decimals as floats."""

    def normalize_value(value):
        if isinstance(value, date):
            return str(value)
        return float(value) if isinstance(value, Decimal) else value

    return _sort_rows(
        tuple(map(normalize_value, row)) for row in collect_rows(result, *columns)
    )


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance for floating-point error.
    """
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    extra = _sort_rows((actual_counts - expected_counts).elements())
    missing = _sort_rows((expected_counts - actual_counts).elements())
    assert len(extra) == len(missing), f"extra {extra[:3]}, missing {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert all(map(_is_close, row, expected_row)), f"{row} is not {expected_row}"


def _is_close(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def large_data_plans(spark):
    """Disable automatic broadcast joins and lower the hot key threshold to 50 rows."""
    return settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_ROWS_SETTING: "50"}
    )


def delivery_plans(spark):
    """Set the broadcast threshold so an incoming batch's keys fit but the sample tables do not."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"})


def get_operator_row_counts(df, operator, metric="numOutputRows"):
    """Execute ``df`` and return ``metric`` for each plan node whose text contains ``operator``."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            for inputs in (node.children(), node.subqueries()):
                stack += [inputs.apply(i) for i in range(inputs.size())]
            if operator in node.simpleString(5) and node.metrics().contains(metric):
                counts.append(node.metrics().apply(metric).value())
    return counts


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@contextmanager
def shuffled_by_writes():
    """Capture the row count of each shuffle for every Parquet write in the block."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        counts.extend(
            get_operator_row_counts(writer._df, "Exchange", "shuffleRecordsWritten")
        )
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        yield counts


@contextmanager
def written_per_task():
    """Capture the row count of each task for every Parquet write in the block."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        counts.extend(
            n for _, n in writer._df.groupBy(F.spark_partition_id()).count().collect()
        )
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        yield counts


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping_after(publications):
    """Inject a failure after ``publications`` commits and assert that the enclosed job raises.

    The failure occurs once the next commit's files are written, but before they are published.
    """
    original_publish = FileSystemClient.publish
    remaining_commits = iter(range(publications))

    def publish_or_fail(fs, staged_path, path):
        if "/commits/runs/" not in path and next(remaining_commits, None) is None:
            raise OSError("the job was stopped")
        original_publish(fs, staged_path, path)

    with patch.object(FileSystemClient, "publish", publish_or_fail), pytest.raises(
        Exception, match="stopped"
    ):
        yield
