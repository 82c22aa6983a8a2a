"""Lossless CSV reader and writer: an unquoted empty field is null, and "" is an empty string."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from loanlens.sources.schema import Table

_DIALECT = {
    "header": True,
    "escape": '"',
    # An explicit line separator stops the parser from normalizing line breaks in quoted values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_csv(spark: SparkSession, path: str, table: Table, **dialect: str) -> DataFrame:
    """Read CSV files under the declared schema. A wrong header or a mistyped value is an error.

    ``dialect`` overrides reader options such as ``sep`` or ``lineSep``. Text can hold line
    breaks, so a file with text columns is read by one task. Deliver large tables in many files,
    or pass ``multiLine="false"`` if no value has a line break.
    """
    options = {
        **_DIALECT,
        "multiLine": any(isinstance(field.type, StringType) for field in table.fields),
        # The parser fills unquoted empty fields with this sentinel, which no real value can match.
        "nullValue": uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
        **dialect,
    }
    return spark.read.schema(table.schema).options(**options).csv(path)


def write_csv(rows: DataFrame, path: str, **dialect: str) -> None:
    """Write ``rows`` to a new folder as CSV that round-trips through ``read_csv``."""
    rows.write.options(
        **{**_DIALECT, "timestampNTZFormat": _TIMESTAMP_FORMAT, **dialect}
    ).csv(path)
