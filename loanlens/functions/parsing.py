"""Strict parsers for user-entered text. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_MAYBE_BARE_NUMBER = r":\s*-?[0-9]"
_NEXT_BARE_NUMBER = rf'\G((?:{_JSON_STRING}|[^"0-9-]++)*+)({_JSON_NUMBER})(?!\s*:)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_plain_number(text: Column) -> Column:
    """Check for digits with an optional minus sign and fraction (no exponent, comma or space)."""
    return text.rlike(_PLAIN_NUMBER)


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a plain number as ``decimal_type``, rounding half away from zero. Null on overflow."""
    return F.when(is_plain_number(text), text.try_cast(decimal_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a string map, distinguishing missing keys from null values.

    Numeric literals are quoted first because the JSON parser would convert them to doubles and
    lose precision. The parser also stops after the first value, so the input is wrapped as the
    first element of a two-element array to make trailing content a parse error.
    """
    quoted_json = F.when(
        text.rlike(_MAYBE_BARE_NUMBER),
        F.regexp_replace(text, _NEXT_BARE_NUMBER, '$1"$2"'),
    ).otherwise(text)
    parsed = F.from_json(
        F.concat(F.lit("["), quoted_json, F.lit(",null]")),
        "array<map<string,string>>",
        _STRICT_JSON,
    )
    # Wrap in a single-element array so the predicate can reuse the result without reparsing.
    validated = F.filter(
        F.array(parsed), lambda items: (F.size(items) == 2) & F.get(items, 1).isNull()
    )
    return F.get(F.get(validated, 0), 0)
