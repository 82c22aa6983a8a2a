"""Bitmap helpers using 64-bit words. Each (word index, bit) pair identifies exactly one long."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_BITS = 6


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    position = value.bitwiseAND(2**POSITION_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def word_index(value: Column) -> Column:
    """Return the bitmap word index for ``value``. Each word covers 64 consecutive integers."""
    return F.shiftright(value, POSITION_BITS)
