"""Bitsets of small non-negative integers, stored as arrays of 64-bit words.

Unlike `collect_set`, aggregating a bitset needs only a fixed-width buffer, so Spark can use hash aggregation with
whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    get,
    lit,
    sequence,
    when,
)

from feedgauge.functions.columns import ColumnOrName, column

_WORD_BITS = 64


def collect(value: Column, size: int) -> Column:
    """Aggregate a group's values into a bitset. Values must be in the range [0, `size`)."""
    mask = call_function("shiftleft", lit(1).cast("long"), value % _WORD_BITS)
    word_offsets = range(0, size, _WORD_BITS)
    return array(
        *(
            bit_or(
                when(value.between(offset, offset + _WORD_BITS - 1), mask).otherwise(0)
            )
            for offset in word_offsets
        )
    )


def contains(bitset: ColumnOrName, value: Column) -> Column:
    """Return whether the bitset contains `value`."""
    word = get(column(bitset), (value / _WORD_BITS).cast("int"))
    return bit_get(word, value % _WORD_BITS) == 1


def bitset_to_array(bitset: ColumnOrName, size: int) -> Column:
    """Return the values in the bitset as an array in ascending order."""
    return F.filter(
        sequence(lit(0), lit(size - 1)), lambda value: contains(bitset, value)
    )
