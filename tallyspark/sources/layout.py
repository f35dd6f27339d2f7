"""Ordering a table so that a filter on any of several columns skips most of it.

Parquet files carry the smallest and largest value of each column, and readers skip
those that cannot hold the value looked for.  Sorting by one column narrows only that
column's ranges.  Here each column is cut into equally filled ranges, and rows are
sorted by a space-filling curve through the resulting grid (Z-order), so rows that are
near each other in every column share files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Each column is cut into 2^5 ranges; three columns give 32,768 cells.
RANGE_BITS = 5


def sort_number(df: DataFrame, column: str) -> Column:
    """A whole number that grows with ``column``; text counts by its first seven bytes."""
    value, kind = F.col(column), df.schema[column].dataType
    if isinstance(kind, T.StringType):
        start = F.hex(F.substring(value.cast("binary"), 1, 7))
        return F.conv(F.rpad(start, 14, "0"), 16, 10).cast("long")
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return F.unix_micros(value.cast("timestamp"))
    return value.cast("double")


def _by_range(number: Column, ends: list[float], values: list[int]) -> Column:
    """The value for the range of a number, found by halving; the first one for NULL.

    A number that has reached n of the sorted ``ends`` takes ``values[n]``.
    """
    if not ends:
        return F.lit(values[0]).cast("long")
    half = len(ends) // 2
    above = _by_range(number, ends[half + 1 :], values[half + 1 :])
    return F.when(number >= ends[half], above).otherwise(_by_range(number, ends[:half], values[: half + 1]))


def curve_position(df: DataFrame, columns: Sequence[str], bits: int = RANGE_BITS) -> Column:
    """Where a row lies on the curve through the ranges of ``columns``.

    Reads ``columns`` once to find ranges that hold about equally many rows.  A NULL
    lies in the first range.
    """
    numbers = [sort_number(df, column) for column in columns]
    shares = [share / 2**bits for share in range(1, 2**bits)]
    ends = df.agg(*(F.percentile_approx(number, shares, 1000) for number in numbers)).first()
    position = F.lit(0).cast("long")
    # The first column is cut in two first.
    for place, (number, own) in enumerate(reversed(list(zip(numbers, ends, strict=True)))):
        own = sorted(set(own or ()))
        spread = [
            sum((cell >> bit & 1) << (bit * len(columns) + place) for bit in range(bits)) for cell in range(len(own) + 1)
        ]
        position = position + _by_range(number, own, spread)
    return position


def for_lookups(df: DataFrame, partition_by: Sequence[str], group_by: Sequence[str], lookup_by: Sequence[str]) -> DataFrame:
    """Rows laid out for filters on any of the given columns.

    ``partition_by`` become folders when written, ``group_by`` (columns with few
    values) come first inside them, and ``lookup_by`` share the curve.  Each task gets
    a contiguous slice, so folders hold few, large files.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.withColumn("_position", curve_position(df, lookup_by))
    keys = [*partition_by, *group_by, "_position"]
    return placed.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys).drop("_position")
