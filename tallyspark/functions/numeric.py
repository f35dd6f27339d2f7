"""Money and percentage arithmetic.

Money is held as decimals so that sums do not depend on how rows are spread
over partitions.  Ratios are rounded with integer division on the exact
decimal values, which avoids the double rounding that a decimal division
(rounded to six places first) or a floating-point division would introduce.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.schema import LINE_MONEY_TYPE, PCT_TYPE, PRICE_TYPE, SUM_MONEY_TYPE


def dec_lit(value: float | int | str) -> Column:
    """An exact decimal literal, so comparisons with money stay decimal."""
    return F.lit(Decimal(str(value)))


def to_price(col: str | Column) -> Column:
    """Unit price as decimal(18,4)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(PRICE_TYPE)


def line_revenue(quantity: str | Column, price: str | Column) -> Column:
    """quantity x price, rounded half to even to 2 places, as decimal(18,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return F.bround(q.cast(T.DecimalType(20, 0)) * p.cast(PRICE_TYPE), 2).cast(LINE_MONEY_TYPE)


def money_sum(col: str | Column) -> Column:
    """Sum of a money column as decimal(28,2); NULL over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(SUM_MONEY_TYPE)


def round_ratio(num: Column, den: Column, places: int, result_type: T.DecimalType) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, exactly.

    Computed as ``(2 * 10^places * |num| + |den|) div (2 * |den|)`` on the
    decimal values, then signed and scaled.  NULL when den is 0 or NULL.
    """
    scale = 10**places
    abs_num = F.abs(num)
    abs_den = F.abs(den)
    quotient = F.call_function("div", abs_num * (2 * scale) + abs_den, abs_den * 2)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    value = signed.cast(T.DecimalType(38, 0)) / F.lit(scale).cast(T.DecimalType(38, 0))
    return F.when(den != 0, value.cast(result_type))


def pct_of(num: Column, den: Column, places: int = 1, result_type: T.DecimalType = PCT_TYPE) -> Column:
    """100 x num / den, rounded half away from zero (decimal(12,1) by default)."""
    return round_ratio(num * 100, den, places, result_type)
