"""Monthly sales figures that add up to any longer period without reading lines again.

Sums of months add up, but numbers of distinct accounts and invoices do not: one that
appears in two months counts once.  So each month keeps its accounts and invoices as
bitmaps.  Merging months joins their bitmaps, and counting the bits gives exact numbers.

A bitmap covers 32,768 consecutive numbers.  Account ids and invoice numbers are handed
out in sequence, so a month fills few bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numeric import money_sum
from tallyspark.operators.reports import is_return, not_return
from tallyspark.schema import SUM_MONEY_TYPE

MONTHS_IN_WINDOW = 12

MONTH_KEYS = ["invoice_month", "branch_group"]

# What precedes a number, and the number without leading zeros.
_NUMBERED = r"^(.*?)(0|[1-9][0-9]{0,17})$"


def monthly_invoices(sales: DataFrame) -> DataFrame:
    """Sales and returns of each invoice per month, branch group and account.

    All other figures here derive from it; write it first, as they read it repeatedly.
    """
    return sales.groupBy(*MONTH_KEYS, "customer_id", "invoice_no").agg(
        money_sum(F.when(not_return(), F.col("revenue"))).alias("sales"),
        money_sum(F.when(is_return(), F.col("revenue"))).alias("returned"),
    )


def monthly_sums(monthly: DataFrame) -> DataFrame:
    """Sales and (negative) returns per month and branch group; NULL where there are none."""
    return monthly.groupBy(*MONTH_KEYS).agg(money_sum("sales").alias("sales"), money_sum("returned").alias("returned"))


def member_bitmaps(monthly: DataFrame) -> DataFrame:
    """Accounts and invoices per month and branch group as bitmaps.

    Columns: the month keys, ``kind`` (``customers`` or ``orders``), ``range`` (the
    numbers that a bitmap covers) and ``bits``.  A text that ends in no plain number
    has a range of its own.
    """

    def bitmaps(kind: str, column: str) -> DataFrame:
        text = F.col(column).cast("string")
        found = text.rlike(_NUMBERED)
        number = F.when(found, F.regexp_extract(text, _NUMBERED, 2).cast("long"))
        start = F.concat(F.regexp_extract(text, _NUMBERED, 1), F.lit("#"), F.bitmap_bucket_number(number))
        return (
            monthly.where(text.isNotNull())
            .select(
                *MONTH_KEYS,
                F.lit(kind).alias("kind"),
                F.when(found, start).otherwise(F.concat(F.lit("="), text)).alias("range"),
                F.when(found, F.bitmap_bit_position(number)).otherwise(F.lit(0)).alias("position"),
            )
            .groupBy(*MONTH_KEYS, "kind", "range")
            .agg(F.bitmap_construct_agg("position").alias("bits"))
        )

    return bitmaps("customers", "customer_id").unionAll(bitmaps("orders", "invoice_no"))


def distinct_members(bitmaps: DataFrame, by: list[str]) -> DataFrame:
    """Exact numbers of ``customers`` and ``orders`` for each value of ``by``."""

    def number(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.bitmap_count("bits"))), F.lit(0)).alias(kind)

    merged = bitmaps.groupBy(*by, "kind", "range").agg(F.bitmap_or_agg("bits").alias("bits"))
    return merged.groupBy(*by).agg(number("customers"), number("orders"))


def period_figures(sums: DataFrame, bitmaps: DataFrame, by: list[str]) -> DataFrame:
    """Sales, returns, customers and invoices for each value of ``by``, NULL included."""
    money = sums.groupBy(*by).agg(money_sum("sales").alias("sales"), money_sum("returned").alias("returned"))
    members = distinct_members(bitmaps, by)
    same = [money[key].eqNullSafe(members[key]) for key in by]
    return money.join(members, same).select(
        *(money[key] for key in by),
        "sales",
        F.abs("returned").cast(SUM_MONEY_TYPE).alias("returns"),
        "customers",
        "orders",
    )


def _month_number(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def _in_windows(monthly: DataFrame, first: int, last: int) -> DataFrame:
    """Each row once for every window over its month, for its branch group and for all."""
    month = _month_number(F.col("invoice_month"))
    start = F.greatest(month, F.lit(first + MONTHS_IN_WINDOW - 1))
    end = F.least(month + MONTHS_IN_WINDOW - 1, F.lit(last))
    windows = F.when(start <= end, F.sequence(start, end))
    groups = F.array(F.col("branch_group"), F.lit(None).cast("string"))
    return monthly.withColumn("last", F.explode(windows)).withColumn("branch_group", F.explode(groups))


def moving_annual_totals(monthly: DataFrame) -> DataFrame:
    """Figures over every twelve months in a row, per branch group and overall.

    ``monthly`` is a written table of ``monthly_invoices``.  Windows lie between the
    first and the last month with lines; ``last_month`` names them.  The rows of all
    branch groups together have a NULL ``branch_group``.
    """
    ends = monthly.agg(F.min(_month_number(F.col("invoice_month"))), F.max(_month_number(F.col("invoice_month")))).first()
    first, last = ends if ends[0] is not None else (0, 0)
    sums = _in_windows(monthly_sums(monthly), first, last)
    bitmaps = _in_windows(member_bitmaps(monthly), first, last)
    return period_figures(sums, bitmaps, ["last", "branch_group"]).select(
        F.format_string("%04d-%02d", F.floor(F.col("last") / 12), F.col("last") % 12 + 1).alias("last_month"),
        "branch_group",
        "sales",
        "returns",
        F.col("customers").alias("active_customers"),
        "orders",
    )
