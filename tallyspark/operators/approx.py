"""Approximate aggregates for dashboards and monitoring at full scale.

Each function runs in one pass with bounded memory per task: HyperLogLog++
for distinct counts, Greenwald-Khanna summaries for quantiles and a
frequent-items sketch for heavy hitters.  Only the small summaries are
shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_price_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per branch group: exact line count and approximate unit-price quantiles.

    ``percentile_approx`` returns values present in the data with a rank
    error of at most lines / accuracy (0.01% at the default).
    """
    q = F.percentile_approx(F.col("unit_price").cast("double"), list(QUANTILES), accuracy)
    agg = (
        sales.filter(~F.col("is_return"))
        .groupBy("branch_group")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("q"))
    )
    names = ["p25", "p50", "p75", "p90", "p99"]
    return agg.select(
        "branch_group", "lines", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    ).orderBy("branch_group")


def approx_monthly_active_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month and branch group (HLL++)."""
    return (
        sales.groupBy("invoice_month", "branch_group")
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
        .orderBy("invoice_month", "branch_group")
    )


def approx_top_stock_codes(sales: DataFrame, support: float = 0.005, error: float = 0.001) -> DataFrame:
    """Stock codes holding more than ``support`` of all lines, with estimated counts.

    A frequent-items sketch follows at most ``10 / error`` codes, which keeps each
    estimate well within ``error`` x rows.  At most ``1 / (support - error)`` codes
    can reach the reported share, so asking for that many loses none.
    """
    k, tracked = math.ceil(1 / (support - error)), math.ceil(10 / error)
    top = F.expr(f"approx_top_k(stock_code, {k}, {tracked})")
    return (
        sales.agg(top.alias("top"), F.count(F.lit(1)).alias("rows"))
        .select("rows", F.inline("top"))
        .filter(F.col("count") >= F.col("rows") * F.lit(support - error / 2))
        .select(F.col("item").alias("stock_code"), F.col("count").cast("double").alias("approx_lines"))
        .orderBy(F.col("approx_lines").desc(), "stock_code")
    )
