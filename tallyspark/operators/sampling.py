"""Review sample: whole account histories plus known-dirty fee lines.

Accounts are drawn without replacement by ranking every account on a seeded
64-bit hash and keeping the ``n`` smallest: a uniformly random choice that is
reproducible for a seed and independent of file or partition order.  The
ranking is a distributed top-n, and the chosen ids (n of them, a bounded
parameter) are broadcast to select the accounts' rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.config import REVIEW_EXTRA_CODES
from tallyspark.schema import SOURCE_COLUMNS


def sample_accounts(raw: DataFrame, n: int = 40, seed: int = 42) -> DataFrame:
    """``n`` distinct non-NULL accounts chosen at random (all when fewer)."""
    accounts = raw.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    ranked = accounts.orderBy(F.xxhash64(F.lit(seed), F.col("customer_id")), F.col("customer_id"))
    return ranked.limit(n)


def review_sample(
    raw: DataFrame,
    n: int = 40,
    seed: int = 42,
    extras: int = 50,
    extra_codes: Sequence[str] = REVIEW_EXTRA_CODES,
) -> DataFrame:
    """All raw rows of ``n`` random accounts plus the first ``extras`` fee lines.

    Part 'account' holds every raw row of the chosen accounts, repeats
    included; part 'extra' the earliest rows whose raw code is one of
    ``extra_codes``.  A row in both parts appears twice.
    """
    chosen = sample_accounts(raw, n, seed)
    account_rows = raw.join(F.broadcast(chosen), "customer_id", "left_semi").select(
        *SOURCE_COLUMNS, F.lit("account").alias("part")
    )
    order = [F.col("invoice_date").asc()] + [F.col(c).asc() for c in SOURCE_COLUMNS if c != "invoice_date"]
    extra_rows = (
        raw.filter(F.col("stock_code").isin(list(extra_codes)))
        .orderBy(*order)
        .limit(extras)
        .select(*SOURCE_COLUMNS, F.lit("extra").alias("part"))
    )
    return account_rows.unionByName(extra_rows)


def sample_summary(sample: DataFrame) -> DataFrame:
    """How many rows and distinct customers a review sample holds."""
    return sample.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("customers"))
