"""Invoice-level views: invoice headers and matching returns to earlier sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import money_sum, pct_of
from tallyspark.schema import SUM_MONEY_TYPE


def invoice_totals(sales: DataFrame) -> DataFrame:
    """One header row per clean invoice."""
    return (
        sales.groupBy("invoice_no")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_date").alias("invoice_date"),
            F.bool_or("is_return").alias("is_return"),
            F.max("branch_group").alias("branch_group"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            money_sum("revenue").alias("value"),
            F.countDistinct("stock_code").cast("bigint").alias("products"),
        )
        .orderBy("invoice_no")
    )


def match_cancellations(sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Link each return line to the latest earlier sale of the same code to the same account.

    ``keep`` names further columns of the return lines to return.  ``sales`` is
    read several times, so pass a written table.

    This is an as-of join keyed by (account, code).  To keep one busy account
    and code from landing in a single task, events are bucketed by day:

    * within a day, sales and returns of the key are ordered by time (sales
      first at equal times, the greatest invoice number last) and each return
      takes the last sale seen so far;
    * for returns with no earlier sale that day, the key's last sale of any
      earlier day is carried in from a per-(key, day) summary, whose window is
      bounded by the number of days in the data.
    """
    key = ["customer_id", "stock_code"]
    # One row per sale invoice, code and time of its lines, with the units that
    # the invoice had sold by then.
    so_far = Window.partitionBy(*key, "invoice_no").orderBy("invoice_date")
    # Most products that an account buys never come back; their sales go no further.
    returned = sales.filter(F.col("is_return")).select(*key).distinct()
    entries = (
        sales.filter(~F.col("is_return"))
        .select(*key, "invoice_no", "invoice_date", "quantity")
        .join(returned, key, "left_semi")
        # By invoice, as one account and code may have a large part of the rows.
        .repartition(*key, "invoice_no")
        .groupBy(*key, "invoice_no", "invoice_date")
        .agg(F.sum("quantity").alias("units"))
        .withColumn("sold_quantity", F.sum("units").over(so_far).cast("bigint"))
        .drop("units")
        .withColumn("day", F.to_date("invoice_date"))
    )
    sale_struct = F.struct(
        F.col("invoice_date").alias("sale_date"),
        F.col("invoice_no").alias("sale_invoice_no"),
        F.col("sold_quantity").alias("sold_quantity"),
    )
    returns = sales.filter(F.col("is_return")).select(
        *key,
        F.col("invoice_no").alias("return_invoice_no"),
        F.col("invoice_date").alias("return_date"),
        F.col("quantity").alias("returned_quantity"),
        F.to_date("invoice_date").alias("day"),
        *keep,
    )
    sale_events = entries.select(
        *key,
        "day",
        F.col("invoice_date").alias("t"),
        F.lit(0).alias("kind"),
        F.col("invoice_no").alias("tie"),
        sale_struct.alias("sale"),
    )
    return_events = returns.select(
        *key,
        "day",
        F.col("return_date").alias("t"),
        F.lit(1).alias("kind"),
        "return_invoice_no",
        "return_date",
        "returned_quantity",
        *keep,
    )
    within_day = Window.partitionBy(*key, "day").orderBy("t", "kind", "tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = sale_events.unionByName(return_events, allowMissingColumns=True)
    # A line without a code or an account is no sale of the same product.
    known = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull()
    same_day = F.when(known, F.last("sale", ignorenulls=True).over(within_day))
    matched_same_day = events.withColumn("same_day", same_day).filter(F.col("kind") == 1)
    # One row per key and day, so the window over earlier days stays small.
    per_day = events.groupBy(*key, "day").agg(F.max("sale").alias("day_sale"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.withColumn("carry", F.last("day_sale", ignorenulls=True).over(earlier)).select(*key, "day", "carry")
    joined = matched_same_day.join(carry, key + ["day"], "left")
    match = F.coalesce(F.col("same_day"), F.col("carry"))
    return joined.select(
        "return_invoice_no",
        "stock_code",
        "customer_id",
        "return_date",
        "returned_quantity",
        match["sale_invoice_no"].alias("sale_invoice_no"),
        match["sale_date"].alias("sale_date"),
        match["sold_quantity"].alias("sold_quantity"),
        *keep,
    )


def return_lag_distribution(sales: DataFrame) -> DataFrame:
    """Days between matched returns and their sales, per branch group.

    ``cumulative_pct`` is the share of the group's matched returns that came
    back within that many days.  Like ``match_cancellations`` it needs a
    written table.
    """
    matched = match_cancellations(sales, keep=("branch_group", "revenue")).filter(F.col("sale_date").isNotNull())
    group = Window.partitionBy("branch_group")
    so_far = F.sum("return_lines").over(group.orderBy("lag_days"))
    return (
        matched.groupBy("branch_group", F.datediff("return_date", "sale_date").alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            F.abs(F.sum("revenue")).cast(SUM_MONEY_TYPE).alias("returned_value"),
        )
        .withColumn("cumulative_pct", pct_of(so_far, F.sum("return_lines").over(group)))
    )
