"""Views of single accounts for those who look after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.config import DeclineParams
from tallyspark.functions.numeric import money_sum, pct_of
from tallyspark.operators import changes, insights, reports
from tallyspark.schema import SUM_MONEY_TYPE
from tallyspark.session import job_folder
from tallyspark.sources.sinks import write_stage

# Half a step finer than a price, for the mean of two middle prices.
MEDIAN_TYPE = "decimal(19,5)"


def account_price_levels(sales: DataFrame) -> DataFrame:
    """What each account paid against the usual prices of the same products and months.

    The usual price is the median line price over all accounts.  Lines are summed
    per account, product and month before they meet it, so no account is too busy.
    """
    sold = sales.filter(reports.not_return())
    month = ["stock_code", "invoice_month"]
    usual = sold.groupBy(*month).agg(F.median("unit_price").cast(MEDIAN_TYPE).alias("usual_price"))
    bought = sold.groupBy("customer_id", *month).agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    usual = usual.toDF("usual_code", "usual_month", "usual_price")
    same = F.col("stock_code").eqNullSafe(F.col("usual_code")) & F.col("invoice_month").eqNullSafe(F.col("usual_month"))
    difference = (F.col("sales") - F.col("at_usual_price")).cast(SUM_MONEY_TYPE)
    return (
        bought.join(usual, same)
        .groupBy("customer_id")
        .agg(money_sum("revenue").alias("sales"), money_sum(F.col("units") * F.col("usual_price")).alias("at_usual_price"))
        .withColumn("difference", difference)
        .withColumn("difference_pct", pct_of(F.col("difference"), F.col("at_usual_price")))
    )


def account_review_lists(
    sales: DataFrame, k: int = 20, products: int = 5, params: DeclineParams = DeclineParams()
) -> DataFrame:
    """The ``k`` worst declining accounts that still buy and the ``k`` worst lost ones.

    Each comes with its last purchase, its return rate and the ``products`` that
    lost most.  ``sales`` is read several times, so pass a written table; after the
    first pass only the lines of the listed accounts are read.
    """
    worst_first = Window.partitionBy("pattern").orderBy("change_value", "customer_id")
    listed = (
        insights.decline_pattern(sales, params=params)
        .withColumn("loss_rank", F.row_number().over(worst_first))
        .filter(F.col("loss_rank") <= k)
        .select("pattern", "loss_rank", "customer_id", "branch_group", "change_value")
    )
    listed = write_stage(listed, job_folder(sales.sparkSession, "review_lists"))
    # At most k accounts for each of the two patterns.
    own = sales.join(F.broadcast(listed.select("customer_id")), "customer_id", "left_semi")
    returned = F.col("is_return")
    returns = F.coalesce(F.abs(F.sum(F.when(returned, F.col("revenue")))), F.lit(0))
    habits = own.groupBy("customer_id").agg(
        F.to_date(F.max(F.when(~returned, F.col("invoice_date")))).alias("last_purchase"),
        pct_of(returns, F.sum(F.when(~returned, F.col("revenue")))).alias("return_rate_pct"),
    )
    most_lost = Window.partitionBy("customer_id").orderBy("change_value", "stock_code")
    product = F.struct("stock_code", "description", "change_value", "outcome")
    lost = (
        changes.decline_drivers(own, params)
        .filter(F.col("change_value") < 0)
        .withColumn("place", F.row_number().over(most_lost))
        .filter(F.col("place") <= products)
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", product.alias("product"))))["product"].alias("lost_products"))
    )
    rates = reports.declining_accounts(own, params).select("customer_id", "change_pct")
    return (
        listed.join(rates, "customer_id")
        .join(habits, "customer_id")
        .join(lost, "customer_id", "left")
        .select(
            "pattern",
            "loss_rank",
            "customer_id",
            "branch_group",
            "change_value",
            "change_pct",
            "last_purchase",
            "return_rate_pct",
            F.coalesce("lost_products", F.array().cast(lost.schema["lost_products"].dataType)).alias("lost_products"),
        )
    )
