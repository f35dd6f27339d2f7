"""Account analytics: lifetime figures, RFM, cohorts, activity and concentration.

Per-account windows only ever run over rows already aggregated to one per
account and month or day, so a window partition is bounded by the length of
the calendar, not by how many lines a large account has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import money_sum, pct_of
from tallyspark.operators import reports
from tallyspark.operators.ranking import rank_with_running_total


def _month_index(month: F.Column) -> F.Column:
    """'yyyy-MM' as a month count, for calendar month differences."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def customer_lifetime_summary(sales: DataFrame) -> DataFrame:
    """Per account: first and last purchase, orders, gross, returns, net, active months."""
    sale = ~F.col("is_return")
    return (
        sales.groupBy("customer_id")
        .agg(
            F.min(F.when(sale, F.col("invoice_date"))).alias("first_purchase"),
            F.max(F.when(sale, F.col("invoice_date"))).alias("last_purchase"),
            F.countDistinct(F.when(sale, F.col("invoice_no"))).cast("bigint").alias("orders"),
            reports.sales_sum().alias("gross_sales"),
            reports.returns_abs().alias("returns"),
            money_sum("revenue").alias("net_revenue"),
            F.countDistinct(F.when(sale, F.col("invoice_month"))).cast("bigint").alias("active_months"),
        )
        .orderBy("customer_id")
    )


def account_rfm(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value as of the day after the last sale."""
    purchases = sales.filter(~F.col("is_return"))
    as_of = purchases.agg(F.date_add(F.to_date(F.max("invoice_date")), 1).alias("as_of")).scalar()
    per_customer = purchases.groupBy("customer_id").agg(
        F.to_date(F.max("invoice_date")).alias("last_day"),
        F.countDistinct("invoice_no").cast("bigint").alias("frequency"),
        money_sum("revenue").alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        F.datediff(as_of, F.col("last_day")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    ).orderBy("customer_id")


def _customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (account, month) of purchases with the account's first month."""
    months = sales.filter(~F.col("is_return")).select("customer_id", "invoice_month").distinct()
    first = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    return months.withColumn("first_month", first)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again N months later."""
    cm = _customer_months(sales)
    active = cm.groupBy(F.col("first_month").alias("cohort_month"), F.col("invoice_month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("active")
    )
    sizes = cm.filter(F.col("invoice_month") == F.col("first_month")).groupBy(
        F.col("first_month").alias("cohort_month")
    ).agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(sizes, "cohort_month", "inner")
    return joined.select(
        "cohort_month",
        "activity_month",
        (_month_index(F.col("activity_month")) - _month_index(F.col("cohort_month"))).cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active").cast("bigint").alias("active"),
        pct_of(F.col("active"), F.col("cohort_size")).alias("retention_pct"),
    ).orderBy("cohort_month", "activity_month")


def new_and_returning_accounts(sales: DataFrame) -> DataFrame:
    """Per month, buying accounts that are new and those that bought before."""
    cm = _customer_months(sales)
    is_new = F.col("invoice_month") == F.col("first_month")
    return (
        cm.groupBy("invoice_month")
        .agg(
            F.count_if(is_new).cast("bigint").alias("new_customers"),
            F.count_if(~is_new).cast("bigint").alias("returning_customers"),
            F.count(F.lit(1)).cast("bigint").alias("customers"),
        )
        .orderBy("invoice_month")
    )


def customer_monthly_activity(sales: DataFrame) -> DataFrame:
    """Per account and month: sales, returns, orders and lines."""
    return (
        sales.groupBy("customer_id", "invoice_month")
        .agg(
            reports.sales_sum().alias("sales"),
            reports.returns_abs().alias("returns"),
            F.countDistinct(F.when(~F.col("is_return"), F.col("invoice_no"))).cast("bigint").alias("orders"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
        .orderBy("customer_id", "invoice_month")
    )


def purchase_intervals(sales: DataFrame) -> DataFrame:
    """Distinct purchase days per account with the mean and longest gap between them."""
    days = sales.filter(~F.col("is_return")).select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff(F.col("day"), F.lag("day").over(w)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchase_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )
    return (
        per_customer.filter(F.col("purchase_days") >= 2)
        .select(
            "customer_id",
            "purchase_days",
            "first_day",
            "last_day",
            (F.datediff("last_day", "first_day") / (F.col("purchase_days") - 1)).cast("double").alias("mean_gap_days"),
            "max_gap_days",
        )
        .orderBy("customer_id")
    )


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Accounts ranked by gross sales with their cumulative share of the total."""
    per_customer = sales.filter(~F.col("is_return")).groupBy("customer_id").agg(money_sum("revenue").alias("gross_sales"))
    ranked = rank_with_running_total(per_customer, "gross_sales", "customer_id")
    total = ranked.agg(F.sum("gross_sales")).scalar()
    share = F.when(total != 0, F.col("running_total").cast("double") / total.cast("double") * 100)
    return ranked.select("customer_id", "gross_sales", "rank", share.alias("cumulative_share_pct")).orderBy("rank")


def top_accounts_per_branch(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k largest accounts by gross sales in each branch group.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most k rows per branch group.
    """
    per_pair = (
        sales.filter(~F.col("is_return"))
        .groupBy("branch_group", "customer_id")
        .agg(money_sum("revenue").alias("gross_sales"), F.countDistinct("invoice_no").cast("bigint").alias("orders"))
    )
    w = Window.partitionBy("branch_group").orderBy(F.col("gross_sales").desc(), F.col("customer_id").asc())
    return (
        per_pair.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .orderBy("branch_group", "rank")
    )
