"""Findings derived from the headline reports: how concentrated the decline is,
its shape, which branches carry the business and how they changed.

All inputs are small aggregates (accounts, products, branch groups), so these
functions mostly combine one-row totals with scalar subqueries instead of
joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.config import DeclineParams, ProductParams, ReturnRiskParams
from tallyspark.functions.numeric import dec_lit, money_sum, pct_of
from tallyspark.functions.predicates import in_year_two
from tallyspark.operators import reports
from tallyspark.schema import SUM_MONEY_TYPE


def decline_concentration(sales: DataFrame, k: int = 20, params: DeclineParams = DeclineParams()) -> DataFrame:
    """Declining accounts, their total decline and the share of the worst k."""
    declining = reports.declining_accounts(sales, params)
    top_k = declining.orderBy(F.col("change_value").asc(), F.col("customer_id").asc()).limit(k)
    top_k_decline = top_k.agg((-F.sum("change_value")).cast(SUM_MONEY_TYPE).alias("d")).scalar()
    totals = declining.agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        (-F.sum("change_value")).cast(SUM_MONEY_TYPE).alias("total_decline"),
    )
    with_top = totals.withColumn("top_k_decline", top_k_decline)
    return with_top.withColumn("top_k_share_pct", pct_of(F.col("top_k_decline"), F.col("total_decline")))


def decline_pattern(sales: DataFrame, cliff_ratio: float = 0.2, params: DeclineParams = DeclineParams()) -> DataFrame:
    """Label declining accounts 'cliff' (orders nearly stopped) or 'proportional'."""
    declining = reports.declining_accounts(sales, params)
    cliff = F.col("y2_orders") <= F.col("y1_orders") * dec_lit(cliff_ratio)
    return declining.select(
        "customer_id",
        "branch_group",
        "y1_orders",
        "y2_orders",
        "change_value",
        F.when(cliff, F.lit("cliff")).otherwise(F.lit("proportional")).alias("pattern"),
    ).orderBy("change_value", "customer_id")


def declining_and_returning(
    sales: DataFrame,
    decline: DeclineParams = DeclineParams(),
    risk: ReturnRiskParams = ReturnRiskParams(),
) -> DataFrame:
    """Accounts both declining and returning a lot, joined on the account only."""
    d = reports.declining_accounts(sales, decline).select(
        "customer_id", F.col("branch_group").alias("decline_branch_group"), "change_value", "change_pct"
    )
    r = reports.return_risk(sales, risk).select(
        "customer_id", F.col("branch_group").alias("return_branch_group"), "return_rate_pct"
    )
    return (
        d.join(r, "customer_id", "inner")
        .select(
            "customer_id",
            "decline_branch_group",
            "return_branch_group",
            "change_value",
            "change_pct",
            "return_rate_pct",
        )
        .orderBy("customer_id", "return_branch_group")
    )


def price_distribution(sales: DataFrame, params: ProductParams = ProductParams()) -> DataFrame:
    """Median and 90th percentile of product mean price (linear interpolation).

    The input has one row per product, so the exact percentile buffer is
    bounded by the size of the catalogue, not by the number of lines.
    """
    stats = reports.product_stats(sales, params)
    pct = F.percentile(F.col("avg_price"), [0.5, 0.9])
    return stats.agg(F.count(F.lit(1)).cast("bigint").alias("products"), pct.alias("p")).select(
        "products",
        F.col("p")[0].cast("double").alias("median_price"),
        F.col("p")[1].cast("double").alias("p90_price"),
    )


def small_branches(sales: DataFrame, max_revenue: float = 80000) -> DataFrame:
    """Net revenue per fine branch, flagged when below ``max_revenue``."""
    per_branch = sales.groupBy("branch").agg(
        F.max("branch_group").alias("branch_group"), money_sum("revenue").alias("net_revenue")
    )
    return per_branch.withColumn("is_small", F.col("net_revenue") < dec_lit(max_revenue)).orderBy("branch")


def book_return_rate(sales: DataFrame) -> DataFrame:
    """Returns as a share of gross sales over the whole clean table."""
    totals = sales.agg(reports.sales_sum().alias("sales_value"), reports.returns_abs().alias("returns_value"))
    return totals.withColumn("return_rate_pct", pct_of(F.col("returns_value"), F.col("sales_value")))


def branch_share(sales: DataFrame) -> DataFrame:
    """Each branch group's share of gross sales, net revenue and accounts."""
    totals = sales.agg(
        reports.sales_sum().alias("t_gross"),
        money_sum("revenue").alias("t_net"),
        F.countDistinct("customer_id").alias("t_accounts"),
    )
    per_group = sales.groupBy("branch_group").agg(
        reports.sales_sum().alias("gross"),
        money_sum("revenue").alias("net"),
        F.countDistinct("customer_id").alias("accounts"),
    )
    joined = per_group.select(
        "*",
        totals.select("t_gross").scalar().alias("t_gross"),
        totals.select("t_net").scalar().alias("t_net"),
        totals.select("t_accounts").scalar().alias("t_accounts"),
    )
    return joined.select(
        "branch_group",
        pct_of(F.col("gross"), F.col("t_gross")).alias("gross_share_pct"),
        pct_of(F.col("net"), F.col("t_net")).alias("net_share_pct"),
        pct_of(F.col("accounts"), F.col("t_accounts")).alias("account_share_pct"),
    ).orderBy("branch_group")


def multi_branch_customers(sales: DataFrame) -> DataFrame:
    """Accounts whose clean lines fall into two or more branch groups.

    The collected set per account is bounded by the number of branch groups.
    """
    return (
        sales.groupBy("customer_id")
        .agg(
            F.countDistinct("branch_group").cast("bigint").alias("groups"),
            F.array_sort(F.collect_set("branch_group")).alias("branch_groups"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
        .filter(F.col("groups") >= 2)
        .orderBy("customer_id")
    )


def return_rate_vs_decline(sales: DataFrame, params: DeclineParams = DeclineParams()) -> DataFrame:
    """Year-one return rates of declining accounts against other established accounts."""
    periods = reports.account_periods(sales, params)
    y1 = F.col("y1_revenue")
    y2 = F.coalesce(F.col("y2_revenue"), F.lit(0).cast(SUM_MONEY_TYPE))
    accounts = periods.filter(y1 > dec_lit(params.min_base)).select(
        "customer_id",
        F.when(y2 < y1 * dec_lit(params.max_ratio), F.lit("declining")).otherwise(F.lit("other")).alias("cohort"),
    )
    # Lines are summed per account before the join, so both join sides have
    # one row per account however many lines a large account has.
    year_one = (
        sales.filter(~in_year_two("invoice_date", params.cutoff))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(~F.col("is_return"), F.col("revenue"))).alias("sales"),
            F.sum(F.when(F.col("is_return"), F.col("revenue"))).alias("rets"),
        )
    )
    joined = year_one.join(accounts, "customer_id", "inner")
    per_cohort = joined.groupBy("cohort").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        money_sum("sales").alias("y1_sales"),
        F.coalesce(F.abs(money_sum("rets")), F.lit(0).cast(SUM_MONEY_TYPE)).cast(SUM_MONEY_TYPE).alias("y1_returns"),
    )
    return per_cohort.withColumn("return_rate_pct", pct_of(F.col("y1_returns"), F.col("y1_sales"))).orderBy("cohort")


def branch_period_change(sales: DataFrame, params: DeclineParams = DeclineParams()) -> DataFrame:
    """Year-one against year-two sales and buying accounts per branch group."""
    y2 = in_year_two("invoice_date", params.cutoff)
    per_group = (
        sales.filter(~F.col("is_return"))
        .groupBy("branch_group")
        .agg(
            money_sum(F.when(~y2, F.col("revenue"))).alias("y1_sales"),
            money_sum(F.when(y2, F.col("revenue"))).alias("y2_sales"),
            F.countDistinct(F.when(~y2, F.col("customer_id"))).cast("bigint").alias("y1_customers"),
            F.countDistinct(F.when(y2, F.col("customer_id"))).cast("bigint").alias("y2_customers"),
        )
    )
    change = F.coalesce(F.col("y2_sales"), F.lit(0).cast(SUM_MONEY_TYPE)) - F.col("y1_sales")
    return per_group.withColumn("change_pct", pct_of(change, F.col("y1_sales"))).orderBy("branch_group")


def _previous_month(month: F.Column) -> F.Column:
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), -1), "yyyy-MM")


def monthly_trend_change(sales: DataFrame) -> DataFrame:
    """Month-over-month change of gross sales per branch group.

    The previous month is the calendar month before (not the previous row), so
    a gap month gives a NULL ``prev_sales``.  Both sides are month x group
    aggregates, so the self-join is small.
    """
    trend = reports.monthly_trend(sales).select("branch_group", "invoice_month", "sales")
    prev = trend.select(
        F.col("branch_group").alias("p_group"),
        F.col("invoice_month").alias("p_month"),
        F.col("sales").alias("prev_sales"),
    )
    joined = trend.join(
        prev,
        (trend["branch_group"] == prev["p_group"]) & (_previous_month(trend["invoice_month"]) == prev["p_month"]),
        "left",
    )
    return joined.select(
        "branch_group",
        "invoice_month",
        "sales",
        "prev_sales",
        pct_of(F.col("sales") - F.col("prev_sales"), F.col("prev_sales")).alias("change_pct"),
    ).orderBy("branch_group", "invoice_month")


def sales_by_country(sales: DataFrame, country_branches: DataFrame) -> DataFrame:
    """Net revenue, accounts and invoices per country and its share of its branch.

    The branch is the one listed for exactly this country name, else ``Other``.
    """
    per_country = sales.groupBy("country").agg(
        money_sum("revenue").alias("net_revenue"),
        F.countDistinct("customer_id").cast("bigint").alias("accounts"),
        F.countDistinct("invoice_no").cast("bigint").alias("invoices"),
    )
    listed = country_branches.select("country", F.col("branch").alias("listed_branch"))
    placed = per_country.join(listed, "country", "left").fillna("Other", ["listed_branch"])
    branch_total = F.sum("net_revenue").over(Window.partitionBy("listed_branch"))
    return placed.select(
        "country",
        "listed_branch",
        "net_revenue",
        "accounts",
        "invoices",
        pct_of(F.col("net_revenue"), branch_total).alias("branch_share_pct"),
    )
