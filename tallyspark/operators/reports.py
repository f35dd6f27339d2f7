"""Headline reports over the clean sales table.

Each function takes the clean ``sales`` DataFrame and returns a small
aggregate.  All aggregations are hash aggregations with a partial (map-side)
step, so hot accounts or codes are collapsed before any shuffle.  Thresholds
are tested on exact decimal values; rounding is applied to the output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.config import DeclineParams, ProductParams, ReturnRiskParams
from tallyspark.functions.numeric import dec_lit, money_sum, pct_of, round_ratio
from tallyspark.functions.predicates import in_year_two, is_merchandise
from tallyspark.schema import SUM_MONEY_TYPE



def not_return() -> F.Column:
    return ~F.col("is_return")


def is_return() -> F.Column:
    return F.col("is_return")


def sales_sum() -> F.Column:
    """Gross sales: revenue of non-return lines; NULL if there are none."""
    return money_sum(F.when(not_return(), F.col("revenue")))


def returns_abs() -> F.Column:
    """Absolute value of the revenue of return lines; NULL if there are none."""
    return F.abs(money_sum(F.when(is_return(), F.col("revenue")))).cast(SUM_MONEY_TYPE)


def baseline_metrics(sales: DataFrame) -> DataFrame:
    """One row: lines, invoices, customers, products, net/return/sales value, dates."""
    return sales.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.countDistinct("invoice_no").alias("invoices"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("stock_code").alias("products"),
        money_sum("revenue").alias("net_revenue"),
        money_sum(F.when(is_return(), F.col("revenue"))).alias("returns_value"),
        sales_sum().alias("sales_value"),
        F.to_date(F.min("invoice_date")).alias("from_date"),
        F.to_date(F.max("invoice_date")).alias("to_date"),
    )


def account_periods(sales: DataFrame, params: DeclineParams = DeclineParams()) -> DataFrame:
    """Per account, non-return revenue and orders in year one and year two.

    Orders are distinct invoices counted within each branch group and then
    summed; the account's branch group is its greatest one.  A period with no
    rows gives NULL revenue and orders.
    """
    per_group = (
        sales.filter(not_return())
        .withColumn("y2", in_year_two("invoice_date", params.cutoff))
        .groupBy("customer_id", "branch_group", "y2")
        .agg(F.sum("revenue").alias("revenue"), F.countDistinct("invoice_no").alias("orders"))
    )
    y1 = ~F.col("y2")
    y2 = F.col("y2")
    return per_group.groupBy("customer_id").agg(
        F.max("branch_group").alias("branch_group"),
        money_sum(F.when(y1, F.col("revenue"))).alias("y1_revenue"),
        money_sum(F.when(y2, F.col("revenue"))).alias("y2_revenue"),
        F.sum(F.when(y1, F.col("orders"))).cast("bigint").alias("y1_orders"),
        F.sum(F.when(y2, F.col("orders"))).cast("bigint").alias("y2_orders"),
    )


def declining_accounts(sales: DataFrame, params: DeclineParams = DeclineParams()) -> DataFrame:
    """Accounts whose year-two sales fell below max_ratio x a year-one base above min_base."""
    periods = account_periods(sales, params)
    y2 = F.coalesce(F.col("y2_revenue"), F.lit(0).cast(SUM_MONEY_TYPE))
    y1 = F.col("y1_revenue")
    change = (y2 - y1).cast(SUM_MONEY_TYPE)
    return (
        periods.filter((y1 > dec_lit(params.min_base)) & (y2 < y1 * dec_lit(params.max_ratio)))
        .select(
            "customer_id",
            "branch_group",
            y1.alias("y1_revenue"),
            y2.cast(SUM_MONEY_TYPE).alias("y2_revenue"),
            change.alias("change_value"),
            pct_of(change, y1).alias("change_pct"),
            "y1_orders",
            F.coalesce(F.col("y2_orders"), F.lit(0)).cast("bigint").alias("y2_orders"),
        )
        .orderBy(F.col("change_value").asc(), F.col("customer_id").asc())
    )


def merchandise_sales(sales: DataFrame) -> DataFrame:
    """Non-return lines of merchandise products (not fees, postage or charges)."""
    return sales.filter(not_return() & is_merchandise("stock_code", "description"))


def _product_measures(sales: DataFrame, params: ProductParams) -> DataFrame:
    """Product aggregates with the exact price sum kept for threshold tests."""
    return (
        merchandise_sales(sales)
        .groupBy("stock_code", "description")
        .agg(
            F.sum("quantity").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
            F.sum("unit_price").alias("price_sum"),
            F.count(F.lit(1)).alias("price_lines"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("invoice_no").alias("orders"),
        )
        .filter((F.col("units_sold") > 0) & (F.col("orders") >= params.min_orders))
    )


def product_stats(sales: DataFrame, params: ProductParams = ProductParams()) -> DataFrame:
    """Per merchandise product: units, revenue, mean line price, customers, orders."""
    return _product_measures(sales, params).select(
        "stock_code",
        "description",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        "revenue",
        (F.col("price_sum").cast("double") / F.col("price_lines")).alias("avg_price"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("orders").cast("bigint").alias("orders"),
    )


def product_opportunity(sales: DataFrame, params: ProductParams = ProductParams()) -> DataFrame:
    """High-priced products that sell slowly: mean price >= min_price, units < max_units."""
    measures = _product_measures(sales, params)
    mean_ok = F.col("price_sum") >= F.col("price_lines") * dec_lit(params.min_price)
    return (
        measures.filter(mean_ok & (F.col("units_sold") < params.max_units))
        .select(
            "stock_code",
            "description",
            F.col("units_sold").cast("bigint").alias("units_sold"),
            "revenue",
            round_ratio(F.col("price_sum"), F.col("price_lines"), 2, T.DecimalType(18, 2)).alias("avg_price"),
            F.col("customers").cast("bigint").alias("customers"),
            F.col("orders").cast("bigint").alias("orders"),
        )
        .orderBy(F.col("revenue").desc(), F.col("stock_code").asc(), F.col("description").asc())
    )


def _invoice_sums(sales: DataFrame, *keys: str) -> DataFrame:
    """Revenue per invoice and account, a fraction of the lines, for counting either."""
    return sales.groupBy(*keys, "customer_id", "invoice_no", "is_return").agg(money_sum("revenue").alias("revenue"))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Per month and branch group: sales, returns, active customers and invoices."""
    return (
        _invoice_sums(sales, "invoice_month", "branch_group")
        .groupBy("invoice_month", "branch_group")
        .agg(
            sales_sum().alias("sales"),
            returns_abs().alias("returns"),
            F.countDistinct("customer_id").alias("active_customers"),
            F.countDistinct("invoice_no").alias("orders"),
        )
        .orderBy(F.col("invoice_month").asc(), F.col("sales").desc_nulls_first(), F.col("branch_group").asc())
    )


def return_risk(sales: DataFrame, params: ReturnRiskParams = ReturnRiskParams()) -> DataFrame:
    """Accounts per branch group with sizeable sales, enough orders and a high return rate."""
    per_pair = sales.groupBy("customer_id", "branch_group").agg(
        F.countDistinct(F.when(not_return(), F.col("invoice_no"))).alias("orders"),
        sales_sum().alias("gross_sales"),
        returns_abs().alias("returns"),
    )
    gross = F.col("gross_sales")
    rets = F.col("returns")
    return (
        per_pair.filter(
            (gross > dec_lit(params.min_sales))
            & (F.col("orders") >= params.min_orders)
            & (rets > gross * dec_lit(params.min_rate))
        )
        .select(
            "customer_id",
            "branch_group",
            F.col("orders").cast("bigint").alias("orders"),
            "gross_sales",
            "returns",
            pct_of(rets, gross).alias("return_rate_pct"),
        )
        .orderBy(F.col("return_rate_pct").desc(), F.col("customer_id").asc(), F.col("branch_group").asc())
    )


def branch_summary(sales: DataFrame) -> DataFrame:
    """Per branch group: customers, invoices, gross sales and returns."""
    return (
        _invoice_sums(sales, "branch_group")
        .groupBy("branch_group")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("invoice_no").alias("orders"),
            sales_sum().alias("sales"),
            returns_abs().alias("returns"),
        )
        .orderBy(F.col("sales").desc_nulls_first(), F.col("branch_group").asc())
    )
