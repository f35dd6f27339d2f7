"""What lies behind changing sales: lost products, prices, moves and silences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.config import DeclineParams
from tallyspark.functions.numeric import dec_lit, line_revenue, money_sum, pct_of, to_price
from tallyspark.functions.predicates import in_year_two, is_return_invoice
from tallyspark.functions.text import strip_edges
from tallyspark.operators.cleaning import line_groups, normalize_lines
from tallyspark.operators.reports import not_return
from tallyspark.operators.rules import RuleSet
from tallyspark.schema import SUM_MONEY_TYPE


def _money(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast(SUM_MONEY_TYPE)


def _declines(y1: Column, y2: Column, params: DeclineParams) -> Column:
    return F.coalesce((y1 > dec_lit(params.min_base)) & (y2 < y1 * dec_lit(params.max_ratio)), F.lit(False))


def decline_drivers(sales: DataFrame, params: DeclineParams = DeclineParams()) -> DataFrame:
    """What each declining account stopped buying, buys less of, keeps or took up.

    One row per declining account and product.  The account's own totals come
    from its products' rows, so the lines are read and grouped once.
    """
    y2 = in_year_two("invoice_date", params.cutoff)
    products = (
        sales.filter(not_return())
        .groupBy("customer_id", "stock_code")
        .agg(
            F.max("description").alias("description"),
            _money(F.sum(F.when(~y2, F.col("revenue")))).alias("y1_revenue"),
            _money(F.sum(F.when(y2, F.col("revenue")))).alias("y2_revenue"),
            F.count_if(~y2).alias("y1_lines"),
            F.count_if(y2).alias("y2_lines"),
        )
    )
    account = Window.partitionBy("customer_id")
    change = (F.col("y2_revenue") - F.col("y1_revenue")).cast(SUM_MONEY_TYPE)
    return (
        products.withColumn("y1_total", F.sum("y1_revenue").over(account))
        .withColumn("y2_total", F.sum("y2_revenue").over(account))
        .filter(_declines(F.col("y1_total"), F.col("y2_total"), params))
        .select(
            "customer_id",
            "stock_code",
            "description",
            "y1_revenue",
            "y2_revenue",
            change.alias("change_value"),
            F.when(F.col("y2_lines") == 0, "stopped")
            .when(F.col("y1_lines") == 0, "new")
            .when(change < 0, "less")
            .otherwise("kept")
            .alias("outcome"),
        )
    )


def sales_change_drivers(sales: DataFrame, params: DeclineParams = DeclineParams()) -> DataFrame:
    """Each branch group's change in sales, split into price, volume, new and dropped products.

    Products with units in both years are compared: at last year's price, the
    change in units is the volume effect and the rest is the price effect.
    """
    y2 = in_year_two("invoice_date", params.cutoff)
    measures = {"units": "quantity", "revenue": "revenue"}
    per_product = (
        sales.filter(not_return())
        .groupBy("branch_group", "stock_code")
        .agg(
            *(
                F.coalesce(F.sum(F.when(year, F.col(column))), F.lit(0)).alias(f"{label}_{name}")
                for label, year in (("y1", ~y2), ("y2", y2))
                for name, column in measures.items()
            )
        )
        .withColumn("compared", (F.col("y1_units") > 0) & (F.col("y2_units") > 0))
        # Last year's revenue had this year's units been sold.
        .withColumn(
            "at_old_price",
            F.when(F.col("compared"), F.col("y1_revenue").cast("double") * F.col("y2_units") / F.col("y1_units")),
        )
    )
    compared = F.col("compared")
    # Six places absorb the rounding noise of the divisions before the final rounding.
    at_old_price = F.coalesce(F.sum("at_old_price"), F.lit(0.0)).cast("decimal(34,6)")

    def total(rows: Column, column: str) -> Column:
        return _money(F.sum(F.when(rows, F.col(column))))

    return per_product.groupBy("branch_group").agg(
        _money(F.sum("y1_revenue")).alias("y1_sales"),
        _money(F.sum("y2_revenue")).alias("y2_sales"),
        (total(compared, "y2_revenue") - at_old_price).cast(SUM_MONEY_TYPE).alias("price_effect"),
        (at_old_price - total(compared, "y1_revenue")).cast(SUM_MONEY_TYPE).alias("volume_effect"),
        total(~compared, "y2_revenue").alias("new_products"),
        (-total(~compared, "y1_revenue")).cast(SUM_MONEY_TYPE).alias("dropped_products"),
    )


def total_market_sales(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Monthly sales and returns with and without an account.

    Lines are cleaned as for the sales table, but those without an account stay.
    """
    price = to_price("unit_price")
    lines = (
        rules.flag_non_product(line_groups(normalize_lines(raw)))
        .filter(~F.col("is_non_product") & (F.col("unit_price") > 0))
        .select(
            F.date_format("invoice_date", "yyyy-MM").alias("invoice_month"),
            is_return_invoice("invoice_no").alias("is_return"),
            F.col("customer_id").isNotNull().alias("attributed"),
            line_revenue("quantity", price).alias("revenue"),
        )
    )
    attributed, returned = F.col("attributed"), F.col("is_return")
    parts = {
        "attributed_sales": attributed & ~returned,
        "unattributed_sales": ~attributed & ~returned,
        "attributed_returns": attributed & returned,
        "unattributed_returns": ~attributed & returned,
    }
    sold, missed = F.col("attributed_sales"), F.col("unattributed_sales")
    return (
        lines.groupBy("invoice_month")
        .agg(*(_money(F.sum(F.when(rows, F.col("revenue")))).alias(name) for name, rows in parts.items()))
        .withColumn("unattributed_pct", pct_of(missed, sold + missed))
        .orderBy("invoice_month")
    )


def account_silences(sales: DataFrame) -> DataFrame:
    """Each time an account stayed quiet for longer than ever before.

    ``alert_day`` is the first day on which the silence showed.
    """
    days = sales.filter(not_return()).select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    last_day = days.agg(F.max("day")).scalar()
    own = Window.partitionBy("customer_id").orderBy("day")
    return (
        days.withColumn("gap", F.datediff("day", F.lag("day").over(own)))
        .withColumn("longest_gap_days", F.max("gap").over(own))
        .withColumn("next_purchase", F.lead("day").over(own))
        .filter(F.datediff(F.coalesce("next_purchase", last_day), "day") > F.col("longest_gap_days"))
        .select(
            "customer_id",
            F.col("day").alias("quiet_since"),
            "longest_gap_days",
            F.date_add("day", F.col("longest_gap_days") + 1).alias("alert_day"),
            "next_purchase",
        )
    )


def account_branch_moves(
    sales: DataFrame, moves: DataFrame, rules: RuleSet, params: DeclineParams = DeclineParams()
) -> DataFrame:
    """Accounts whose branch groups differ between the years, and whether they decline.

    A line belongs to the country its account had last moved to by then.  An
    account that moved with steady sales declines in its old group only, which
    ``declining_groups`` shows.
    """
    own = Window.partitionBy("customer_id").orderBy("moved_at")
    stays = (
        moves.groupBy("customer_id", F.col("moved_at").cast("timestamp_ntz").alias("moved_at"))
        .agg(F.max_by("country", "move_id").alias("new_country"))
        .withColumn("left_at", F.lead("moved_at").over(own))
        .withColumnRenamed("customer_id", "moved_id")
    )
    during = (F.col("invoice_date") >= F.col("moved_at")) & (
        F.col("left_at").isNull() | (F.col("invoice_date") < F.col("left_at"))
    )
    placed = (
        sales.filter(not_return())
        .select("customer_id", "country", "invoice_date", "revenue")
        .join(stays, (F.col("customer_id") == F.col("moved_id")) & during, "left")
        .withColumn("country", F.coalesce(strip_edges("new_country"), "country"))
    )
    y2 = in_year_two("invoice_date", params.cutoff)
    per_group = (
        rules.assign_branch(placed)
        .groupBy("customer_id", "branch_group")
        .agg(
            _money(F.sum(F.when(~y2, F.col("revenue")))).alias("y1"),
            _money(F.sum(F.when(y2, F.col("revenue")))).alias("y2"),
            F.bool_or(~y2).alias("in_y1"),
            F.bool_or(y2).alias("in_y2"),
        )
    )

    def groups(rows: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(rows, F.col("branch_group"))))

    return (
        per_group.groupBy("customer_id")
        .agg(
            groups(F.col("in_y1")).alias("y1_groups"),
            groups(F.col("in_y2")).alias("y2_groups"),
            _declines(money_sum("y1"), money_sum("y2"), params).alias("is_declining"),
            groups(_declines(F.col("y1"), F.col("y2"), params)).alias("declining_groups"),
        )
        .filter((F.size("y1_groups") > 0) & (F.size("y2_groups") > 0) & (F.col("y1_groups") != F.col("y2_groups")))
    )
