"""Product analytics: decline, returns, buyer overlap, best sellers, prices and
codes that are the same product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.config import DeclineParams, ProductParams, ReturnRiskParams
from tallyspark.functions.numeric import dec_lit, money_sum, pct_of
from tallyspark.functions.predicates import in_year_two
from tallyspark.operators import reports
from tallyspark.schema import SUM_MONEY_TYPE
from tallyspark.session import checkpoint_root, job_folder
from tallyspark.sources.sinks import write_stage


def declining_products(
    sales: DataFrame, min_base: float = 500, max_ratio: float = 0.7, cutoff: DeclineParams = DeclineParams()
) -> DataFrame:
    """Merchandise products whose year-two sales fell below max_ratio x a year-one base."""
    y2 = in_year_two("invoice_date", cutoff.cutoff)
    zero = F.lit(0).cast(SUM_MONEY_TYPE)
    per_code = (
        reports.merchandise_sales(sales)
        .groupBy("stock_code")
        .agg(
            F.coalesce(F.sum(F.when(~y2, F.col("quantity"))), F.lit(0)).cast("bigint").alias("y1_units"),
            F.coalesce(F.sum(F.when(y2, F.col("quantity"))), F.lit(0)).cast("bigint").alias("y2_units"),
            F.coalesce(money_sum(F.when(~y2, F.col("revenue"))), zero).alias("y1_revenue"),
            F.coalesce(money_sum(F.when(y2, F.col("revenue"))), zero).alias("y2_revenue"),
        )
    )
    y1r, y2r = F.col("y1_revenue"), F.col("y2_revenue")
    return (
        per_code.filter((y1r > dec_lit(min_base)) & (y2r < y1r * dec_lit(max_ratio)))
        .withColumn("change_pct", pct_of(y2r - y1r, y1r))
        .orderBy("change_pct", "stock_code")
    )


def product_return_rates(sales: DataFrame) -> DataFrame:
    """Per product: units and value sold and returned, return rate, returning accounts."""
    sale = ~F.col("is_return")
    ret = F.col("is_return")
    zero = F.lit(0).cast(SUM_MONEY_TYPE)
    per_code = sales.groupBy("stock_code").agg(
        F.count_if(sale).alias("_sale_lines"),
        F.sum(F.when(sale, F.col("quantity"))).cast("bigint").alias("sold_units"),
        F.coalesce(-F.sum(F.when(ret, F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
        reports.sales_sum().alias("sales"),
        F.coalesce(reports.returns_abs(), zero).alias("returns"),
        F.countDistinct(F.when(ret, F.col("customer_id"))).cast("bigint").alias("returning_customers"),
    )
    return (
        per_code.filter(F.col("_sale_lines") > 0)
        .select(
            "stock_code",
            "sold_units",
            "returned_units",
            "sales",
            "returns",
            pct_of(F.col("returns"), F.col("sales")).alias("return_rate_pct"),
            "returning_customers",
        )
        .orderBy("stock_code")
    )


def product_buyer_overlap(sales: DataFrame, params: ProductParams = ProductParams()) -> DataFrame:
    """Shared buyers of each pair of slow high-priced products.

    Products are the (few) codes of ``product_opportunity``.  Each account's
    purchases of those codes form a basket; identical baskets are counted
    once with a weight, and pairs are formed per distinct basket, so the work
    is bounded by distinct baskets x (opportunity codes)^2 rather than by
    accounts.
    """
    codes = reports.product_opportunity(sales, params).select("stock_code").distinct()
    buyers = sales.filter(~F.col("is_return")).select("stock_code", "customer_id").distinct()
    bought = buyers.join(codes, "stock_code", "left_semi")
    per_code = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers"))
    baskets = (
        bought.groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("stock_code")).alias("basket"))
        .filter(F.size("basket") >= 2)
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    a = baskets.select("basket", "weight", F.posexplode("basket").alias("ia", "code_a"))
    pairs = a.select("weight", "code_a", F.explode(F.slice("basket", F.col("ia") + 2, F.size("basket"))).alias("code_b"))
    shared = pairs.groupBy("code_a", "code_b").agg(F.sum("weight").cast("bigint").alias("shared"))
    pa = per_code.select(F.col("stock_code").alias("code_a"), F.col("buyers").alias("buyers_a"))
    pb = per_code.select(F.col("stock_code").alias("code_b"), F.col("buyers").alias("buyers_b"))
    out = shared.join(pa, "code_a").join(pb, "code_b")
    return out.select(
        "code_a",
        "code_b",
        F.col("buyers_a").cast("bigint").alias("buyers_a"),
        F.col("buyers_b").cast("bigint").alias("buyers_b"),
        "shared",
        (F.col("shared") / (F.col("buyers_a") + F.col("buyers_b") - F.col("shared"))).cast("double").alias("jaccard"),
    ).orderBy("code_a", "code_b")


def top_products_per_branch(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling merchandise products by gross sales in each branch group."""
    per_pair = (
        reports.merchandise_sales(sales)
        .groupBy("branch_group", "stock_code")
        .agg(
            money_sum("revenue").alias("sales"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.countDistinct("customer_id").cast("bigint").alias("customers"),
        )
    )
    w = Window.partitionBy("branch_group").orderBy(F.col("sales").desc(), F.col("stock_code").asc())
    return (
        per_pair.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .orderBy("branch_group", "rank")
    )


def product_monthly_prices(sales: DataFrame) -> DataFrame:
    """Lowest, highest and mean line price and line count per product and month."""
    return (
        sales.filter(~F.col("is_return"))
        .groupBy("stock_code", "invoice_month")
        .agg(
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            (F.sum("unit_price").cast("double") / F.count(F.lit(1))).alias("avg_price"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
        .orderBy("stock_code", "invoice_month")
    )


def return_causes(sales: DataFrame, params: ReturnRiskParams = ReturnRiskParams()) -> DataFrame:
    """What accounts with high return rates return, and whether others return it too.

    One row per account of ``return_risk`` and product it returned, with its own
    returns and sales and those of all other accounts.  ``product_fault`` tells whether
    the others' return rate is above ``min_rate`` as well; NULL if they bought none.
    ``sales`` is read twice, so pass a written table.
    """
    signed = [
        money_sum(F.when(kind, F.col("revenue")).otherwise(0)).alias(name)
        for name, kind in (("returned", F.col("is_return")), ("sold", ~F.col("is_return")))
    ]
    pairs = sales.groupBy("customer_id", "stock_code").agg(
        F.max("description").alias("description"), *signed, F.bool_or("is_return").alias("returns_any")
    )
    totals = pairs.groupBy(F.col("stock_code").alias("code")).agg(
        F.sum("returned").alias("all_returned"), F.sum("sold").alias("all_sold")
    )
    accounts = reports.return_risk(sales, params).select("customer_id").distinct()
    others_returns = F.abs(F.col("all_returned") - F.col("returned")).cast(SUM_MONEY_TYPE)
    others_sales = (F.col("all_sold") - F.col("sold")).cast(SUM_MONEY_TYPE)
    return (
        pairs.where("returns_any")
        .join(accounts, "customer_id", "left_semi")
        .join(totals, F.col("stock_code").eqNullSafe(F.col("code")))
        .select(
            "customer_id",
            "stock_code",
            "description",
            F.abs("returned").cast(SUM_MONEY_TYPE).alias("returns"),
            F.col("sold").alias("sales"),
            others_returns.alias("others_returns"),
            others_sales.alias("others_sales"),
            F.when(others_sales != 0, others_returns > others_sales * dec_lit(params.min_rate)).alias("product_fault"),
        )
    )


def linked_product_codes(kept: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Stock codes linked through shared descriptions, as connected components.

    Every code points to a smaller linked code, at first to itself.  A round looks up
    where each code's pointer leads in two steps, passes the smallest of these on to
    all codes with the same description, and points codes, and what they pointed to,
    there.  Pointers reach twice as far each time, so the rounds grow with the logarithm
    of the longest chain.  All steps are grouped with partial sums, so a description of
    very many codes is no burden, and each round is checkpointed.  ``max_rounds`` only
    guards against a run that does not end.
    """
    checkpoint_root(kept.sparkSession)
    edges = (
        kept.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .select("stock_code", "description")
        .distinct()
        .checkpoint()
    )
    labels = edges.select("stock_code", F.col("stock_code").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        targets = labels.select(F.col("stock_code").alias("label"), F.col("label").alias("target"))
        ahead = labels.join(targets, "label")
        least = edges.join(ahead, "stock_code").groupBy("description").agg(F.min("target").alias("target"))
        near = edges.join(least, "description").groupBy("stock_code").agg(F.min("target").alias("target"))
        found = labels.join(near, "stock_code")
        pointed = (
            found.select("stock_code", "target")
            .unionAll(found.select("label", "target"))
            .groupBy("stock_code")
            .agg(F.min("target").alias("label"))
            .checkpoint()
        )
        before = labels.withColumnRenamed("label", "old")
        unchanged = pointed.join(before, "stock_code").where("label <> old").isEmpty()
        labels = pointed
        if unchanged:
            break
    else:
        raise RuntimeError(f"codes were still being linked after {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("codes"))
    return (
        labels.join(sizes, "label")
        .filter(F.col("codes") >= 2)
        .select("stock_code", F.col("label").alias("component"), "codes")
        .orderBy("component", "stock_code")
    )


def products_bought_together(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of merchandise products on the same orders, and how far beyond chance.

    ``lift`` is the number of shared orders over what independent products would
    share.  Products on fewer than ``min_orders`` orders can't be in a pair and
    are left out before pairs are formed.
    """
    spark = sales.sparkSession
    # Read four times below.
    lines = write_stage(
        reports.merchandise_sales(sales).filter("invoice_no is not null").select("invoice_no", "stock_code").distinct(),
        job_folder(spark, "bought_together"),
    )
    orders = lines.agg(F.countDistinct("invoice_no")).scalar()
    frequent = lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    counted = lines.join(frequent, "stock_code")
    left, right = (
        counted.select("invoice_no", F.col("stock_code").alias(f"code_{side}"), F.col("orders").alias(f"orders_{side}"))
        for side in "ab"
    )
    lift = F.col("orders_both") * orders / (F.col("orders_a") * F.col("orders_b"))
    return (
        left.join(right, "invoice_no")
        .filter(F.col("code_a") < F.col("code_b"))
        .groupBy("code_a", "code_b", "orders_a", "orders_b")
        .agg(F.count(F.lit(1)).alias("orders_both"))
        .filter(F.col("orders_both") >= min_orders)
        .withColumn("lift", lift)
    )


def sibling_product_reach(buyers: DataFrame) -> DataFrame:
    """Products whose descriptions differ in one word, and how many accounts buy each.

    ``buyers`` has one row per ``stock_code``, its ``description`` and
    ``customer_id``, and is read several times, so pass a written table.  Products
    whose words agree but for the one at a ``place`` are a family there, named by its
    smallest code.  The last word names the product and must agree.

    Common buyers are found per family and account, so the work follows what accounts
    really bought together, not the buyers of every pair.
    """
    words = F.filter(F.split("description", r"\s+"), lambda word: word != "")
    # Arrays compare nulls as equal, so the left-out word matches itself.
    family = Window.partitionBy("place", F.transform("words", lambda word, n: F.when(n != F.col("place"), word)))
    members = (
        buyers.filter(F.col("description").isNotNull())
        .groupBy("stock_code")
        .agg(F.max("description").alias("description"), F.count_distinct("customer_id").alias("buyers"))
        .select("stock_code", "buyers", words.alias("words"))
        .select("stock_code", "buyers", "words", F.posexplode("words").alias("place", "word"))
        .filter(F.col("place") < F.size("words") - 1)
        .select(
            "place",
            F.min("stock_code").over(family).alias("family"),
            "stock_code",
            "word",
            "buyers",
            (F.min("word").over(family) < F.max("word").over(family)).alias("has_siblings"),
        )
        .filter("has_siblings")
        .drop("has_siblings")
    )
    siblings = "code_a < code_b AND word_a <> word_b"
    first = members.toDF("place", "family", "code_a", "word_a", "buyers_a")
    second = members.toDF("place", "family", "code_b", "word_b", "buyers_b")
    pairs = first.join(second, ["place", "family"]).filter(siblings)
    bought = members.join(buyers.select("stock_code", "customer_id"), "stock_code").select(
        "place", "family", "customer_id", "stock_code", "word"
    )
    bought_a = bought.toDF("place", "family", "customer_id", "code_a", "word_a")
    bought_b = bought.toDF("place", "family", "customer_id", "code_b", "word_b")
    # A pair has one place and family.  Grouping by these too counts accounts where the
    # join has brought them together.
    both = (
        bought_a.join(bought_b, ["place", "family", "customer_id"])
        .filter(siblings)
        .groupBy("place", "family", "code_a", "code_b")
        .agg(F.count_distinct("customer_id").alias("buyers_both"))
        .select("code_a", "code_b", "buyers_both")
    )
    return pairs.join(both, ["code_a", "code_b"], "left").select(
        "code_a", "code_b", "word_a", "word_b", "buyers_a", "buyers_b", F.coalesce("buyers_both", F.lit(0)).alias("buyers_both")
    )
