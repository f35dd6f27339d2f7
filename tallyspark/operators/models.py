"""Learned views of accounts and products, built with Spark ML.

* ``churn_risk_scores`` -- out-of-fold logistic regression on year-one
  behaviour, scoring the risk that an established account is lost.
* ``customer_segments`` -- k-means on log-scaled recency, frequency and value.
* ``demand_forecast`` -- next-month units per product from a linear trend over
  the trailing months, computed with closed-form aggregates (no product x
  month grid is materialised).
* ``product_recommendations`` -- implicit-feedback ALS over purchase history,
  recommending products an account has not bought yet.

Training and scoring run on the executors; the Spark driver only loops over folds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.config import DeclineParams
from tallyspark.functions.numeric import dec_lit
from tallyspark.functions.predicates import in_year_two, ntz_literal
from tallyspark.operators import customers, reports
from tallyspark.operators.ranking import rank_with_running_total
from tallyspark.schema import SUM_MONEY_TYPE
from tallyspark.session import checkpoint_root, job_folder
from tallyspark.sources.sinks import write_stage

CHURN_FEATURES = [
    "log_revenue",
    "log_orders",
    "recency_days",
    "tenure_days",
    "active_months",
    "recent_share",
    "return_rate",
    "log_products",
    "mean_gap_days",
]


def churn_features(sales: DataFrame, params: DeclineParams = DeclineParams()) -> DataFrame:
    """Per established account: year-one features and the year-two loss label.

    Accounts are those with year-one non-return revenue above ``min_base``.
    The label is 1 when year-two revenue (0 if none) is below 30% of year one.
    Features use only lines dated before the cutoff.
    """
    periods = reports.account_periods(sales, params)
    y1 = F.col("y1_revenue")
    y2 = F.coalesce(F.col("y2_revenue"), F.lit(0).cast(SUM_MONEY_TYPE))
    accounts = periods.filter(y1 > dec_lit(params.min_base)).select(
        "customer_id", (y2 < y1 * dec_lit(0.3)).cast("int").alias("label")
    )
    cutoff = ntz_literal(params.cutoff)
    recent_start = F.add_months(F.to_date(cutoff), -3)
    year_one = sales.filter(~in_year_two("invoice_date", params.cutoff))
    sale = ~F.col("is_return")
    per_customer = year_one.groupBy("customer_id").agg(
        F.sum(F.when(sale, F.col("revenue"))).cast("double").alias("revenue"),
        F.countDistinct(F.when(sale, F.col("invoice_no"))).alias("orders"),
        F.max(F.when(sale, F.col("invoice_date"))).alias("last_buy"),
        F.min(F.when(sale, F.col("invoice_date"))).alias("first_buy"),
        F.countDistinct(F.when(sale, F.col("invoice_month"))).alias("active_months"),
        F.sum(F.when(sale & (F.to_date("invoice_date") >= recent_start), F.col("revenue"))).cast("double").alias(
            "recent_revenue"
        ),
        F.abs(F.sum(F.when(F.col("is_return"), F.col("revenue")))).cast("double").alias("returns"),
        F.countDistinct(F.when(sale, F.col("stock_code"))).alias("products"),
        F.countDistinct(F.when(sale, F.to_date("invoice_date"))).alias("days"),
    )
    cutoff_date = F.to_date(cutoff)
    features = per_customer.select(
        "customer_id",
        F.log1p(F.coalesce("revenue", F.lit(0.0))).alias("log_revenue"),
        F.log1p("orders").alias("log_orders"),
        F.coalesce(F.datediff(cutoff_date, F.to_date("last_buy")), F.lit(365)).cast("double").alias("recency_days"),
        F.coalesce(F.datediff(cutoff_date, F.to_date("first_buy")), F.lit(0)).cast("double").alias("tenure_days"),
        F.col("active_months").cast("double").alias("active_months"),
        F.coalesce(F.col("recent_revenue") / F.col("revenue"), F.lit(0.0)).alias("recent_share"),
        F.coalesce(F.col("returns") / F.col("revenue"), F.lit(0.0)).alias("return_rate"),
        F.log1p("products").alias("log_products"),
        F.coalesce(
            F.datediff(F.to_date("last_buy"), F.to_date("first_buy")) / F.greatest(F.col("days") - 1, F.lit(1)),
            F.lit(0.0),
        ).cast("double").alias("mean_gap_days"),
    )
    return accounts.join(features, "customer_id", "inner")


def churn_risk_scores(sales: DataFrame, folds: int = 5, seed: int = 42, params: DeclineParams = DeclineParams()) -> DataFrame:
    """Out-of-fold churn scores in [0, 1] for every established account.

    Accounts are assigned to ``folds`` folds by a seeded hash of their id;
    each fold is scored by a model trained on the other folds only, so no
    account is scored by a model that saw its own label.
    """
    data = churn_features(sales, params).withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(folds)).cast("int")
    )
    checkpoint_root(data.sparkSession)
    data = data.checkpoint(eager=True)
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    assembled = assembler.transform(data)
    scored = []
    for fold in range(folds):
        train = assembled.filter(F.col("fold") != fold)
        test = assembled.filter(F.col("fold") == fold)
        scaler_model = scaler.fit(train)
        model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100).fit(
            scaler_model.transform(train)
        )
        predictions = model.transform(scaler_model.transform(test))
        scored.append(predictions.select("customer_id", vector_to_array("probability")[1].alias("score")))
    result = scored[0]
    for part in scored[1:]:
        result = result.unionByName(part)
    return result.select("customer_id", F.col("score").cast("double").alias("score")).orderBy("customer_id")


def customer_segments(sales: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster buying accounts on log-scaled recency, frequency and monetary value.

    Segments are numbered 0..k-1 by descending mean monetary value of their
    members, so segment 0 holds the most valuable accounts.
    """
    rfm = customers.account_rfm(sales).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p("recency_days").alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"),
    )
    checkpoint_root(rfm.sparkSession)
    rfm = rfm.checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw").transform(rfm)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    order = clustered.groupBy("cluster").agg(F.avg(F.col("monetary").cast("double")).alias("value"))
    ranked = order.withColumn(
        "segment", (F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("cluster"))) - 1).cast("int")
    )
    return (
        clustered.join(ranked.select("cluster", "segment"), "cluster")
        .select("customer_id", "segment", "recency_days", "frequency", "monetary")
        .orderBy("customer_id")
    )


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Units per merchandise product in the month after the last complete one.

    Fits units = a + b x month by least squares over all complete months of the
    data, those without sales as zero.  The last month counts as complete if the
    data reach its last three days.  Every product that was ever sold gets a
    forecast, at least zero.
    """
    merch = reports.merchandise_sales(sales)
    month_idx = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    reached = F.max("invoice_date") + F.expr("INTERVAL 3 DAYS")
    span = merch.agg(
        F.struct(F.min(month_idx).alias("first"), (F.year(reached) * 12 + F.month(reached) - 1).alias("next")).alias("s")
    ).scalar()
    monthly = (
        merch.withColumn("m", month_idx)
        .groupBy("stock_code", "m")
        .agg(F.sum("quantity").cast("double").alias("units"))
        .withColumn("span", span)
        .select("stock_code", "units", (F.col("m") - F.col("span.first")).alias("x"),
                (F.col("span.next") - F.col("span.first")).cast("double").alias("n"), F.col("span.next").alias("next"))
    )
    complete = F.col("x") < F.col("n")
    per_code = monthly.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(complete, F.col("units"))), F.lit(0.0)).alias("sy"),
        F.coalesce(F.sum(F.when(complete, F.col("units") * F.col("x"))), F.lit(0.0)).alias("sxy"),
        F.count_if(complete).alias("months_with_sales"),
        F.max("n").alias("n"),
        F.max("next").alias("next"),
    )
    n = F.col("n")
    mean = F.coalesce(F.try_divide(F.col("sy"), n), F.lit(0.0))
    # Over x = 0 .. n-1 the squared distances from the middle sum to (n^3 - n) / 12.
    slope = F.coalesce(F.try_divide(F.col("sxy") - F.col("sy") * (n - 1) / 2, (n * n * n - n) / 12), F.lit(0.0))
    forecast_month = F.format_string(
        "%04d-%02d", F.floor(F.col("next") / 12).cast("int"), (F.pmod("next", F.lit(12)) + 1).cast("int")
    )
    return per_code.select(
        "stock_code",
        forecast_month.alias("forecast_month"),
        F.greatest(mean + slope * (n + 1) / 2, F.lit(0.0)).alias("forecast_units"),
        mean.alias("mean_units"),
        slope.alias("trend_units_per_month"),
        F.col("months_with_sales").cast("bigint").alias("months_with_sales"),
    ).orderBy("stock_code")


# Accounts and products that are scored against each other in one task.
SCORE_BLOCK = 2048


def product_recommendations(sales: DataFrame, k: int = 5, rank: int = 10, seed: int = 42) -> DataFrame:
    """Top-k merchandise products per account that the account has not bought.

    Implicit ALS on log-scaled units bought.  Accounts and products are numbered
    densely, because ALS takes ids of 32 bits.  Blocks of accounts are scored
    against blocks of products; bought products are left out while scoring, so
    each pair of blocks gives at most k rows per account.
    """
    bought = write_stage(
        reports.merchandise_sales(sales)
        .groupBy("customer_id", "stock_code")
        .agg(F.log1p(F.greatest(F.sum("quantity"), F.lit(0))).cast("float").alias("rating")),
        job_folder(sales.sparkSession, "purchases"),
    )
    accounts, products = (
        rank_with_running_total(bought.groupBy(column).count(), "count", column).select(
            column, (F.col("rank") - 1).cast("int").alias(number)
        )
        for column, number in (("customer_id", "account"), ("stock_code", "product"))
    )
    rated = write_stage(
        bought.join(accounts, "customer_id").join(products, "stock_code").select("account", "product", "rating"),
        job_folder(sales.sparkSession, "ratings"),
    )
    sizes = rated.agg(F.max("account"), F.max("product")).first()
    if sizes[0] is None:
        return sales.sparkSession.createDataFrame([], "customer_id long, stock_code string, rank int, score double")
    account_blocks, product_blocks = (size // SCORE_BLOCK for size in sizes)
    model = ALS(
        userCol="account", itemCol="product", ratingCol="rating", implicitPrefs=True, rank=rank, seed=seed,
        maxIter=10, regParam=0.1, coldStartStrategy="drop", nonnegative=True,
    ).fit(rated)

    def block(column: str) -> Column:
        return F.floor(F.col(column) / SCORE_BLOCK).cast("int")

    own = rated.groupBy(F.col("account").alias("id"), block("product").alias("product_block")).agg(
        F.collect_list("product").alias("bought")
    )
    buyers = (
        model.userFactors.withColumn("account_block", block("id"))
        .withColumn("product_block", F.explode(F.sequence(F.lit(0), F.lit(product_blocks))))
        .join(own, ["id", "product_block"], "left")
    )
    offered = model.itemFactors.withColumn("product_block", block("id")).withColumn(
        "account_block", F.explode(F.sequence(F.lit(0), F.lit(account_blocks)))
    )

    def best(buyers: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if buyers.empty or offered.empty:
            return pd.DataFrame({"account": [], "product": [], "score": []})
        offered = offered.sort_values("id")
        ids = offered["id"].to_numpy()
        scores = np.stack(buyers["features"]).astype(float) @ np.stack(offered["features"]).astype(float).T
        for row, known in enumerate(buyers["bought"]):
            if known is not None:
                scores[row, np.searchsorted(ids, known)] = -np.inf
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame(
            {
                "account": np.repeat(buyers["id"].to_numpy(), top.shape[1]),
                "product": ids[top].ravel(),
                "score": np.take_along_axis(scores, top, axis=1).ravel(),
            }
        )
        return found[np.isfinite(found["score"])]

    blocks = ("account_block", "product_block")
    ranked = Window.partitionBy("account").orderBy(F.col("score").desc(), "product")
    return (
        buyers.groupBy(*blocks)
        .cogroup(offered.groupBy(*blocks))
        .applyInPandas(best, "account int, product int, score double")
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .join(accounts, "account")
        .join(products, "product")
        .select("customer_id", "stock_code", "rank", "score")
        .orderBy("customer_id", "rank")
    )
