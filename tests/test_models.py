"""Learned views: held-out quality, determinism and brute-force checks."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tallyspark.operators import models
from tallyspark.plans import jobs
from tallyspark.schema import CLEAN_SCHEMA

from helpers import data_folder


def test_churn_scores_are_out_of_fold_and_rank_lost_accounts_higher(spark, data_root):
    sales = jobs.clean_sales_frame(spark, data_folder(data_root, "sf0.1"), standardize=False)
    labels = models.churn_features(sales).select("customer_id", F.col("label").cast("double"))
    scores = models.churn_risk_scores(sales)
    joined = scores.join(labels, "customer_id")
    counts = {r["label"]: r["count"] for r in joined.groupBy("label").count().collect()}
    assert min(counts.values()) >= 50
    assert joined.count() == labels.count() == scores.count()
    assert joined.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.55


def test_churn_scores_repeat_for_the_same_seed(spark, data_root):
    sales = jobs.clean_sales_frame(spark, data_folder(data_root, "sf0.01"), standardize=False)
    first = {r[0]: r[1] for r in models.churn_risk_scores(sales, seed=7).collect()}
    second = {r[0]: r[1] for r in models.churn_risk_scores(sales, seed=7).collect()}
    assert first.keys() == second.keys()
    assert all(abs(first[k] - second[k]) < 1e-9 for k in first)


def test_segments_cover_every_buying_account(spark, data_root):
    sales = jobs.clean_sales_frame(spark, data_folder(data_root, "odd"), standardize=False)
    seg = models.customer_segments(sales, k=4)
    buyers = sales.filter(~F.col("is_return")).select("customer_id").distinct().count()
    assert seg.count() == buyers
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    means = seg.groupBy("segment").agg(F.avg(F.col("monetary").cast("double")).alias("v")).orderBy("segment").collect()
    values = [r["v"] for r in means]
    assert values == sorted(values, reverse=True)


def _sale(code, when, units):
    # Made-up clean lines for the forecast test.
    return (f"9{when:%y%m%d}", code, "VASE", units, when, Decimal("2.0000"), 12001, "France", False,
            Decimal(2 * units).quantize(Decimal("0.01")), f"{when:%Y-%m}", "France", "France")


def test_forecast_fits_all_complete_months_and_keeps_every_product(spark):
    sold = [(1, 5), (3, 9), (4, 12), (7, 20), (11, 31)]
    rows = [_sale("20001", dt.datetime(2011, m, 3), u) for m, u in sold]
    rows += [_sale("20002", dt.datetime(2011, 12, 9), 4), _sale("20003", dt.datetime(2010, 6, 1), 100)]
    got = {r["stock_code"]: r for r in models.demand_forecast(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()}
    # June 2010 to November 2011; December 2011 has just begun.
    units = np.zeros(18)
    for m, u in sold:
        units[6 + m] = u
    slope, intercept = np.polyfit(np.arange(18), units, 1)
    assert got["20001"]["forecast_units"] == pytest.approx(max(0.0, intercept + slope * 18))
    assert {r["forecast_month"] for r in got.values()} == {"2011-12"}
    assert got["20002"]["forecast_units"] == got["20003"]["forecast_units"] == 0


def test_recommendations_skip_bought_products(spark, data_root):
    sales = jobs.clean_sales_frame(spark, data_folder(data_root, "sf0.01"))
    recs = models.product_recommendations(sales, k=3)
    bought = sales.filter(~F.col("is_return")).select("customer_id", "stock_code").distinct()
    assert recs.join(bought, ["customer_id", "stock_code"]).count() == 0
    per_account = recs.groupBy("customer_id").agg(F.max("rank").alias("m"), F.count("*").alias("n")).collect()
    assert per_account and all(r["n"] == r["m"] <= 3 for r in per_account)


def test_recommendations_fit_the_accounts_taste_and_take_large_ids(spark):
    # Made-up accounts with ids beyond 32 bits: half buy products 20000 to 20009,
    # half 21000 to 21009, each leaving one of them out.
    when = dt.datetime(2011, 3, 1)
    rows, left_out = [], {}
    for account in range(40):
        own = [str(20000 + 1000 * (account % 2) + n) for n in range(10)]
        customer = 10_000_000_000 + account
        left_out[customer] = own.pop(account // 2 % 10)
        for code in own:
            sale = list(_sale(code, when, 5))
            sale[6] = customer
            rows.append(tuple(sale))
    recs = models.product_recommendations(spark.createDataFrame(rows, CLEAN_SCHEMA), k=1, rank=4).collect()
    assert {r["customer_id"]: r["stock_code"] for r in recs} == left_out


def test_recommendations_of_nothing_are_empty(spark):
    assert models.product_recommendations(spark.createDataFrame([], CLEAN_SCHEMA)).collect() == []
