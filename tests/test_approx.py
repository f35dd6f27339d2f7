"""Sketch-based queries stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import approx, profiling, reports
from tallyspark.plans import jobs
from tallyspark.schema import SOURCE_COLUMNS
from tallyspark.sources.tables import read_invoice_lines

from helpers import data_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_folder(data_root, request.param)


def test_cardinality_profile_within_five_percent(spark, folder):
    raw = read_invoice_lines(spark, folder)
    got = {r["column_name"]: r["approx_distinct"] for r in profiling.approx_cardinality_profile(raw).collect()}
    exact = raw.agg(*[F.countDistinct(c).alias(c) for c in SOURCE_COLUMNS]).collect()[0].asDict()
    for column, n in exact.items():
        if n < 1000:
            assert got[column] == n, column
        else:
            assert abs(got[column] - n) <= 0.05 * n, column


def test_monthly_active_customers_within_five_percent(spark, folder):
    sales = jobs.clean_sales_frame(spark, folder, standardize=False)
    got = {(r[0], r[1]): r["approx_customers"] for r in approx.approx_monthly_active_customers(sales).collect()}
    exact = {(r[0], r[1]): r["active_customers"] for r in reports.monthly_trend(sales).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_price_quantiles_are_prices_within_one_percent_rank(spark, folder):
    sales = jobs.clean_sales_frame(spark, folder, standardize=False).filter(~F.col("is_return"))
    prices = {}
    for r in sales.select("branch_group", F.col("unit_price").cast("double")).collect():
        prices.setdefault(r[0], []).append(r[1])
    for row in approx.approx_price_quantiles(sales).collect():
        values = sorted(prices[row["branch_group"]])
        n = len(values)
        assert row["lines"] == n
        for p, name in zip(approx.QUANTILES, ["p25", "p50", "p75", "p90", "p99"]):
            v = row[name]
            target = math.ceil(p * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_meet_their_guarantees(spark, folder):
    sales = jobs.clean_sales_frame(spark, folder, standardize=False)
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("stock_code").count().collect()}
    got = {r["stock_code"]: r["approx_lines"] for r in approx.approx_top_stock_codes(sales.repartition(7)).collect()}
    for code, count in exact.items():
        if count > 0.005 * n:
            assert code in got
    for code, estimate in got.items():
        assert exact[code] >= 0.004 * n
        assert abs(estimate - exact[code]) <= 0.001 * n
