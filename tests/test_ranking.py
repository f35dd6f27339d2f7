"""Sliced global ranking against a brute-force ranking."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.ranking import ordered_slices, rank_with_running_total


def brute_force(rows):
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    running, expected = Decimal(0), []
    for rank, (cid, v) in enumerate(ordered, start=1):
        running += v
        expected.append((cid, rank, running))
    return expected


def ranked(spark, rows, slices):
    df = spark.createDataFrame(rows, "customer_id bigint, gross decimal(28,2)")
    out = rank_with_running_total(df, "gross", "customer_id", slices=slices).orderBy("rank").collect()
    return [(r["customer_id"], r["rank"], r["running_total"]) for r in out]


@pytest.mark.parametrize("slices", [1, 3, 50])
def test_rank_and_running_total_match_brute_force(spark, slices):
    values = [Decimal(v) / 100 for v in [500, 100, 500, 300, 300, 300, 0, -200, 900, 100, 700, 500]]
    rows = [(i + 1, v) for i, v in enumerate(values)]
    assert ranked(spark, rows, slices) == brute_force(rows)


def test_a_value_shared_by_most_rows_is_split_and_still_ranked_exactly(spark):
    # Made-up accounts: two thirds share one sales value.
    rows = [(i, Decimal("50.00")) for i in range(1, 401)]
    rows += [(1000 + i, Decimal(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_id bigint, gross decimal(28,2)")
    sizes = ordered_slices(df, F.col("gross").desc(), F.col("customer_id").asc(), slices=8).groupBy("slice").count()
    assert max(row["count"] for row in sizes.collect()) < 2 * len(rows) / 8
    out = rank_with_running_total(df, "gross", "customer_id", slices=8)
    assert [(r["customer_id"], r["rank"], r["running_total"]) for r in out.orderBy("rank").collect()] == brute_force(rows)


def test_empty_input(spark):
    df = spark.createDataFrame([], "customer_id bigint, gross decimal(28,2)")
    assert rank_with_running_total(df, "gross", "customer_id").count() == 0
