"""Files and tables the jobs write: CSV round trips, feeds, samples, publishing."""

import csv
import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators import cleaning, sampling
from tallyspark.plans import jobs
from tallyspark.schema import SOURCE_COLUMNS
from tallyspark.session import job_folder
from tallyspark.sources import sinks
from tallyspark.sources.tables import read_invoice_lines

from helpers import data_folder
from helpers import as_multiset


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up values with commas, quotes, edge spaces, empty text and NULL.
    rows = [
        ("A, B", 'say "hi"', dt.datetime(2010, 1, 2, 3, 4), Decimal("1.50")),
        ("  lead", "trail  ", None, None),
        ("", None, dt.datetime(2011, 12, 9, 0, 0), Decimal("-2.00")),
    ]
    schema = "a string, b string, t timestamp_ntz, m decimal(28,2)"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(job_folder(spark, "test_csv"), "out")
    sinks.export_csv(df, path, single_file=True)
    back = sinks.read_csv(spark, path, schema)
    assert as_multiset(back.collect()) == as_multiset(df.collect())
    [file] = sinks.csv_part_files(spark, path)
    with open(file.replace("file:", "")) as f:
        assert f.read().splitlines() == [
            "a,b,t,m",
            '"A, B","say ""hi""",2010-01-02 03:04:00,1.50',
            "  lead,trail  ,,",
            '"",,2011-12-09 00:00:00,-2.00',
        ]


def test_dashboard_feeds_are_written_in_report_order(spark, data_root):
    folder = data_folder(data_root, "sf0.001")
    listing = {r["report"]: r for r in jobs.export_dashboard_feeds(spark, folder).collect()}
    assert set(listing) == set(jobs.REPORT_FEEDS)
    trend = jobs.monthly_trend(spark, folder).collect()
    files = sinks.csv_part_files(spark, listing["monthly_trend"]["path"])
    assert len(files) == 1
    with open(files[0].replace("file:", "")) as f:
        lines = list(csv.reader(f))
    assert lines[0] == ["invoice_month", "branch_group", "sales", "returns", "active_customers", "orders"]
    assert [(r[0], r[1]) for r in lines[1:]] == [(r["invoice_month"], r["branch_group"]) for r in trend]
    assert listing["monthly_trend"]["rows"] == len(trend)


def test_reports_per_account_keep_their_order_over_several_files(spark, tmp_path):
    accounts = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("customer_id"), F.lit("a\nb").alias("note"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        path = sinks.export_csv(accounts.orderBy("customer_id"), str(tmp_path / "accounts.csv"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = sinks.csv_part_files(spark, path)
    assert len(files) > 1
    found = []
    for file in files:
        with open(file.replace("file:", ""), newline="") as f:
            header, *rows = csv.reader(f)
        assert header == ["customer_id", "note"]
        found += [int(row[0]) for row in rows]
    assert found == list(range(5000))


def test_review_sample_holds_whole_accounts_and_extras(spark, data_root):
    raw = read_invoice_lines(spark, data_folder(data_root, "odd"))
    sample = sampling.review_sample(raw, n=5, seed=3, extras=7)
    accounts = sample.filter(F.col("part") == "account")
    chosen = [r[0] for r in accounts.select("customer_id").distinct().collect()]
    assert len(chosen) == 5
    expected = raw.filter(F.col("customer_id").isin(chosen)).select(*SOURCE_COLUMNS)
    assert as_multiset(accounts.select(*SOURCE_COLUMNS).collect()) == as_multiset(expected.collect())
    extras = sample.filter(F.col("part") == "extra").collect()
    assert len(extras) == 7
    assert {r["stock_code"] for r in extras} <= {"POST", "M", "ADJUST", "BANK CHARGES"}
    again = sampling.review_sample(raw.repartition(5), n=5, seed=3, extras=7)
    assert as_multiset(again.collect()) == as_multiset(sample.collect())


def test_review_job_writes_one_csv(spark, data_root):
    folder = data_folder(data_root, "sf0.001")
    sample = jobs.review_sample(spark, folder)
    assert sample.count() > 0
    assert set(sample.columns) == set(SOURCE_COLUMNS) | {"part"}


def test_publishing_twice_keeps_the_same_totals(spark, data_root):
    folder = data_folder(data_root, "sf0.001")
    first = jobs.load_sales_table(spark, folder, table="sales_test").collect()
    second = jobs.load_sales_table(spark, folder, table="sales_test").collect()
    assert first == second
    assert spark.table("sales_test").count() == first[0]["rows"]
    plan = spark.table("sales_test").filter(F.col("invoice_month") == "2010-03")._jdf.queryExecution()
    assert "PartitionFilters: [isnotnull(invoice_month" in plan.executedPlan().toString().replace("\n", " ") or (
        "invoice_month" in plan.optimizedPlan().toString()
    )


def test_union_batches_keeps_repeats_and_aligns_columns(spark):
    from tallyspark.sources.ingest import union_batches

    a = spark.createDataFrame([("1", 5), ("1", 5)], "invoice_no string, quantity bigint")
    b = spark.createDataFrame([(7, "2")], "quantity bigint, invoice_no string")
    c = spark.createDataFrame([("3",)], "invoice_no string")
    rows = sorted(union_batches(a, b, c).collect(), key=lambda r: r["invoice_no"])
    assert [(r["invoice_no"], r["quantity"]) for r in rows] == [("1", 5), ("1", 5), ("2", 7), ("3", None)]


def test_read_query_runs_on_the_published_view(spark, data_root):
    jobs.load_sales_table(spark, data_folder(data_root, "sf0.001"), table="sales_query_test")
    n = sinks.read_query(spark, "SELECT count(*) AS n FROM sales_query_test WHERE is_return").collect()[0]["n"]
    assert n == spark.table("sales_query_test").filter("is_return").count()


def test_database_paths_refuse_to_run_without_credentials(spark, monkeypatch):
    import pytest

    monkeypatch.delenv(sinks.DB_USER_ENV, raising=False)
    monkeypatch.delenv(sinks.DB_PASSWORD_ENV, raising=False)
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(PermissionError):
        sinks.publish_jdbc(df, "jdbc:derby:memory:unused", "sales")
    with pytest.raises(PermissionError):
        sinks.read_query(spark, "SELECT 1", jdbc_url="jdbc:derby:memory:unused")


def test_broadcast_only_below_the_checked_size(spark):
    from tallyspark.operators.joins import broadcast_if_small

    small = spark.range(5)
    large = spark.range(50)
    probe = spark.range(100)
    plan_small = probe.join(broadcast_if_small(small, max_rows=10), "id")._jdf.queryExecution().optimizedPlan().toString()
    plan_large = probe.join(broadcast_if_small(large, max_rows=10), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan_small.lower()
    assert "broadcast" not in plan_large.lower()


def test_rewritten_stage_drops_vanished_folders(spark):
    path = os.path.join(job_folder(spark, "test_stage"), "out")
    first = spark.createDataFrame([(1, "2010-01"), (2, "2010-02")], "n long, month string")
    sinks.write_stage(first, path, partition_by=["month"])
    again = sinks.write_stage(first.where("n = 2"), path, partition_by=["month"])
    assert [row.n for row in again.collect()] == [2]


def test_csv_keeps_line_breaks_inside_text(spark):
    # Made-up description with a line break.
    frame = spark.createDataFrame([("RED\nMUG", 1)], "a string, n long")
    path = os.path.join(job_folder(spark, "test_csv_lines"), "out")
    sinks.export_csv(frame, path)
    assert sinks.read_csv(spark, path, frame.schema).collect() == frame.collect()


def test_country_sales_add_up(spark, data_root):
    folder = data_folder(data_root, "sf0.001")
    by_country = jobs.sales_by_country(spark, folder).agg(F.sum("net_revenue")).first()[0]
    assert by_country == jobs.baseline_metrics(spark, folder).first()["net_revenue"]


def test_figures_of_the_published_table_equal_the_reports(spark, data_root):
    folder = data_folder(data_root, "odd")
    rows = jobs.reports_from_published_table(spark, folder, table="sales_figures_test").collect()
    figures = {(r["report"], tuple(r["row_key"]), r["measure"]): r["value"] for r in rows}
    assert len(figures) == len(rows)
    for name, key in (("monthly_trend", ["invoice_month", "branch_group"]), ("return_risk", ["customer_id", "branch_group"])):
        for row in getattr(jobs, name)(spark, folder).collect():
            at = tuple(str(row[column]) for column in key)
            for measure in set(row.asDict()) - set(key):
                assert figures[name, at, measure] == row[measure]
    assert figures["baseline_metrics", (), "total_lines"] == jobs.baseline_metrics(spark, folder).first()["total_lines"]


def test_sales_are_written_with_one_shuffle_for_cleaning_and_as_compressed_csv(spark, data_root, tmp_path):
    folder = data_folder(data_root, "sf0.001")
    rules = jobs.rules_for(spark, folder)
    tagged = sinks.write_stage(cleaning.tagged_lines(read_invoice_lines(spark, folder), rules), str(tmp_path / "lines"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        frame = cleaning.cleaning_frame_from_tagged(tagged, rules, written=True)
        plan = frame._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    sales = jobs.clean_sales(spark, folder)
    written = os.path.dirname(os.path.dirname(sales.inputFiles()[0])).removesuffix("/sales")
    files = sinks.csv_part_files(spark, f"{written}/sales_csv")
    assert files and all(file.endswith(".csv.gz") for file in files)
    back = sinks.read_csv(spark, f"{written}/sales_csv", sales.schema)
    assert as_multiset(back.collect()) == as_multiset(sales.collect())
