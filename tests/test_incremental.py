"""Incremental landing and refresh survive stops and equal one full load."""

import datetime as dt
import os

import pytest

from tallyspark.operators import invoices, reports
from tallyspark.operators.cleaning import clean_transactions
from tallyspark.operators.reference_sql import reference_sql
from tallyspark.plans import arrivals, jobs, refresh
from tallyspark.session import job_folder
from tallyspark.sources import ingest
from tallyspark.schema import EXTRACTS_SCHEMA
from tallyspark.sources.tables import read_extracts, read_invoice_lines
from tallyspark.streaming import extract_stream

from helpers import as_multiset, data_folder, duck_for, line, raw_frame
from helpers import rules as rule_set


@pytest.fixture(scope="module")
def odd(data_root):
    return data_folder(data_root, "odd")


def test_incremental_landing_with_a_stopped_run_equals_full_load(spark, odd):
    lines, extracts = read_invoice_lines(spark, odd), read_extracts(spark, odd)
    stage = job_folder(spark, "test_landing")
    assert ingest.land_increment(lines, extracts, stage, max_extracts=4)
    # A run that wrote its rows but stopped before recording them.
    stopped = ingest.land_increment(lines, extracts, stage, max_extracts=3, record=False)
    assert stopped
    visible = ingest.read_stage(spark, stage).count()
    while ingest.land_increment(lines, extracts, stage, max_extracts=5):
        pass
    assert ingest.land_increment(lines, extracts, stage) == []
    full = ingest.land_all(lines, extracts, job_folder(spark, "test_full_landing"))
    got = ingest.read_stage(spark, stage)
    assert as_multiset(got.collect()) == as_multiset(full.collect())
    expected = duck_for(odd).execute(reference_sql("ingest_extracts")).fetchall()
    assert as_multiset(got.collect()) == as_multiset(expected)
    assert visible < got.count()


def test_month_refresh_after_a_stop_equals_the_clean_table(spark, odd):
    lines, extracts = read_invoice_lines(spark, odd), read_extracts(spark, odd)
    rules = jobs.rules_for(spark, odd)
    state = job_folder(spark, "test_refresh")
    assert refresh.refresh(lines, extracts, rules, state, max_extracts=8) == 1
    first = refresh.published_sales(spark, state).count()
    assert refresh.refresh(lines, extracts, rules, state, max_extracts=6, stop_before_commit=True) is None
    # Readers still see the last committed run.
    assert refresh.published_sales(spark, state).count() == first
    while refresh.refresh(lines, extracts, rules, state, max_extracts=7) is not None:
        pass
    got = refresh.published_sales(spark, state).collect()
    expected = duck_for(odd).execute(reference_sql("clean_sales")).fetchall()
    assert as_multiset(got) == as_multiset(expected)
    assert refresh.refresh(lines, extracts, rules, state) is None


@pytest.fixture(scope="module")
def undated(spark):
    """Two extracts that both deliver a line without a date, and one more each."""
    rows = [
        line(extract_id=one, invoice_no=number, invoice_date=date)
        for one in (1, 2)
        for number, date in [("7", None), (f"8{one}", None), (f"9{one}", dt.datetime(2010, one, 3))]
    ]
    months = [(one, "book", f"2010-0{one}", *[dt.datetime(2010, one + 1, 1)] * 3) for one in (1, 2)]
    return raw_frame(spark, rows), spark.createDataFrame(months, EXTRACTS_SCHEMA)


def test_refresh_keeps_lines_without_a_date_once(spark, undated):
    lines, extracts = undated
    rules, state = rule_set(spark), job_folder(spark, "test_undated_refresh")
    while refresh.refresh(lines, extracts, rules, state, max_extracts=1) is not None:
        pass
    expected = clean_transactions(lines, rules).collect()
    assert len(expected) == 5
    assert as_multiset(refresh.published_sales(spark, state).collect()) == as_multiset(expected)


def test_stream_keeps_lines_without_a_date_once(spark, undated):
    lines, extracts = undated
    rules, folder = rule_set(spark), job_folder(spark, "test_undated_stream")
    landing, state = os.path.join(folder, "landing"), os.path.join(folder, "state")
    for one in (1, 2):
        lines.where(f"extract_id = {one}").coalesce(1).write.mode("append").parquet(landing)
        extract_stream.run_extract_stream(extract_stream.line_stream(spark, landing, 1), extracts, rules, state)
    sales = clean_transactions(lines, rules)
    assert extract_stream.distinct_lines(spark, state).count() == 5
    trend = extract_stream.monthly_trend(spark, state).collect()
    assert as_multiset(trend) == as_multiset(reports.monthly_trend(sales).collect())
    daily = extract_stream.daily_branch_sales(spark, state)
    assert daily.agg({"sales": "sum"}).first()[0] == sales.agg({"revenue": "sum"}).first()[0]


def test_returns_without_a_code_match_no_sale(spark):
    day = dt.datetime(2010, 3, 1)
    rows = [line(invoice_no=f"5{n}", stock_code=None, invoice_date=day + dt.timedelta(hours=20 * n)) for n in (0, 1)]
    rows.append(line(invoice_no="C6", stock_code=None, quantity=-1, invoice_date=day + dt.timedelta(hours=21)))
    rows.append(line(invoice_no="C7", stock_code=None, quantity=-1, invoice_date=day + dt.timedelta(hours=40)))
    found = invoices.match_cancellations(clean_transactions(raw_frame(spark, rows), rule_set(spark))).collect()
    assert [row.sale_invoice_no for row in found] == [None, None]


def test_profiles_of_earlier_extracts_never_change(spark, odd):
    lines, extracts = read_invoice_lines(spark, odd), read_extracts(spark, odd)
    state, order = job_folder(spark, "test_profiles"), arrivals.known_order(lines, extracts)
    first = arrivals.profile_arrivals(lines, extracts, state, 6, order)
    assert first == order[:6]
    before = arrivals.extract_profiles(spark, state).collect()
    # A run that wrote its profiles but stopped before recording them.
    assert arrivals.profile_arrivals(lines, extracts, state, 4, order, stop_before_commit=True) == []
    assert as_multiset(arrivals.extract_profiles(spark, state).collect()) == as_multiset(before)
    assert arrivals.profile_arrivals(lines, extracts, state, None, order) == order[6:]
    after = arrivals.extract_profiles(spark, state)
    assert as_multiset(after.where(after.extract_id.isin(first)).collect()) == as_multiset(before)
    expected = duck_for(odd).execute(reference_sql("extract_profiles")).fetchall()
    assert as_multiset(after.collect()) == as_multiset(expected)
    assert arrivals.profile_arrivals(lines, extracts, state, None, order) == []
