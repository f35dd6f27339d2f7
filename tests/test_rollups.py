"""Monthly bitmaps merge into the exact figures of reports over the lines."""

from pyspark.sql import functions as F

from tallyspark.operators import reports, rollups
from tallyspark.operators.cleaning import clean_transactions
from tallyspark.plans import jobs

from helpers import as_multiset, data_folder, line, raw_frame, rules


def test_months_merge_into_the_reports_over_lines(spark, data_root):
    sales = jobs.clean_sales_frame(spark, data_folder(data_root, "sf0.001"), standardize=False).cache()
    monthly = rollups.monthly_invoices(sales).cache()
    sums, bitmaps = rollups.monthly_sums(monthly).cache(), rollups.member_bitmaps(monthly).cache()
    trend = rollups.period_figures(sums, bitmaps, ["invoice_month", "branch_group"])
    assert as_multiset(trend.collect()) == as_multiset(reports.monthly_trend(sales).collect())
    summary = rollups.period_figures(sums, bitmaps, ["branch_group"])
    expected = reports.branch_summary(sales).select("branch_group", "sales", "returns", "customers", "orders")
    assert as_multiset(summary.collect()) == as_multiset(expected.collect())
    whole = rollups.distinct_members(bitmaps, []).first()
    assert tuple(whole) == tuple(reports.baseline_metrics(sales).select("customers", "invoices").first())
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_every_invoice_number_has_a_bit_of_its_own(spark):
    numbers = ["1", "01", "001", "C1", "C01", "A1", "1A", "32768", "32769", "0", "00", "", "C", "9" * 18, "9" * 19, "1 1", "٣"]
    sales = clean_transactions(raw_frame(spark, [line(invoice_no=number) for number in numbers]), rules(spark))
    found = rollups.distinct_members(rollups.member_bitmaps(rollups.monthly_invoices(sales)), ["branch_group"]).first()
    assert (found.customers, found.orders) == (1, len(numbers))


def test_less_than_a_year_gives_no_window(spark):
    sales = clean_transactions(raw_frame(spark, [line()]), rules(spark))
    assert rollups.moving_annual_totals(rollups.monthly_invoices(sales)).count() == 0
    assert rollups.moving_annual_totals(rollups.monthly_invoices(sales.where(F.lit(False)))).count() == 0
