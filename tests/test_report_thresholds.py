"""Report thresholds and null handling on hand-built clean rows (made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators import insights, reports
from tallyspark.schema import CLEAN_SCHEMA

Y1 = dt.datetime(2010, 5, 3, 10, 0)
Y2 = dt.datetime(2011, 5, 3, 10, 0)


def sale(customer, value, when=Y1, invoice=None, code="10001", desc="RED MUG", qty=1, group="France", ret=False):
    price = Decimal(str(value)) / qty
    return (
        invoice or f"{'C' if ret else ''}{customer}{when:%y%m%d%H}{code}",
        code,
        desc,
        -qty if ret else qty,
        when,
        price.quantize(Decimal("0.0001")),
        customer,
        "France",
        ret,
        (Decimal(str(value)) * (-1 if ret else 1)).quantize(Decimal("0.01")),
        f"{when:%Y-%m}",
        group,
        group,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_declining_accounts_boundaries(spark):
    rows = [
        sale(1, 1000),  # base not above 1000
        sale(2, 2000), sale(2, 1400, Y2),  # exactly 70%
        sale(3, 500, Y2),  # no year one
        sale(4, 1000.01),  # tiny base, no year two
        sale(5, 2000), sale(5, 1399.99, Y2),
    ]
    got = {r["customer_id"]: r["change_pct"] for r in reports.declining_accounts(frame(spark, rows)).collect()}
    assert got == {4: Decimal("-100.0"), 5: Decimal("-30.0")}


def test_product_stats_mean_is_unweighted(spark):
    rows = [sale(1, 30, invoice=f"5{i}", when=Y1 + dt.timedelta(days=i)) for i in range(4)]
    rows.append(sale(1, 500, invoice="59", qty=100))
    stats = reports.product_stats(frame(spark, rows)).collect()[0]
    assert stats["avg_price"] == 25.0
    assert stats["units_sold"] == 104


def test_product_opportunity_thresholds(spark):
    def product(code, price, units, orders=5):
        per = units // orders
        return [
            sale(7, price * per, invoice=f"{code}{i}", code=code, qty=per, when=Y1 + dt.timedelta(days=i))
            for i in range(orders)
        ]

    rows = product("20001", 20, 245) + product("20002", 20, 250) + product("20003", 19.996, 245)
    rows += product("20004", 30, 40, orders=4)
    got = [r["stock_code"] for r in reports.product_opportunity(frame(spark, rows)).collect()]
    assert got == ["20001"]


def test_fee_words_match_inside_product_names(spark):
    rows = [sale(1, 30, invoice=f"6{i}", desc="COFFEE TABLE", when=Y1 + dt.timedelta(days=i)) for i in range(6)]
    assert reports.product_stats(frame(spark, rows)).count() == 0


def test_monthly_trend_nulls_and_order(spark):
    rows = [sale(1, 100, group="France"), sale(2, 50, group="DACH", ret=True)]
    out = reports.monthly_trend(frame(spark, rows)).collect()
    assert [r["branch_group"] for r in out] == ["DACH", "France"]
    assert out[0]["sales"] is None and out[0]["returns"] == Decimal("50.00")
    assert out[1]["returns"] is None


def test_return_risk_boundaries(spark):
    def account(customer, gross, returns):
        per = Decimal(str(gross)) / 5
        rows = [sale(customer, per, invoice=f"{customer}{i}", when=Y1 + dt.timedelta(days=i)) for i in range(5)]
        if returns:
            rows.append(sale(customer, returns, ret=True))
        return rows

    rows = account(1, 5000, 1000) + account(2, 10000, 1500) + account(3, 10000, 1504) + account(4, 0, 0)
    rows.append(sale(5, 700, ret=True))
    got = [(r["customer_id"], r["return_rate_pct"]) for r in reports.return_risk(frame(spark, rows)).collect()]
    assert got == [(3, Decimal("15.0"))]


def test_baseline_of_empty_table(spark):
    row = reports.baseline_metrics(frame(spark, [])).collect()[0]
    assert (row["total_lines"], row["invoices"], row["customers"], row["products"]) == (0, 0, 0, 0)
    assert row["net_revenue"] is None and row["from_date"] is None


def test_account_in_two_groups(spark):
    rows = [sale(1, 600, group="DACH"), sale(1, 600, group="France", invoice="x2"), sale(1, 10, Y2, group="DACH")]
    periods = reports.account_periods(frame(spark, rows)).collect()
    assert len(periods) == 1 and periods[0]["branch_group"] == "France"
    assert periods[0]["y1_orders"] == 2


def test_decline_concentration_of_no_accounts(spark):
    row = insights.decline_concentration(frame(spark, [sale(1, 10)])).collect()[0]
    assert row["accounts"] == 0 and row["total_decline"] is None and row["top_k_share_pct"] is None


def test_monthly_change_needs_the_previous_calendar_month(spark):
    rows = [
        sale(1, 100, dt.datetime(2010, 1, 5)),
        sale(1, 150, dt.datetime(2010, 2, 5)),
        sale(1, 90, dt.datetime(2010, 4, 5)),
    ]
    got = {
        r["invoice_month"]: (r["prev_sales"], r["change_pct"])
        for r in insights.monthly_trend_change(frame(spark, rows)).collect()
    }
    assert got == {
        "2010-01": (None, None),
        "2010-02": (Decimal("100.00"), Decimal("50.0")),
        "2010-04": (None, None),
    }


def test_pattern_labels(spark):
    rows = []
    for i in range(28):
        rows.append(sale(1, 100, Y1 + dt.timedelta(days=i), invoice=f"a{i}"))
    rows.append(sale(1, 10, Y2, invoice="a99"))
    for i in range(90):
        rows.append(sale(2, 100, Y1 + dt.timedelta(days=i), invoice=f"b{i}"))
    for i in range(54):
        rows.append(sale(2, 50, Y2 + dt.timedelta(days=i), invoice=f"c{i}"))
    got = {r["customer_id"]: r["pattern"] for r in insights.decline_pattern(frame(spark, rows)).collect()}
    assert got == {1: "cliff", 2: "proportional"}
    assert reports.declining_accounts(frame(spark, rows)).filter(F.col("customer_id") == 2).count() == 1
